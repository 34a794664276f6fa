"""Stages of the corpus pipeline on rows made up for the tests."""

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Rows with repeated and missing ids, and a unique text that shares its id with a copy."""
    copied, other, third = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, "a text of its own that nobody else has"), (3, other), (3, other),
            (None, third), (None, third), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    expected = [rows[i] for i in (0, 2, 3, 5, 7, 8, 9)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_leaks_are_dropped_row_by_row(spark, tmp_path):
    """A leak and a clean text share an id; a leak has none; rows without text stay."""
    item = "which river flows through the old town of " + " ".join(f"place{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = " ".join(f"clean{i}" for i in range(60))
    rows = [(1, clean), (1, clean + " " + item), (None, item), (None, clean), (2, None), (3, ""), (3, clean)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((tuple(r)[:2] for r in found.collect()), key=str) == sorted([rows[i] for i in (0, 3, 4, 5, 6)], key=str)
