"""A document corpus made ready for training, in stages.

Each stage takes (spark, documents, folder of tables) and returns documents. Its
result is written and read again as the next stage's input. All stages but the
last return the columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.llm import boilerplate, bpe, decontaminate, jaccard, queries, toxicity
from chataudit.llm.text import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a machine trained on the table ``labels``."""
    machine = toxicity.train(docs, queries.read(spark, folder, "labels"))
    return toxicity.score(docs, machine).where("toxicity < 0.5").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return boilerplate.drop_boilerplate(docs, site="source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, one row with the smallest id; documents without words stay.

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = materialize(jaccard.near_duplicates(numbered, key="_row").join(numbered.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    # Written first, so that Spark knows its size and shuffles no texts for a short list.
    others = materialize(groups.select("_row").join(kept, "_row", "left_anti"), "copies")
    return numbered.join(others, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``; repeated and missing ids don't matter."""
    return decontaminate.drop_leaks(docs, queries.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return bpe.encode(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = queries.read(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
