"""The operators applied to the ``documents`` table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chataudit.llm import (
    boilerplate, bpe, collocations, decontaminate, jaccard, languages, private_data, pseudo_likelihood, quality, substrings, toxicity,
    word_windows)
from chataudit.session import prepare, table_path

#: The tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return prepare(spark).read.parquet(table_path(folder, table))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the decoded text."""
    coded = bpe.encode(read(spark, folder), tokenizer_path(), keep=["doc_id"])
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether it fails outright, and whether it is kept.

    Texts of under 50 words and texts mostly made of repeated words fail;
    the others are kept if they are more likely good than bad.
    """
    n = F.col("n_words")
    judged = quality.judge(read(spark, folder), keep=["doc_id"])
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; a fifth of them, by hash of the id, is held out of training."""
    docs = read(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = toxicity.train(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, machine, keep=["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that over 2 % of their source's documents share."""
    return boilerplate.drop_boilerplate(read(spark, folder), site="source")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with a benchmark item in it, and how well they match."""
    return decontaminate.leaks(read(spark, folder), read(spark, folder, "benchmark"))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many spans of each kind a document has, their digest, and all spans with those the model adds."""
    docs = read(spark, folder)
    found = private_data.find(docs, private_data.train(docs), keep=["doc_id"])
    checked = F.filter("private", lambda x: x["checked"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(checked, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(joined(checked), 256).alias("base_sha256"), joined("private").alias("spans"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of each document under a network trained on all documents."""
    return pseudo_likelihood.score(read(spark, folder), keep=["doc_id"])


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document: those linked by 75 % common five-word runs."""
    return jaccard.near_duplicates(read(spark, folder))


def remove_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the word windows that an earlier document has."""
    return word_windows.remove_windows(read(spark, folder), keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long byte strings that occur elsewhere too."""
    return substrings.remove_substrings(read(spark, folder), keep=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of them, by hash of the id, is held out of training."""
    docs = read(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    filters = languages.train(docs.where(~held_out))
    return languages.identify(docs, filters, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, of those with 100 occurrences."""
    return collocations.collocations(read(spark, folder))
