"""Preparing a folder of documents for training: filter, clean, deduplicate, decontaminate, tokenise.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), works on
all documents that the step before it kept, and returns a DataFrame.  All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontaminate, lines, near_duplicates, queries, tokenize, toxicity
from lotwise.session import new_run_dir, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = queries.toxicity_model(spark, folder, docs)
    scored = docs.select(F.struct(*docs.columns).alias("doc"), toxicity.toxicity(docs, model).alias("score"))
    return scored.filter("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the text."""
    cleaned = lines.drop_repeated_lines(docs)
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their text, the one with the smallest id.

    Of repeated rows with the same id and text, one stays, as it does of equal
    texts without an id.
    """
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    found = stored(found.select(F.col("doc_id").alias("id"), "text_hash", "kept"), "near-duplicates")
    same = F.col("doc.doc_id").eqNullSafe(F.col("row.id")) & (F.xxhash64("doc.text") == F.col("row.text_hash"))
    repeated = stored(found.filter("kept").groupBy("id", "text_hash").count().filter("count > 1"), "repeated")
    gone = found.filter("not kept").select("id", "text_hash").union(repeated.select("id", "text_hash"))
    once = docs.alias("doc").join(repeated.alias("row"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.alias("doc").join(gone.alias("row"), same, "left_anti").union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = decontaminate.benchmark_leaks(docs, queries.read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their texts as token ids."""
    return tokenize.encode(docs, queries.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    docs = queries.read(spark, folder, "documents")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
