"""Corpus jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame.

The operators return texts, spans and archives.  These jobs reduce their output
to ids, counts and digests, which can be stored, compared and audited without
copying the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontaminate, languages, lines, near_duplicates, neighbours, sharding, tokenize, toxicity, urls, warc
from lotwise.session import new_run_dir
from lotwise.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the bytes decoded from them, per document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return tokenize.encode(docs, rank_file(), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found and dropped per document, and a digest of the text that stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, ordered by source, language and length."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, ["source", "lang", "n_chars"], 24, ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list, from the merged index of these, how each page is stored."""
    archives = new_run_dir(spark, "archives")
    # The table has no capture times; all pages get the same one.
    warc.write_archives(read(spark, folder, "pages"), archives, F.lit("2025-01-01T00:00:00Z"))
    return warc.merge_index(warc.read_captures(spark, archives)).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


URL_RULES = [
    urls.Rule("net", "/", block=True),
    urls.Rule("example.net", "/en/", block=False),
    urls.Rule("example.com", "/de/", block=True),
    urls.Rule("org", "/fr/", block=False),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge(read(spark, folder, "pages"), URL_RULES)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept from training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """A model of the labelled ``docs`` that are not held out."""
    return toxicity.train(docs, read(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document's whole text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity.toxicity(docs, toxicity_model(spark, folder, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates by four-word shingles, and whether it keeps the document, per document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), size=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the edits between them."""
    return decontaminate.benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors for every vector whose id is divisible by 50."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document's whole text, learned from those that are not held out."""
    docs = read(spark, folder, "documents")
    filters = languages.train(docs.filter(~held_out()))
    found = languages.language(spark, F.col("text"), filters)
    scored = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
