"""The steps that turn a folder of documents into training data."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _score double, text_hash long"
WORDS = " ".join(f"word{i}" for i in range(40))
# Made-up rows: repeated rows, an id with two texts, copies and rows without an id.
ROWS = [
    (1, WORDS), (1, WORDS), (2, WORDS + " end"), (2, "Another text of its own"), (3, None), (3, None), (4, ""), (5, "another TEXT of its own"),
    (None, "no id"), (None, "no id"), (None, None), (6, "x " * 60_000),
]


@pytest.fixture
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.createDataFrame([(*r, "en", "s", 1, 0.5, 9) for r in ROWS], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    gone = [(1, WORDS), (2, WORDS + " end"), (3, None), (5, "another TEXT of its own"), (None, "no id")]
    expected = list(ROWS)
    for row in gone:
        expected.remove(row)
    assert rows(kept) == sorted(expected, key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_odd_rows_and_no_rows(spark, folder, name, stage):
    docs = spark.createDataFrame([(*r, None, None, None, 0.5, 9) for r in ROWS], SCHEMA)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() <= len(ROWS)
    assert stage(spark, docs.limit(0), folder).count() == 0
