import re

import pytest

from lotwise.llm import lines

SPACES = " \t\n\x0b\x0c\r"


def plain(docs: dict) -> dict:
    """Kept text, lines and dropped lines per document, by looking at all lines of all documents."""
    upper = re.compile("[A-Z]")
    key = lambda line: upper.sub(lambda m: m[0].lower(), line.strip(SPACES))
    holders = {}
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or doc_id == min(holders[key(x)])]
        out[doc_id] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    return out


def test_repeated_lines_stay_in_the_first_document_only(spark):
    docs = {
        1: None,
        2: "",
        3: "A shared line here\nonly here, twice\nonly here, twice",
        4: "\t a SHARED line here \r\nshort\nown line of four",
        5: "a shared line here",
        6: "short\n\nÄÖÜäöüß12\nÄÖÜäöüß123",
        7: "short\nÄÖÜäöüß12\nÄÖÜäöüß123",
        8: " a shared line here",
        9: "\n".join(f"line number {i}" for i in range(5000)),
        10: "\n".join(f"line number {i}" for i in range(4000, 9000)),
    }
    df = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], "doc_id long, text string, n_lines string")
    found = lines.drop_repeated_lines(df.repartition(3)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == plain(docs)


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "repeated_bits", lambda *a: __import__("numpy").full(1 << lines.FILTER_BITS >> 3, 255, "u1"))
    docs = {i: f"line {i % 7} of the text\nand its own line {i}" for i in range(30)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = lines.drop_repeated_lines(df).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == plain(docs)


@pytest.mark.parametrize("rows", [[], [(None, "a shared line here"), (1, "a shared line here"), (1, "a shared line here")]])
def test_rows_without_an_id_and_repeated_ids_stay_whole(spark, rows):
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.n_dropped) for r in found) == [(t, 0) for _, t in rows]
