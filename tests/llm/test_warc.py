import hashlib
import random

from pyspark.sql import functions as F

from lotwise.llm import warc

LONG = "<p>made-up page</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3
PAGES = [
    (1, "http://b.example.com/x", "short"),
    (2, "http://a.example.com/x?q=1", LONG),
    (3, "http://b.example.com/x", LONG),
    (4, None, None),
    (5, "no host\r\nX-Header: 1", "short"),
    (6, "http://A.example.com/", "é" * 50),
    (7, "http://A.example.com/", "é" * 50),
    (8, "http://a.example.com/", "é" * 49),
    (9, "http://a.example.com/", "é" * 49),
    (None, "http://a.example.com/", LONG),
]


def test_pages_are_read_back_from_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "a"), F.lit("2025-01-01T00:00:00Z"))
    index = warc.merge_index(warc.read_captures(spark, str(tmp_path / "a")))
    rows = index.collect()
    assert [(r.url_key, r.record_id) for r in rows] == sorted((r.url_key, r.record_id) for r in rows)
    assert index.rdd.getNumPartitions() >= 1 and len(rows) == len(PAGES)
    by_id = {r.record_id: r for r in rows}
    refers = {"3": "2", "": "2", "7": "6"}
    for page_id, _, html in PAGES:
        row, data = by_id["" if page_id is None else str(page_id)], (html or "").encode()
        assert row.payload_bytes == len(data) and row.payload_digest == hashlib.sha256(data).hexdigest()
        assert row.refers_to == refers.get(row.record_id)
        assert row.record_type == ("revisit" if row.refers_to else "response")
    assert by_id["2"].url_key == "com,example,a)/x?q=1"
    # Each record can be read alone, from its position in the index.
    for row in rows:
        with open(tmp_path / "a" / row.archive, "rb") as archive:
            archive.seek(row.position)
            _, headers, block = next(warc.read_records(archive))
        assert headers["warc-record-id"] == f"<urn:page:{row.record_id}>"
        html = "" if row.refers_to else next(html or "" for page_id, _, html in PAGES if str(page_id or "") == row.record_id)
        assert block.partition(b"\r\n\r\n")[2] == html.encode()


def test_archives_split_by_size_merge_in_order_within_small_memory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 50)
    monkeypatch.setattr(warc, "ROWS_AT_ONCE", 7)
    # Two thirds of the pages have one URL, and a third share one payload.
    page = F.when(F.col("id") % 3 == 0, F.lit("<p>same</p>" * 20)).otherwise(F.concat(F.lit("page "), F.col("id")))
    url = F.when(F.col("id") % 3 < 2, F.lit("http://a.example.com/")).otherwise(F.concat(F.lit("http://b.example.com/"), F.col("id")))
    pages = spark.range(1200).select(F.col("id").alias("page_id"), url.alias("url"), page.alias("html"))
    warc.write_archives(pages, str(tmp_path / "a"), F.lit("2025-01-01T00:00:00Z"))
    sizes = [f.stat().st_size for f in (tmp_path / "a").glob("*.txt")]
    assert len(sizes) > 20 and max(sizes) < 40_000
    rows = warc.merge_index(warc.read_captures(spark, str(tmp_path / "a"))).collect()
    keys = [(r.url_key, r.captured_at, r.record_id) for r in rows]
    assert keys == sorted(keys) and {r.record_id for r in rows} == {str(i) for i in range(1200)} and len(rows) == 1200
    assert sum(r.refers_to == "0" for r in rows) == 399


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), F.lit("2025-01-01T00:00:00Z"))
    assert warc.merge_index(warc.read_captures(spark, str(tmp_path / "a"))).count() == 0


def test_runs_merge_in_order():
    random.seed(3)
    for count in range(12):
        runs = [sorted((random.randrange(20), run) for _ in range(random.randrange(9))) for run in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)
