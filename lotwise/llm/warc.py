"""Web archives: writing pages as WARC records, reading them back, and their index.

A payload that occurs several times is stored once.  The page with the smallest
id gets the ``response`` record, the others ``revisit`` records that refer to it.

The index lists the captures of every URL in order.  Each archive gives a run of
captures that is sorted in itself.  The runs are cut at common borders into
ranges of keys, and one task per range merges its pieces of all runs with a
loser tree.  The key ends in the record's id, so a URL that was captured very
often is spread over several ranges.

Archives are written and read by Spark's own text and binary file sources, so
they can lie in any store that Spark reaches.  They are not compressed: any WARC
reader takes them, and a record can be read alone from the position in the index.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from lotwise.llm.keys import join_spread
from lotwise.session import stored

RECORD_ID = "urn:page:"
# Size of an archive when its records are of average length; each is read as one value.
ARCHIVE_BYTES = 64 << 20
HEADER_BYTES = 600
# Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 100
# Keys sampled for each range of the merged index; they only even out the ranges.
SAMPLED_KEYS = 50
# Captures in a range at most, on average, and rows that a merging task holds of each run.
CAPTURES_PER_RANGE, ROWS_AT_ONCE = 1_000_000, 1_000
KEY = ["url_key", "captured_at", "record_id"]
CAPTURE = (
    "url_key string, captured_at string, record_id string, archive string, position bigint, record_type string, "
    "payload_bytes bigint, payload_digest string, refers_to string"
)


def with_payload_owner(pages: DataFrame, page_id: str, payload: str, min_bytes: int = MIN_SHARED_BYTES, packed: bool = False) -> DataFrame:
    """``pages`` with ``payload_bytes``, ``payload_digest`` and the page it ``refers_to``, if another one holds its payload.

    If ``packed``, the payloads come back compressed with zlib.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    described = pages.withColumns({"payload_bytes": F.octet_length(data), "payload_digest": F.sha2(data, 256)})
    shared = (
        described.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min(page_id).alias("_owner"), F.count(F.lit(1)).alias("_pages"))
        .filter("_pages > 1")
        .drop("_pages")
    )
    if packed:
        described = described.withColumn(payload, _packed(F.col(payload)))
    joined = join_spread(described, shared, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("_owner").eqNullSafe(F.col(page_id)), F.col("_owner"))).drop("_owner")


@F.pandas_udf(BinaryType())
def _packed(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda text: zlib.compress((text or "").encode()))


@F.pandas_udf(StringType())
def _unpacked(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda data: zlib.decompress(data).decode() if data else "")


def write_archives(
    pages: DataFrame, path: str, captured_at: Column, page_id: str = "page_id", url: str = "url", payload: str = "html"
) -> None:
    """Write one record per page into WARC files in the new folder ``path``.

    A NULL payload is empty, a NULL URL is left out, and line breaks in a URL are
    percent-encoded.  Rows that share a page id each get a record of their own.
    """
    # Payloads are most of what the search for equal ones shuffles, so they travel compressed.
    owned = with_payload_owner(pages.select(page_id, url, payload), page_id, payload, packed=True)
    revisit = F.col("refers_to").isNotNull()
    content = _unpacked(F.when(~revisit, F.col(payload)))
    line = "\r\n"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(line * 2),
    )
    block = F.concat(http, "content")
    target = F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", target),
        ("WARC-Date", captured_at.cast("string")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # A header without a value is NULL, which concat_ws leaves out.
    lines = F.concat_ws(line, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in headers])
    records = owned.withColumn("content", content).select(F.concat(lines, F.lit(line * 2), block).alias("value"))
    mean = pages.agg(F.avg(F.octet_length(F.coalesce(F.col(payload), F.lit(""))))).first()[0] or 0
    per_file = max(1, int(ARCHIVE_BYTES / (mean + HEADER_BYTES)))
    records.write.option("lineSep", line * 2).option("compression", "none").option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str) -> str:
    """A URL with its host's labels in reverse, so that a site's pages sort together."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name.lower()] = value
    return headers


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of each record from where ``stream`` stands to its end."""
    position = stream.tell()
    while stream.readline():
        headers = _headers(stream)
        yield position, headers, stream.read(int(headers["content-length"]))
        stream.read(4)
        position = stream.tell()


def _capture(archive: str, position: int, headers: dict[str, str], block: bytes) -> tuple:
    http = io.BytesIO(block)
    http.readline()
    length, payload = int(_headers(http)["content-length"]), http.read()
    kind = headers["warc-type"]
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response":
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    page = lambda name: headers[name][1:-1].removeprefix(RECORD_ID) if name in headers else None
    key = (url_key(headers.get("warc-target-uri", "")), headers.get("warc-date", ""), page("warc-record-id"))
    return (*key, archive, position, kind, length, digest, page("warc-refers-to"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


TYPES = pa.schema(
    [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in map(str.split, CAPTURE.split(", "))]
)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, those of one archive together and sorted."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                archive = name.as_py().rpartition("/")[2]
                rows = sorted(_capture(archive, *record) for record in read_records(io.BytesIO(content.as_py())))
                if rows:
                    yield _batch(rows, TYPES)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(captures, CAPTURE)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """The rows of sorted runs in order, by a tournament that remembers the loser of every match."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    count = len(runs)

    def before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers: list[int | None] = [None] * max(count, 1)
    for player in range(count):
        node = (player + count) // 2
        while node and losers[node] is not None:
            if before(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        losers[node] = player  # waits for an opponent or, at node 0, has won
    while count and heads[winner := losers[0]] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + count) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and record id: partition by partition, and within each.

    Takes what ``read_captures`` returns.
    """
    spark = captures.sparkSession
    # The rows of a file are read in their order, so each batch holds sorted pieces of runs.
    runs = stored(captures, "captures")
    count = runs.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // CAPTURES_PER_RANGE)
    share = min(1.0, ranges * SAMPLED_KEYS / max(count, 1))
    sampled = sorted(map(tuple, runs.select(*KEY).sample(share, seed=11).collect()))
    borders = [sampled[i * len(sampled) // ranges] for i in range(1, ranges)] if sampled else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(c.to_pylist() for c in batch.columns[:4])))
            start = 0
            for i in range(1, len(keys) + 1):
                at = bisect_right(borders, keys[start][:3])
                if i == len(keys) or keys[i][3] != keys[start][3] or bisect_right(borders, keys[i][:3]) != at:
                    piece = pa.BufferOutputStream()
                    with pa.ipc.new_stream(piece, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                        out.write_table(pa.Table.from_batches([batch.slice(start, i - start)]), ROWS_AT_ONCE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at], pa.int32()), pa.array([piece.getvalue().to_pybytes()])], ["range", "piece"]
                    )
                    start = i

    def rows(piece: pa.Buffer) -> Iterator[tuple]:
        for batch in pa.ipc.open_stream(piece):
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for _, group in groupby(placed, key=itemgetter(0)):
            merged = merge_runs([rows(piece.as_buffer()) for _, piece in group])
            yield from (_batch(some, TYPES) for some in batched(merged, ROWS_AT_ONCE))

    pieces = runs.mapInArrow(cut, "range int, piece binary")
    return pieces.repartitionByRange("range").sortWithinPartitions("range").mapInArrow(merge, CAPTURE)
