"""Removing lines that repeat across documents.

A line is compared by its key: the line without ASCII white space at both ends
and with A-Z in lower case.  A key of at least ``min_chars`` characters that
occurs in two or more documents keeps its lines only in the document with the
smallest id.

Most lines of a corpus occur once, so shuffling them all would be wasted work.
A first pass sets each key's bits in a Bloom filter of bits seen once and,
where a bit was set before, in a second filter of bits seen twice.  A second
pass finds the lines whose bits are all in the second filter.  Only these are
shuffled, as 128-bit digests, to confirm repeats and choose the first document.
The filters have a fixed size: on a corpus that fills them, more lines are
confirmed exactly, and the result stays the same.

Rows without an id are returned unchanged and do not count as documents; rows
that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import slices
from lotwise.llm.keys import join_spread
from lotwise.session import checkpoint_root

MIN_CHARS = 10
# Bits of each filter (32 MB), handled in segments of 128 KB.
FILTER_BITS = 28
SEGMENT_BITS = 20


def line_keys(text: bytes | None) -> list[bytes]:
    """Key of every line of a UTF-8 text; an empty or missing text is one empty line."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def _long_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    return {k for k in line_keys(text) if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars)}


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each 64-bit hash."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & mask).astype(np.uint32), ((hashes >> np.uint64(32)) & mask).astype(np.uint32)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeated_bits(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> np.ndarray:
    """The filter of bits that two or more documents set, as packed bytes."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for t in batch.column(0).to_pylist() for k in _long_keys(t, min_chars)]
            bits, times = np.unique(np.concatenate(_bits(_hashes(keys))), return_counts=True)
            segments, starts = np.unique(bits >> SEGMENT_BITS, return_index=True)
            within = bits & np.uint32((1 << SEGMENT_BITS) - 1)
            parts = [(b, b[t > 1]) for b, t in zip(np.split(within, starts[1:]), np.split(times, starts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(segments.astype(np.int32)),
                    pa.array([once.tobytes() for once, _ in parts[: len(segments)]], pa.binary()),
                    pa.array([twice.tobytes() for _, twice in parts[: len(segments)]], pa.binary()),
                ],
                ["segment", "once", "twice"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()])],
                ["segment", "bits"],
            )

        for batch in batches:
            for segment, new, again in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield result()
                    current, once, twice = segment, np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
                new = np.frombuffer(new, np.uint32)
                twice[new[once[new]]] = True
                twice[np.frombuffer(again, np.uint32)] = True
                once[new] = True
        if current is not None:
            yield result()

    segments = (
        docs.select(F.col(text).cast("binary"))
        .mapInArrow(set_bits, "segment int, once binary, twice binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    filter_bytes = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    size = (1 << SEGMENT_BITS) // 8
    for segment, bits in segments.collect():
        filter_bytes[segment * size : (segment + 1) * size] = np.frombuffer(bits, np.uint8)
    return filter_bytes


def suspected_lines(
    docs: DataFrame, seen_twice: np.ndarray, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """(doc_id, line) of the line digests whose bits are all in the filter, once per document."""
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [_long_keys(t, min_chars) for t in batch.column(1).to_pylist()]
            flat = [k for ks in keys for k in ks]
            found = np.ones(len(flat), bool)
            for bits in _bits(_hashes(flat)):
                found &= (shared.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
            rows = np.repeat(np.arange(len(keys)), [len(ks) for ks in keys])[found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array([xxhash.xxh3_128_digest(flat[i]) for i in np.flatnonzero(found)], pa.binary()),
                ],
                ["doc_id", "line"],
            )

    ids = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary"))
    return ids.mapInArrow(suspects, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, line binary")


def _without(text: bytes | None, dropped: list[bytes] | None) -> tuple[bytes, int, int]:
    """The text without the lines of the dropped digests, its lines before that and the lines dropped."""
    lines = kept = (text or b"").split(b"\n")
    if dropped:
        gone = set(dropped)
        kept = [x for x, key in zip(lines, line_keys(text)) if xxhash.xxh3_128_digest(key) not in gone]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with the repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before removal.  A NULL text counts as one
    empty line and becomes an empty text.  Other columns pass through; ones
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    suspects = suspected_lines(docs, repeated_bits(docs, text, min_chars), doc_id, text, min_chars).checkpoint()
    first = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    gone = (
        join_spread(suspects, first.filter("first < last"), "line")
        .filter("doc_id > first")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_gone"))
    )
    joined = docs.join(gone, F.col(doc_id) == F.col("_doc"), "left")
    kept = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    out = docs.select(*kept, text).schema.add("n_lines", "long").add("n_dropped", "long")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *others, texts, dropped = batch.columns
            cleaned = [_without(*row) for row in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist())]
            new = [pa.array(c, kind) for c, kind in zip(zip(*cleaned), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*others, new[0].cast(pa.string()), *new[1:]], out.names)

    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, text, "_gone").mapInArrow(clean, out).select(*order, "n_lines", "n_dropped")
