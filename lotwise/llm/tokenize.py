"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` turns each text into token ids with the tiktoken library, ``decode``
turns ids back into the exact bytes.  Ids travel as one binary value per row,
little-endian unsigned 32-bit integers, so a tokenised corpus stays compact and
reads straight into numpy.

A NULL text counts as empty and gives no tokens.  Other columns pass through;
one that has the name of an output column is replaced.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from lotwise.llm.batches import slices

# Split pattern that belongs to the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode property White_Space, which \s means in the pattern.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Longer texts are encoded in parts of about this many characters.
PART = 1 << 16
# The pattern never matches across the end of a word that white space follows.
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")
LONG_SPACE = re.compile(f"[{SPACE}]{{{PART},}}")


@lru_cache(maxsize=4)
def _encoder(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` whose tokens, put together, are those of the whole text.

    Yields (part, whole): a ``whole`` part is one match of the split pattern, a
    run of white space too long for the library's own matching.
    """

    def words(start: int, end: int) -> Iterator[tuple[str, bool]]:
        while end - start > PART and (cut := WORD_END.search(text, start + PART, end)):
            yield text[start : cut.end()], False
            start = cut.end()
        if start < end:
            yield text[start:end], False

    start = 0
    for run in LONG_SPACE.finditer(text):
        yield from words(start, run.start())
        # The last space before a word belongs to the next match.
        start = run.end() - (run.end() < len(text))
        yield text[run.start() : start], True
    yield from words(start, len(text))


def encode_text(text: str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> np.ndarray:
    """Token ids of one text of any length, without special tokens."""
    encoder = _encoder(rank_file, pattern)
    if len(text) <= PART:
        return encoder.encode_to_numpy(text, disallowed_special=())
    parts = [
        (_encoder(rank_file, r"(?s:.+)") if whole else encoder).encode_to_numpy(part, disallowed_special=())
        for part, whole in split_long(text)
    ]
    return np.concatenate(parts)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def decode_ids(packed: bytes | None, rank_file: bytes) -> bytes:
    """The bytes that packed token ids stand for."""
    return _encoder(rank_file, SPLIT_PATTERN).decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def encode(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, text: str = "text", decoded: bool = False
) -> DataFrame:
    """``docs`` with the whole ``text`` replaced by ``n_tokens`` and ``token_ids``.

    With ``decoded``, a column of that name holds what the ids decode to, made
    in the same pass, to prove that a corpus can be restored from its tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    kept = [c for c in docs.columns if c not in (text, "n_tokens", "token_ids", "decoded")]
    schema = docs.select(*kept).schema.add("n_tokens", "long").add("token_ids", "binary")
    if decoded:
        schema = schema.add("decoded", "binary")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [encode_text(t or "", ranks.value, pattern) for t in batch.column(len(kept)).to_pylist()]
            packed = [i.astype("<u4", copy=False).tobytes() for i in ids]
            new = [pa.array([len(i) for i in ids], pa.int64()), pa.array(packed, pa.binary())]
            if decoded:
                new.append(pa.array([decode_ids(p, ranks.value) for p in packed], pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], schema.names)

    return docs.select(*kept, text).mapInArrow(tokens, schema)


def decode(tokens: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with the ``decoded`` bytes of the token ids; NULL ids give no bytes.

    The bytes are not forced into text: ids cut from a longer sequence may end
    within a character.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(_read(rank_file))
    kept = [c for c in tokens.columns if c != "decoded"]
    schema = tokens.select(*kept).schema.add("decoded", "binary")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = batch.column(kept.index(ids)).to_pylist()
            new = pa.array([decode_ids(p, ranks.value) for p in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, new], schema.names)

    return tokens.select(*kept).mapInArrow(texts, schema)
