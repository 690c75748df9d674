"""Telling the language of a text by which languages its n-grams occur in.

Training counts the n-grams of all labelled texts, five bytes each, and keeps
for every language those that make up at least ``SHARE`` of it: at most
1 / ``SHARE`` of them, however large the corpus is.  They go into one Bloom filter
per language.  The filters share their hashes and lie side by side: a slot holds
one bit for each language, so the slots of an n-gram, combined with "and", name
all languages that hold it.

A text is in the language that holds the largest part of its n-grams, after
taking off what that language's filter would answer by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.batches import slices
from lotwise.session import stored

GRAM = 5
SHARE = 2e-5
# Bits in the filter of one language; 50,000 n-grams fill less than a tenth of them.
SLOT_BITS = 21
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
WORD = 64
# Bytes of text handled at once.
STEP = 1 << 20
UNKNOWN = "und"
BLANK = int.from_bytes(b" " * GRAM, "little")
# ASCII letters and the bytes of all other characters stay; the rest counts as space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def joined(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """All texts in lower case with spaces between, so that no n-gram spans two, and where each starts."""
    parts = [(t or "").lower().encode("utf-8", "replace").translate(LETTERS) + b" " * GRAM for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    return b" " + b"".join(parts) + b" " * 8, np.concatenate([[0], ends[:-1]]).astype(np.int64)


def steps(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Every n-gram of ``text`` as a number, in steps that bound the memory, with the place of the first."""
    windows = np.ndarray((len(text) - 8,), "<u8", text, 0, (1,))
    for start in range(0, len(windows), STEP):
        yield start, windows[start : start + STEP] & np.uint64((1 << 8 * GRAM) - 1)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``gram``, ``n``) over all texts with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = pa.table({"lang": batch.column(0), "text": batch.column(1)})
            for lang in table["lang"].unique().to_pylist():
                same = table.filter(pc.equal(table["lang"], lang))
                for _, found in steps(joined(same["text"].to_pylist())[0]):
                    grams, counts = np.unique(found[found != BLANK], return_counts=True)
                    langs = pa.array([lang] * len(grams), pa.string())
                    yield pa.RecordBatch.from_arrays([langs, pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Filters:
    """One Bloom filter for each language, side by side in the bits of ``slots``."""

    langs: list[str]
    slots: np.ndarray
    # How often each filter answers by mistake.
    mistakes: np.ndarray

    def holders(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram a bit for every language that holds it, in words of 64 languages."""
        first, *others = [(grams * f) >> np.uint64(64 - SLOT_BITS) for f in FACTORS]
        found = self.slots[:, first]
        for slot in others:
            found &= self.slots[:, slot]
        return found

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its share of the evidence, for each text."""
        text, starts = joined(texts)
        hits, total = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for place, grams in steps(text):
            first = np.searchsorted(starts, place, "right") - 1
            last = np.searchsorted(starts, place + len(grams), "left")
            borders = np.maximum(starts[first:last], place) - place
            real = grams != BLANK
            total[first:last] += np.add.reduceat(real, borders, dtype=np.int64)
            found = self.holders(grams)
            for i in range(len(self.langs)):
                held = (found[i // WORD] >> np.uint64(i % WORD)).astype(np.uint8) & real
                hits[first:last, i] += np.add.reduceat(held, borders, dtype=np.int64)
        share = hits / np.maximum(total, 1)[:, None]
        share = np.maximum((share - self.mistakes) / (1 - self.mistakes), 0)
        best = share.argmax(axis=1)
        return best, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-300)


def build_filters(grams: dict[str, np.ndarray]) -> Filters:
    """Filters for the given n-grams of each language; of equally likely ones, the first is predicted."""
    slots = np.zeros((-(-len(grams) // WORD), 1 << SLOT_BITS), np.uint64)
    mistakes = []
    for i, held in enumerate(grams.values()):
        bit = np.uint64(1 << i % WORD)
        for f in FACTORS:
            slots[i // WORD, (held.astype(np.uint64) * f) >> np.uint64(64 - SLOT_BITS)] |= bit
        mistakes.append(np.count_nonzero(slots[i // WORD] & bit) / slots.shape[1])
    return Filters(list(grams), slots, np.array(mistakes) ** len(FACTORS))


def train(docs: DataFrame) -> Filters:
    """Filters from all rows with a ``text`` and a ``lang``; the most common language comes first."""
    counts = stored(gram_counts(docs), "grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").filter(F.col("n") >= SHARE * F.col("total"))
    found = frequent.select("lang", "gram", "total").toPandas().sort_values(["total", "lang"], ascending=[False, True])
    return build_filters({lang: part["gram"].to_numpy() for lang, part in found.groupby("lang", sort=False)})


def language(spark: SparkSession, text: Column, filters: Filters) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a column of texts.

    Texts that are NULL or have no letter are ``und`` with score 0, as is every
    text if no language was learned.  A text without any known n-gram gets the
    most common language with score 0.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        filters, langs, scores = shared.value, [], []
        for start in range(0, len(texts), 256):
            best, score = filters.predict(texts.iloc[start : start + 256].tolist())
            langs.extend(filters.langs[i] for i in best)
            scores.append(score)
        return pd.DataFrame({"lang": langs, "score": np.concatenate(scores)})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not filters.langs:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
