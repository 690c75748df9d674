"""Finding benchmark passages in documents, edited ones included.

Texts are compared in lower case with white space reduced to single spaces, as
UTF-8 bytes.  An item may differ from the document by edits of up to 8 % of its
length.  A document that holds only part of an item gives it away as well: parts
of 50 characters, which are too long to match by chance, are searched for with
edits of up to 8 % of their own length.  They begin at every fifth character, so
with their edits no run of 50 characters is missed.

By the q-gram lemma, a region within k edits of an item of n characters shares
at least n - q + 1 - k * q of its q-grams, and they all lie within k diagonals
of each other (a diagonal being the place in the document less the place in the
item).  So the shared q-grams are counted in bands of diagonals that overlap by
half; bands with enough of them are verified by aligning the item with the text there.
For parts, the shared q-grams must also lie close together in the document.
An edit in the middle of an item of 13 to 15 characters leaves no q-gram of eight;
such items are looked up by their first and last six characters, one of which an
edit spares.

Documents are read once for each block of benchmark items; nothing is shuffled.
Items of fewer than eight characters are too short to tell and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import slices

Q = 8
EDITS = 0.08
# Characters of a part of an item, and the edits it may have.
PART = 50
PART_EDITS = int(PART * EDITS)
# Characters of benchmark text that executors search for in one pass.
BLOCK_CHARS = 4_000_000
# Bytes at either end by which items are found that an edit can leave without any q-gram.
END = 6
TABLE_BITS = 22
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FAR = 1 << 29


def normalised(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().split())


def grams(text: bytes) -> np.ndarray:
    """Every run of eight bytes as one number, without copying."""
    return np.ndarray((max(len(text) - Q + 1, 0),), "<u8", text, 0, (1,)) if len(text) >= Q else np.empty(0, "<u8")


def _slots(found: np.ndarray) -> np.ndarray:
    return (found * FACTOR) >> np.uint64(64 - TABLE_BITS)


def _end(part: bytes) -> np.uint64:
    return np.uint64(int.from_bytes(part, "little"))


@dataclass
class Items:
    """Benchmark texts and where each of their q-grams occurs."""

    ids: list
    texts: list[bytes]

    def __post_init__(self):
        lengths = np.array([len(t) for t in self.texts])
        self.edits = (lengths * EDITS).astype(np.int64)
        self.needed = lengths - Q + 1 - self.edits * Q
        every = np.concatenate([grams(t) for t in self.texts])
        order = np.argsort(every, kind="stable")
        self.grams, self.starts, self.counts = np.unique(every[order], return_index=True, return_counts=True)
        sizes = lengths - Q + 1
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slots(self.grams)] = True
        weak = np.flatnonzero(self.needed < 1).tolist()
        ends = [(_end(part), i) for i in weak for part in {self.texts[i][:END], self.texts[i][-END:]}]
        self.ends, self.end_items = (np.array(c) for c in zip(*sorted(ends))) if ends else (np.empty(0, np.uint64), [])


def fewest_edits(item: bytes, text: bytes) -> int:
    """Fewest edits between ``item`` and any part of ``text``.

    Each step moves one character on in the text and handles a whole column of
    the alignment, whose differences are the bits of two numbers (Myers 1999).
    """
    places: dict[int, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less = full, 0
    best = edits = len(item)
    for letter in text:
        same = places.get(letter, 0)
        down = same | less
        across = ((same & more) + more ^ more) | same
        up = less | full & ~(across | more)
        lower = more & across
        if up & last:
            edits += 1
        elif lower & last:
            edits -= 1
            best = min(best, edits)
        up <<= 1
        more = (lower << 1 | ~(down | up)) & full
        less = up & down & full
    return best


def find(texts: list[bytes], items: Items) -> Iterator[tuple[int, int, int]]:
    """(text, item, edits) for each item found in each normalised text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + Q) - lengths - Q
    found = grams((b"\0" * Q).join([*texts, b""]))
    at = np.flatnonzero(items.table[_slots(found)])
    slot = np.minimum(np.searchsorted(items.grams, found[at]), len(items.grams) - 1)
    known = items.grams[slot] == found[at]
    at, slot = at[known], slot[known]
    text = np.searchsorted(starts, at, "right") - 1
    # One row for each place of the q-gram in any item.
    counts = items.counts[slot]
    entry = np.arange(counts.sum()) + np.repeat(items.starts[slot] - np.cumsum(counts) + counts, counts)
    item, place = items.item[entry], items.place[entry]
    at = np.repeat(at - starts[text], counts)
    owner = np.repeat(text, counts) * len(items.ids) + item
    best = _whole(texts, items, owner, at - place) | _by_ends(texts, items)
    for number, index in _in_part(texts, items, owner, at, place, set(best)):
        best[number, index] = fewest_edits(items.texts[index], texts[number])
    for (number, index), edits in best.items():
        yield number, index, edits


def _whole(texts: list[bytes], items: Items, owner: np.ndarray, diagonal: np.ndarray) -> dict[tuple[int, int], int]:
    """Edits by (text, item) for the items found as a whole."""
    band = (diagonal + FAR) // (items.edits[owner % len(items.ids)] + 1)
    keys, shared = np.unique(np.concatenate([owner << 31 | band, owner << 31 | (band - 1)]), return_counts=True)
    owner = keys >> 31
    best: dict[tuple[int, int], int] = {}
    for key in keys[shared >= items.needed[owner % len(items.ids)]].tolist():
        number, index = divmod(key >> 31, len(items.ids))
        edits, wanted = int(items.edits[index]), items.texts[index]
        if best.get((number, index)) == 0:
            continue
        # The band, widened by the edits that may come before its first q-gram.
        first = (key & (1 << 31) - 1) * (edits + 1) - FAR - edits
        region = texts[number][max(0, first) : max(0, first + len(wanted) + 4 * edits + 2)]
        apart = 0 if wanted in region else fewest_edits(wanted, region)
        if apart <= edits:
            best[number, index] = min(apart, best.get((number, index), apart))
    return best


def _by_ends(texts: list[bytes], items: Items) -> dict[tuple[int, int], int]:
    """Edits by (text, item) for the items that may share no q-gram with a text that holds them."""
    best: dict[tuple[int, int], int] = {}
    for number, text in enumerate(texts if len(items.ends) else []):
        found = grams(text + b"\0" * Q) & np.uint64((1 << 8 * END) - 1)
        first, last = (np.searchsorted(items.ends, found, side) for side in ("left", "right"))
        for place in np.flatnonzero(last > first).tolist():
            for index in items.end_items[first[place] : last[place]].tolist():
                wanted = items.texts[index]
                edits = fewest_edits(wanted, text[max(0, place - len(wanted)) : place + len(wanted) + END])
                if edits <= min(items.edits[index], best.get((number, index), edits)):
                    best[number, index] = edits
    return best


def _in_part(
    texts: list[bytes], items: Items, owner: np.ndarray, at: np.ndarray, place: np.ndarray, known: set[tuple[int, int]]
) -> set[tuple[int, int]]:
    """(text, item) of the items that are not ``known`` and of which a part is found.

    ``at`` holds the places of the shared q-grams in the texts, in ascending order for each text.
    """
    band = (at - place + FAR) // (PART_EDITS + 1)
    keys = np.stack([owner << 31 | band, owner << 31 | (band - 1)], 1).ravel()
    order = np.argsort(keys, kind="stable")
    keys, order = keys[order], order >> 1
    # Enough q-grams of one band, from this one on, within the length of a part.
    more = PART - Q - PART_EDITS * Q
    close = (keys[more:] == keys[:-more]) & (at[order[more:]] - at[order[:-more]] <= PART + PART_EDITS - Q)
    found: set[tuple[int, int]] = set()
    tried = set()
    for row in np.unique(order[:-more][close]).tolist():
        pair = number, index = divmod(int(owner[row]), len(items.ids))
        wanted, gram = items.texts[index], int(place[row])
        shift = int(at[row]) - gram
        earliest = max(0, gram + Q - PART)
        for start in range(-(-earliest // (PART_EDITS + 1)) * (PART_EDITS + 1), min(gram, len(wanted) - PART) + 1, PART_EDITS + 1):
            if pair in known or pair in found:
                break
            region = texts[number][max(0, start + shift - PART_EDITS) : start + shift + PART + PART_EDITS]
            if (index, start, region) not in tried:
                tried.add((index, start, region))
                if fewest_edits(wanted[start : start + PART], region) <= PART_EDITS:
                    found.add(pair)
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``edits``) for every benchmark item found in a document's text, whole or in part.

    ``edits`` are the fewest between the whole item and any part of the text, so
    they exceed 8 % of the item's length where only part of it was found.
    NULL texts hold nothing; repeated rows of either table give repeated results.
    """
    spark = docs.sparkSession
    schema = docs.select("doc_id").schema.add(benchmark.schema["item_id"]).add("edits", "integer")
    usable = benchmark.filter(F.length("text") >= Q).select("item_id", "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r.item_id, normalised(r.text)) for r in rows]
        texts = [(i, t) for i, t in texts if len(t) >= Q]
        if not texts:
            continue
        shared = spark.sparkContext.broadcast(Items(*map(list, zip(*texts))))

        def leaks(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 256):
                hits = list(find([normalised(t) for t in batch.column(1).to_pylist()], shared.value))
                if hits:
                    rows, items, edits = zip(*hits)
                    ids = pa.array([shared.value.ids[i] for i in items])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), ids, pa.array(edits, pa.int32())], schema.names
                    )

        result = result.union(docs.select("doc_id", "text").mapInArrow(leaks, schema))
    return result
