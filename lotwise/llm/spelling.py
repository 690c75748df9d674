"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word that has a near word at least twice as frequent counts as a
variant of it.

Near words hold almost the same letters: the squared distance between their
letter counts is one after an insertion or deletion, and two after a
replacement.  The product of two matrices of letter counts gives the distances
of all their words at once, and only pairs at most two apart are compared letter
by letter.

Words meet only in blocks of equal length that are divided further: letters fall
into six classes, and a block holds the words with the same number of letters of
each class.  One edit leads to a neighbouring block, so besides its own block
every word visits those that it can reach by deleting a letter or by moving one
to a later class; from there the other word need not come.  Large blocks are cut
into parts, each compared in a task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import slices
from lotwise.llm.keys import join_spread
from lotwise.session import stored

MIN_LENGTH = 5
MIN_COUNT = 3
# A variant's standard form is at least this many times as frequent.
FACTOR = 2
RUN = re.compile("[a-zA-ZÀ-ÿ]+")
# Letters of about equal total frequency in European languages; all others form a class of their own.
CLASSES = ("eucx", "tlmjq", "adwkz", "orfv", "ihgb")
# Words and letters in one part of a block.
PART_WORDS = 2048
PART_LETTERS = 1_000_000
# Different words that a task counts before it passes the counts on.
WORDS_KEPT = 300_000


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(``word``, ``n``): every run of at least ``min_length`` letters in ``text``, with A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                # On bytes, lower() changes nothing but A-Z.
                runs = RUN.findall(text.lower().decode("utf-8", "replace"))
                found.update(r for r in runs if len(r) >= min_length)
            if len(found) > WORDS_KEPT:
                yield result()
                found.clear()
        yield result()

    texts = docs.filter("text is not null").select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _classes(word: Column) -> Column:
    """How many letters of each class a word has."""
    known = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in CLASSES]
    return F.array(*known, F.length(F.translate(word, "".join(CLASSES), "")))


def _block_moves() -> list[list[int]]:
    """What a word adds to its letters of each class to get to the blocks where it meets others.

    These are its own block, those with a letter less, and those where one letter
    is of a later class.
    """
    kinds = range(len(CLASSES) + 1)
    less = np.eye(len(kinds), dtype=int)
    moves = [np.zeros(len(kinds), int), *-less, *(less[j] - less[i] for i in kinds for j in kinds if i < j)]
    return [move.tolist() for move in moves]


class Words:
    """Words as code points in rows of equal width, with their frequencies."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.words, self.counts = np.array(words), counts
        self.sizes = np.char.str_len(self.words)
        self.codes = self.words.view(np.uint32).reshape(len(words), -1)
        # The most frequent first, then in the order of their code points.
        self.order = np.lexsort((self.words, -counts))
        self.rank = np.argsort(self.order)

    def letters(self, alphabet: np.ndarray) -> np.ndarray:
        """How often each word has each letter; single precision is exact below 4,096 letters."""
        kind = np.float32 if self.codes.shape[1] < 4096 else np.float64
        return np.stack([(self.codes == letter).sum(axis=1) for letter in alphabet], axis=1).astype(kind)


def _one_edit(short: np.ndarray, long: np.ndarray, same_size: np.ndarray) -> np.ndarray:
    """Whether one edit parts the two words in each row, where ``long`` has the longer one."""
    width = max(short.shape[1], long.shape[1]) + 1
    short, long = (np.pad(w, ((0, 0), (0, width - w.shape[1]))) for w in (short, long))
    replaced = (short != long).sum(axis=1) == 1
    # Equal up to some place, and from there on shifted by one.
    before = np.logical_and.accumulate(short == long, axis=1)
    after = np.logical_and.accumulate((short[:, :-1] == long[:, 1:])[:, ::-1], axis=1)[:, ::-1]
    inserted = after[:, 0] | (before[:, :-2] & after[:, 1:]).any(axis=1)
    return np.where(same_size, replaced, inserted)


def near_pairs(home: Words, visitors: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of near words in ``home`` and ``visitors``, which have as many letters or one more."""
    alphabet = np.union1d(home.codes, visitors.codes)
    alphabet = alphabet[alphabet > 0]
    a, b = home.letters(alphabet), visitors.letters(alphabet)
    distances = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    i, j = np.nonzero((distances > 0) & (distances <= 2))
    step = max(1, PART_LETTERS // visitors.codes.shape[1])
    near = [np.zeros(0, bool)]
    for start in range(0, len(i), step):
        own, other = i[start : start + step], j[start : start + step]
        near.append(_one_edit(home.codes[own], visitors.codes[other], home.sizes[own] == visitors.sizes[other]))
    near = np.concatenate(near)
    return i[near], j[near]


def _best(words: Words, rows: np.ndarray, others: Words, partners: np.ndarray) -> pa.RecordBatch:
    """For the words in ``rows``: how many near ones they have and the most frequent of these."""
    order = np.lexsort((others.rank[partners], rows))
    rows, starts, near = np.unique(rows[order], return_index=True, return_counts=True)
    best = partners[order[starts]]
    columns = [words.words[rows], near, others.counts[best], others.words[best]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "form_n", "form"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool, tuple[list[str], np.ndarray]]]:
    """Neighbouring rows that are of one part and either all at home there or all visiting."""
    for batch in slices(batches, PART_WORDS):
        part, visits = batch.column("part"), batch.column("visits")
        ends = sorted({end for c in (part, visits) for end in pc.run_end_encode(c).run_ends.to_pylist()})
        words, counts = batch.column("word"), batch.column("n").to_numpy()
        for start, end in zip([0, *ends], ends):
            yield part[start].as_py(), visits[start].as_py(), (words[start:end].to_pylist(), counts[start:end])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each part.  The words at home there come first and are kept; the visitors pass by."""
    current, waiting, home = None, [], None
    for part, visits, found in chain(_runs(batches), [(None, True, None)]):
        if waiting and (visits or part != current):
            home = Words([w for words, _ in waiting for w in words], np.concatenate([n for _, n in waiting]))
            waiting = []
            i, j = near_pairs(home, home)
            if len(i):
                yield _best(home, i, home, j)
        if part != current:
            current, home = part, None
        if not visits:
            waiting.append(found)
        elif home:
            visitors = Words(*found)
            i, j = near_pairs(home, visitors)
            if len(i):
                yield _best(home, i, visitors, j)
                yield _best(visitors, j, home, i)


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``form``, ``form_n``) for every word that has a near one in (``word``, ``n``).

    ``form`` is the most frequent near word, of equally frequent ones the first
    in the order of code points, and ``form_n`` its frequency.
    """
    moves = F.posexplode(F.lit(_block_moves()).cast("array<array<int>>")).alias("place", "move")
    met = words.select("word", "n", _classes(F.col("word")).alias("letters")).select("word", "n", "letters", moves)
    met = met.select("word", "n", "place", F.zip_with("letters", "move", lambda a, b: a + b).alias("block"))
    met = met.filter(F.array_min("block") >= 0).withColumn("block", F.concat_ws(",", F.col("block").cast("array<string>")))
    fitting = F.greatest(F.lit(1), F.least(F.lit(PART_WORDS), F.floor(PART_LETTERS / F.max(F.length("word")))))
    large = met.filter("place = 0").groupBy("block").agg(F.ceil(F.count("word") / fitting).alias("parts")).filter("parts > 1")
    met = join_spread(met, stored(large, "blocks"), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # At home a word belongs to one part, and visits the parts before it.
    own = F.when(F.col("place") == 0, F.pmod(F.xxhash64("word"), F.col("parts")))
    placed = met.withColumn("own", own).select(
        "word", "n", "block", "own", F.explode(F.sequence(F.lit(0), F.coalesce("own", F.col("parts") - 1))).alias("number")
    )
    parts = placed.select(
        F.concat_ws("/", "block", "number").alias("part"), (~F.col("number").eqNullSafe(F.col("own"))).alias("visits"), "word", "n"
    )
    found = parts.repartition("part").sortWithinPartitions("part", "visits").mapInArrow(
        _compare, "word string, n_near long, form_n long, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where the steps from ``word`` to ``form`` end.

    Every turn joins the paths found so far end to end, which doubles their length.
    """
    paths = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = paths.select(F.col("word").alias("via"), F.col("root").alias("next"))
        longer = stored(join_spread(paths.withColumnRenamed("root", "via"), further, "via", "left"), "forms")
        paths = longer.select("word", F.coalesce("next", "via").alias("root"))
        if longer.filter("next is not null").isEmpty():
            return paths


def variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of the texts with its standard form.

    Returns ``word``, ``form`` (its most frequent near word if that is at least
    twice as frequent, else NULL), ``root`` (where following the forms ends; the
    word itself without one), ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n`` (occurrences of the form).  Words with fewer than ``min_length``
    letters or ``min_count`` occurrences take no part.  NULL and empty texts have
    no words; repeated rows count each time; other columns are not looked at.
    """
    words = stored(word_counts(docs, min_length).filter(F.col("n") >= min_count), "words")
    near = stored(near_words(words), "near")
    follows = F.col("form_n") >= FACTOR * F.col("n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(follows, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("form_n")).alias("form_n"),
    )
    roots = last_forms(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
