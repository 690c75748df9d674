"""Mining hard negatives: for an anchor and a similar row of its label, rows of other labels that are almost as similar.

Scores are inner products of integer vectors.  Rows are searched by a threshold
join over an inverted index.  A task holds some thousand rows at a time and
lists them by groups of components, those with the largest values first.  The
last components of a row stay out of the lists as long as their norm, times that
of the longest anchor, can't reach the threshold.  A search adds up partial
scores list by list and drops a row as soon as its score so far, plus the
product of the remaining norms, stays below the threshold.  What is left is
scored exactly.

An anchor's threshold starts high and is lowered until all its windows are full
or nothing is left to find.  Later rows then only have to beat what was found.

Anchors are handled in blocks, each in two passes over all rows: one finds the
positives, the other the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.session import stored

# Anchors that executors search for in one pass over the rows.
ANCHORS = 10_000
# Rows in one index.
ROWS = 16_384
# Components in one group of lists.
GROUP = 8
# Shares of the highest possible score at which a search begins.
STEPS = (0.5, 0.25)
# Bounds are compared in floating point; this much of the norms makes up for rounding.
SLACK = 1e-9
LOWEST = -(1 << 63)


def fixed_point(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` with each component x as floor(``scale`` * x).

    Rows without a label or a vector, or with a NULL or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows of ``width`` components; missing ones are zero, and more than that are not needed."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(sizes), width), np.int64)
    fits = places < width
    found[rows[fits], places[fits]] = vectors.flatten().to_numpy()[fits]
    return found


class Index:
    """Inverted lists of some rows for searches with thresholds of at least ``least`` by vectors no longer than ``longest``."""

    def __init__(self, vectors: np.ndarray, least: float, longest: float):
        values = vectors.astype(np.float64)
        self.by_size = np.argsort(-(values**2).sum(axis=0), kind="stable")
        values = values[:, self.by_size]
        self.starts = range(0, values.shape[1], GROUP)
        rest = self.norms(values)
        # Rows with the most groups in the lists come first, so each list is a part from the top.
        listed = (rest[:, :-1] * longest * (1 + SLACK) >= least).sum(axis=1)
        self.rows = np.argsort(-listed, kind="stable")
        self.vectors, self.rest, self.listed = vectors, rest[self.rows], listed[self.rows]
        self.highest = float(rest[:, 0].max(initial=0))
        sizes = [np.count_nonzero(listed > i) for i in range(len(self.starts))]
        self.lists = [values[self.rows[:n], s : s + GROUP] for n, s in zip(sizes, self.starts)]

    def norms(self, values: np.ndarray) -> np.ndarray:
        """Norms of what is left of each row from every group on, and zero for the end."""
        squares = np.add.reduceat(values**2, list(self.starts), axis=1)
        rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
        return np.hstack([rest, np.zeros((len(rest), 1))])

    def search(self, wanted: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``threshold`` with the vector ``wanted``, and their scores."""
        query = wanted[self.by_size].astype(np.float64)
        left = self.norms(query[None, :])[0]
        alive, scores = np.arange(len(self.rows)), np.zeros(len(self.rows))
        margin = SLACK * left[0] * self.highest
        for i, (held, start) in enumerate(zip(self.lists, self.starts), 1):
            listed = alive[: np.searchsorted(alive, len(held))]
            scores[listed] += held[listed] @ query[start : start + GROUP]
            seen = np.minimum(self.listed[alive], i)
            alive = alive[scores[alive] + left[seen] * self.rest[alive, seen] + margin >= threshold]
        rows = self.rows[alive]
        exact = self.vectors[rows] @ wanted
        return rows[exact >= threshold], exact[exact >= threshold]


@dataclass
class Wanted:
    """The best ``count`` rows whose score lies between ``low`` and ``high``, as far as they are found."""

    count: int
    low: int = LOWEST
    high: int = -LOWEST - 1
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """The lowest score that may still belong here."""
        return int(self.scores[-1]) if len(self.scores) == self.count else self.low

    def with_rows(self, ids: np.ndarray, scores: np.ndarray) -> "Wanted":
        fits = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        order = np.lexsort((ids, -scores))[: self.count]
        return Wanted(self.count, self.low, self.high, ids[order], scores[order])


@dataclass
class Anchor:
    id: int
    label: object
    vector: np.ndarray
    windows: list[Wanted]

    def __post_init__(self):
        self.norm = float(np.sqrt((self.vector.astype(np.float64) ** 2).sum()))

    @property
    def least(self) -> int:
        return min((w.least for w in self.windows), default=-LOWEST - 1)

    def look(self, index: Index, ids: np.ndarray, allowed: np.ndarray | None = None) -> None:
        """Fill the windows from the rows of ``index``, lowering the threshold until that is done."""
        top = min(self.norm * index.highest, max(w.high for w in self.windows))
        least = self.least
        for threshold in [*(top * share for share in STEPS), LOWEST]:
            threshold = max(threshold, least)
            rows, scores = index.search(self.vector, threshold)
            fits = ids[rows] != self.id
            if allowed is not None:
                fits &= allowed[rows]
            filled = [w.with_rows(ids[rows[fits]], scores[fits]) for w in self.windows]
            least = min(w.least for w in filled)
            if least >= threshold:
                self.windows = filled
                return


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``ROWS``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _best_rows(rows: DataFrame, anchors: list[Anchor], same_label: bool) -> DataFrame:
    """(``anchor_id``, ``window``, ``vec_id``, ``score``, ``rank``) for the rows in the windows of ``anchors``.

    Only rows that have the anchor's label are searched, or only the others.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    count = max((w.count for a in anchors for w in a.windows), default=0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps the shared anchors for its next task, so this one fills windows of its own.
        own = [replace(a, windows=list(a.windows)) for a in shared.value if a.windows]
        by_label: dict = {}
        for anchor in own:
            by_label.setdefault(anchor.label, []).append(anchor)
        for table in _tables(batches) if own else []:
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            vectors = matrix(table["embedding"].combine_chunks(), len(own[0].vector))
            if not same_label:
                index = Index(vectors, min(a.least for a in own), max(a.norm for a in own))
            for label, group in by_label.items():
                same = labels == label
                if same_label and same.any():
                    index = Index(vectors[same], min(a.least for a in group), max(a.norm for a in group))
                    for anchor in group:
                        anchor.look(index, ids[same])
                elif not same_label:
                    for anchor in group:
                        anchor.look(index, ids, ~same)
        for anchor in own:
            for number, window in enumerate(anchor.windows):
                found = len(window.ids)
                columns = [np.full(found, anchor.id), np.full(found, number), window.ids, window.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives for each of ``anchors`` and each of its positives.

    Both tables have ``vec_id``, ``label`` and integer vectors in ``embedding``
    (see ``fixed_point``).  The positives of an anchor are the ``positives`` other
    rows of its label with the highest scores.  The negatives are the first
    ``negatives`` rows of other labels whose score is ``low`` to ``high`` percent
    of the positive's.  Equal scores are ordered by ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Missing components count as zero.
    Of several anchors with one id, the one with the largest label and vector
    counts; other repeated rows are found once each.  Scores must fit in 63 bits.
    """
    spark = rows.sparkSession
    each = anchors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    blocks = -(-each.count() // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = each.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        width = max(1, max((len(a.embedding) for a in part), default=1))
        vectors = {a.vec_id: np.array([*a.embedding, *[0] * (width - len(a.embedding))], np.int64) for a in part}
        wanted = [Anchor(a.vec_id, a.label, vectors[a.vec_id], [Wanted(positives)]) for a in part]
        best = stored(_best_rows(rows, wanted, same_label=True), "positives")
        scores: dict[int, list[int]] = {}
        for row in best.orderBy("anchor_id", "rank").collect():
            scores.setdefault(row.anchor_id, []).append(row.score)
        # Nothing lies between 30 and 90 percent of a negative score.
        wanted = [
            replace(a, windows=[Wanted(negatives, -(-low * s // 100), high * s // 100) for s in scores.get(a.id, []) if s >= 0])
            for a in wanted
        ]
        pairs = best.select(
            "anchor_id", (F.col("rank") - 1).cast("long").alias("window"),
            F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        )
        found = _best_rows(rows, wanted, same_label=False).join(pairs, ["anchor_id", "window"])
        result = result.union(found.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ))
    return result
