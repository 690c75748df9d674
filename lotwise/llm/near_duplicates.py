"""Grouping documents that share most of their text.

A document's set holds the hashes of its word shingles: runs of ``size`` words,
or all words if there are fewer.  Documents are linked if their sets have a
Jaccard similarity of 0.8 or more, and grouped along links.

Candidates come from a similarity join by chosen paths.  Each of several trees
starts with all documents; a node sends its documents on to children named by
the value of minwise tokens that the node has chosen.  Two documents take the
same branch with a probability equal to their similarity.  Nodes with few
documents are compared exhaustively by their signatures, larger ones branch
again until branching no longer parts them.  What looks similar is then confirmed on the full sets.

Equal sets are joined before all this, so thousands of copies cost as much as
one document.  Large groups are confirmed in blocks, each pair of blocks in a
task of its own; tasks return a tree of links, never all pairs.  Confirming a
group of texts that are all alike but different takes time with the square of
its number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lotwise.llm.batches import slices
from lotwise.llm.keys import join_spread
from lotwise.session import stored

SHINGLE_WORDS = 5
# Links need 100 * shared >= 80 * all shingles.
PERCENT = 80
TOKENS = 128
# With two branches a tree keeps 96 % of the pairs at the threshold; four trees miss about 3 in a million.
TREES = 4
LEAF = 400
DEPTH = 4
# Shingles in a block of a group that is confirmed together.
BLOCK = 1_500_000
WORDS_KEPT = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Hashes fall into as many parts of their range as there are tokens.  Row i has
# the parts in the order in which token i looks for a hash, its own part first.
SEARCH = np.argsort(np.random.default_rng(7).random((TOKENS, TOKENS)) - np.eye(TOKENS), axis=1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted set of shingle hashes of a UTF-8 text; A-Z count as a-z."""
    words = (text or b"").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(len(ids) - size + 1, min(len(ids), 1))
    found = np.full(runs, min(len(ids), size), np.uint64)
    for i in range(min(len(ids), size)):
        found = (found ^ ids[i : i + runs]) * FACTOR
        found ^= found >> np.uint64(29)
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """Minwise tokens of a non-empty sorted set: the first hash in each part of the hash range.

    For an empty part, the first hash of another one stands in.  Each token
    searches in an order of its own, so the tokens of small sets stay independent.
    """
    borders = np.searchsorted(found, np.arange(TOKENS, dtype=np.uint64) << np.uint64(64 - 7))
    filled = np.diff(borders, append=len(found)) > 0
    if not filled.all():
        borders = borders[SEARCH[np.arange(TOKENS), filled[SEARCH].argmax(axis=1)]]
    return found[borders].astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the ``shingles`` and the ``signature`` (both NULL without words), ``text_hash``."""
    schema = docs.select("doc_id").schema.add("n_shingles", "long").add("shingles", "binary").add("signature", ArrayType(IntegerType())).add("text_hash", "long")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingles(t, size, hashes) for t in batch.column(1).to_pylist()]
            new = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *new, batch.column(2)], schema.names)

    texts = docs.select("doc_id", F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(sketch, schema)


def _branches(node: Column) -> Column:
    """The child nodes of a document: one for each of the two tokens that the node has chosen."""
    first = F.pmod(F.xxhash64(node), F.lit(TOKENS)).cast("int")
    second = F.pmod(first + 1 + F.pmod(F.xxhash64(node, F.lit(1)), F.lit(TOKENS - 1)), F.lit(TOKENS)).cast("int")
    return F.array(*[F.xxhash64(node, t, F.element_at("signature", t + 1)) for t in (first, second)])


def _leaders(links: np.ndarray) -> np.ndarray:
    """First member of the group of each row of a symmetric matrix of links."""
    leader = np.arange(len(links))
    while True:
        lowest = np.where(links, leader[None, :], len(links)).min(axis=1)
        lowest = np.minimum(lowest, leader)[np.minimum(lowest, leader)]
        if (lowest == leader).all():
            return leader
        leader = lowest


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches with equal values in the first ``keys`` columns, group by group."""
    held, current = [], None
    for batch in batches:
        values = list(zip(*(c.to_pylist() for c in batch.columns[:keys])))
        start = 0
        for i in range(len(values) + 1):
            if i == len(values) or values[i] != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if i < len(values):
                    if held:
                        yield pa.Table.from_batches(held)
                    held, start, current = [], i, values[i]
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(leader, doc_id) for the documents of a node that look similar to another one."""
    leaders, members, kind = [], [], None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(leaders, kind), pa.array(members, kind)], ["leader", "doc_id"])

    for group in _grouped(batches, 1):
        group, kind = group.sort_by("doc_id").combine_chunks(), group.schema.field("doc_id").type
        sizes = group["n_shingles"].to_numpy()
        tokens = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        alike = np.stack([(tokens == row).mean(axis=1) for row in tokens])
        less, more = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
        # Five standard deviations of the estimate below the threshold.
        links = (100 * less >= PERCENT * more) & (alike >= PERCENT / 100 - 2 / np.sqrt(np.minimum(less, TOKENS)))
        ids, leader = group["doc_id"].to_pylist(), _leaders(links)
        grouped = np.bincount(leader, minlength=len(ids))[leader] > 1
        for i in np.flatnonzero(grouped):
            leaders.append(ids[leader[i]])
            members.append(ids[i])
        if len(members) > 10_000:
            yield result()
            leaders, members = [], []
    if members:
        yield result()


def candidate_groups(distinct: DataFrame) -> DataFrame:
    """(leader, doc_id): groups within which all similar documents are found together at least once."""
    slim = distinct.select("doc_id", "signature")
    schema = distinct.select(F.col("doc_id").alias("leader"), "doc_id").schema
    root = F.explode(F.lit(list(range(TREES))).cast("array<bigint>")).alias("node")
    placed = slim.select("doc_id", "signature", root, F.lit(None).cast("long").alias("above"))
    found = []
    for level in range(DEPTH):
        placed = placed.select("doc_id", "above", F.explode(_branches(F.col("node"))).alias("node"))
        sizes = placed.groupBy("node").count().filter("count > 1")
        sized = stored(join_spread(placed, sizes, "node"), "nodes")
        leaves = sized.filter(F.col("count") <= LEAF).select("node", "doc_id")
        compared = leaves.join(distinct.select("doc_id", "n_shingles", "signature"), "doc_id")
        found.append(
            compared.select("node", "doc_id", "n_shingles", "signature")
            .repartition("node").sortWithinPartitions("node").mapInArrow(_compare, schema)
        )
        # A child that keeps most of its parent's documents holds texts that are
        # all alike; more branches would copy them and not part them.
        dense = F.coalesce(2 * F.col("count") > F.col("above"), F.lit(False)) | F.lit(level == DEPTH - 1)
        large = sized.filter(F.col("count") > LEAF)
        alike = large.filter(dense).select("node", "doc_id")
        first = alike.groupBy("node").agg(F.min("doc_id").alias("leader"))
        found.append(join_spread(alike, first, "node").select("leader", "doc_id"))
        large = large.filter(~dense).select("node", "doc_id", F.col("count").alias("above"))
        if large.isEmpty():
            break
        placed = large.join(slim, "doc_id")
    return reduce(DataFrame.union, found).distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, other) for the links that join the documents of a group, without redundant ones."""
    for group in _grouped(batches, 3):
        group = group.sort_by("doc_id")
        ids, kind = group["doc_id"].to_pylist(), group.schema.field("doc_id").type
        sets = [np.frombuffer(s, np.uint64) for s in group["found"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sets)), sizes)
        component, links = np.arange(len(sets)), []
        for i, own in enumerate(sets):
            apart = component != component[i]
            if not apart.any():
                continue
            near = apart & (100 * np.minimum(sizes, len(own)) >= PERCENT * np.maximum(sizes, len(own)))
            near[:i] = False  # compared before
            if not near.any():
                continue
            tried = near[owner]
            hashes = flat[tried]
            at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
            shared = np.bincount(owner[tried], own[at] == hashes, len(sets))
            for j in np.flatnonzero(near & (100 * shared >= PERCENT * (sizes + len(own) - shared))):
                if component[j] != component[i]:
                    links.append((ids[j], ids[i]))
                    component[component == component[j]] = component[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c in zip(*links)], ["doc_id", "other"])


def confirmed_links(docs: DataFrame, groups: DataFrame, distinct: DataFrame, size: int) -> DataFrame:
    """Links between texts of a group whose full sets are similar enough, as a tree for each group.

    In ``groups`` and ``distinct``, ``doc_id`` is the digest of a text's set; ``id`` names a document with that set.
    """
    weighed = groups.join(distinct.select("doc_id", "id", "n_shingles"), "doc_id")
    blocks = weighed.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.col("leader").alias("leader"), F.least(b, own).alias("low"), F.greatest(b, own).alias("high")),
    )
    placed = (
        join_spread(weighed.select("leader", "doc_id", "id"), blocks, "leader")
        .groupBy("doc_id", "id").agg(F.flatten(F.collect_list(cells)).alias("cells"))
    )
    found_type = placed.select("doc_id").schema.add("found", "binary").add("cells", placed.schema["cells"].dataType)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingles(t, size, hashes).tobytes() for t in batch.column(1).to_pylist()]
            batch = pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], found_type.names)
            # Documents that share an id may have other texts.
            yield batch.filter(pc.equal(batch.column(0), pa.array(map(xxhash.xxh3_128_digest, found), pa.binary())))

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary")).join(placed, "id")
    texts = texts.select("doc_id", "text", "cells").mapInArrow(sets, found_type)
    schema = placed.select("doc_id", F.col("doc_id").alias("other")).schema
    return (
        texts.select(F.explode("cells").alias("cell"), "doc_id", "found")
        .select("cell.*", "doc_id", "found")
        .repartition("leader", "low", "high")
        .sortWithinPartitions("leader", "low", "high")
        .mapInArrow(_confirm, schema)
    )


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component): smallest id that each linked document reaches.

    In turns, every document links its larger neighbours, then its smaller ones,
    to the smallest neighbour, until only stars are left.
    """
    edges = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = join_spread(both.filter("b > a"), lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(larger.union(lowest.filter("low < a")).distinct(), "links")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = join_spread(edges, lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).distinct(), "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if seen == state:
            return edges.toDF("doc_id", "component")
        state = seen


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches by links, itself
    included; ``kept`` marks the documents that have their own.  Texts without
    words, or NULL, are linked with nothing.  Rows without an id are kept, with
    no component.  Rows that share an id and have different texts are documents
    of their own, told apart by ``text_hash``, the xxhash64 of the text.
    """
    sketched = stored(sketches(docs, size), "sketches")
    distinct = stored(
        sketched.filter("shingles is not null and doc_id is not null")
        .groupBy("shingles")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select(F.col("shingles").alias("doc_id"), F.col("first.doc_id").alias("id"), "first.n_shingles", "first.signature"),
        "texts",
    )
    groups = stored(candidate_groups(distinct), "candidates")
    links = stored(connected(confirmed_links(docs, groups, distinct, size)), "components")
    # The first text of a component has no link to itself.
    members = links.union(links.select("component", "component").distinct()).join(distinct.select("doc_id", "id"), "doc_id")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = join_spread(members, smallest, "component").select("doc_id", "component_id")
    by_set = distinct.join(linked, "doc_id", "left").select(
        F.col("doc_id").alias("shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
    found = join_spread(sketched.drop("signature"), by_set, "shingles", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), "text_hash").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"
    )
