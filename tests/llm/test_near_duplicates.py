import random
from itertools import combinations

import pytest

from lotwise.llm import near_duplicates as nd


def plain(docs: list, size: int) -> dict:
    """Component of each document, by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
        sets[doc_id] = set(runs)
    found = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and found[a] != found[b]:
            low, high = sorted((found[a], found[b]))
            found = {i: low if c == high else c for i, c in found.items()}
    return {i: (len(sets[i]), found[i]) for i in sets}


def made_up() -> list[tuple[int, str | None]]:
    """Texts of all lengths with copies, edited copies, chains of edits and a passage that many share."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts: list[str | None] = [None, "", " \t", "one", "ONE ", "two words", "a b c d e", "a b c d e f"]
    passage = " ".join(word() for _ in range(60))
    for _ in range(25):
        words = [word() for _ in range(rng.choice([6, 12, 40, 300]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            words = [*words]
            words[rng.randrange(len(words))] = word()
    texts += [f"{passage} {' '.join(word() for _ in range(rng.choice([5, 80])))}" for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("leaf, block", [(nd.LEAF, nd.BLOCK), (3, 500)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(nd, "LEAF", leaf)
    monkeypatch.setattr(nd, "BLOCK", block)
    docs = made_up()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, shingles string").repartition(3)
    found = nd.near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(docs, 5)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_short_texts_that_share_enough_agree_in_many_tokens():
    hashes = nd.WordHashes()
    for i in range(300):
        words = [f"w{i}-{n}".encode() for n in range(9)]
        a, b = (nd.signature(nd.shingles(b" ".join(w), 5, hashes)) for w in (words, words[:-1]))
        # The sets share four of five shingles.
        assert (a == b).mean() > 0.6


def test_missing_and_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (4, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(df).collect())
    assert found == [(0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (4, 4, True)]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_texts_that_share_an_id_are_all_searched(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [(5, "an early text"), (5, " ".join(words)), (5, "zz a late text"), (7, " ".join(words[:-1])), (9, " ".join(words[1:]))]
    found = nd.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (5, 1, 5, True), (5, 1, 5, True), (5, 36, 5, True), (7, 35, 5, False), (9, 35, 5, False)
    ]


def test_long_chain_has_one_component(spark):
    links = spark.createDataFrame([(i * 37 % 200, (i + 1) * 37 % 200) for i in range(150)], "doc_id long, other long")
    components = {r.doc_id: r.component for r in nd.connected(links).collect()}
    chain = {i * 37 % 200 for i in range(151)}
    assert components == {i: min(chain) for i in chain if i != min(chain)}
