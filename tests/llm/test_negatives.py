import numpy as np
import pytest

from lotwise.llm import negatives


def plain(rows, is_anchor, positives=5, count=10):
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:count], 1)}
    return found


@pytest.mark.parametrize("shape", ["even", "clustered"])
def test_like_scoring_all_rows(spark, monkeypatch, shape):
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "ROWS", 300)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 20)) * 200
    if shape == "clustered":
        data = data[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 20)) * 60 * 0.9 ** np.arange(20)
    labels = rng.integers(0, 4, 3000)
    # A third of the rows are copies of an anchor, and one row is alone with its label.
    data[1000:2000], labels[1000:2000], labels[200] = data[0], labels[0], 9
    data[1500:1700], labels[1500:1700] = data[0] * 0.8, labels[0] + 1
    rows = [(i, int(l), [int(x) for x in v]) for i, (l, v) in enumerate(zip(labels, data))]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>").repartition(3)
    found = negatives.hard_negatives(df, df.filter("vec_id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == plain(rows, lambda i: i % 50 == 0)


def test_most_of_a_clustered_table_is_skipped():
    rng = np.random.default_rng(5)
    centres = np.eye(64) * 1000
    data = (centres[rng.integers(0, 64, 20_000)] + rng.normal(size=(20_000, 64)) * 10).astype(np.int64)
    index = negatives.Index(data, 300_000, 1100)
    assert sum(len(held) for held in index.lists) < 20_000 * len(index.lists) * 0.6
    rows, scores = index.search(data[0], 300_000)
    assert sorted(rows) == np.flatnonzero(data @ data[0] >= 300_000).tolist()


def test_unusable_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        (0, 1, [1.0, 0.5]), (1, None, [1.0]), (2, 1, None), (3, 1, [nan]), (4, 1, [inf]), (5, 1, [None]),
        (6, 1, [-0.001]), (7, 1, []), (None, 1, [1.0]), (8, 1, [1.0, 1.0]), (9, 2, [0.5, 0.5, 7.0]), (9, 2, [0.5, 0.5, 7.0]),
    ]
    df = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, label int, embedding array<float>, score string")
    rows = negatives.fixed_point(df)
    assert {r.vec_id: r.embedding for r in rows.collect()} == {0: [256, 128], 6: [-1], 7: [], 8: [256, 256], 9: [128, 128, 1792]}
    found = negatives.hard_negatives(rows, rows.filter("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 8, 1, 9, 98304, 49152), (0, 8, 2, 9, 98304, 49152)]
    assert negatives.hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
