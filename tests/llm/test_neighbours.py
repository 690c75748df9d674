import numpy as np

from lotwise.llm import neighbours


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else list(map(float, v))) for i, v in vectors], "vec_id long, embedding array<float>")


def plain(vectors, query, count=5):
    own = dict(vectors)[query]
    score = lambda v: float(np.dot(own, v) / np.linalg.norm(own) / np.linalg.norm(v))
    ranked = sorted((-round(score(v), 12), i) for i, v in vectors if i != query)
    return [i for _, i in ranked[:count]]


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS", 700)
    monkeypatch.setattr(neighbours, "QUERIES", 15)
    rng = np.random.default_rng(2)
    data = rng.normal(size=(3000, 32)).astype(np.float32).astype(float)
    data[1000:2000] = data[0]  # a third of all vectors are the same
    vectors = list(enumerate(data))
    df = frame(spark, vectors)
    found = neighbours.nearest(df, df.filter("vec_id % 50 = 0")).collect()
    hits = {}
    for r in found:
        hits.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert len(hits) == 60 and all([rank for rank, _ in sorted(h)] == [1, 2, 3, 4, 5] for h in hits.values())
    shared = sum(len({v for _, v in h} & set(plain(vectors, q))) for q, h in hits.items())
    assert shared / 300 >= 0.9
    assert [v for _, v in sorted(hits[0])] == [1000, 1001, 1002, 1003, 1004]


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    df = frame(spark, [(0, [1, 0]), (1, None), (2, [0, 0]), (3, [nan, 1]), (4, [inf, 1]), (5, [0, 2]), (50, [3, 3]), (None, [1, 1])])
    found = neighbours.nearest(df, df.filter("vec_id % 50 = 0 or vec_id = 2")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, round(r.score, 6)) for r in found] == [
        (0, 50, 0.707107), (0, 5, 0.0), (50, 0, 0.707107), (50, 5, 0.707107)
    ]
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_few_vectors_are_probed_in_clusters():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 64))
    data = np.repeat(centres, 20, axis=0) + rng.normal(scale=0.2, size=(6000, 64))
    codes = neighbours.learn(data[::3], 5)
    own = codes.of(data)
    cells = [neighbours.Cell(part, own, codes.radius) for part in range(neighbours.PARTS)]
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    probed = hits = 0
    for query in range(0, 6000, 50):
        touched = np.unique(np.concatenate([c.order[c.probed(own[query])] for c in cells]))
        found = np.concatenate([c.within(own[query]) for c in cells])
        assert len(set(found)) == len(found)  # no vector is found through two parts
        within = np.bitwise_count(own ^ own[query]).sum(axis=1) <= codes.radius
        assert set(found) == set(np.flatnonzero(within))
        probed += len(touched)
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & set(found))
    assert probed / (120 * 6000) < 0.2 and hits / 600 >= 0.9


def test_repeated_ids_and_odd_lengths(spark):
    df = frame(spark, [(0, [1, 0]), (0, [1, 0]), (1, [1, 1]), (1, [1, 1]), (1, [2, 0]), (2, [1, 2, 3]), (3, [0, 1])])
    found = neighbours.nearest(df, df.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, round(r.score, 6)) for r in found] == [(1, 1, 0.707107), (2, 3, 0.0)]
