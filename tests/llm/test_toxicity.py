import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import toxicity

# Made-up words: toxic ones share a stem.
CLEAN = ["river", "stone", "walks", "quiet", "garden", "letter", "window", "seven", "maple", "cloud"]


def made_up(count: int, seed: int, ends: str) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = rng.choices(CLEAN, k=rng.randrange(5, 200))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "Grobz" + rng.choice(ends) + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_unseen_forms_in_unseen_texts_are_found(spark):
    labelled = spark.createDataFrame(made_up(400, 1, "abcde"), "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    docs = spark.createDataFrame(
        [*made_up(200, 2, "xyz"), (900, None, 0), (901, "", 0), (902, "river " * 30_000 + "grobzy " + "stone " * 30_000, 1)],
        "doc_id long, text string, toxic int",
    )
    scored = docs.withColumn("score", toxicity.toxicity(docs, model))
    assert scored.filter("score < 0 or score > 1 or score is null").isEmpty()
    assert scored.filter((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() <= 2
    assert scored.filter("doc_id = 902 and score >= 0.5").count() == 1
    assert [r.score for r in scored.filter("doc_id in (900, 901)").collect()] == [0.0, 0.0]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in toxicity._initial(rng).items()}
    inputs = toxicity.Inputs({"maple": 0.7}, {"^ma": 0.5})
    for word in CLEAN:
        inputs[word]
    windows = rng.integers(1, len(CLEAN) + 1, (6, toxicity.WINDOW))
    windows[0, 9:] = 0
    batch = inputs.batch(windows)
    labels = np.array([1, 0, 1, 0, 0, 1.0])

    def loss() -> float:
        p = toxicity._sigmoid(toxicity._forward(weights, batch.vectors(weights), batch.windows))
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for name, gradient in toxicity._gradients(weights, batch, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weights[name][at], 1e-2
        weights[name][at] = before + step
        up = loss()
        weights[name][at] = before - step
        assert (up - loss()) / (2 * step) == pytest.approx(gradient[at], rel=0.02, abs=2e-5)
        weights[name][at] = before


def test_clean_words_can_excuse_a_suspicious_one():
    """A made-up word is toxic unless a certain other one stands before it."""
    rng, texts, toxic = random.Random(3), [], []
    for _ in range(1200):
        words, kind = rng.choices(CLEAN, k=12), rng.randrange(4)
        words[rng.randrange(12)] = ["grobz", "botanic grobz", "botanic", "ivy"][kind]
        texts.append(" ".join(words))
        toxic.append(kind == 0)
    model = toxicity.fit(texts[:1000], toxic[:1000])
    scores = toxicity.score_texts(model, toxicity.Inputs(model.words, model.grams), texts[1000:])
    assert np.mean((scores >= 0.5) == np.array(toxic[1000:])) > 0.95


@pytest.mark.parametrize("rows", [[], [("one", 1), (None, 1)], [("one", None)]])
def test_without_both_labels_nothing_is_toxic(spark, rows):
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    docs = spark.createDataFrame([("one",), (None,)], "text string")
    assert [r[0] for r in docs.select(toxicity.toxicity(docs, model)).collect()] == [0.0, 0.0]
