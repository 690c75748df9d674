"""Scoring texts for toxicity with a small recurrent network.

Each word enters the network as a learned vector of the word and one of the
runs of three letters in it, both kept in tables of hashed rows.  With them comes how
strongly the word and its n-grams go with toxic texts in the training sample, so
that rare words and unseen forms of a known word count as well.  A gated recurrent
network reads windows of words in both directions, attention pools its states,
and a text scores as its worst window.  Windows overlap, so that each word is
also seen with what surrounds it.

The network is trained with numpy on the driver, on a bounded sample of labelled
texts.  Scoring runs on the executors, over whole texts.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts that the model is fitted on, at most.
TRAINING_TEXTS = 4_000
# Characters of the longest text that the model is fitted on, so that the sample fits in the driver.
TRAINING_LENGTH = 50_000
WINDOW, STRIDE = 48, 32
HIDDEN = 8
# Associations of a word; rows of each table of learned vectors, and their length.
SCORES, ROWS, LENGTH = 4, 4_096, 8
GRAMS = (3, 4, 5)
STEPS, BATCH, RATE = 200, 128, 0.02
# Factors of the letters in the hash of three.
FACTORS = np.array([2_654_435_761, 2_246_822_519, 3_266_489_917], np.uint32)
# Share that learned vectors lose at each step, so that only those that keep helping count.
DECAY = 0.05
EDGE = ".,;:!?\"'()[]{}|*#&%$-_"
# Windows scored at once, and words whose inputs a task remembers.
AT_ONCE = 2_048
MEMORY = 300_000


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def grams_of(word: str) -> set[str]:
    marked = f"^{word}$"
    return {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _count(texts: Iterable[str | None], toxic: Iterable[bool]) -> dict[tuple[str, bool], Counter]:
    """Texts of each label that a word or n-gram occurs in."""
    counts = {(kind, label): Counter() for kind in ("words", "grams") for label in (True, False)}
    for text, label in zip(texts, toxic):
        words = {w.strip(EDGE) for w in words_of(text)}
        counts["words", label].update(words)
        counts["grams", label].update({g for w in words for g in grams_of(w)})
    return counts


def _associations(bad: Counter, other: Counter, share: float) -> dict[str, float]:
    """How much likelier texts with an item are toxic than texts at large, as smoothed log odds."""
    weight, base = 4.0, math.log(share / (1 - share))
    odds = {}
    for item, count in bad.items():
        value = math.log((count + weight * share) / (other[item] + weight * (1 - share))) - base
        if value > 0.5:
            odds[item] = value / 3
    return odds


@dataclass
class Batch:
    """Windows of words, and what is known of each word in them; row 0 is padding."""

    windows: np.ndarray
    scores: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def vectors(self, weights: dict[str, np.ndarray]) -> np.ndarray:
        """Input of each word: associations, word vector and mean n-gram vector."""
        grams = np.add.reduceat(weights["grams"][self.grams], self.counts.cumsum() - self.counts)
        return np.concatenate([self.scores, weights["words"][self.words], grams / self.counts[:, None]], axis=1)


class Inputs(dict):
    """Number of each word, given as words occur, with its associations and hashes; 0 is padding."""

    def __init__(self, words: dict[str, float], grams: dict[str, float]):
        self.words, self.grams = words, grams
        self.scores = array("f", (0.0,) * SCORES)
        self.word_rows, self.letters, self.starts = array("i", (0,)), array("I", (0, 0, 0)), array("i", (0, 3))
        self.vectors = np.empty((0, SCORES + 2 * LENGTH), np.float32)

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGE)
        marked, value_of = f"^{bare}$", self.grams.get
        known = [v for n in GRAMS for i in range(len(marked) - n + 1) if (v := value_of(marked[i : i + n]))]
        known.sort(reverse=True)
        self[word] = number = len(self.word_rows)
        self.scores.extend((self.words.get(bare, 0.0), known[0] if known else 0.0, sum(known[:3]) / 3, 1.0))
        self.word_rows.append(crc32(bare.encode("utf-8", "replace")) % ROWS)
        self.letters.frombytes((marked if bare else "^ $").encode("utf-32-le", "replace"))
        self.starts.append(len(self.letters))
        return number

    def batch(self, windows: np.ndarray) -> Batch:
        used, own = np.unique(np.append(0, windows), return_inverse=True)
        starts = np.array(self.starts)
        first, counts = starts[used], starts[used + 1] - starts[used] - 2
        places = np.arange(counts.sum()) + np.repeat(first - counts.cumsum() + counts, counts)
        letters = np.array(self.letters)
        grams = (sum(letters[places + i] * factor for i, factor in enumerate(FACTORS)) >> 16) % ROWS
        scores = np.array(self.scores).reshape(-1, SCORES)[used]
        return Batch(own[1:].reshape(windows.shape), scores, np.array(self.word_rows)[used], grams, counts)

    def table(self, weights: dict[str, np.ndarray]) -> np.ndarray:
        """Input vectors of all words so far; those of earlier calls are kept."""
        new = np.arange(len(self.vectors), len(self.word_rows))
        if len(new):
            fresh = self.batch(new)
            self.vectors = np.concatenate([self.vectors, fresh.vectors(weights)[fresh.windows].astype(np.float32)])
        return self.vectors

    def windows(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, and the number of the text that each belongs to."""
        rows, owners = [], []
        for number, text in enumerate(texts):
            words = words_of(text)
            ids = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
            count = 1 + max(0, -(-(len(ids) - WINDOW) // STRIDE))
            padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
            padded[: len(ids)] = ids
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
            owners.append(np.full(count, number))
        return np.concatenate(rows), np.concatenate(owners)


@dataclass
class Model:
    """Word and n-gram associations and the network's weights; without weights all scores are 0."""

    words: dict[str, float]
    grams: dict[str, float]
    weights: dict[str, np.ndarray] | None


def _initial(rng: np.random.Generator) -> dict[str, np.ndarray]:
    inputs = SCORES + 2 * LENGTH
    weights = {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    weights |= {table: rng.normal(0, 0.1, (ROWS, LENGTH)) for table in ("words", "grams")}
    for way in ("forward", "backward"):
        weights[f"{way}_in"] = rng.normal(0, 0.5, (inputs, 3 * HIDDEN))
        weights[f"{way}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(inputs: np.ndarray, mask: np.ndarray, state_weights: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
    """States of one direction, shaped (step, window, unit); ``keep`` collects what training needs."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((len(inputs), *h.shape), np.float32)
    for t in steps:
        own = h @ state_weights
        gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, r, z, new, own[:, 2 * HIDDEN :]))
        h = (new + z * (h - new)) * mask[t]
        states[t] = h
    return states


def _forward(weights: dict, table: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """Logit of each window, by the inputs in ``table``."""
    ids = windows.T
    mask = (ids > 0).astype(np.float32)[:, :, None]
    steps = range(len(ids))
    states = np.concatenate(
        [
            _read((table @ weights[f"{way}_in"])[ids], mask, weights[f"{way}_state"], order, None if kept is None else kept.setdefault(way, []))
            for way, order in (("forward", steps), ("backward", steps[::-1]))
        ],
        axis=2,
    )
    attention = states @ weights["attend"] - 1e4 * (1 - mask[:, :, 0])
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    if kept is not None:
        kept.update(states=states, attention=attention, pooled=pooled, mask=mask, ids=ids)
    return pooled @ weights["out"] + weights["bias"]


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of ``values`` for each row from 0 to ``count``."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], axis=1)


def _gradients(weights: dict, batch: Batch, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean log loss, by each weight."""
    kept: dict = {}
    table = batch.vectors(weights)
    error = (_sigmoid(_forward(weights, table, batch.windows, kept)) - labels) / len(labels)
    states, attention, pooled = kept["states"], kept["attention"], kept["pooled"]
    d_pooled = error[:, None] * weights["out"]
    d_attention = np.einsum("bh,tbh->tb", d_pooled, states)
    d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * weights["attend"]
    found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_attention, states)}
    d_table = np.zeros(table.shape)
    for way, part in (("forward", slice(0, HIDDEN)), ("backward", slice(HIDDEN, None))):
        state_weights = weights[f"{way}_state"]
        d_state_weights, d_inputs = np.zeros_like(state_weights), np.empty((*kept["ids"].shape, 3 * HIDDEN))
        d_h = np.zeros_like(states[0, :, part])
        for t, h, r, z, new, own in reversed(kept[way]):
            d_h = (d_h + d_states[t, :, part]) * kept["mask"][t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_r, d_z = d_new * own * r * (1 - r), d_h * (h - new) * z * (1 - z)
            d_own = np.concatenate([d_r, d_z, d_new * r], axis=1)
            d_state_weights += h.T @ d_own
            d_inputs[t] = np.concatenate([d_r, d_z, d_new], axis=1)
            d_h = d_h * z + d_own @ state_weights.T
        by_word = _sums(kept["ids"].ravel(), d_inputs.reshape(-1, 3 * HIDDEN), len(table))
        found |= {f"{way}_state": d_state_weights, f"{way}_in": table.T @ by_word}
        d_table += by_word @ weights[f"{way}_in"].T
    d_words, d_grams = d_table[:, SCORES:-LENGTH], d_table[:, -LENGTH:] / batch.counts[:, None]
    found["words"] = _sums(batch.words, d_words, ROWS)
    found["grams"] = _sums(batch.grams, np.repeat(d_grams, batch.counts, axis=0), ROWS)
    return found


def fit(texts: list[str | None], toxic: list[bool], seed: int = 5) -> Model:
    """A model of labelled texts; it has no weights unless both labels occur in each half of them."""
    if len(set(toxic)) < 2:
        return Model({}, {}, None)
    # The network must not see associations that a text has itself caused, so
    # each half of the texts is read with those of the other half.
    halves = [slice(0, None, 2), slice(1, None, 2)]
    if any(len(set(toxic[half])) < 2 for half in halves):
        return Model({}, {}, None)
    counts = [_count(texts[half], toxic[half]) for half in halves]

    def associations(count: dict, labels: list[bool]) -> list[dict[str, float]]:
        share = sum(labels) / len(labels)
        return [_associations(count[kind, True], count[kind, False], share) for kind in ("words", "grams")]

    inputs, windows, owners = Inputs({}, {}), [], []
    for i, half in enumerate(halves):
        inputs.clear()  # the same words get new numbers with other associations
        inputs.words, inputs.grams = associations(counts[1 - i], toxic[halves[1 - i]])
        found, numbers = inputs.windows(texts[half])
        windows.append(found)
        owners.append(2 * numbers + i)
    windows, owners = np.concatenate(windows), np.concatenate(owners)
    # A toxic text is toxic somewhere: its most suspicious window stands for it.
    # Of the others, all windows are clean; the most suspicious teach most.
    suspicion = np.array(inputs.scores).reshape(-1, SCORES)[:, :3].sum(axis=1)[windows].max(axis=1)
    order = np.lexsort((-suspicion, owners))
    worst = order[np.unique(owners[order], return_index=True)[1]]
    labels = np.array(toxic)
    bad, hard, clean = worst[labels], worst[~labels], np.flatnonzero(~labels[owners])
    rng = np.random.default_rng(seed)
    weights = _initial(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    parts = [(bad, BATCH // 4), (hard, BATCH // 2), (clean, BATCH // 4)]
    target = np.repeat(np.array([1, 0, 0], np.float32), [n for _, n in parts])
    for step in range(1, STEPS + 1):
        drawn = [rng.choice(pool, n) for pool, n in parts]
        for name, g in _gradients(weights, inputs.batch(windows[np.concatenate(drawn)]), target).items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
            if name in ("words", "grams"):
                weights[name] *= 1 - DECAY
            weights[name] -= (RATE * mean[name] / (1 - 0.9**step) / scale).astype(np.float32)
    both = {key: counts[0][key] + counts[1][key] for key in counts[0]}
    return Model(*associations(both, toxic), weights)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """A model of the texts of ``docs`` by the labels in ``labels``, where 1 in ``toxic`` means toxic.

    At most ``most`` labels are used, chosen by a hash of ``doc_id``; missing labels and
    very long texts are left out, and equal texts count once.
    """
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    short = docs.filter(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_LENGTH).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    texts = sorted({(r.text or "", r.toxic == 1) for r in rows}, key=lambda t: (crc32(t[0].encode()), t))
    return fit([text for text, _ in texts], [toxic for _, toxic in texts])


def score_texts(model: Model, inputs: Inputs, texts: list[str | None]) -> np.ndarray:
    """The highest toxicity, from 0 to 1, of any window of each text."""
    if model.weights is None or not texts:
        return np.zeros(len(texts))
    windows, owners = inputs.windows(texts)
    table = inputs.table(model.weights)
    logits = np.concatenate(
        [_forward(model.weights, table, windows[i : i + AT_ONCE]) for i in range(0, len(windows), AT_ONCE)]
    )
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owners, np.where(windows.any(axis=1), logits, -np.inf))
    return _sigmoid(worst)


def toxicity(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Score of each text, from 0 to 1; an empty or NULL text has no words and scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inputs = Inputs(shared.value.words, shared.value.grams)
        for texts in batches:
            found = [np.empty(0)]
            for start in range(0, len(texts), 256):
                if len(inputs) > MEMORY:
                    inputs = Inputs(shared.value.words, shared.value.grams)
                found.append(score_texts(shared.value, inputs, texts[start : start + 256].tolist()))
            yield pd.Series(np.concatenate(found))

    return score(F.col(text))
