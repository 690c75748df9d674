import random
import re
from collections import Counter

from lotwise.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


def plain(texts):
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(w for w in re.findall("[a-zA-ZÀ-ÿ]+", lowered) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        follows = best is not None and counts[best] >= 2 * n
        found[word] = [best if follows else None, None, n, len(others), counts[best] if follows else None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return {w: tuple(row) for w, row in found.items()}


def rows(found):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


def test_like_comparing_all_words(spark, monkeypatch):
    # Small parts, so that blocks are cut into several.
    monkeypatch.setattr(spelling, "PART_WORDS", 3)
    rng = random.Random(4)
    # Made-up words of few letters, many of them near each other.
    words = ["".join(rng.choices("aeÉétn", k=rng.randint(4, 7))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(500)], k=400)) + "-ÄRGER'Ärger" for _ in range(20)]
    texts += [None, "", "x" * 5000, ("x" * 4999 + " ") * 8, "x" * 5000 + " " + "x" * 5000, "12345 ×÷×÷× ×÷×÷× ×÷×÷×", "ooooo " * 3 + "oooop " * 7 + "ooopp " * 20]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = plain(texts)
    assert rows(spelling.variants(docs)) == expected
    assert len({r[1] for r in expected.values()}) < len(expected) and expected["x" * 5000][0] == "x" * 4999
    assert expected["ooooo"][:2] == ("oooop", "ooopp")


def test_no_texts(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
