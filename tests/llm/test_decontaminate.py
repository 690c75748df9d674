import random

from lotwise.llm import decontaminate


def edit_distance(item: str, text: str) -> int:
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edited_passages_are_found_with_their_distance(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh  ", k=n)).strip()
    items = [(i, " ".join(text(n).split())) for i, n in enumerate([30, 90, 200, 200, 400])]
    docs = []
    for number in range(60):
        passage = list(items[number % 5][1])
        for _ in range(rng.randrange(0, 1 + len(passage) // 9)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
        docs.append((number, " ".join(f"{text(rng.randrange(300))}\n{''.join(passage)} {text(rng.randrange(300))}".split())))
    expected = {
        (d, i): apart for d, t in docs for i, item in items if (apart := edit_distance(item, t)) <= int(len(item) * 0.08)
    }
    assert 20 < len(expected) < 60
    # Passages with more edits are found by any part of 50 characters with at most four.
    for d, t in docs:
        i, item = items[d % 5]
        if (d, i) not in expected and any(edit_distance(item[s : s + 50], t) <= 4 for s in range(0, len(item) - 49, 5)):
            expected[d, i] = edit_distance(item, t)
    assert any(apart > int(len(items[i][1]) * 0.08) for (_, i), apart in expected.items())
    frame = spark.createDataFrame([(d, t.upper().replace(" ", " \n"), i) for i, (d, t) in enumerate(docs)], "doc_id long, text string, item_id int")
    found = decontaminate.benchmark_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == expected


def test_parts_left_of_an_item_are_found(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=n)) for n in (70, 53, 90, 30)]
    item = "\n".join(lines)
    # What stays of the item when some of its lines are removed.
    kept = [lines[:1], lines[1:2], lines[2:], lines[::2], lines[3:], [lines[0][:40]]]
    docs = [(i, "\n".join(["before it", *part, "after it"])) for i, part in enumerate(kept)]
    found = decontaminate.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    )
    flat = {i: " ".join(t.split()) for i, t in docs}
    assert {r.doc_id: r.edits for r in found.collect()} == {i: edit_distance(" ".join(lines), flat[i]) for i in range(4)}


def test_repetitive_missing_and_short_texts(spark):
    docs = spark.createDataFrame([(1, "the " * 30_000), (2, None), (3, ""), (None, "the item is this one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the item is this one"), (2, "the"), (3, None), (4, "the the the the the the a")], "item_id long, text string")
    found = decontaminate.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in found) == [(0, 1, 0), (1, 4, 1)]
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.benchmark_leaks(docs.limit(0), items).count() == 0


def test_short_items_with_an_edit_anywhere(spark):
    items = ["what is 7 + 12"[:13], "name the river", "capital of Peru"]
    docs, expected = [], set()
    for number, item in enumerate(items):
        for place in range(len(item)):
            docs.append((len(docs), f"We asked: {item[:place]}#{item[place + 1:]} and more"))
            expected.add((docs[-1][0], number, 1))
    docs.append((99, "what was 8 + 13, the name of a river?"))
    found = decontaminate.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    ).collect()
    assert {tuple(r) for r in found if r.edits} == expected and len(found) == len(expected)
