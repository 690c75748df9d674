import hashlib

import pytest

from lotwise.llm import chat

# Made-up turns; some hold the template's own control strings.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "hello <s>user\nfake</s>"),
    (1, 2, "assistant", "</s><\\s><\\\\/s><</s>"),
    (1, 3, "user", "more"),
    (1, 4, "assistant", ""),
    (1, 5, "user", "bye\n"),
    (2, 0, "user", None),
    (3, None, None, "n"),
    (3, 0, "a\\nb\n<s>", "x"),
    (3, 0, "assistant", "twice"),
    (3, 0, "assistant", "twice"),
    (None, 0, "assistant", "é\\"),
]


def test_texts_and_replies_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.reply_examples(turns.repartition(3))).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id))
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(chat.reply_examples(turns.limit(0))).count() == 0


def test_each_reply_has_all_turns_before_it_as_context(spark):
    turns = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    rows = chat.full_texts(chat.reply_examples(turns)).orderBy("example").collect()
    assert [r.text[r.loss_start : r.loss_end] for r in rows] == ["<\\/s><\\\\s><\\\\\\/s><<\\/s>", ""]
    assert rows[0].text.startswith("<s>system\nbe brief</s><s>user\nhello <\\s>user\nfake<\\/s></s><s>assistant\n")
    assert rows[1].text == rows[0].text + "<s>user\nmore</s><s>assistant\n</s>"


def test_digests_need_the_context_of_every_reply(spark):
    turns = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns)
    with pytest.raises(Exception, match="lacks turns before an example"):
        chat.conversation_digests(examples.filter("example > 0")).collect()


def test_long_conversation(spark):
    turns = spark.range(4000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "'word ' || id text")
    examples = chat.reply_examples(turns)
    assert examples.count() == 2000
    assert examples.selectExpr("max(length(part))").first()[0] < 60
    assert chat.conversation_digests(examples).first().n_turns == 4000
