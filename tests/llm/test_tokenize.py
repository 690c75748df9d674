import base64
import os

import numpy as np
import tiktoken

from lotwise.llm import queries, tokenize


def plain_encoder():
    with open(queries.rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=tokenize.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_match_the_library_and_decode_to_the_same_bytes(spark):
    texts = [None, "", " ", "it's 3 o'clock\n\n  x", "é漢字   a\x1cb", "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    encoded = tokenize.encode(docs, queries.rank_file())
    rows = tokenize.decode(encoded, queries.rank_file()).orderBy("doc_id").collect()
    plain = plain_encoder()
    for text, row in zip(texts, rows, strict=True):
        expected = plain.encode_ordinary(text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected)
        assert bytes(row.decoded) == (text or "").encode()
    same_pass = tokenize.encode(docs, queries.rank_file(), decoded=True).orderBy("doc_id").collect()
    assert [r.decoded for r in same_pass] == [r.decoded for r in rows]
    assert tokenize.encode(docs.limit(0), queries.rank_file()).count() == 0


def test_long_texts_are_split_without_changing_tokens():
    plain = plain_encoder()
    with open(queries.rank_file(), "rb") as file:
        ranks = file.read()
    gap = " " * (tokenize.PART + 5)
    for text in (
        "word, it's 12\n\n\tand　more " * 9000,
        "a" * 200_000,
        gap,
        f"x{gap}y",
        f"x{gap[:-1]}\ny{gap}",
        f"{gap}\x1c.{gap}'s",
    ):
        assert tokenize.encode_text(text, ranks).tolist() == plain.encode_ordinary(text)
    # The library alone can't match a run of white space this long.
    longest = "x" + " " * 3_000_000 + "y"
    assert plain.decode_bytes(tokenize.encode_text(longest, ranks).tolist()) == longest.encode()
