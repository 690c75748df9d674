"""Chat conversations as training examples, one for each assistant reply.

Every reply becomes an example of its own: all turns before it are context, and
only the reply's text is trained on.  The text of an example is a prefix of the
formatted conversation, so ``reply_examples`` stores for each example only the
part it adds (``part``) and where the reply lies in the whole; a conversation of
n turns takes n turns of space, not n squared.  ``full_texts`` writes the
examples out in full.

A turn is formatted as ``<s>role``, a line break, its text and ``</s>``.  Where a
text itself holds ``<s>`` or ``</s>``, a backslash is put after the ``<``, one more
than there was, so that the original text can always be restored.

NULL texts and roles count as empty.  Turns are ordered by number, missing ones
first, then by role and text; repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import slices

OPEN, CLOSE = "<s>", "</s>"
# Characters of whole texts after which a task hands them on.
BATCH_CHARS = 4_000_000
TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escaped(text: Column) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, r"<(\\*/?s>)", r"<\\$1")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?s>)", r"<\1", text)


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def reply_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Examples (``conv_id``, ``example``, ``context_chars``, ``part``, ``loss_start``, ``loss_end``).

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``.  The text of an
    example is its part after the parts of all examples before it, which are
    ``context_chars`` long; characters from ``loss_start`` up to ``loss_end`` of
    that text are trained on.  Turns after the last reply form a last row
    without these two, which is no example but completes the conversation.
    """
    columns = ["conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]]
    ordered = (
        turns.select(*columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", (F.col("role") == reply_role).alias("reply"), _escaped_role(F.col("role")), escaped(F.col("text")))
    )
    schema = ordered.select("conv_id").schema
    for name, kind in (
        ("example", "integer"), ("context_chars", "long"), ("part", "string"), ("loss_start", "long"), ("loss_end", "long")
    ):
        schema = schema.add(name, kind)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, context, part = None, 0, 0, []
        rows = []

        def batch_of_rows() -> pa.RecordBatch:
            kinds = [kind, pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)

        for batch in slices(batches):
            kind = batch.schema.field(0).type
            for conv_id, reply, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id,) != current:
                    if part:
                        rows.append((*current, number, context, "".join(part), None, None))
                    current, number, context, part = (conv_id,), 0, 0, []
                part.append(f"{OPEN}{role}\n{text}{CLOSE}")
                if reply:
                    whole = "".join(part)
                    end = context + len(whole) - len(CLOSE)
                    rows.append((conv_id, number, context, whole, end - len(text), end))
                    number, context, part = number + 1, context + len(whole), []
            if rows:
                yield batch_of_rows()
                rows.clear()
        if part:
            rows.append((*current, number, context, "".join(part), None, None))
            yield batch_of_rows()

    return ordered.mapInArrow(examples, schema)


def _texts_in_order(examples: DataFrame) -> DataFrame:
    """Rows of ``examples`` with their whole ``text``, those of a conversation together and in order.

    Fails if turns before an example are missing.
    """
    ordered = (
        examples.repartition("conv_id")
        .sortWithinPartitions("conv_id", "example")
        .select("conv_id", "example", "loss_start", "loss_end", "context_chars", "part")
    )
    schema = ordered.drop("context_chars", "part").schema.add("text", "string")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, text = None, ""
        for batch in slices(batches):
            first, chars, whole = 0, 0, []
            rows = zip(*(batch[c].to_pylist() for c in ("conv_id", "context_chars", "part")))
            for i, (conv_id, context, part) in enumerate(rows):
                if (conv_id,) != current:
                    current, text = (conv_id,), ""
                if len(text) != context:
                    raise ValueError(f"conversation {conv_id} lacks turns before an example")
                text += part
                whole.append(text)
                chars += len(text)
                if chars >= BATCH_CHARS or i == batch.num_rows - 1:
                    columns = batch.slice(first, len(whole)).columns[:-2]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(whole, pa.string())], schema.names)
                    first, chars, whole = i + 1, 0, []

    return ordered.mapInArrow(texts, schema)


def full_texts(examples: DataFrame) -> DataFrame:
    """Each example with its whole ``text``: context and reply.

    The output grows with the square of a conversation's length; a task holds
    a few texts at a time.
    """
    return _texts_in_order(examples).filter("loss_start is not null")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold, read back from their whole texts: one row per conversation.

    ``loss_sha256`` covers the text that is trained on, cut out of each example,
    and ``turns_sha256`` role and text of every turn, each followed by a line
    break.  A digest of a sequence is made in its order, so one task streams
    through a conversation, holding one text at a time.
    """
    ordered = _texts_in_order(examples).select("conv_id", "loss_start", "loss_end", "text")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = ordered.select("conv_id").schema
    for name in names[1:]:
        schema = schema.add(name, "string" if name.endswith("sha256") else "long")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, context = None, [], ""
        turns = loss = None
        n_turns = loss_chars = 0

        def finish() -> None:
            if current:
                done.append((*current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), len(context)))

        def batch_of_rows() -> pa.RecordBatch:
            kinds = [kind, *(pa.string() if n.endswith("sha256") else pa.int64() for n in names[1:])]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        for batch in slices(batches):
            kind = batch.schema.field(0).type
            for conv_id, start, end, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id,) != current:
                    finish()
                    current, turns, loss = (conv_id,), hashlib.sha256(), hashlib.sha256()
                    n_turns, loss_chars, context = 0, 0, ""
                for turn in TURN.finditer(text, len(context)):
                    turns.update(f"{_unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n_turns += 1
                if start is not None:
                    reply = unescape(text[start:end])
                    loss.update(reply.encode())
                    loss_chars += len(reply)
                context = text
            if done:
                yield batch_of_rows()
                done.clear()
        finish()
        if done:
            yield batch_of_rows()

    return ordered.mapInArrow(digests, schema)
