"""Conversations as training texts: one example for each assistant reply.

Every example holds the turns up to one reply, and only that reply is trainable.  A
turn is written as

    <turn>ROLE
    TEXT</turn>

with a line end after it.  Inside roles and texts a backslash becomes `\\b` and `<`
becomes `\\l`, so no text can imitate a control string, and reading undoes both exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.llm.storage import stored

OPEN, CLOSE = "<turn>", "</turn>\n"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit("\\n"))


def expand_replies(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_length, closing): an example for each reply.

    `conversations` has a row for each turn: conv_id, turn, role, text.  Turns are ordered
    by turn, role and text, so ties have one order; repeated rows are repeated turns.  A
    null role or text is empty, a null turn comes last, and rows without conv_id form one
    conversation.  The loss span counts characters of `formatted` from 0.  The last
    example of a conversation is marked `closing`; turns after the last reply, or a
    conversation without a reply, end in an example whose loss span is empty.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns"))
    parts = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(OPEN), _role(t.role), F.lit("\n"), _escape(t.text),
                                                F.lit(CLOSE))).alias("parts"),
        F.transform("turns", lambda t: t.role == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.length(_escape(t.text))).alias("lengths"))
    last = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.get("replies", i - 1) | (i == last))
    examples = parts.select("*", F.posexplode(ends).alias("example", "end"))
    trained = F.get("replies", F.col("end") - 1)
    length = F.when(trained, F.get("lengths", F.col("end") - 1)).otherwise(0)
    text = F.array_join(F.slice("parts", F.lit(1), F.col("end")), "")
    return examples.select(
        "conv_id", "example", text.alias("formatted"), length.alias("loss_length"), (F.col("end") == last).alias("closing"),
    ).select("conv_id", "example", "formatted",
             (F.length("formatted") - len(CLOSE) - F.col("loss_length")).alias("loss_start"), "loss_length", "closing")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    parts = F.filter(F.split(formatted, CLOSE, -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1), F.lit("\\n"),
                            F.lit("\n"))).alias("role"),
        _unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the stored examples of each conversation say, one row per conversation.

    Writes the examples, reads them back and returns conv_id, n_turns, turns_sha256 (of
    role, line end, text, line end per turn), loss_chars and loss_sha256 (of all trainable
    text in order, without escapes) and formatted_chars (over all examples).
    """
    examples = stored(expand_replies(conversations), "chat-examples")
    reply = _unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = examples.select(
        "conv_id", F.struct("example", reply.alias("reply")).alias("reply"),
        F.length("formatted").cast("long").alias("chars"),
        F.when(F.col("closing"), F.size(turns).cast("long")).alias("n_turns"),
        F.when(F.col("closing"), F.sha2(said.cast("binary"), 256)).alias("turns_sha256"))
    whole = read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r.reply), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
