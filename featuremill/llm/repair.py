"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in alternation, an assistant's last.  Each turn is kept (free), given the other speaker's role
(1) or deleted (2), and empty turns are inserted (5); a truncated turn that stays costs 5 more.
Turns that are blank or repeat an earlier one must go.  Of the cheapest repairs, the one whose
edits D, I, K, R spell the ASCII-least string is made.

The least cost of finishing from each of four states is computed backward over the turns, but
kept only at about every square root of their number.  The walk forward computes one stretch
between two such checkpoints again and takes, at each turn, the first edit that loses nothing.
A conversation thus needs a few bytes for each turn in memory; its texts only stream by.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featuremill.llm.storage import stored
from featuremill.llm.textops import pieces

WHITE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs
# What a state has seen last: nothing, a system turn, a user's, an assistant's.  A repair may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after an inserted or retyped turn
ROLE = {USER: "user", ASSISTANT: "assistant"}
# A turn as a number: the state that its role leads to (0: none), plus one of these.
TRUNCATED, UNFIT = 4, 8
FAULTS = ("blank", "duplicate", "truncated")

TURN_SCHEMA = "conv_id long, position long, role string, text string"


def _keeps(state: int, turn: int) -> bool:
    """Whether a turn may stay as it is after what a state has seen."""
    role = turn & 3
    return turn < UNFIT and role > 0 and (role == NEXT[state] or (state, role) == (START, SYSTEM))


def _settle(costs: list[float]) -> tuple[float, ...]:
    """Costs of each state when turns may be inserted first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


def _before(turn: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs of each state before a turn, from those after it."""
    extra = CUT_OFF if turn & TRUNCATED else 0
    costs = [DELETE + after[state] for state in range(4)]
    if turn < UNFIT:
        for state in range(4):
            if _keeps(state, turn):
                costs[state] = min(costs[state], extra + after[turn & 3])
            costs[state] = min(costs[state], RETYPE + extra + after[NEXT[state]])
    return _settle(costs)


def cheapest_edits(turns: bytes | bytearray) -> tuple[int, str]:
    """The cost and the edits of the best repair of a conversation, given as one number for each turn."""
    size = len(turns)
    step = isqrt(size) + 1
    costs = _settle([0, inf, inf, 0])
    checkpoints = {size: costs}
    for i in range(size - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    edits, state = bytearray(), START
    for first in range(0, size + 1, step):
        last = min(first + step, size)
        stretch = [checkpoints[last]]
        for i in range(last - 1, first - 1, -1):
            stretch.append(_before(turns[i], stretch[-1]))
        stretch.reverse()
        i = first
        while i < last or (last == size and stretch[-1][state]):
            left = stretch[i - first][state]
            if i < last and left == DELETE + stretch[i - first + 1][state]:
                edits += b"D"
            elif left == INSERT + stretch[i - first][NEXT[state]]:
                edits += b"I"
                state = NEXT[state]
                continue
            else:
                after = stretch[i - first + 1]
                kept = _keeps(state, turns[i]) and left == (CUT_OFF if turns[i] & TRUNCATED else 0) + after[turns[i] & 3]
                edits += b"K" if kept else b"R"
                state = turns[i] & 3 if kept else NEXT[state]
            i += 1
        if last == size:
            break
    return int(checkpoints[0][START]), edits.decode()


def mark_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) of every turn; the first of its faults, or null.

    A turn is blank without a character other than white space, a duplicate if an earlier turn
    of its conversation has its role and text, and truncated if its last such character is not
    one of . ! and ?.  Null roles and texts are empty.
    """
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.withColumn("fault", F.when(end == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated"))


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations in one partition each, their turns in order; equal turns in an order of their own."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "text", F.asc_nulls_first("fault"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """For each conversation: its gaps, faults and illegal neighbours, and the cost and edits of its repair.

    `marked` comes from `mark_faults`.  `gaps` counts the numbers missing between the least and
    the greatest turn, `illegal` the pairs of neighbours that no sound conversation has.
    """
    role = F.substring("role", 1, 1)
    state = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(START)
    fault = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNull(), 0).otherwise(UNFIT)
    numbers = F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - numbers, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        turns, current = bytearray(), None

        def close() -> None:
            pairs = zip(turns[:-1], turns[1:], strict=True)
            legal = sum(b & 3 == NEXT[a & 3] and a & 3 > 0 for a, b in pairs)
            rows.append((current, len(turns) - 1 - legal, *cheapest_edits(turns)))

        for batch in batches:
            for conv_id, turn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conv_id != current and turns:
                    close()
                    turns = bytearray()
                current = conv_id
                turns.append(turn)
            yield _records(rows, ("conv_id", "illegal", "cost", "audit"))
            rows.clear()
        if turns:
            close()
            yield _records(rows, ("conv_id", "illegal", "cost", "audit"))

    plans = _in_order(marked).select("conv_id", (state + fault).cast("int").alias("turn")).mapInArrow(
        plan, "conv_id long, illegal long, cost long, audit string")
    same = counts["conv_id"].eqNullSafe(plans["conv_id"])
    return plans.join(counts, same).select(
        plans["conv_id"], "gaps", *FAULTS, "illegal", "cost", "audit")


def _records(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {"audit": pa.string(), "role": pa.string(), "text": pa.string(), "repaired_sha256": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], list(names))


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of every repaired conversation, numbered from 0.

    Each partition holds whole conversations, their turns in order.
    """
    # A conversation's edits come before its turns, so both stream through one task together.
    led = marked.withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        conv_id, edits, at, state, position = None, "", 0, START, 0

        def add(role: str, text: str) -> None:
            nonlocal position
            rows.append((conv_id, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                at, state = at + 1, NEXT[state]
                add(ROLE[state], "")

        for batch, _, _ in pieces(batches):
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    insert()
                    conv_id, edits, at, state, position = row["conv_id"], row["audit"], 0, START, 0
                    continue
                insert()
                edit, role = edits[at], row["role"]
                at += 1
                if edit == "R":
                    state = NEXT[state]
                    add(ROLE[state], row["text"])
                elif edit == "K":
                    state = "sua".index(role[0]) + 1
                    add(role, row["text"])
            yield _records(rows, ("conv_id", "position", "role", "text"))
            rows.clear()
        insert()
        yield _records(rows, ("conv_id", "position", "role", "text"))

    return _in_order(led, F.desc_nulls_last("audit")).select("conv_id", "role", "text", "audit").mapInArrow(apply, TURN_SCHEMA)


def repair_report(conversations: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: what was wrong with it, its repair, and a digest of the repaired turns.

    `conversations` has conv_id, turn, role and text, and is ordered by turn, null turns first; turns of
    one number are ordered by role and text.  Rows without conv_id form one conversation.  `listed`
    names conversations (conv_id) to report even if they have no turns.  repaired_sha256 covers
    `role:text` of the repaired turns with a line end between them.
    """
    marked = stored(mark_faults(conversations), "marked-turns")
    plans = stored(plan_repairs(marked), "conversation-repairs")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current, whole = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if whole:
                        rows.append((current, whole.hexdigest()))
                    current, whole = row["conv_id"], sha256()
                else:
                    whole.update(b"\n")
                whole.update(f"{row['role']}:{row['text']}".encode())
            yield _records(rows, ("conv_id", "repaired_sha256"))
            rows.clear()
        if whole:
            yield _records([(current, whole.hexdigest())], ("conv_id", "repaired_sha256"))

    hashes = apply_repairs(marked, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")
    ids = plans.select("conv_id") if listed is None else listed.select(F.col("conv_id").cast("long")).union(plans.select("conv_id"))
    out = ids.distinct()
    for part in (plans, hashes):
        out = out.join(part.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
