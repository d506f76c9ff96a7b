"""Repair of conversations whose turns were lost, doubled, emptied or given to the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in alternation,
ending with the assistant. The cheapest edits that lead there are found by Hirschberg's
divide and conquer: four states say whose turn is next, so costs up to the middle of a conversation
and costs from there on are four numbers each. They meet at the best state, and each half is solved
in the same way. One byte for each turn is all that a task holds of a conversation.

Edits are written as letters. K keeps a turn, R gives it to the speaker whose turn it is, D deletes
it and I inserts an empty turn before it. Of equally cheap edits, those first in ASCII order count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.texts import WHITESPACE, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is added to a truncated turn that stays

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER_NEXT = (USER, USER, ASSISTANT, USER)  # the state after the speaker whose turn it is
FINISH = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
MOST = 1 << 60

# A turn's code: its speaker (other: none of the three), and whether it must go or is truncated.
SPEAKERS = {"s": 0, "u": 1, "a": 2}
OTHER, MUST_GO, CUT_SHORT = 3, 4, 8


def _steps(code: int) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn: the best cost and edits that lead to each state after it."""
    speaker, extra = code & 3, TRUNCATED if code & CUT_SHORT else 0
    table = []
    for start in STATES:
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserts in range(3):
            cost, edits = inserts * INSERT, "I" * inserts
            options = [(state, cost + DELETE, edits + "D")]
            if not code & MUST_GO:
                options.append((AFTER_NEXT[state], cost + REROLE + extra, edits + "R"))
                if (speaker == 0 and state == BEGIN) or (speaker in (1, 2) and AFTER_NEXT[state] == speaker + 1):
                    options.append((speaker + 1, cost + KEEP + extra, edits + "K"))
            for end, *option in options:
                best[end] = min(best.get(end, (MOST, "")), tuple(option))
            state = AFTER_NEXT[state]
        table.append(best)
    return table


STEPS = [_steps(code) for code in range(12)]


def costs_up_to(codes: bytes, start: int) -> list[tuple[int, int]]:
    """For each state after the turns: the least cost and the place of its edits in ASCII order.

    Edits of equally many turns end with a turn's letter, so none begins with another, and their
    order follows from the order before the last turn.
    """
    now = [(0, 0) if state == start else (MOST, 0) for state in STATES]
    for code in codes:
        best = [(MOST, 0, "")] * 4
        for (cost, place), steps in zip(now, STEPS[code]):
            if cost < MOST:
                for end, (more, edits) in steps.items():
                    if (cost + more, place, edits) < best[end]:
                        best[end] = (cost + more, place, edits)
        order = sorted(STATES, key=lambda state: best[state][1:])
        now = [(best[state][0], order.index(state)) for state in STATES]
    return now


def costs_from(codes: bytes, end: int) -> list[int]:
    """For each state before the turns: the least cost to reach ``end`` after them."""
    now = [0 if state == end else MOST for state in STATES]
    for code in reversed(codes):
        now = [min(more + now[after] for after, (more, _) in steps.items()) for steps in STEPS[code]]
    return now


def _edits_between(codes: bytes, start: int, end: int) -> str:
    if len(codes) == 1:
        return STEPS[codes[0]][start][end][1]
    left, right = codes[:len(codes) // 2], codes[len(codes) // 2:]
    before, after = costs_up_to(left, start), costs_from(right, end)
    meet = min(STATES, key=lambda state: (before[state][0] + after[state], before[state][1]))
    return _edits_between(left, start, meet) + _edits_between(right, meet, end)


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that make turns with these codes a sound conversation."""
    if not codes:
        return 0, ""
    ends = costs_up_to(codes, BEGIN)
    end = min(STATES, key=lambda state: (ends[state][0] + FINISH[state][0], ends[state][1]))
    return ends[end][0] + FINISH[end][0], _edits_between(codes, BEGIN, end) + FINISH[end][1]


def outcomes(edits: str) -> Iterator[str]:
    """What comes of each turn: K as it was, U or A given to that speaker, u or a inserted empty; "" if deleted.

    Turns inserted at the end belong to the last one.
    """
    left = len(edits) - edits.count("D")
    last = len(edits.rstrip("I"))
    made = ""
    for at, letter in enumerate(edits, 1):
        if letter != "D":
            # Speakers alternate up to the last turn, which is the assistant's.
            speaker = "ua"[left % 2]
            made += {"K": "K", "R": speaker.upper(), "I": speaker}[letter]
            left -= 1
        if letter != "I" and at < last:
            yield made
            made = ""
    yield made


def examined(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns in order, each with its first fault: ``conv, turn, seq, role, text, fault, illegal``.

    Order is by turn (nulls first), then role and text. ``illegal`` marks a speaker who can't follow
    the one before.
    """
    turns = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv", "role", "text").orderBy("seq")
    bare = F.rtrim(F.col("text"), F.lit(WHITESPACE))
    speakers = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    return (turns.withColumns({"seq": F.row_number().over(order), "illegal": ~speakers.isin("su", "ua", "au")})
            .withColumn("fault", F.when(bare == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")))


def in_batches(batches: Iterator[pa.RecordBatch], rows_of: Callable, **types: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The rows that ``rows_of`` makes of Arrow batches: their first column, then those named in ``types``."""
    for first in batches:
        kinds = [first.schema.field(0).type, *types.values()]
        for rows in batched(rows_of(chain([first], batches)), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             [first.schema.names[0], *types])


def find_edits(turns: DataFrame) -> DataFrame:
    """(conv, seq, made, cost, audit) for :func:`examined` turns.

    ``made`` is the turn's outcome (see :func:`outcomes`). The last turn carries the conversation's
    cost and all its edits; elsewhere they are null.
    """
    speaker = F.coalesce(*[F.when(F.left("role", F.lit(1)) == s, code) for s, code in SPEAKERS.items()], F.lit(OTHER))
    code = speaker + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(
        F.col("fault") == "truncated", CUT_SHORT).otherwise(0)
    coded = turns.select("conv", "seq", code.cast("byte").alias("code")).repartition("conv").sortWithinPartitions(
        "conv", "seq")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, codes = None, bytearray()

        def closed() -> Iterator[tuple]:
            cost, audit = cheapest_edits(bytes(codes))
            for seq, made in enumerate(outcomes(audit), 1):
                yield conv, seq, made, *((cost, audit) if seq == len(codes) else (None, None))

        for batch in batches:
            for key, seq, code in zip(*(column.to_pylist() for column in batch.columns)):
                if seq == 1 and codes:
                    yield from closed()
                    codes.clear()
                conv = key
                codes.append(code)
        if codes:
            yield from closed()

    return coded.mapInArrow(
        lambda batches: in_batches(batches, edited, seq=pa.int32(), made=pa.string(), cost=pa.int64(), audit=pa.string()),
        f"conv {turns.schema['conv'].dataType.simpleString()}, seq int, made string, cost long, audit string")


def repair(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns of every conversation, and a report on each.

    The turns are ``conv, seq, part, role, text``, in order of seq and part. The report has one row per
    conversation: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns (each counted by its first fault), ``illegal`` changes of
    speaker, and the ``cost`` and ``audit`` (letters) of the edits.

    A null role or text counts as empty. Rows with a null conversation id form one conversation,
    repeated rows are duplicates, and turns with equal numbers are taken in order of role and text. Nothing
    of a conversation but one byte a turn has to fit in a task. Other columns are not carried.
    """
    turns = stored(examined(rows, conv_col, turn_col, role_col, text_col))
    edits = stored(find_edits(turns))
    conv = turns["conv"].eqNullSafe(edits["conv"]) & (turns["seq"] == edits["seq"])
    parts = F.posexplode(F.split("made", "")).alias("part", "letter")
    own = F.col("letter").isin("K", "U", "A")
    repaired = turns.join(edits, conv).where("made <> ''").select(turns["conv"], turns["seq"], "role", "text", parts).select(
        "conv", "seq", "part",
        F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(
            F.col("role")).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"))
    faults = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    audits = edits.where("audit IS NOT NULL").select(F.col("conv").alias("audited"), "cost", "audit")
    report = faults.join(audits, faults["conv"].eqNullSafe(audits["audited"])).drop("audited")
    return repaired, report


def digests(turns: DataFrame) -> DataFrame:
    """(conv, sha256) of each conversation's ``role:text`` turns joined by line feeds, read as a stream."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        yield current, digest.hexdigest()
                    current, digest = conv, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
        if digest is not None:
            yield current, digest.hexdigest()

    lines = turns.repartition("conv").sortWithinPartitions("conv", "seq", "part").select(
        "conv", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return lines.mapInArrow(lambda batches: in_batches(batches, digested, sha256=pa.string()),
                            f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")
