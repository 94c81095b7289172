"""Cheapest repair of conversations, so that turns alternate between user and
assistant, after the method of the Four Russians.

A turn is kept (0), given the other role (3) or deleted (4), and turns without text
can be inserted (3); a turn that is cut off costs 3 more unless it is deleted, and
blank and repeated turns must go. What a conversation's rest costs depends only on
the role that came before, so a vector of four costs describes it. The vectors, less
their smallest entry, are few. A table made once gives the vector before every block
of turns from the one behind it; each block is then opened again, from its right end,
to read off the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4  # turns looked up at once
BEGIN, SYSTEM, USER, ASSISTANT = range(4)  # what came before
AFTER = (USER, USER, ASSISTANT, USER)  # the role that may follow, besides an opening system turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
RENAME = INSERT = CUT_OFF = 3
DELETE = 4
GONE = 8  # symbol of a turn that must go; others are 2 * (its role's place in "sua", else 3) + cut off
SYMBOLS = 9
AT_END = (0, 2 * INSERT, INSERT, 0)
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
WHITE = " \t\n\v\f\r"
ROWS_A_BATCH = 10_000


def edits(symbol: int, before: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, cost, what then came before)."""
    found = [("D", DELETE, before)]
    if symbol != GONE:
        role, extra = (SYSTEM, USER, ASSISTANT, None)[symbol // 2], CUT_OFF * (symbol % 2)
        if role == AFTER[before] or (role, before) == (SYSTEM, BEGIN):
            found.append(("K", extra, role))
        found.append(("R", RENAME + extra, AFTER[before]))
    return found


def vector_before(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from before a turn on, given those from behind it."""
    costs = [min(cost + behind[then] for _, cost, then in edits(symbol, before)) for before in range(4)]
    costs[USER], costs[ASSISTANT] = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return tuple(min(costs[b], INSERT + costs[USER]) if b in (BEGIN, SYSTEM) else costs[b] for b in range(4))


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All vectors whose smallest entry is 0, the first being that at the end; for
    each and each symbol the vector before it and what was taken off; the same for
    each block of symbols, read as a number to the base of ``SYMBOLS``."""
    vectors, numbers, steps = [AT_END], {AT_END: 0}, []
    for vector in vectors:
        for symbol in range(SYMBOLS):
            costs = vector_before(symbol, vector)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            steps.append((numbers[costs], least))
    before, taken = np.array(steps).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
    blocks, total = before, taken
    for _ in range(BLOCK - 1):  # one more symbol in front
        size = blocks.shape[1]
        total = (total[:, None, :] + taken[blocks].transpose(0, 2, 1)).reshape(len(vectors), SYMBOLS * size)
        blocks = before[blocks].transpose(0, 2, 1).reshape(len(vectors), SYMBOLS * size)
    return vectors, before, taken, blocks, total


@cache
def opened(behind: int, turns: bytes, before: int) -> tuple[str, int]:
    """The edits of a block, the least in ASCII order of the cheapest, and what
    came before its end, given the number of the vector behind it."""
    costs = [tables()[0][behind]]
    for symbol in reversed(turns):
        costs.append(vector_before(symbol, costs[-1]))
    costs.reverse()
    done = []
    for place, symbol in enumerate(turns):
        while True:
            ways = [(edit, cost + costs[place + 1][then], then) for edit, cost, then in edits(symbol, before)]
            ways.append(("I", INSERT + costs[place][AFTER[before]], AFTER[before]))
            edit, _, before = min(way for way in ways if way[1] == costs[place][before])
            done.append(edit)
            if edit != "I":
                break
    return "".join(done), before


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing turns, given as symbols, and the edits' initials:
    of the cheapest sequences the first in ASCII order."""
    vectors, before, taken, blocks, total = tables()
    first = len(turns) % BLOCK  # the turns before the first whole block are taken one by one
    symbols = np.frombuffer(turns, np.uint8)[first:].reshape(-1, BLOCK)
    codes = (symbols @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    vector = cost = 0
    parts = []
    for place in range(len(codes) - 1, -1, -1):
        start = first + place * BLOCK
        parts.append((vector, turns[start : start + BLOCK]))
        cost += int(total[vector, codes[place]])
        vector = int(blocks[vector, codes[place]])
    for place in range(first - 1, -1, -1):
        parts.append((vector, turns[place : place + 1]))
        cost += int(taken[vector, turns[place]])
        vector = int(before[vector, turns[place]])
    cost += vectors[vector][BEGIN]
    state, done = BEGIN, []
    for behind, part in reversed(parts):
        piece, state = opened(behind, part, state)
        done.append(piece)
    return cost, "".join(done) + "I" * (AT_END[state] // INSERT)


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of bounded size; ``columns`` are longs or strings."""
    names, kinds = zip(*(c.split() for c in columns.split(", ")), strict=True)
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in zip(names, kinds, strict=True)])
    while part := list(islice(rows, ROWS_A_BATCH)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _reports(turns: Iterator[tuple]) -> Iterator[tuple]:
    """What there is to say on each conversation, whose turns (conversation, turn,
    role's initial, fault) arrive in order. One byte of each turn is kept."""
    for conversation, rows in groupby(turns, itemgetter(0)):
        faults, symbols, initials = [0, 0, 0, 0], bytearray(), ""
        lowest = last = None
        distinct = illegal = 0
        for _, turn, initial, fault in rows:
            if initial is None:  # not a turn, but a conversation to report on
                continue
            if turn is not None and turn != last:
                lowest, last, distinct = turn if lowest is None else lowest, turn, distinct + 1
            initials = initials[-1:] + initial
            illegal += len(initials) == 2 and initials not in ("su", "ua", "au")
            faults[fault] += 1
            symbols.append(GONE if fault in (1, 2) else 2 * ("sua".find(initial) % 4) + (fault == 3))
        gaps = last - lowest + 1 - distinct if distinct else 0
        yield conversation, gaps, *faults[1:], illegal, *cheapest_edits(bytes(symbols))


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply the edits' initials to turns (role, text)."""
    before = BEGIN
    for edit in audit:
        role, text = (NAMES[AFTER[before]], "") if edit == "I" else next(turns)
        if edit == "K":
            before = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        elif edit != "D":
            role, before = NAMES[AFTER[before]], AFTER[before]
        if edit != "D":
            yield role, text


def _with_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The reports with the SHA-256 sum of the repaired turns, which follow each
    report in order and are not kept."""
    for conversation, group in groupby(rows, itemgetter(0)):
        report = next(group)[3:]
        total, line = hashlib.sha256(), b""
        for role, text in repaired_turns(report[-1], (row[1:3] for row in group)):
            total.update(line + f"{role}:{text}".encode())
            line = b"\n"
        yield conversation, *report, total.hexdigest()


def repair_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    *,
    conversations: DataFrame | None = None,
) -> DataFrame:
    """For every conversation: ``key``, ``gaps`` (turn numbers missing between the
    lowest and the highest), the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns (each counted by its first fault) and of ``illegal`` successions of roles, the
    least ``cost`` of a repair, its edits as ``audit`` (K keep, R rename, D delete, I
    insert) and ``repaired_sha256``, the sum of the repaired ``role:text`` lines.

    A repaired conversation is empty or has user and assistant in turn, ending with
    the assistant, perhaps after one system turn. Turns are taken by number, nulls
    first, and those of one number by role. A null role or text counts as one space.
    Conversations in the one column of ``conversations`` that have no turns left get a
    report of zeros. Other columns are not read.

    Repeated turns are found by hashes, spread over all tasks. A conversation's turns
    then pass through one task in order, which holds none of their texts: a sum over
    all of them can be taken in no other way.
    """
    kind = turns.schema[key].dataType.simpleString()
    rows = turns.select(
        F.col(key).cast("string").alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    ).withColumn("hash", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    seen = Window.partitionBy("conversation", "hash").orderBy("turn")
    marked = rows.select(
        "conversation",
        "turn",
        "role",
        "hash",
        F.when(end == "", 1)
        .when(F.row_number().over(seen) > 1, 2)
        .when(~end.isin(".", "!", "?"), 3)
        .otherwise(0)
        .alias("fault"),
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1))).alias("initial")
    wanted = (turns.select(key) if conversations is None else conversations.toDF(key)).distinct()
    wanted = wanted.select(F.col(key).cast("string").alias("conversation"))
    order = ["conversation", "turn", "role", "hash"]
    report = f"conversation string, {REPORT}"
    examined = (
        marked.select(*order, "fault", initial)
        .unionByName(wanted, allowMissingColumns=True)
        .repartition("conversation")
        .sortWithinPartitions(*order, F.col("fault") == 2)
        .select("conversation", "turn", "initial", "fault")
        .mapInArrow(lambda batches: _batches(_reports(_rows(batches)), report), report)
    )
    result = f"{report}, repaired_sha256 string"
    names = [c.split()[0] for c in REPORT.split(", ")]
    summed = (
        rows.withColumn("place", F.lit(1))
        .unionByName(examined.withColumn("place", F.lit(0)), allowMissingColumns=True)
        .repartition("conversation")
        .sortWithinPartitions("conversation", "place", "turn", "role", "hash")
        .select("conversation", "role", "text", *names)
        .mapInArrow(lambda batches: _batches(_with_sums(_rows(batches)), result), result)
    )
    return summed.withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed("conversation", key)
