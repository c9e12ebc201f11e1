"""Repairing conversations so that roles alternate and no turn is blank or repeated.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Turns can be kept, given the other role, deleted or inserted, each at
a cost, and the cheapest series of edits is found by dynamic programming: what the rest
of a conversation costs depends only on the role before it. These costs are computed
from the end to the start, but the edits are chosen from the start to the end. Only
about the square root of all cost vectors is stored, at checkpoints; those between two
checkpoints are computed again when the choice gets there.

Only one character a turn takes part in this. The texts stay where they are and are
joined to the edits by row, so a very long conversation is never gathered in one task.
"""

from __future__ import annotations

from math import inf, isqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace

RETYPE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
_ROLES = "sua"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = (_USER, _USER, _ASSISTANT, _USER)
"""The role, other than system, that may follow each one."""
_RUN = 12  # turns are gathered in runs of 2^12

Costs = tuple[float, float, float, float]


def _with_inserts(costs: Costs) -> Costs:
    """``costs`` by the role before, when turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


_AT_END = _with_inserts((0, inf, inf, 0))


def _kept(turn: int, before: int) -> int | None:
    """The role after a turn that is kept as it is, or None where it may not stand."""
    role = 1 + turn % 4
    if role == _SYSTEM:
        return role if before == _START else None
    return role if role == _FOLLOWING[before] else None


def _choices(turn: int, before: int, after: Costs) -> list[tuple[float, str, int]]:
    """Ways to go on with a turn, in the order of their letters: cost up to the end, letter, role then."""
    found = [(DELETE + after[before], "D", before)]
    fault = turn // 4
    if fault < BLANK:
        cost = LEFT_TRUNCATED if fault == TRUNCATED else 0
        kept, other = _kept(turn, before), _FOLLOWING[before]
        if kept is not None:
            found.append((cost + after[kept], "K", kept))
        found.append((cost + RETYPE + after[other], "R", other))
    return found


def _before(turn: int, after: Costs) -> Costs:
    """The costs from a turn on, given those after it."""
    return _with_inserts(tuple(min(_choices(turn, role, after))[0] for role in range(4)))


def cheapest_edits(turns: list[int]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits of each turn.

    A turn is its role's place among system, user, assistant and others, plus four
    times its fault. Edits are pairs of a letter (Delete, Insert, Keep, Retype) and the
    initial of the resulting role; a turn's edits begin with what is inserted before
    it, and the last turn's end with what comes after. Of series that cost the same,
    the one whose letters come first in ASCII order is taken.
    """
    size = max(1, isqrt(len(turns)))
    costs, checkpoints = _AT_END, {len(turns): _AT_END}
    for i in range(len(turns) - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % size == 0:
            checkpoints[i] = costs
    total, role, edits = costs[_START], _START, []

    def inserted(costs: Costs) -> str:
        nonlocal role
        role = _FOLLOWING[role]
        return "I" + _ROLES[role - 1]

    for start in range(0, len(turns), size):
        end = min(start + size, len(turns))
        block = [checkpoints[end]]
        for turn in reversed(turns[start:end]):
            block.append(_before(turn, block[-1]))
        block.reverse()
        for turn, now, after in zip(turns[start:end], block, block[1:]):
            edit = ""
            while True:
                tight = [(letter, then) for cost, letter, then in _choices(turn, role, after) if cost == now[role]]
                if (not tight or tight[0][0] > "I") and INSERT + now[_FOLLOWING[role]] == now[role]:
                    edit += inserted(now)
                    continue
                letter, role = tight[0]
                edit += letter + (_ROLES[role - 1] if letter != "D" else "-")
                break
            edits.append(edit)
    while edits and _AT_END[role]:
        edits[-1] += inserted(_AT_END)
    return int(total), edits


_FOUND = "truncated long, blank long, duplicate long, illegal long, cost long, audit string, edits array<string>"


def _repairs(conversations: pd.Series) -> pd.DataFrame:
    """Counts and edits of conversations given as runs of turns, each turn a hexadecimal digit; edits by run."""
    rows = []
    for runs in conversations:
        turns = [int(t, 16) for run in runs for t in run]
        faults = [t // 4 for t in turns]
        roles = [t % 4 for t in turns]
        illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
        cost, edits = cheapest_edits(turns)
        by_run, at = [], 0
        for run in runs:
            by_run.append(" ".join(edits[at:at + len(run)]))
            at += len(run)
        rows.append((*map(faults.count, (TRUNCATED, BLANK, DUPLICATE)), illegal, cost, "".join(edits), by_run))
    found = pd.DataFrame(rows, columns=["truncated", "blank", "duplicate", "illegal", "cost", "audit", "edits"])
    found["audit"] = found["audit"].str[::2]
    return found


class Repaired(NamedTuple):
    report: DataFrame
    turns: DataFrame


def _in_order(work: Workspace, conversations: DataFrame) -> DataFrame:
    """The turns with ``place``, a number that grows by one from turn to turn within a task's share."""
    order = ["conv_id", "turn", "role", "opening", "digest", "source"]
    rows = conversations.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.substring("text", 1, 200).alias("opening"), F.md5("text").alias("digest"), F.monotonically_increasing_id().alias("source"))
    return work.store(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("opening", "source")
                      .withColumn("place", F.monotonically_increasing_id()), "turns")


def _fault(first: Column) -> Column:
    visible = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    return (F.when(visible == "", BLANK).when(~first, DUPLICATE)
            .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def repair_conversations(spark: SparkSession, conversations: DataFrame) -> Repaired:
    """Repair the turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by ``turn``, nulls first, then by role and text. A turn is blank
    if it has nothing but ASCII white space, a duplicate if its role and text occurred
    earlier, truncated if it doesn't end in a full stop, question or exclamation mark;
    its first fault counts. Blank turns and duplicates are deleted. A null text counts
    as empty. A role counts by its initial, and turns of a null or unknown role are
    given another role or deleted. Repeated rows are duplicates; other columns are not
    read; no rows give no rows.

    ``report`` has a row per conversation: ``conv_id, gaps`` (missing numbers among its
    turns), ``truncated, blank, duplicate, illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``, the letters of all edits. ``turns`` has
    the repaired turns, ordered by ``place`` and ``nth``: ``conv_id, place, nth, turn,
    edit, role, text``; ``turn`` is null for inserted ones, whose text is empty.
    """
    work = Workspace(spark, "conversation-repair")
    turns = _in_order(work, conversations)
    firsts = turns.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    role = F.coalesce(F.instr(F.lit(_ROLES), F.substring("role", 1, 1)), F.lit(0))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    coded = turns.join(firsts, "place", "left").select(
        "conv_id", "place", "turn", F.lower(F.hex((role + 4 * _fault(F.col("first").isNotNull())).cast("long"))).alias("code"))
    runs = coded.groupBy("conv_id", F.shiftright("place", _RUN).alias("run")).agg(
        F.min("place").alias("place"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "").alias("codes"))
    whole = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "codes"))).alias("runs"))
    found = work.store(whole.select("conv_id", F.col("runs.place").alias("places"), F.pandas_udf(_repairs, _FOUND)(F.col("runs.codes")).alias("found"))
                       .select("conv_id", "places", "found.*"), "edits")
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = found.drop("places", "edits").join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = (found.select(F.explode(F.arrays_zip("places", "edits")).alias("run"))
             .select("run.places", F.posexplode(F.split("run.edits", " ")).alias("n", "edits"))
             .select((F.col("places") + F.col("n")).alias("place"), "edits"))
    one = (turns.join(edits, "place").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("[IKR]."), F.lit(0))).alias("nth", "edit"))
           .withColumn("new", F.substring("edit", 2, 1)).withColumn("edit", F.substring("edit", 1, 1)))
    inserted = F.col("edit") == "I"
    return Repaired(report, one.select(
        "conv_id", "place", "nth", F.when(~inserted, F.col("turn")).alias("turn"), "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("new") == "u", "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text")))


def transcripts(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``transcript``: a line ``role:text`` for each repaired turn; first joined by runs, then whole."""
    lines = turns.groupBy("conv_id", F.shiftright("place", _RUN).alias("run")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "nth", F.concat("role", F.lit(":"), "text").alias("line")))), lambda t: t["line"]), "\n").alias("lines"))
    return lines.groupBy("conv_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("run", "lines"))), lambda r: r["lines"]), "\n").alias("transcript"))
