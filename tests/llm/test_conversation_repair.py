"""Repaired conversations against all possible series of edits."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from fxsales.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn int, role string, text string, edit string, place int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0d]+$", "", text or "")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(turns):
    """All series of edits that give sound roles, as (cost, letters, lines)."""
    faults = faults_of(turns)
    inserts = [i for n in range(3) for i in itertools.product(("user", "assistant"), repeat=n)]

    def options(i):
        (role, text), fault = turns[i], faults[i]
        yield 2, "D", []
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            yield extra, "K", [(role or "", text)]
            for new in ("user", "assistant"):
                yield 1 + extra, "R", [(new, text)]

    steps = []
    for i in range(len(turns)):
        steps += [[(5 * len(n), "I" * len(n), [(r, "") for r in n]) for n in inserts], list(options(i))]
    steps.append([(5 * len(n), "I" * len(n), [(r, "") for r in n]) for n in inserts])
    for chosen in itertools.product(*steps):
        lines = [line for *_, new in chosen for line in new]
        if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in lines)):
            yield sum(c for c, *_ in chosen), "".join(a for _, a, _ in chosen), [f"{r}:{t}" for r, t in lines]


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(cr, "_RUN", 1)
    pick = random.Random(4)
    # conversations made up for this test
    talks = {k: [(pick.choice(["user", "assistant", "system", "tool", None]), pick.choice(["Yes.", "No.", "Why", "", None, " \t", "So!\n"]))
                 for _ in range(pick.randint(1, 3))] for k in range(80)}
    rows = [(k, i, role, text, "x", 1) for k, turns in talks.items() for i, (role, text) in enumerate(turns)]
    report, turns = cr.repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))
    texts = {r.conv_id: r.transcript for r in cr.transcripts(turns).collect()}
    report = report.collect()
    assert len(report) == len(talks)
    for r in report:
        cost, audit, lines = min(every_repair(talks[r.conv_id]))
        assert (r.cost, r.audit, texts.get(r.conv_id, "")) == (cost, audit, "\n".join(lines)), talks[r.conv_id]
        faults = faults_of(talks[r.conv_id])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        roles = "".join((role or "?")[0] for role, _ in talks[r.conv_id])
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_long_conversations_cross_runs_and_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(cr, "_RUN", 3)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x", 1) for i in range(400)]  # made up
    broken = [r for r in rows if r[1] != 57] + [(1, 100, "user", "Turn 100.", "x", 1), (2, None, "user", "Hello.", "x", 1)]
    report, turns = cr.repair_conversations(spark, spark.createDataFrame(broken, SCHEMA))
    first, second = report.orderBy("conv_id").collect()
    assert (first.gaps, first.duplicate, first.illegal, first.cost) == (1, 1, 2, 2 + 2)
    assert first.audit == "K" * 56 + "D" + "K" * 42 + "KD" + "K" * 299
    assert (second.gaps, second.audit) == (0, "D")
    kept = turns.orderBy("place", "nth").collect()
    assert [r.text for r in kept] == [f"Turn {i}." for i in range(400) if i not in (56, 57)]
    empty = cr.repair_conversations(spark, spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.turns.count() == 0


def test_edits_of_a_long_series_equal_a_full_table():
    """The checkpointed walk against a table of all costs."""
    pick = random.Random(9)
    turns = [pick.choice([0, 1, 1, 1, 2, 2, 2, 3, 5, 6, 9, 14]) for _ in range(500)]
    cost, edits = cr.cheapest_edits(turns)
    table = [cr._AT_END]
    for turn in reversed(turns):
        table.append(cr._before(turn, table[-1]))
    letters = defaultdict(int)
    for turn, edit in zip(turns, edits):
        letters["I"] += 5 * edit.count("I")
        kind = re.sub("I.", "", edit)[0]
        letters[kind] += {"D": 2, "K": 0, "R": 1}[kind] + 5 * (kind != "D" and turn // 4 == cr.TRUNCATED)
    assert cost == table[-1][0] == sum(letters.values())
    assert SOUND.fullmatch("".join(re.sub("D-|[IKR]", "", e) for e in edits))
