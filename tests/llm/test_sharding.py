"""Shards: equal texts stay together, bytes are even, slots have no gaps."""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fxsales.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size int"


def check(found, rows, shards):
    assert len(found) == len(rows)
    sizes = defaultdict(list)
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        sizes[doc, len(raw) + 1, zlib.crc32(raw)].append(text or "")
    slots, homes, loads = defaultdict(list), defaultdict(set), [0] * shards
    for r in found:
        homes[sizes[r.doc_id, r.size, r.text_crc32].pop()].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return loads


def test_shards_are_even_and_keep_copies_together(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w" * int(n) + str(i), "old", 1) for i, n in enumerate(rng.integers(0, 400, 900))]
    rows += [(None, None, None, 1), (5, "", "x", 1), (5, "", "x", 1), *((1000 + i, "copy " * 20, "x", 1) for i in range(40))]
    loads = check(sharding.sharded(spark, spark.createDataFrame(rows, SCHEMA), 7).collect(), rows, 7)
    assert max(loads) - min(loads) <= 2
    # a third of all bytes are copies of one text: they fill a shard, the others share the rest
    rows += [(5000 + i, "hot " * 30, "x", 1) for i in range(1500)]
    loads = sorted(check(sharding.sharded(spark, spark.createDataFrame(rows, SCHEMA), 7).collect(), rows, 7))
    assert loads[5] - loads[0] <= 8 and loads[6] == 1500 * 121
    assert sharding.sharded(spark, spark.createDataFrame([], SCHEMA), 7).count() == 0


def test_small_groups_are_dealt_in_parcels(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARCELS", 64)
    rows = [(i, f"{i:03d}" * (1 + i % 9), "x", 1) for i in range(3000)] + [(9000 + i, "one of many", "x", 1) for i in range(200)]
    loads = check(sharding.sharded(spark, spark.createDataFrame(rows, SCHEMA), 4).collect(), rows, 4)
    assert max(loads) - min(loads) <= 0.01 * sum(loads)


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = [(i, f"text {i % 50}", "old", i) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sharding.write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((r.doc_id, r.text, r.size) for r in back) == [(i, t, s) for i, t, _, s in rows]
    home = {r.doc_id: r.shard for r in sharding.sharded(spark, docs, 4).collect()}
    assert all(home[r.doc_id] == r.shard for r in back) and set(home.values()) == {0, 1, 2, 3}


@pytest.mark.parametrize("sizes", [[8, 7, 6, 5, 4], [3, 3, 2, 2, 2], [10, 1, 1, 1], [5], []])
def test_differencing_of_few_items(sizes):
    places = sharding.differencing(sizes, 2)
    spread = lambda p: abs(sum(s if side else -s for s, side in zip(sizes, p)))
    best = min(map(spread, itertools.product((0, 1), repeat=len(sizes))))
    assert len(places) == len(sizes) and spread(places) <= best + 2
