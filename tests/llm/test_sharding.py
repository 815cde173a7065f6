"""Shards: the promises of jump hashing, and slots without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import sharding
from shelfwise.llm.sharding import assign_shards


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(20_000).select(F.col("id").alias("key"))
    before = {r.key: r for r in assign_shards(keys, "key", 40, rows_per_task=100).collect()}
    after = {r.key: r for r in assign_shards(keys, "key", 41).collect()}
    assert len(before) == 20_000
    assert {k: r.grown_shard for k, r in before.items()} == {k: r.shard for k, r in after.items()}
    moved = [r for r in before.values() if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40}
    assert 0.7 * 20_000 / 41 < len(moved) < 1.3 * 20_000 / 41
    sizes = Counter(r.shard for r in before.values())
    assert set(sizes) == set(range(40)) and 0.75 * 500 < min(sizes.values()) <= max(sizes.values()) < 1.25 * 500


def test_slots_have_no_gaps_even_for_one_repeated_key(spark):
    rows = spark.range(3_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key"), F.lit("x").alias("slot"))
    slots = defaultdict(list)
    for r in assign_shards(rows, "key", 7, rows_per_task=50).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 3_000
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())


def test_long_walks_reach_the_same_shards(spark, monkeypatch):
    keys = spark.range(5_000)

    def shards():
        return {r.id: (r.shard, r.grown_shard) for r in assign_shards(keys, "id", 60).collect()}

    usual = shards()
    monkeypatch.setattr(sharding, "_USUAL_JUMPS", 2)
    assert shards() == usual
    monkeypatch.undo()
    assert len({r.shard for r in assign_shards(keys, "id", 10_000).collect()}) > 3_500


def test_one_shard_and_no_rows(spark):
    assert {r.shard for r in assign_shards(spark.range(5), "id", 1).collect()} == {0}
    assert assign_shards(spark.range(0), "id", 40).collect() == []
