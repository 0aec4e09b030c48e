"""Every row lands in one place, and shards are even."""

from __future__ import annotations

from collections import Counter

from arrearage.llm.sharding import shuffled_shards


def test_round_trip_in_random_order(spark):
    df = spark.range(1000).selectExpr("id", "repeat('x', cast(id % 50 as int)) as text", "id as slot", "map('k', id) as more")
    found = shuffled_shards(df, 7, seed=3, bucket_bytes=4_000).collect()
    assert sorted(r.record.id for r in found) == list(range(1000))
    assert all(r.record.more == {"k": r.record.id} for r in found)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(7) for i in range(sizes[s])]
    order = [r.record.id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert abs(sum(i * x for i, x in enumerate(order)) / 1000 - 499.5**2) < 0.1 * 499.5**2 and order != sorted(order)


def test_seed_decides_the_order(spark):
    df = spark.range(200).coalesce(2)

    def order(seed):
        return [r.record.id for r in sorted(shuffled_shards(df, 3, seed).collect(), key=lambda r: (r.shard, r.slot))]

    assert order(1) == order(1) != order(2)


def test_odd_rows(odd_documents):
    found = shuffled_shards(odd_documents, 4).select("record.*").collect()
    assert Counter(found) == Counter(odd_documents.collect())
    assert shuffled_shards(odd_documents.limit(0), 4).count() == 0
    assert [(r.shard, r.slot) for r in shuffled_shards(odd_documents.limit(1), 4).collect()] == [(0, 0)]
