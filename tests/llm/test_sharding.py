import random
import zlib
from collections import defaultdict

import pytest

from flowyard.llm import sharding
from flowyard.llm.common import numbered
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


def smallest_capacity(sizes, shards):
    """Least largest run when ``sizes`` are cut into at most ``shards`` runs, by trying every capacity."""
    capacity = max(sizes)
    while True:
        runs, left = 1, capacity
        for s in sizes:
            if s > left:
                runs, left = runs + 1, capacity
            left -= s
        if runs <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("n,shards,first,more", [(1, 4, 12, 6), (37, 5, 2, 1), (600, 7, 3, 2), (600, 24, 12, 6), (5, 9, 12, 6)])
def test_cuts_reach_the_smallest_largest_shard(spark, monkeypatch, n, shards, first, more):
    monkeypatch.setattr(sharding, "FIRST_BITS", first)
    monkeypatch.setattr(sharding, "MORE_BITS", more)
    rng = random.Random(n + shards)
    groups = sorted((rng.randrange(-2**63, 2**63), rng.choice([1, 9, 40, 400])) for _ in range(n))
    cuts = sharding.minimax_cuts(spark.createDataFrame(groups, "hash long, size long"), shards)
    loads = defaultdict(int)
    for h, s in groups:
        loads[sum(h >= c for c in cuts)] += s
    assert len(cuts) < shards and cuts == sorted(cuts)
    assert max(loads.values()) == smallest_capacity([s for _, s in groups], shards)


def test_equal_texts_stay_together_in_gapless_even_shards(spark):
    texts = invented_texts(900) + ODD_TEXTS[:8] + invented_texts(3) * 30 + ["hot copy " * 40] * 300
    rows = sharding.shard_documents(documents(spark, texts), 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
        homes[texts[r.doc_id]].add(r.shard)
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    even = sorted(loads.values())[:-1]  # the hot copies fill a shard of their own
    assert max(even) < 1.1 * min(even)


def test_slots_count_on_over_parts(spark):
    rows = spark.createDataFrame([(i % 50, i, i % 2) for i in range(500)], "id long, hash long, shard int")
    got = numbered(rows, "shard", ["id", "hash"], "slot", part_rows=40).collect()
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(250)) for s in (0, 1))


def test_empty_table(spark):
    assert sharding.shard_documents(documents(spark, []), 24).count() == 0


def test_shards_are_written_as_folders(spark, scratch):
    docs = documents(spark, invented_texts(40)).select("doc_id", "text")
    sharding.write_shards(docs, sharding.shard_documents(docs, 3), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 40 and {r.shard for r in back.collect()} == {0, 1, 2}
