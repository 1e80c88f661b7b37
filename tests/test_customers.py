import base64
import datetime as dt
import json
import random

import pytest

from flowyard.operators.joins import pairs_within
from flowyard.plans import clickstream


def test_pairs_of_a_large_group_come_from_many_parts(spark):
    rows = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 5), (2, 7), (3, 1)], "g int, item int")
    got = sorted(map(tuple, pairs_within(rows, "g", "item", part_rows=7).collect()))
    assert got == sorted([(1, a, b) for a in range(60) for b in range(a + 1, 60)] + [(2, 5, 7)])


def _clicks(spark, rows):
    """Made-up click records of (record id, user, time)."""
    def body(user):
        return base64.b64encode(json.dumps({"user_id": user, "browser": "iPhone", "traffic_source": "Google"}).encode()).decode()
    return spark.createDataFrame([(r, t, body(u)) for r, u, t in rows], "record_id string, arrived_at timestamp, data string")


def test_funnel_follows_each_visitor_in_order(spark):
    rng, start = random.Random(7), dt.datetime(2024, 3, 1)
    kinds, sources = ["product", "cart", "purchase", "home", "Product"], {"Google": "Search Engine", "Email": "Email", "x": "Direct"}
    clicks = [(f"r{i:03}", rng.choice([None, *range(1, 40)]), start + dt.timedelta(hours=rng.randrange(60)), rng.choice(kinds), rng.choice(list(sources))) for i in range(250)]

    def body(user, kind, source):
        return base64.b64encode(json.dumps({"user_id": user, "event_type": kind, "browser": "b", "traffic_source": source}).encode()).decode()

    table = spark.createDataFrame([(r, t, body(u, k, s)) for r, u, t, k, s in clicks + clicks[:40]], "record_id string, arrived_at timestamp, data string")
    want = {}
    for user in {c[1] for c in clicks} - {None}:
        steps, reached, entry = iter(("product", "cart", "purchase")), 0, None
        step = next(steps)
        for r, _, t, kind, source in sorted((c for c in clicks if c[1] == user), key=lambda c: (c[2], c[0])):
            if kind == step:
                entry, reached, step = entry or (t.date(), sources[source]), reached + 1, next(steps, None)
        if entry:
            counts = want.setdefault(entry, [0, 0, 0])
            for i in range(reached):
                counts[i] += 1
    got = {(r.view_date, r.traffic_source_category): [r.viewers, r.carts, r.purchases] for r in clickstream.purchase_funnel(table).collect()}
    assert got == want
