import datetime as dt
import random

import pytest

from flowyard.operators.history import in_force
from flowyard.plans import audience, listings
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("base", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(audience.listening_sessions_from_tables, audience.LISTENING_SESSIONS_SQL),
                                       (audience.listener_retention_from_tables, audience.LISTENER_RETENTION_SQL),
                                       (audience.active_listeners_from_tables, audience.ACTIVE_LISTENERS_SQL),
                                       (listings.viewing_price_in_force_from_tables, listings.VIEWING_PRICE_IN_FORCE_SQL)])
def test_reports_match_reference_sql(spark, request, base, query, sql):
    folder = request.getfixturevalue(base)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_sessions_run_over_midnight_and_end_after_half_an_hour(spark):
    times = ["2024-03-01 23:40:00", "2024-03-01 23:55:00", "2024-03-02 00:25:00", "2024-03-02 00:55:01", "2024-03-02 00:55:01", "2024-03-09 12:00:00"]
    plays = spark.createDataFrame([("u", f"t{i % 2}", t) for i, t in enumerate(times)] + [(None, "t", times[0])], "user_id string, track_id string, listen_time string")
    got = sorted((str(r.session_start), str(r.session_end), r.plays, r.tracks) for r in audience.listening_sessions(plays).collect())
    assert got == [(times[0], times[2], 3, 2), (times[3], times[3], 2, 2), (times[5], times[5], 1, 1)]


@pytest.mark.parametrize("slice_seconds", [60, 86_400])
def test_version_in_force_for_a_busy_key(spark, slice_seconds):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    times = [None] + [start + dt.timedelta(seconds=30 * i) for i in range(60)]
    facts = [(rng.choice([1, 1, 1, 2, 9, None]), i, rng.choice(times)) for i in range(300)]
    versions = [(rng.choice([1, 1, 1, 2, None]), rng.choice(times), rng.choice([None, 1, 2, 3])) for _ in range(60)]
    got = in_force(spark.createDataFrame(facts, "k int, i int, at timestamp"), spark.createDataFrame(versions, "k int, since timestamp, v int"),
                   ["k"], "at", "since", "now", slice_seconds).collect()
    assert len(got) == len(facts)
    for r in got:
        fitting = [(s, v is not None, v) for k, s, v in versions if k == r.k and r.at and r.k and s and s <= r.at]
        assert (tuple(r.now) if r.now else None) == ((max(fitting)[0], max(fitting)[2]) if fitting else None)
