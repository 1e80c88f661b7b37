import base64
import decimal
import json
import re

import pytest
from pyspark.sql import functions as F

from flowyard.plans import clickstream as C
from flowyard.plans import trips as TR


def _click_expect(rows):
    """Brute-force decode and enrichment, row by row."""
    out = []
    for record_id, data in rows:
        try:
            obj = json.loads(base64.b64decode(data, validate=True).decode("utf-8"))
        except Exception:
            out.append((record_id, None))
            continue
        if not isinstance(obj, dict) or obj.get("browser", "") is None or obj.get("traffic_source", "") is None:
            out.append((record_id, None))
            continue
        f = {k: obj.get(k, "") for k in C.CLICK_FIELDS}
        b, s = f["browser"], f["traffic_source"]
        f["is_mobile"] = "Yes" if any(m in b for m in C.MOBILE_MARKERS) else "No"
        cat = "Direct"
        for markers, label in C.SOURCE_CATEGORIES:
            if any(m in s for m in markers):
                cat = label
                break
        f["traffic_source_category"] = cat
        out.append((record_id, f))
    return out


def _text(v):
    if v is None:
        return ""
    return json.dumps(v) if not isinstance(v, str) else v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clickstream_against_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    records = spark.read.parquet(f"{base}/click_records.parquet")
    rows = [(r.record_id, r.data) for r in records.collect()]
    expect = _click_expect(rows)
    got = C.clickstream_transform(records).collect()
    assert len(got) == len(rows)
    want_lines = []
    for (rid, f), (_, data) in zip(expect, rows):
        if f is None:
            want_lines.append((rid, "ProcessingFailed", data))
        else:
            line = ",".join('"' + _text(f[k]).replace('"', '""') + '"' for k in C.LINE_FIELDS) + "\n"
            want_lines.append((rid, "Ok", base64.b64encode(line.encode("utf-8")).decode()))
    assert sorted(map(tuple, got)) == sorted(want_lines)
    enriched = C.clickstream_enrichment(records)
    assert enriched.count() == sum(1 for _, f in expect if f is not None)
    mobile = {r.record_id: r.is_mobile for r in enriched.collect()}
    assert all(mobile[rid] == f["is_mobile"] for rid, f in expect if f is not None)


def test_clickstream_edge_cases(spark):
    # Made-up click payloads for the test: absent vs null browser, lower-case source, embedded quote.
    def enc(o):
        return base64.b64encode((o if isinstance(o, str) else json.dumps(o)).encode()).decode()
    rows = [("r1", enc({"id": 1, "user_id": 2, "browser": "x iPhone y", "traffic_source": "google",
                        "city": 'Sa"n', "state": None})),
            ("r2", enc({"id": 3, "browser": None, "traffic_source": "Bing"})),
            ("r3", enc({"id": 4, "traffic_source": "Email Newsletter"})),
            ("r4", enc("not json")), ("r5", "@@@")]
    df = spark.createDataFrame(rows, "record_id string, data string")
    e = {r.record_id: r for r in C.clickstream_enrichment(df).collect()}
    assert set(e) == {"r1", "r3"}
    assert e["r1"].is_mobile == "Yes" and e["r1"].traffic_source_category == "Direct" and e["r1"].state is None
    assert e["r3"].browser == "" and e["r3"].traffic_source_category == "Email" and e["r3"].user_id is None
    t = {r.record_id: r for r in C.clickstream_transform(df).collect()}
    line = base64.b64decode(t["r1"].data).decode()
    assert line == '"1","2","","","Sa""n","","x iPhone y","Yes","google","Direct","",""\n'
    assert t["r4"].result == "ProcessingFailed" and t["r4"].data == rows[3][1]


def test_discount_offers_against_brute_force(spark, sf001):
    records = spark.read.parquet(f"{sf001}/click_records.parquet")
    items = spark.read.parquet(f"{sf001}/order_items.parquet").toPandas()
    spend = {}
    for u, p in zip(items.user_id, items.sale_price):
        if p == p and u is not None:
            spend[u] = spend.get(u, decimal.Decimal(0)) + decimal.Decimal(str(p))
    want = []
    for r in records.collect():
        try:
            obj = json.loads(base64.b64decode(r.data, validate=True).decode())
            uid = int(str(obj["user_id"])) if isinstance(obj, dict) and re.fullmatch(r"-?\d+", str(obj.get("user_id"))) else None
        except Exception:
            uid = None
        if uid is not None and int(spend.get(uid, 0)) > 100:
            want.append((r.record_id, uid, 30))
    got = C.discount_offers_batch_from_tables(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_offer_threshold_edges(spark):
    events = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 3)], "record_id string, user_id long")
    hist = spark.createDataFrame([(1, 100.0), (2, 100.99), (3, 101.0)], "user_id long, spend double")
    got = sorted(map(tuple, C.discount_offers(events, hist).collect()))
    assert got == [("c", 3, 30), ("e", 3, 30)]


def _dec(v):
    try:
        d = decimal.Decimal(str(v).strip())
    except Exception:
        return None
    if not d.is_finite():
        return None
    return d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def _cast(v, t):
    if v is None:
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    if t == "string":
        return s
    if t == "bigint":
        return int(s.strip()) if re.fullmatch(r"[+-]?\d+", s.strip()) else None
    if t == "double":
        try:
            return float(s)
        except ValueError:
            return None
    return _dec(s)


def _replay(events):
    """Sequential brute-force replay of trip events in seq order."""
    state = {}
    for seq, stream, body in sorted(events):
        try:
            obj = json.loads(body)
        except Exception:
            continue
        if not isinstance(obj, dict) or obj.get("trip_id") is None:
            continue
        tid = obj["trip_id"] if isinstance(obj["trip_id"], str) else json.dumps(obj["trip_id"])
        if stream == "trip_start":
            if _cast(obj.get("estimated_fare_amount"), "decimal(10,2)") is None:
                continue
            row = {f: _cast(obj.get(f), t) for f, t in TR.START_FIELDS}
            row.update({f: None for f, _ in TR.END_FIELDS})
            state[tid] = row
        elif stream == "trip_end" and tid in state:
            for f, t in TR.END_FIELDS:
                if f in obj:
                    state[tid][f] = _cast(obj[f], t)
    return state


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_state_matches_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    ev = spark.read.parquet(f"{base}/trip_events.parquet")
    want = _replay([(r.seq, r.stream, r.body) for r in ev.collect()])
    got = {r.trip_id: r.asDict() for r in TR.trip_state(TR.trip_summaries(ev)).collect()}
    assert set(got) == set(want)
    cols = [f for f, _ in TR.START_FIELDS + TR.END_FIELDS]
    bad = [t for t in want if any(got[t][c] != want[t][c] for c in cols)]
    assert not bad, [(got[t], want[t]) for t in bad[:2]]


def test_trip_summaries_merge_in_any_split(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/trip_events.parquet")
    whole = TR.trip_state(TR.trip_summaries(ev))
    parts = [TR.trip_summaries(ev.where((F.col("seq") % 3) == i)) for i in range(3)]
    merged = TR.trip_state(TR.merge_summaries(parts[0].unionByName(parts[1]).unionByName(parts[2])))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))
    fares = TR.daily_fares(whole).collect()
    assert sum(r.count_trips for r in fares) == whole.where(F.col("pickup_datetime").isNotNull()).count()


def test_trip_event_counts_match_replay(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/trip_events.parquet").collect()
    starts, applied, ends, errors, seen = 0, 0, 0, 0, {}
    for r in sorted(ev, key=lambda r: r.seq):
        try:
            obj = json.loads(r.body)
        except Exception:
            obj = None
        if not isinstance(obj, dict) or obj.get("trip_id") is None:
            errors += 1
            continue
        tid = obj["trip_id"] if isinstance(obj["trip_id"], str) else json.dumps(obj["trip_id"])
        if r.stream == "trip_start":
            if _cast(obj.get("estimated_fare_amount"), "decimal(10,2)") is None:
                errors += 1
            else:
                starts += 1
                seen.setdefault(tid, r.seq)
        elif r.stream == "trip_end":
            ends += 1
            applied += tid in seen
        else:
            errors += 1
    got = TR.trip_event_counts_from_tables(spark, sf001).collect()[0]
    assert (got.applied_starts, got.applied_ends, got.skipped_ends, got.errors) == (starts, applied, ends - applied, errors)


def test_payloads_that_are_not_utf8_fail_alone(spark):
    import base64

    from flowyard.plans.clickstream import decode_records
    # Made-up payloads, one of them deliberately corrupted.
    rows = [("a", base64.b64encode(b'{"id": "1", "city": "\xff\xfe"}').decode()), ("b", base64.b64encode(b'{"id": "2"}').decode())]
    got = {r.record_id: r for r in decode_records(spark.createDataFrame(rows, "record_id string, data string")).collect()}
    assert not got["a"]._ok and got["b"]._ok and got["b"]._f_id == "2"
