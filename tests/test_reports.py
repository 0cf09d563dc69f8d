"""Reports over live telemetry and recorded frames against plain versions; all messages are made up for the test."""

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.operators import live
from stackwise.operators import metrics
from stackwise.plans import frames as fp
from stackwise.plans import live as lp

EPOCH0 = 1780300800.0  # 2026-06-01 08:00:00 UTC
T0 = dt.datetime(2026, 6, 1, 8)


def test_production_holds_values_until_the_next_close_tick(spark):
    """Ticks across an hour edge, a silence, two ticks at one time, and a missing current."""
    hour = EPOCH0 + 3600
    ticks = [("A", 1, hour - 3, 6.0, 2.0), ("A", 2, hour - 1, 6.0, 2.0), ("A", 3, hour + 1, 3.0, 1.0), ("A", 4, hour + 6, 9.0, 9.0), ("A", 5, hour + 6, 1.0, None), ("A", 6, hour + 8, 1.0, 1.0), ("B", 1, hour + 100, 1.0, 1.0)]
    df = spark.createDataFrame([(el, seq, t, h2, amps, 10.0, "p") for el, seq, t, h2, amps in ticks], "el string, sequence_id long, timestamp double, h2_flow_rate double, stack_current double, stack_voltage double, plant string")
    got = {r["hour"]: r for r in live.production(df).collect()}
    kg = lambda *held: sum(h2 / 60 * 0.001 * 0.08988 * d for h2, d in held)
    first, second = got[T0], got[T0 + dt.timedelta(hours=1)]
    assert (first["devices"], second["devices"]) == (1, 2)
    assert first["h2_kg"] == pytest.approx(kg((6.0, 2), (6.0, 2))) and second["h2_kg"] == pytest.approx(kg((1.0, 2)))
    assert first["energy_kwh"] == pytest.approx(2 * 10 * 4 / 3.6e6) and second["energy_kwh"] == 0 and second["efficiency"] is None
    assert first["efficiency"] == pytest.approx(39.4 * first["h2_kg"] / first["energy_kwh"])


def test_availability_equals_a_plain_count(spark):
    rng = random.Random(4)
    rows = [("solo", EPOCH0, 1, "TRIPPED", None)]
    for el in "AB":
        for seq in range(200):
            row = (el, EPOCH0 + seq * rng.choice([1, 1, 90]), seq, rng.choice(["TRIPPED", "OPERATIONAL", "tripped"]), rng.choice(["low_water", "over_pressure", None]))
            rows += [row] * rng.choice([1, 1, 2])
            if rng.random() < 0.1:  # a copy that disagrees
                rows.append((*row[:3], "TRIPPED", "disputed"))
    got = {r["el"]: r for r in live.availability(spark.createDataFrame(rows, "el string, timestamp double, sequence_id long, status string, reason string")).collect()}
    assert set(got) == {"A", "B", "solo"}
    for el, r in got.items():
        messages = collections.defaultdict(list)
        for _, t, seq, status, reason in (row for row in rows if row[0] == el):
            messages[t, seq].append((status == "TRIPPED", reason))
        timeline = [(t, any(d for d, _ in copies)) for (t, _), copies in sorted(messages.items())]
        held = {True: 0.0, False: 0.0}
        for (t, down), (then, _) in zip(timeline, timeline[1:]):
            held[down] += then - t
        assert r["trips"] == sum(down and (i == 0 or not timeline[i - 1][1]) for i, (_, down) in enumerate(timeline))
        assert (r["up_seconds"], r["down_seconds"]) == pytest.approx((held[False], held[True]))
        assert r["reasons"] == sorted({reason for copies in messages.values() for down, reason in copies if down and reason})
        assert r["up_seconds"] + r["down_seconds"] == pytest.approx((r["last_seen"] - r["first_seen"]).total_seconds())
    assert got["solo"]["availability"] is None and got["solo"]["reasons"] == []


def test_faults_are_found_across_bucket_edges(spark):
    rng = random.Random(6)
    at = lambda s: T0 + dt.timedelta(seconds=s)
    spans = [(rng.choice("AB"), rng.choice("xyz"), s, rng.choice([None, s + rng.randrange(1, 400)])) for s in rng.sample(range(-500, 900), 25)]
    ticks = [(el, i, at(rng.randrange(0, 800))) for i, el in enumerate("AABBC" * 30)]
    intervals = spark.createDataFrame([(el, f, at(s), None if e is None else at(e)) for el, f, s, e in spans], "el string, fault string, start_time timestamp, end_time timestamp")
    got = live.label_active_faults(spark.createDataFrame(ticks, "el string, sequence_id int, tick_time timestamp"), intervals, bucket_seconds=60)
    want = {(el, i): sorted({f for e, f, s, end in spans if e == el and at(s) <= t and (end is None or t < at(end))}) for el, i, t in ticks}
    assert {(r["el"], r["sequence_id"]): r["active_faults"] for r in got.collect()} == want


@pytest.mark.parametrize("values", [[1, 2, 4, 10], [7.0] * 500 + [1.0], list(range(1000)), [5.0], [0.0, 1e300] * 200 + [float("inf")] * 50])
def test_exact_quantile(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(3)
    for q in (0.0, 0.3, 0.75, 1.0):
        want = max(values) if q == 1 else np.quantile(np.array(values, float), q)
        assert metrics.exact_quantile(df, "v", q, few=20) == pytest.approx(want)
    assert metrics.exact_quantile(df.filter("v IS NULL"), "v", 0.5) is None


def test_late_readings_complete_the_stored_ones(spark, small_dir):
    key = ["el", "sensor", "ts", "sequence_id"]
    stored, late = (sorted(map(tuple, job(spark, small_dir).select(*key).collect())) for job in (lp.ingest_telemetry, lp.backfill_late_readings))
    every = lp.all_readings(spark, small_dir).join(spark.read.parquet(f"{small_dir}/sensor_types.parquet").select("sensor"), "sensor")
    assert late and sorted(stored + late) == sorted(map(tuple, every.select(*key).distinct().collect()))


def test_recorded_and_live_frames_in_one_table(spark, small_dir):
    got = lp.union_runs(spark, small_dir)
    recorded = spark.read.parquet(f"{small_dir}/stack_frames.parquet")
    assert got.count() == recorded.count() + lp.readings_to_frames(spark, small_dir).count()
    assert got.filter(" OR ".join(f"isnan({c})" for c in lp.UNION_MEASURES)).count() == 0
    assert {r[0] for r in got.filter("source = 'live'").groupBy("run").agg(F.min("timestamp")).select("min(timestamp)").collect()} == {0.0}


def test_frames_come_back_in_order(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/stack_frames.parquet")
    got = [str(r) for r in fp.order_frames(spark, small_dir).collect()]
    assert sorted(got) == sorted(str(r) for r in source.collect())
    keys = [(r["run_id"], r["timestamp"]) for r in fp.order_frames(spark, small_dir).select("run_id", "timestamp").collect()]
    assert keys == sorted(keys)
