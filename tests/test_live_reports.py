"""Trip reports, training frames, drift and envelopes of live logs against plain versions; all messages are made up for the test."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.operators import drift, leadtime, live
from stackwise.operators import messages as mo
from stackwise.plans import live as lp
from stackwise.streaming import jobs

EPOCH0 = 1780300800.0  # 2026-06-01 08:00:00 UTC
T0 = dt.datetime(2026, 6, 1, 8)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_time_to_trip_equals_a_plain_search(spark):
    rng = random.Random(8)
    messages = [(el, EPOCH0 + t, t, rng.choice(["TRIPPED", "OPERATIONAL"]), None) for el in "AB" for t in rng.sample(range(0, 900), 30)]
    messages.append(("C", EPOCH0 + 5, 1, "OPERATIONAL", None))  # never trips
    ticks = [(el, i, EPOCH0 + t, at(t)) for i, (el, t) in enumerate((rng.choice("ABC"), rng.randrange(-100, 1000)) for _ in range(300))]
    got = live.time_to_trip(
        spark.createDataFrame(ticks, "el string, sequence_id long, timestamp double, tick_time timestamp"),
        spark.createDataFrame(messages * 2, "el string, timestamp double, sequence_id long, status string, reason string"),
    )
    want = {}
    for el, i, t, _ in ticks:
        before = [m for m in sorted(messages, key=lambda m: m[1:3]) if m[0] == el and m[1] <= t]
        later = [m[1] for m in messages if m[0] == el and m[1] > t and m[3] == "TRIPPED"]
        if later and not (before and before[-1][3] == "TRIPPED"):
            want[el, i] = (min(later), min(later) - t)
    assert want and {(r["el"], r["sequence_id"]): (r["trip_time"], r["time_to_failure"]) for r in got.collect()} == want


def test_firings_before_a_trip(spark):
    rng = random.Random(9)
    trips = [(rng.choice("AB"), i, at(rng.randrange(0, 3000))) for i in range(40)]
    windows = [(rng.choice("AB"), rng.choice("xyz"), s) for s in rng.sample(range(-400, 3000, 4), 120)]
    firings = spark.createDataFrame([(el, f, at(s), at(s + 4)) for el, f, s in windows], "el string, fault string, window_start timestamp, window_end timestamp")
    got = live.firings_before(spark.createDataFrame(trips, "el string, sequence_id int, tick_time timestamp"), firings)
    want = {i: sorted({f for e, f, s in windows if e == el and at(s + 4) > t - dt.timedelta(seconds=300) and at(s) <= t}) for el, i, t in trips}
    assert {r["sequence_id"]: r["signatures"] for r in got.collect()} == {i: found for i, found in want.items() if found}


def test_incidents_are_the_trips_that_availability_counts(spark, trip_dir):
    incidents = lp.incident_report(spark, trip_dir).collect()
    trips = {r["el"]: r["trips"] for r in lp.availability_report(spark, trip_dir).filter("trips > 0").collect()}
    found = {}
    for r in incidents:
        found[r["el"]] = found.get(r["el"], 0) + 1
        assert r["restored_at"] is None or r["restored_at"] > r["tripped_at"]
        assert bool(r["active_faults"]) == (r["fault_seconds"] is not None)
    assert found == trips and trips


def test_live_training_frames_precede_a_trip(spark, trip_dir):
    got = lp.live_training_set(spark, trip_dir)
    assert got.filter("time_to_failure <= 0 OR will_fail_30s > will_fail_60s OR active_faults IS NULL").count() == 0
    assert got.count() == got.select("el", "sequence_id").distinct().count() > 0
    frames = lp.readings_to_frames(spark, trip_dir)
    assert got.select(*frames.columns).exceptAll(frames).count() == 0


@pytest.mark.parametrize("new", [[1.0, 2.0, 2.0, 7.0], [], [3.0]])
def test_drift_equals_the_distance_of_all_values(spark, new):
    rng = np.random.default_rng(2)
    old = np.round(rng.normal(2, 1, 500), 1).tolist() + [650.0]
    rows = [(False, v, 4.0) for v in old] + [(False, None, None)] + [(True, v, None) for v in new]
    got = {r["measure"]: r for r in drift.compared(drift.value_counts(spark.createDataFrame(rows, "is_new boolean, a double, b double"), ["a", "b"])).collect()}
    a, b = got["a"], got["b"]
    assert (a["n_recorded"], a["n_live"], b["n_recorded"], b["n_live"]) == (501, len(new), 501, 0)
    assert b["ks"] is None and b["shift"] is None and b["mean_live"] is None and b["mean_recorded"] == 4.0
    if new:
        share = lambda values, x: np.mean(np.array(values) <= x)
        assert a["ks"] == pytest.approx(max(abs(share(old, x) - share(new, x)) for x in old + new))
        assert a["shift"] == pytest.approx((np.mean(new) - np.mean(old)) / np.std(old))
    else:
        assert a["ks"] is None and a["shift"] is None


def test_an_alarm_threshold_is_chosen_by_warning_time(spark):
    """Ten runs trip at 100 s; one run never does and scores 0.3."""
    rows = [(r, "m", float(t), t / 100, 100.0) for r in range(10) for t in range(0, 100, 5)] + [(10, "m", 0.0, 0.3, None), (10, "m", 1.0, None, None)]
    got = {r["threshold"]: r for r in leadtime.threshold_outcomes(spark.createDataFrame(rows, "run_id long, model string, timestamp double, score double, trip_time double"), [0.2, 0.3, 0.97]).collect()}
    assert [(got[t]["tp"], got[t]["fp"], got[t]["fn"], got[t]["tn"]) for t in (0.2, 0.3, 0.97)] == [(10, 1, 0, 0), (10, 0, 0, 1), (0, 0, 10, 1)]
    assert [got[t]["chosen"] for t in (0.2, 0.3, 0.97)] == [True, False, False] and got[0.2]["mean_lead"] == 75.0 and got[0.97]["mean_lead"] is None


def test_envelopes_are_added_to_the_series_once(spark, tmp_path):
    def envelope(sensor, seq, value, unit="LPM", ts="2026-06-01T08:00:00Z"):
        return json.dumps({"ts": ts, "site_id": "p", "stack_id": "E", "sensor_id": sensor, "metrics": {"value": value, "unit": unit}, "quality": {"qos": 1, "status": "BAD", "seq": seq}})

    log = [(at(2), envelope("water_flow", 1, 5.0)), (at(1), envelope(" WATER_FLOW ", 1, 4.0)), (at(3), envelope("unknown", 1, 1.0, "V")), (at(3), envelope("cell_2_voltage", 2, 2.0, "V", "2026-06-02T01:00:00+02:00")), (at(4), "{"), (None, None)]
    checked = mo.validate_envelopes(spark.createDataFrame(log, "received_at timestamp, payload string"), "payload")
    path = str(tmp_path / "checked")
    checked.write.parquet(path)
    types = spark.createDataFrame([("water_flow", None), ("cell_2_voltage", 2)], "sensor string, cell int")
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    for _ in range(2):
        points = jobs.ingest_envelopes(spark.read.parquet(path), types, store, quarantine)
        stored = spark.read.schema(live.POINT_SCHEMA).parquet(store)
        rows = sorted((r["sensor"], r["cell"], r["unit"], r["value"], r["date"].day) for r in stored.collect())
        assert rows == [("cell_2_voltage", 2, "V", 2.0, 1), ("unknown", None, "V", 1.0, 1), ("water_flow", None, "L/min", 4.0, 1)]
        assert points.count() == 3 and spark.read.parquet(quarantine).select(F.explode("errors")).count() == 2


def test_edges_below_a_value_are_counted_by_binary_search(spark):
    edges = sorted([float(i // 3) for i in range(drift.VALUE_RANGES - 4)] + [0.5, 7.25, 1e9])
    values = [-1.0, 0.0, 0.5, 0.75, 7.0, 7.25, 30.0, 64.0, 65.0, 1e8, 1e9, 2e9]
    rows = spark.createDataFrame([(v, edges[:n]) for v in values for n in (1, 2, 128, len(edges))], "value double, edges array<double>")
    for row in rows.withColumn("n", drift.edges_below(F.col("edges"), F.col("value"))).collect():
        assert row["n"] == sum(e <= row["value"] for e in row["edges"])
