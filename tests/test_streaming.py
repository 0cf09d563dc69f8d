"""Streaming jobs on a file source: results equal the batch forms, and a restart
from the checkpoint neither loses nor repeats rows."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from stackwise.models.training import BoostedParams, fit_trip_model, save_model
from stackwise.operators import forecast, live
from stackwise.operators import messages as mo
from stackwise.schemas import MEASURES
from stackwise.streaming import jobs

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)
EPOCH0 = 1780300800.0
NOW = {"availableNow": True}


def _payload(el, sensor, t, value, seq):
    # Readings made up for the test.
    return json.dumps({"el": el, "sensor": sensor, "timestamp": EPOCH0 + t, "value": value, "sequence_id": seq})


def _rows(seconds, el="EL1", offset=0.0):
    out = []
    for s in seconds:
        for sensor, topic, value in (
            ("stack_current", "stack/current", 1.8 + s / 100),
            ("tank_pressure", "tank/pressure", 1.0 + s / 10),
            ("water_flow", "water_flow", 1.2 if s < 20 else 0.3),
        ):
            received = T0 + dt.timedelta(seconds=s + offset)
            out.append((received, f"electrolyser/p/{el}/{topic}", _payload(el, sensor, s, value, s)))
    return out


def _drop_file(spark, folder, rows):
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, topic string, payload string")
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_dedupe_stream_equals_batch_and_survives_restart(spark, work):
    src, sink, ckpt = f"{work}/log", f"{work}/out", f"{work}/ckpt"
    first = _rows(range(0, 10))
    _drop_file(spark, src, first + first[:4])  # the first four delivered twice
    jobs.dedupe_readings(jobs.read_broker_stream(spark, src), sink, ckpt, NOW).awaitTermination()
    second = _rows(range(10, 15)) + first[4:6]  # later rows plus two redeliveries
    _drop_file(spark, src, second)
    jobs.dedupe_readings(jobs.read_broker_stream(spark, src), sink, ckpt, NOW).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select(*jobs.READING_KEY).distinct().count() == 15 * 3
    log = spark.createDataFrame(first + first[:4] + second, "received_at timestamp, topic string, payload string")
    want = mo.dedupe_readings(live.arrival_watermark(mo.readings(log))).select(*jobs.READING_KEY)
    assert sorted(map(tuple, got.select(*jobs.READING_KEY).collect())) == sorted(map(tuple, want.collect()))


def test_window_history_stream_emits_closed_windows_like_batch(spark, work):
    src, sink, ckpt = f"{work}/log", f"{work}/out", f"{work}/ckpt"
    rows = _rows(range(0, 40)) + _rows(range(700, 703))  # the late ticks push the watermark past the first 40 s
    _drop_file(spark, src, rows[: len(rows) // 2])
    jobs.window_history(jobs.read_broker_stream(spark, src), sink, ckpt, NOW).awaitTermination()
    _drop_file(spark, src, rows[len(rows) // 2 :])
    jobs.window_history(jobs.read_broker_stream(spark, src), sink, ckpt, NOW).awaitTermination()
    jobs.window_history(jobs.read_broker_stream(spark, src), sink, ckpt, NOW).awaitTermination()
    got = spark.read.parquet(sink)
    log = spark.createDataFrame(rows, "received_at timestamp, topic string, payload string")
    batch = live.window_history(mo.dedupe_readings(live.arrival_watermark(mo.readings(log))))
    closed = batch.filter(F.col("window_end") <= F.lit(T0 + dt.timedelta(seconds=600)))
    cols = ["el", "sensor", "window_start", "latest", "max_value", "n"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, closed.select(*cols).collect()))
    assert closed.count() == 10 * 3


def test_a_keyed_table_holds_changes_until_they_are_merged(spark, work):
    table = jobs.KeyedTable(f"{work}/t", "k int, v int", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), merge_every=2)
    assert table.read(spark).collect() == []
    for epoch, rows in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(1, 3)], [(3, 1)], [(1, 4)]]):
        table.write(spark.createDataFrame(rows, table.schema), epoch)
        table.write(spark.createDataFrame(rows, table.schema), epoch)  # repeated after a failure
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 4), (2, 1), (3, 1)]
    assert spark.read.parquet(f"{work}/t/changed-{4:012d}").count() == 1
    assert sorted(os.listdir(f"{work}/t")) == [f"changed-{2:012d}", f"changed-{3:012d}", f"changed-{4:012d}", f"merged-{1:012d}", f"merged-{3:012d}"]


def test_device_snapshot_stream_equals_the_batch_form(spark, work):
    devices = spark.createDataFrame([("EL1", "p", 1), ("EL2", "p", 2)], "electrolyser_id string, plant_id string, irradiance_channel int")
    sun = [(T0 + dt.timedelta(seconds=s), "electrolyser/p/irradiance/1", _payload("PLANT", "irradiance_1", s, 500.0 + s, s)) for s in range(20)]
    batches = [_rows(range(0, 12)) + sun[:12], _rows(range(5, 9), "EL2") + sun[12:]]
    for rows in batches:
        _drop_file(spark, f"{work}/log", rows)
        jobs.device_snapshot(jobs.read_broker_stream(spark, f"{work}/log"), f"{work}/state", f"{work}/c", NOW).awaitTermination()
    log = spark.createDataFrame(batches[0] + batches[1], "received_at timestamp, topic string, payload string")
    want = sorted(map(str, live.device_snapshot(mo.readings(log), devices).collect()))
    assert sorted(map(str, jobs.read_device_snapshot(spark, f"{work}/state", devices).collect())) == want
    # the second micro-batch wrote the sensors that it changed, not the first device's
    changed = [n for n in sorted(os.listdir(f"{work}/state")) if spark.read.parquet(f"{work}/state/{n}").count()]
    assert {r["el"] for r in spark.read.parquet(f"{work}/state/{changed[-1]}").collect()} == {"EL2", "PLANT"}


def test_latest_and_trip_state_tables_merge_across_batches(spark, work):
    src = f"{work}/log"
    _drop_file(spark, src, _rows(range(0, 12)))
    jobs.latest_readings(jobs.read_broker_stream(spark, src), f"{work}/latest", f"{work}/c1", NOW).awaitTermination()
    jobs.stream_trips(jobs.read_broker_stream(spark, src), f"{work}/trips", f"{work}/c2", NOW).awaitTermination()
    _drop_file(spark, src, _rows(range(12, 30)) + _rows(range(700, 702)))  # the last ticks move the watermark on
    jobs.latest_readings(jobs.read_broker_stream(spark, src), f"{work}/latest", f"{work}/c1", NOW).awaitTermination()
    jobs.stream_trips(jobs.read_broker_stream(spark, src), f"{work}/trips", f"{work}/c2", NOW).awaitTermination()
    latest = {r["topic"]: r["value"] for r in jobs.read_latest_readings(spark, f"{work}/latest").collect()}
    assert latest["electrolyser/p/EL1/stack/current"] == pytest.approx(1.8 + 701 / 100)
    trips = jobs.read_trips(spark, f"{work}/trips").collect()
    assert len(trips) == 1
    # Water falls below 0.5 from second 20; the ticks at 700 s stay open until a later watermark.
    assert trips[0]["reason"] == "low_water"
    assert trips[0]["tripped_at"] == T0 + dt.timedelta(seconds=20)


def test_active_faults_stream_matches_batch(spark, work):
    devices = spark.createDataFrame([("EL1", "p", 1), ("EL2", "p", 1)], "electrolyser_id string, plant_id string, irradiance_channel int")
    faults = spark.createDataFrame([("pump_failure",), ("loose_bolt",)], "fault_name string")
    cmds1 = [
        (T0, "electrolyser/control/faults", '{"el": "EL1", "fault": "pump_failure"}'),
        (T0 + dt.timedelta(seconds=2), "electrolyser/control/faults", '{"el": "PLANT", "fault": "loose_bolt", "active": true}'),
    ]
    cmds2 = [
        (T0 + dt.timedelta(seconds=5), "electrolyser/control/faults", '{"el": "EL1", "fault": "pump_failure", "active": true}'),
        (T0 + dt.timedelta(seconds=6), "electrolyser/control/faults", '{"el": "EL2", "fault": "loose_bolt", "active": false}'),
        (T0 + dt.timedelta(seconds=7), "electrolyser/control/faults", '{"el": "EL1", "fault": "pump'),
    ]
    src, table, ckpt = f"{work}/cmds", f"{work}/faults", f"{work}/ckpt"
    for batch in (cmds1, cmds2):
        _drop_file(spark, src, batch)
        jobs.active_faults(jobs.read_broker_stream(spark, src), devices, faults, table, ckpt, NOW).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_active_faults(spark, table).collect())
    log = spark.createDataFrame(cmds1 + cmds2, "received_at timestamp, topic string, payload string")
    want = live.fault_intervals(mo.control_commands(log), devices, faults, inactive_first=False).filter(F.col("end_time").isNull())
    assert got == sorted(tuple(r) for r in want.select("el", "fault", F.col("start_time").alias("since")).collect())
    assert ("EL1", "pump_failure", T0) in got


def test_ingest_partitions_by_date_and_quarantines_with_reason(spark, work):
    src = f"{work}/log"
    bad = [
        (T0, "electrolyser/p/EL1/stack/current", '{"el": "EL1", "sens'),
        (T0, "electrolyser/p/EL1/mystery", _payload("EL1", "mystery", 0, 1.0, 0)),
    ]
    _drop_file(spark, src, _rows(range(0, 5)) + bad)
    catalog = spark.createDataFrame(
        [("stack_current", None, "A"), ("tank_pressure", None, "bar"), ("water_flow", None, "L/min")], "sensor string, cell int, unit string"
    )
    main, side = jobs.ingest_telemetry(jobs.read_broker_stream(spark, src), catalog, f"{work}/points", f"{work}/quarantine", f"{work}/ckpt", NOW)
    main.awaitTermination()
    side.awaitTermination()
    points = spark.read.parquet(f"{work}/points")
    assert points.count() == 15
    assert {r["date"] for r in points.select("date").distinct().collect()} == {dt.date(2026, 6, 1)}
    assert any(os.path.basename(p).startswith("date=") for p in os.listdir(f"{work}/points"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect())
    assert reasons == ["not a JSON object", "unknown sensor"]


def test_late_readings_are_added_to_the_store_once(spark, work):
    catalog = spark.createDataFrame(
        [("stack_current", None, "A"), ("tank_pressure", None, "bar"), ("water_flow", None, "L/min")], "sensor string, cell int, unit string"
    )
    late = _rows([86_400 - 28_800], offset=5000)  # of the next day
    early = _rows(range(0, 5))
    _drop_file(spark, f"{work}/log", early)
    for query in jobs.ingest_telemetry(jobs.read_broker_stream(spark, f"{work}/log"), catalog, f"{work}/points", f"{work}/bad", f"{work}/ckpt", NOW):
        query.awaitTermination()
    log = spark.createDataFrame(early + late + late, "received_at timestamp, topic string, payload string")
    for _ in range(2):
        jobs.backfill_late_readings(log, catalog, f"{work}/points", f"{work}/late")
        series = jobs.read_series(spark, f"{work}/points", f"{work}/late")
        assert series.count() == 18
    assert spark.read.parquet(f"{work}/late").filter("date = '2026-06-02'").count() == 3


def test_forecast_keeps_first_warnings_across_a_restart(spark, work):
    rng = random.Random(8)
    frames = [(*[rng.random() for _ in MEASURES[:-1]], float(light), int(light > 500)) for light in range(0, 1000, 10)]
    train = spark.createDataFrame(frames, ", ".join(f"{m} double" for m in MEASURES) + ", y int")
    assert MEASURES[-1] == "irradiance"
    model = fit_trip_model(train, MEASURES, params=BoostedParams(trees=1, depth=1))
    save_model(model, f"{work}/model")

    devices = spark.createDataFrame([("EL1", "p", 1), ("EL2", "p", 2)], "electrolyser_id string, plant_id string, irradiance_channel int")
    light = lambda s: (T0 + dt.timedelta(seconds=s), "electrolyser/p/irradiance/1", _payload("PLANT", "irradiance_1", s, 900.0 if s >= 8 else 100.0, s))
    status = lambda s, el, text: (T0 + dt.timedelta(seconds=s), f"electrolyser/p/{el}/status", json.dumps({"el": el, "timestamp": EPOCH0 + s, "status": text, "sequence_id": s}))
    batches = [
        _rows(range(0, 12)) + [light(s) for s in (0, 4, 8)] + [status(5, "EL2", "TRIPPED")],
        _rows(range(12, 30)) + _rows(range(14, 20), "EL2") + [status(20, "EL1", "OPERATIONAL"), status(25, "EL1", "TRIPPED"), status(26, "EL1", "TRIPPED")],
        _rows([2000]),  # moves the watermark past all others
    ]
    for rows in batches:
        _drop_file(spark, f"{work}/log", rows)
        jobs.forecast_live_trips(jobs.read_broker_stream(spark, f"{work}/log"), devices, f"{work}/model", f"{work}/table", f"{work}/ckpt", NOW).awaitTermination()
    got = {r["el"]: r for r in jobs.read_forecast(spark, f"{work}/table").collect()}
    log = spark.createDataFrame(batches[0] + batches[1], "received_at timestamp, topic string, payload string")
    messages = mo.device_messages(log)
    want = forecast.forecast(forecast.device_outlooks(messages, devices, model, forecast.irradiance(messages)))
    assert got == {r["el"]: r for r in want.collect()}
    assert tuple(got["EL1"])[1:] == (30, 22, T0 + dt.timedelta(seconds=8), T0 + dt.timedelta(seconds=25), 17.0)
    assert got["EL2"]["n_ticks"] == 6 and got["EL2"]["tripped_at"] == T0 + dt.timedelta(seconds=5)
