"""Message decoding, topic matching, fault intervals and the live-state operators."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stackwise.operators import live
from stackwise.operators import messages as mo

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)
EPOCH0 = 1780300800.0  # 2026-06-01 08:00:00 UTC


def _log(spark, rows):
    return spark.createDataFrame(rows, "received_at timestamp, topic string, payload string")


def _reading(el, sensor, t, value, seq, cell=None):
    parts = [f'"el": "{el}"', f'"sensor": "{sensor}"']
    if cell is not None:
        parts.append(f'"cell": {cell}')
    parts += [f'"timestamp": {EPOCH0 + t}', f'"value": {value}', f'"sequence_id": {seq}']
    return "{" + ", ".join(parts) + "}"


def test_decode_splits_rejects_and_reads_nan_as_null(spark):
    log = _log(
        spark,
        [
            (T0, "electrolyser/p/EL1/stack/current", _reading("EL1", "stack_current", 0, "NaN", 0)),
            (T0, "electrolyser/p/EL1/status", '{"el": "EL1", "timestamp": 1780300800.5, "status": "TRIPPED", "reason": "low_water", "sequence_id": 1}'),
            (T0, "electrolyser/p/EL1/stack/current", '{"el": "EL1", "sensor": "stack_cur'),  # truncated on purpose
            (T0, "electrolyser/p/EL1/stack/current", "[1, 2]"),
        ],
    )
    decoded, rejects = mo.decode_messages(log)
    rows = decoded.orderBy("kind").collect()
    assert [r["kind"] for r in rows] == ["reading", "status"]
    assert rows[0]["value"] is None
    assert rows[1]["reason"] == "low_water"
    assert rows[1]["ts"] == dt.datetime(2026, 6, 1, 8, 0, 0, 500000)
    assert rejects.count() == 2


@pytest.mark.parametrize(
    "topic,expected",
    [
        ("electrolyser/p/EL1/cell/1/voltage", True),
        ("electrolyser/p/EL1/cell", False),
        ("electrolyser/p/EL1/stack/current", False),
        ("Electrolyser/p/EL1/cell/1/voltage", False),
        ("electrolyser//EL1/cell/x", True),
    ],
)
def test_subscription_wildcards(spark, topic, expected):
    df = spark.createDataFrame([(topic,)], "topic string")
    assert df.select(mo.topic_matches(F.col("topic"), "electrolyser/+/+/cell/#")).first()[0] is expected


def test_parse_topics_irradiance_and_devices(spark):
    log = _log(spark, [(T0, "electrolyser/p/irradiance/2", "{}"), (T0, "electrolyser/p/EL1/cell/3/voltage", "{}"), (T0, "x", "{}")])
    rows = {r["topic"]: r for r in mo.parse_topics(log).collect()}
    irr = rows["electrolyser/p/irradiance/2"]
    assert (irr["el"], irr["channel"], irr["suffix"]) == (None, 2, "irradiance")
    dev = rows["electrolyser/p/EL1/cell/3/voltage"]
    assert (dev["el"], dev["suffix"], dev["plant"]) == ("EL1", "cell/3/voltage", "p")
    assert rows["x"]["plant"] is None and rows["x"]["suffix"] is None


def test_fault_intervals_expand_plant_and_ignore_repeats(spark):
    devices = spark.createDataFrame([("EL1", "p", 1), ("EL2", "p", 2)], "electrolyser_id string, plant_id string, irradiance_channel int")
    faults = spark.createDataFrame([("pump_failure",), ("loose_bolt",)], "fault_name string")
    cmds = spark.createDataFrame(
        [
            (T0, "EL1", "pump_failure", True),
            (T0 + dt.timedelta(seconds=5), "EL1", "pump_failure", True),  # repeat of the current state
            (T0 + dt.timedelta(seconds=9), "EL1", "pump_failure", False),
            (T0 + dt.timedelta(seconds=3), "PLANT", "loose_bolt", True),
            (T0, "EL9", "pump_failure", True),  # unknown device
            (T0, "EL1", "no_such_fault", True),
        ],
        "time timestamp, el string, fault string, active boolean",
    )
    out = {(r["el"], r["fault"]): (r["start_time"], r["end_time"]) for r in live.fault_intervals(cmds, devices, faults).collect()}
    assert out == {
        ("EL1", "pump_failure"): (T0, T0 + dt.timedelta(seconds=9)),
        ("EL1", "loose_bolt"): (T0 + dt.timedelta(seconds=3), None),
        ("EL2", "loose_bolt"): (T0 + dt.timedelta(seconds=3), None),
    }


def test_arrival_watermark_drops_only_rows_behind_it(spark):
    rows = spark.createDataFrame(
        [
            (T0, T0),
            (T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=30)),
            (T0 + dt.timedelta(minutes=31), T0 + dt.timedelta(minutes=25)),  # 5 minutes late: kept
            (T0 + dt.timedelta(minutes=32), T0 + dt.timedelta(minutes=2)),  # 28 minutes late: dropped
        ],
        "received_at timestamp, ts timestamp",
    )
    kept = sorted(r["ts"] for r in live.arrival_watermark(rows).collect())
    assert kept == [T0, T0 + dt.timedelta(minutes=25), T0 + dt.timedelta(minutes=30)]


def test_arrival_watermark_equals_a_plain_running_maximum(spark):
    """Made-up arrivals over three days, with ties in arrival and rows hours late."""
    rng = random.Random(3)
    arrivals = sorted(rng.choice(range(0, 3 * 86_400, 40)) + rng.choice([0, 0.25, 0.5]) for _ in range(600))
    rows = [(i, at, at - rng.choice([0, 5, 599, 601, 9000])) for i, at in enumerate(arrivals)]
    want = {i for i, at, event in rows if event >= max((e for _, a, e in rows if a < at), default=event) - 600}
    log = [(i, T0 + dt.timedelta(seconds=at), T0 + dt.timedelta(seconds=event)) for i, at, event in rows]
    kept = live.arrival_watermark(spark.createDataFrame(log, "id int, received_at timestamp, ts timestamp"))
    assert {r["id"] for r in kept.collect()} == want and len(want) < len(rows)


def test_payloads_are_parsed_once_and_rows_move_once_for_the_watermark(spark, capsys):
    log = spark.createDataFrame([(T0, "t", "{}")], "received_at timestamp, topic string, payload string")
    mo.readings(log).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
    live.arrival_watermark(log.withColumn("ts", F.col("received_at"))).explain()
    # only the scan within a bucket needs the rows, so no shuffle is asked for besides
    assert "REPARTITION" not in capsys.readouterr().out


def test_gaps_match_a_plain_lead(spark):
    times = [0, 1, 2, 9, 10, 59, 61, 70, 125, 126, 300]
    df = spark.createDataFrame([("EL1", T0 + dt.timedelta(seconds=s)) for s in times], "el string, ts timestamp")
    got = sorted((r["gap_start"], r["seconds"]) for r in live.consecutive_gaps(df, "el", "ts", 4.0, bucket_seconds=60).collect())
    want = sorted((T0 + dt.timedelta(seconds=a), float(b - a)) for a, b in zip(times, times[1:]) if b - a > 4)
    assert got == want


def test_asof_latest_matches_brute_force(spark):
    right = spark.createDataFrame(
        [("p", 1, T0 + dt.timedelta(seconds=s), float(s)) for s in (0, 50, 130, 250)], "plant string, channel int, ts timestamp, value double"
    )
    left = spark.createDataFrame(
        [("p", 1, T0 + dt.timedelta(seconds=s), s) for s in (-5, 0, 49, 50, 200, 400)], "plant string, channel int, t timestamp, id int"
    )
    out = live.asof_latest(left, right, ["plant", "channel"], "t", F.struct("ts", "value"), bucket_seconds=60, right_time="ts")
    got = {r["id"]: (r["asof"]["value"] if r["asof"] else None) for r in out.collect()}
    assert got == {-5: None, 0: 0.0, 49: 0.0, 50: 50.0, 200: 130.0, 400: 250.0}


def test_device_state_and_health(spark):
    log = _log(
        spark,
        [
            (T0, "electrolyser/p/EL1/cell/1/voltage", _reading("EL1", "cell_1_voltage", 0, 2.5, 0, cell=1)),
            (T0, "electrolyser/p/EL1/cell/1/voltage", _reading("EL1", "cell_1_voltage", 1, 1.9, 1, cell=1)),
            (T0, "electrolyser/p/EL1/stack/current", _reading("EL1", "stack_current", 1, 1.8, 1)),
            (T0, "electrolyser/p/EL1/tank/pressure", _reading("EL1", "tank_pressure", 1, 50.0, 1)),
        ],
    )
    state = live.device_state(mo.readings(log))
    health = live.unit_health(state).first()
    assert health["running"] is True and health["fault"] is True and health["tank_fill_pct"] == 100.0
    bands = {r["cell"]: r["band"] for r in live.cell_bands(state).collect()}
    assert bands[1] == "ok" and bands[2] == "error"


def test_validate_envelopes_lists_missing_and_mistyped_fields(spark):
    good = '{"ts": "2026-06-01T10:37:24.115Z", "site_id": "p", "stack_id": "EL1", "sensor_id": " CELL_1 ", "metrics": {"value": 1.95, "unit": "V"}, "quality": {"qos": 1, "status": "OK", "seq": 7}}'
    # Envelopes below are made up for the test, each broken in one way.
    rows = [
        (T0, "gateway/p/telemetry", good),
        (T0, "gateway/p/telemetry", good.replace('"2026-06-01T10:37:24.115Z"', '"yesterday"')),
        (T0, "gateway/p/telemetry", good.replace("1.95", '"1.95"')),
        (T0, "gateway/p/telemetry", good.replace(', "quality": {"qos": 1, "status": "OK", "seq": 7}', "")),
        (T0, "gateway/p/telemetry", good[:40]),
        (T0, "gateway/p/telemetry", good.replace('"site_id": "p"', '"site_id": 7').replace('"V"', '{"a": 1}').replace("1.95", '"NaN"')),
        (T0, "gateway/p/telemetry", good + " and more"),
    ]
    out = mo.validate_envelopes(_log(spark, rows)).collect()
    assert out[0]["valid"] and out[0]["sensor_id"] == " CELL_1 " and out[0]["seq"] == 7
    assert out[1]["errors"] == ["ts"] and out[1]["ts"] is None
    assert out[2]["errors"] == ["metrics.value"] and out[2]["value"] is None
    assert out[3]["errors"] == ["quality.qos", "quality.status", "quality.seq"]
    assert out[4]["errors"] == ["payload"] and out[4]["site_id"] is None
    assert out[5]["errors"] == ["site_id", "metrics.value", "metrics.unit"] and out[5]["site_id"] is None
    assert out[6]["errors"] == ["payload"]


def test_readings_need_the_right_json_types(spark):
    """Messages made up for the test; only the first two are readings."""
    message = '{"el": %s, "sensor": %s, "timestamp": %s, "value": %s, "sequence_id": %s}'
    payloads = [
        message % ('"a"', '"s"', 1.5, 2.1, 3),
        " " + message % ('"a"', '"s"', 1.5, "NaN", 3) + "\n",
        message % (5, '"s"', 1.5, 2, 3),
        message % ('"a"', '{"x": 1}', 1.5, 2, 3),
        message % ('"a"', '"s"', 1.5, '"NaN"', 3),
        message % ('"a"', '"s"', '"NaN"', 2, 3),
        message % ('"a"', '"s"', 1.5, 2, '"3"'),
        message % ('"a"', '"s"', 1.5, 2, 3) + " more",
        message % ('"a"', '"s"', 1.5, 2, 3) + "] }",
        message % ('"a"', '"s"', 1.5, 2, 3) + "," + message % ('"a"', '"s"', 1.5, 2, 3),
        (message % ('"a"', '"s"', 1.5, 2, 3))[:-1],
        None,
    ]
    log = spark.createDataFrame([(p,) for p in payloads], "payload string").selectExpr("current_timestamp() AS received_at", "'t' AS topic", "payload")
    assert sorted(((r["value"], r["ts"].timestamp()) for r in mo.readings(log).collect()), key=str) == [(2.1, 1.5), (None, 1.5)]
