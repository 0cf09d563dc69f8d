"""Fault signature rules, silences and the scorecard on a small broker log; all messages are made up for the test."""

import datetime as dt
import json

import pytest

from stackwise.operators import messages as mo

EPOCH0 = 1780300800.0  # 2026-06-01 08:00:00 UTC
T0 = dt.datetime(2026, 6, 1, 8)

HEALTHY = {
    "cell_1_voltage": 1.9, "cell_3_voltage": 1.9, "cell_5_voltage": 1.9, "h2_flow_rate": 2.0, "o2_flow_rate": 1.0,
    "water_flow": 5.0, "stack_current": 200.0, "stack_temperature": 60.0,
}

# device: readings that differ from the healthy ones, rules that must fire
CASES = {
    "healthy": ({}, set()),
    "pinhole": ({"cell_1_voltage": 2.1, "cell_3_voltage": 1.7}, {"membrane_pinhole"}),
    "rich": ({"h2_flow_rate": 2.3}, {"gas_crossover"}),
    "lean": ({"h2_flow_rate": 1.8}, {"gas_crossover"}),
    "no_h2_reading": ({"h2_flow_rate": None}, set()),
    "flooded": ({"cell_1_voltage": 1.4, "cell_3_voltage": 1.4}, {"cell_flooding"}),
    "dry": ({"cell_1_voltage": 2.3, "cell_3_voltage": 2.3}, {"cell_dryout"}),
    "pump": ({"water_flow": 0.05}, {"pump_failure"}),
    "dcdc": ({"stack_current": 0.0}, {"dcdc_failure"}),
    "sun": ({"stack_current": 650.0}, {"solar_transient"}),
    "drift": ({"cell_5_voltage": 0.0}, {"voltage_sensor_drift"}),
    "cold": ({"stack_temperature": 0.0}, {"temp_sensor_failure"}),
    "bolt": ({"stack_current": 1.0}, {"loose_bolt"}),
    "blocked": ({"o2_flow_rate": 0.05, "h2_flow_rate": 0.1}, {"o2_blockage"}),
    "level": ({"tank_pressure": 20.0}, {"level_sensor"}),
    "pressure": ({"tank_pressure": 36.0}, {"level_sensor", "over_pressure"}),
}


def message(el, sensor, second, value):
    payload = {"el": el, "sensor": sensor, "timestamp": EPOCH0 + second, "value": value, "sequence_id": int(second)}
    topic = f"electrolyser/p/irradiance/{sensor[-1]}" if el == "PLANT" else f"electrolyser/p/{el}/{sensor}"
    return T0 + dt.timedelta(seconds=second), topic, json.dumps(payload)


def test_frames_become_the_messages_of_their_sensors(spark):
    sensors = ["cell_1_voltage", "cell_2_voltage", "cell_3_voltage", "cell_4_voltage", "cell_5_voltage", "stack_current", "stack_temperature",
               "stack_pressure", "h2_flow_rate", "o2_flow_rate", "tank_pressure", "water_flow"]
    catalog = [(s, int(s[5]) if s.startswith("cell") else None, "u", f"x/{s}", 2, False) for s in sensors] + [("irradiance_1", None, "W/m2", "irradiance", 1, True)]
    values = {s: 1.125 + i for i, s in enumerate(sensors)} | {"stack_current": None}
    frames = spark.createDataFrame([(7, 3.5, el, *values.values()) for el in ("A", "unregistered")], "run_id long, timestamp double, electrolyser_id string, " + ", ".join(f"{s} double" for s in sensors))
    devices = spark.createDataFrame([("A", "north"), ("B", "north")], "electrolyser_id string, plant_id string")
    types = spark.createDataFrame(catalog, "sensor string, cell int, unit string, topic_suffix string, decimals int, plant_level boolean")
    got = {r["sensor"]: r for r in mo.frames_to_messages(frames, types, devices).collect()}
    assert set(got) == set(sensors)
    for i, s in enumerate(sensors):
        payload = {"el": "A", "sensor": s, "unit": "u", "timestamp": 3.5, "sequence_id": 3}
        payload |= {"cell": i + 1} if s.startswith("cell") else {}
        payload |= {"value": round(i + 1.13, 2)} if s != "stack_current" else {}
        assert json.loads(got[s]["payload"]) == payload and got[s]["topic"] == f"electrolyser/north/A/x/{s}"


def test_status_messages_carry_the_reason_only_when_tripped(spark):
    frames = spark.createDataFrame([(1, 0.0, "A", 0, None), (1, 1.9, "A", 1, "low_water"), (1, 2.0, "A", 0, "low_water")], "run_id long, timestamp double, electrolyser_id string, is_tripped int, trip_reason string")
    devices = spark.createDataFrame([("A", "north")], "electrolyser_id string, plant_id string")
    got = [json.loads(r["payload"]) for r in mo.status_messages(frames, devices).orderBy("timestamp").collect()]
    running = {"el": "A", "status": "OPERATIONAL"}
    assert got == [
        {**running, "timestamp": 0.0, "sequence_id": 0},
        {"el": "A", "status": "TRIPPED", "reason": "low_water", "timestamp": 1.9, "sequence_id": 1},
        {**running, "timestamp": 2.0, "sequence_id": 2},
    ]
