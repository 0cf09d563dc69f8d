"""Row-level statistics and window features against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from stackwise.operators import frames as fo
from stackwise.operators import windows as wo
from stackwise.schemas import CELLS


def _cells_row(spark, values):
    schema = ", ".join(f"{c} double" for c in CELLS)
    return spark.createDataFrame([tuple(values)], schema)


def test_cell_statistics_match_hand_values(spark):
    row = fo.cell_shape(fo.cell_spread(_cells_row(spark, [1.0, 2.0, 3.0, 4.0, 10.0]))).first()
    assert row["cell_voltage_spread"] == pytest.approx(9.0)
    assert row["cell_voltage_std"] == pytest.approx(3.535534, abs=1e-6)
    assert row["cell_voltage_skew"] == pytest.approx(1.138420, abs=1e-6)
    assert row["cell_voltage_kurt"] == pytest.approx(-0.212, abs=1e-3)


def test_equal_cells_have_no_shape(spark):
    row = fo.cell_shape(_cells_row(spark, [1.95] * 5)).first()
    assert row["cell_voltage_skew"] is None and row["cell_voltage_kurt"] is None


def test_null_cells_are_skipped(spark):
    row = fo.cell_deviation(fo.cell_spread(_cells_row(spark, [1.0, None, 3.0, None, None]))).first()
    assert row["cell_voltage_spread"] == pytest.approx(2.0)
    assert row["cell_voltage_std"] == pytest.approx(math.sqrt(2.0))
    assert row["cell_1_deviation"] == pytest.approx(-1.0)
    assert row["cell_2_deviation"] is None
    single = fo.cell_spread(_cells_row(spark, [1.0, None, None, None, None])).first()
    assert single["cell_voltage_std"] is None


def test_rolling_window_hand_values(spark):
    df = spark.createDataFrame(
        [(1, float(t), v) for t, v in enumerate([1.0, 2.0, 4.0, 8.0, 8.0])], "run_id long, timestamp double, x double"
    )
    exprs = {**wo.rolling_mean_exprs(["x"], [3]), **wo.rolling_std_exprs(["x"], [3]), **wo.rolling_slope_exprs(["x"], [3])}
    rows = wo.with_position(df).select("timestamp", *[e.alias(n) for n, e in exprs.items()]).orderBy("timestamp").collect()
    assert [round(r["x_mean_3s"], 4) for r in rows] == [1.0, 1.5, 2.3333, 4.6667, 6.6667]
    assert rows[0]["x_std_3s"] is None
    assert [round(r["x_std_3s"], 4) for r in rows[1:]] == [0.7071, 1.5275, 3.0551, 2.3094]
    assert rows[0]["x_slope_3s"] is None
    assert [round(r["x_slope_3s"], 4) for r in rows[1:]] == [1.0, 1.5, 3.0, 2.0]


def test_windows_never_cross_runs(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 5.0), (1, 1.0, 7.0), (2, 0.0, 100.0), (2, 1.0, 200.0)], "run_id long, timestamp double, x double"
    )
    out = {(r["run_id"], r["timestamp"]): r for r in wo.lag_features(df, ["x"], [1]).collect()}
    assert out[(2, 0.0)]["x_lag_1"] is None
    assert out[(2, 1.0)]["x_lag_1"] == 100.0


def test_moving_average_alarm_needs_a_full_window(spark):
    values = [1.0] * 29 + [50.0]
    df = spark.createDataFrame([(1, float(t), v) for t, v in enumerate(values)], "run_id long, timestamp double, tank_pressure double")
    alarms = [r["alarm"] for r in wo.moving_average_alarm(df).orderBy("timestamp").collect()]
    assert alarms[-1] == 1 and sum(alarms) == 1
    short = spark.createDataFrame([(1, float(t), v) for t, v in enumerate(values[1:])], "run_id long, timestamp double, tank_pressure double")
    assert sum(r["alarm"] for r in wo.moving_average_alarm(short).collect()) == 0


def test_process_metrics_guards(spark):
    df = spark.createDataFrame(
        [(2.0, 1.0, 0.065, 0.0), (None, 1.0, 0.065, 0.03), (0.0, 1.0, 0.065, 0.03)],
        "stack_voltage double, stack_current double, h2_flow_rate double, o2_flow_rate double",
    )
    rows = fo.process_metrics(df).collect()
    assert rows[0]["h2_o2_ratio"] == 0.0 and rows[0]["power"] == 2.0
    assert rows[1]["power"] is None and rows[1]["efficiency"] is None
    assert rows[2]["efficiency"] == 0.0
    assert rows[0]["efficiency_fraction"] == pytest.approx(3600 * rows[0]["efficiency"])


def test_engineer_features_width(spark, data_root):
    from stackwise.sources.tables import frames

    tables = f"{data_root}/sf0.001"
    feats = wo.engineer_features(frames(spark, tables, by_run=True))
    base = set(frames(spark, tables).columns)
    derived = [c for c in feats.columns if c not in base]
    assert len(derived) == 272
    assert feats.filter(F.col("time_since_start") < 60).count() == 0
