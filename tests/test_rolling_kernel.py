"""The chunked run-window kernels give the same features as plain Spark windows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.operators import windows as wo
from stackwise.sources.tables import frames


def _assert_same(fast, slow):
    assert fast.columns == slow.columns
    a = fast.toPandas().sort_values(["run_id", "timestamp"]).reset_index(drop=True)
    b = slow.toPandas().sort_values(["run_id", "timestamp"]).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
            assert (np.isnan(x) == np.isnan(y)).all(), c
            ok = ~np.isnan(x)
            assert np.allclose(x[ok], y[ok], rtol=1e-7, atol=1e-9), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


def test_kernel_equals_windows_on_dirty_rows_across_chunk_edges(spark, data_root):
    df = frames(spark, f"{data_root}/sf0.001", by_run=True)
    _assert_same(wo.engineer_features(df, chunk_rows=64), wo.engineer_features_windowed(df))


def test_kernel_handles_nulls_and_short_runs(spark):
    rows = [(1, float(t), None if t % 4 == 1 else float(t * t)) for t in range(25)] + [(2, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "run_id long, timestamp double, x double")
    from stackwise.operators import rolling

    fast = rolling.run_window_features(df, ["x"], (3, 10), rolling.STATS, (1, 5), chunk_rows=12).drop("_pos")
    staged = wo.with_position(df)
    exprs = {}
    for n in (3, 10):
        w = wo.trailing(n)
        exprs[f"x_mean_{n}s"] = F.avg("x").over(w)
        exprs[f"x_std_{n}s"] = F.stddev_samp("x").over(w)
        exprs[f"x_min_{n}s"] = F.min("x").over(w)
        exprs[f"x_max_{n}s"] = F.max("x").over(w)
        exprs[f"x_slope_{n}s"] = F.regr_slope(F.col("x"), F.col(wo.POSITION)).over(w)
    exprs.update(wo.lag_exprs(["x"], (1, 5)))
    slow = staged.select("run_id", "timestamp", *[e.alias(k) for k, e in exprs.items()])
    _assert_same(fast, slow.select(*fast.columns))


def test_trailing_stats_hand_values():
    from stackwise.operators.rolling import trailing_stats

    st = trailing_stats(np.array([1.0, 2.0, 4.0, 8.0, 8.0]), 3)
    assert np.allclose(st["mean"], [1, 1.5, 7 / 3, 14 / 3, 20 / 3])
    assert math.isnan(st["std"][0]) and st["std"][1] == pytest.approx(0.7071, abs=1e-4)
    assert math.isnan(st["slope"][0]) and list(st["slope"][1:]) == pytest.approx([1.0, 1.5, 3.0, 2.0])


def test_rows_with_all_features_are_not_shuffled(spark, data_root, capsys):
    wo.engineer_features(frames(spark, f"{data_root}/sf0.001")).explain()
    after_kernel, _, before = capsys.readouterr().out.partition("FlatMapGroupsInPandas")
    assert "Exchange" in before and "Exchange" not in after_kernel and "Join" not in after_kernel
