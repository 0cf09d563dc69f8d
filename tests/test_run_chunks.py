"""Chunked run scans (latch, cumulative sum, lookback windows) equal whole-run windows,
also when a run is cut into many small chunks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stackwise.functions import physics as phys
from stackwise.operators import labels as lo
from stackwise.operators import windows as wo
from stackwise.sources.tables import frames

KEY = ["run_id", "timestamp"]


@pytest.fixture(scope="module")
def run_frames(spark, trip_dir):
    # The tripping runs of the largest table set, so that trips and rising tanks occur.
    df = frames(spark, trip_dir, by_run=True)
    tripping = df.filter(F.col("is_tripped") == 1).select("run_id").distinct()
    return df.join(tripping, "run_id", "left_semi").cache()


def _pairs(df, cols):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in cols) for r in df.select(*KEY, *cols).collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    return a == b


def _same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert all(_close(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])


def test_detect_trips_across_chunks(run_frames):
    w = Window.partitionBy("run_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    reason = lo.trip_reason_expr()
    want = run_frames.withColumn("_r", reason).select(
        *KEY,
        F.max(F.when(F.col("_r").isNotNull(), 1).otherwise(0)).over(w).alias("tripped"),
        F.last("_r", ignorenulls=True).over(w).alias("trip_reason"),
    )
    got = lo.detect_trips(run_frames, chunk_rows=97)
    _same(_pairs(got, ["tripped", "trip_reason"]), _pairs(want, ["tripped", "trip_reason"]))


def test_tank_mass_balance_across_chunks(run_frames):
    w = Window.partitionBy("run_id").orderBy("timestamp")
    first = F.first("tank_pressure").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dt = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(w), F.lit(0.0))
    step = phys.h2_moles_per_second(F.coalesce(F.col("stack_current"), F.lit(0.0))) * dt
    staged = run_frames.withColumn("_s", step)
    moles = phys.tank_moles_from_bar(first) + 0.9 * F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0))
    want = staged.select(*KEY, phys.tank_bar_from_moles(moles).alias("expected_tank_bar"))
    got = wo.tank_mass_balance(run_frames, keep=KEY, chunk_rows=101)
    _same(_pairs(got, ["expected_tank_bar"]), _pairs(want, ["expected_tank_bar"]))


def test_moving_average_alarm_and_onset_across_chunks(run_frames):
    want = run_frames.select(*KEY, wo.moving_average_alarm_expr().alias("alarm"))
    got = wo.moving_average_alarm(run_frames, keep=KEY, chunk_rows=45)
    assert _pairs(got, ["alarm"]) == _pairs(want, ["alarm"])
    labelled = lo.label_time_to_failure(run_frames)
    a = {r["run_id"]: r["onset_time"] for r in lo.fault_onset(labelled, chunk_rows=33).collect()}
    b = {r["run_id"]: r["onset_time"] for r in lo.fault_onset(labelled).collect()}
    assert a == b and a
