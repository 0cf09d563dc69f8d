"""Lead time (EDT) on four made-up runs that warn early, late, on time and never, plus trip labels."""

import pytest
from pyspark.sql import functions as F

from stackwise.operators import labels as lo
from stackwise.operators import leadtime as lt


# run, seconds, start of the countdown, trip, first alarm
RUNS = [(11, 120, 40, 90, 70), (12, 130, 60, 100, 50), (13, 90, 30, 80, None), (14, 70, 20, 50, 20)]


@pytest.fixture(scope="module")
def runs(spark):
    rows = [
        (run, float(t), 9999.0 if t < onset else float(max(0, trip - t)), 0.9 if alarm is not None and t >= alarm else 0.1)
        for run, seconds, onset, trip, alarm in RUNS
        for t in range(seconds)
    ]
    return spark.createDataFrame(rows, "run_id long, timestamp double, time_to_failure double, score double")


def _anchors(df, anchor):
    if anchor == "onset":
        return lo.fault_onset(df).select("run_id", F.lit("onset").alias("anchor"), F.col("onset_time").alias("anchor_time"))
    # Failure: the first time with no time left, else the last time plus its remaining time.
    per_run = df.groupBy("run_id").agg(
        F.min(F.when(F.col("time_to_failure") == 0, F.col("timestamp"))).alias("zero"),
        F.max_by(F.col("timestamp") + F.col("time_to_failure"), "timestamp").alias("last"),
    )
    return per_run.select("run_id", F.lit("failure").alias("anchor"), F.coalesce("zero", "last").alias("anchor_time"))


def _per_run(df, anchor):
    alarms = lt.first_alarms(df, ["run_id"], F.col("score") > 0.5)
    return lt.edt_rows(alarms, _anchors(df, anchor), on=["run_id"])


def test_onset_anchor(runs):
    per_run = _per_run(runs, "onset")
    got = {r["run_id"]: (r["anchor_time"], r["edt"], r["status"]) for r in per_run.collect()}
    assert got == {11: (40.0, -30.0, "late"), 12: (60.0, 10.0, "early"), 13: (30.0, None, "missed"), 14: (20.0, 0.0, "exact")}
    summary = lt.edt_summary(per_run, []).first()
    assert (summary["n_early"], summary["n_missed"], summary["n_late"], summary["total_runs"]) == (1, 1, 1, 4)
    assert summary["mean_edt"] == pytest.approx(-20 / 3) and summary["early_rate"] == 0.25
    gates = {r["gate"]: r["passed"] for r in lt.edt_gates(lt.edt_summary(per_run, []), []).collect()}
    assert not any(gates.values()) and len(gates) == 5


def test_failure_anchor(runs):
    per_run = _per_run(runs, "failure")
    got = {r["run_id"]: (r["anchor_time"], r["edt"], r["status"]) for r in per_run.collect()}
    assert got == {11: (90.0, 20.0, "early"), 12: (100.0, 50.0, "early"), 13: (80.0, None, "missed"), 14: (50.0, 30.0, "early")}
    summary = lt.edt_summary(per_run, []).first()
    assert summary["median_edt"] == 30.0 and summary["std_edt"] == pytest.approx((1400 / 9) ** 0.5)
    box = lt.edt_box_stats(per_run, []).first()
    assert (box["q1"], box["median"], box["q3"], box["n_outliers"]) == (25.0, 30.0, 40.0, 0)


@pytest.mark.parametrize("values", [[20.0, 50.0, 30.0], [0.0, 33.0, 44.0], [0.0, 0.7, 2.1, 6.3, 7.0], [5.0, 5.0]])
def test_histogram_counts_each_value_between_its_edges(spark, values):
    per_run = spark.createDataFrame([(v, "early") for v in values], "edt double, status string")
    bins = lt.edt_histogram(per_run, []).orderBy("bin").collect()
    assert len(bins) == 20 and sum(r["count"] for r in bins) == len(values)
    if len(set(values)) > 1:
        for r in bins:
            closed = r["bin"] == 20
            assert r["count"] == sum(r["lo"] <= v < r["hi"] or (closed and v == r["hi"]) for v in values), r


def test_detect_trips_latches_and_names_latest_reason(spark):
    rows = [
        (1, 0.0, 9.0, 1.0, 1.0),
        (1, 1.0, 12.0, 1.0, 1.0),  # over voltage: 12 / 5 > 2.2
        (1, 2.0, 9.0, 1.0, 1.0),
        (1, 3.0, 9.0, 0.2, 31.0),  # low water and over pressure: the last rule names it
        (1, 4.0, None, None, None),
    ]
    df = spark.createDataFrame(rows, "run_id long, timestamp double, stack_voltage double, water_flow double, tank_pressure double")
    out = [(r["tripped"], r["trip_reason"]) for r in lo.detect_trips(df).orderBy("timestamp").collect()]
    assert out == [(0, None), (1, "over_voltage"), (1, "over_voltage"), (1, "over_pressure"), (1, "over_pressure")]


def test_labels_keep_pre_trip_rows(spark):
    rows = [(1, float(t), 1 if t >= 100 else 0) for t in range(120)] + [(2, float(t), 0) for t in range(50)]
    df = spark.createDataFrame(rows, "run_id long, timestamp double, is_tripped long")
    labelled = lo.build_training_labels(df)
    assert labelled.select("run_id").distinct().count() == 1
    assert labelled.count() == 100
    assert labelled.filter(F.col("time_to_failure") <= 0).count() == 0
    assert labelled.filter(F.col("will_fail") == 1).count() == 60
    assert labelled.filter(F.col("will_fail_300s") == 1).count() == 100
