"""Jobs over external model scores: lead time before trips, and classifier metrics.

Scores arrive in ``frame_scores`` (one row per frame second and model). They
are matched to the labelled pre-trip frames on (run_id, timestamp); an alarm
is a score strictly above 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.operators import frames as fo
from stackwise.operators import labels as lo
from stackwise.operators import leadtime as lt
from stackwise.operators import metrics as mo
from stackwise.plans.frames import labelled_frames
from stackwise.schemas import MEASURES
from stackwise.session import work_path
from stackwise.sources import files
from stackwise.sources.tables import frame_scores, frames

ALARM_THRESHOLD = 0.5
KEY = ["run_id", "timestamp"]
PER_RUN_COLUMNS = ["run_id", "model", "anchor", "anchor_time", "first_alarm", "edt", "status"]
PER_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("anchor", T.StringType()),
        T.StructField("anchor_time", T.DoubleType()),
        T.StructField("first_alarm", T.DoubleType()),
        T.StructField("edt", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _alarm():
    return F.coalesce(F.col("score") > ALARM_THRESHOLD, F.lit(False))


def run_anchors(pre_trip: DataFrame) -> DataFrame:
    """Both anchors per tripping run: 'failure' = trip time, 'onset' = where time
    to failure first falls below the cap (runs without one have no onset row)."""
    failure = pre_trip.groupBy("run_id").agg(F.min("trip_time").alias("anchor_time")).select(
        "run_id", F.lit("failure").alias("anchor"), "anchor_time"
    )
    onset = lo.fault_onset(pre_trip).select("run_id", F.lit("onset").alias("anchor"), F.col("onset_time").alias("anchor_time"))
    return failure.unionByName(onset)


def edt_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, model, anchor) with the first alarm, EDT and status."""
    pre_trip = lo.label_time_to_failure(frames(spark, data_dir))
    scored = pre_trip.select(*KEY).join(frame_scores(spark, data_dir), on=KEY, how="inner")
    alarms = lt.first_alarms(scored, ["run_id", "model"], _alarm())
    return lt.edt_rows(alarms, run_anchors(pre_trip), on=["run_id"]).select(*PER_RUN_COLUMNS)


def edt_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-run EDT rows and their summary as JSON, and return the per-run rows."""
    target = out_dir or work_path(spark, "edt_report")
    per_run = edt_per_run(spark, data_dir)
    files.write_report(per_run, f"{target}/per_run", grows=True)
    stored = files.read_report(spark, f"{target}/per_run", PER_RUN_SCHEMA)
    files.write_report(lt.edt_summary(stored, ["model", "anchor"]), f"{target}/summary")
    return stored


def edt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.edt_summary(edt_per_run(spark, data_dir), ["model", "anchor"])


def edt_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.edt_gates(edt_summary(spark, data_dir), ["model", "anchor"])


def edt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.edt_histogram(edt_per_run(spark, data_dir), ["model", "anchor"])


def edt_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.edt_box_stats(edt_per_run(spark, data_dir), ["model", "anchor"])


def edt_timeline(spark: SparkSession, data_dir: str, model: str = "boosted", anchor: str = "onset", n: int = 10) -> DataFrame:
    per_run = edt_per_run(spark, data_dir).filter((F.col("model") == model) & (F.col("anchor") == anchor))
    return lt.edt_timeline(per_run, n)


def rule_baseline_edt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time of the rule baseline alarm before each trip (failure anchor)."""
    pre_trip = lo.label_time_to_failure(frames(spark, data_dir))
    per_run = pre_trip.groupBy("run_id").agg(
        F.min("trip_time").alias("trip_time"),
        F.min(F.when(fo.rule_alarm_expr() == 1, F.col("timestamp"))).alias("first_alarm"),
    )
    edt = F.col("trip_time") - F.col("first_alarm")
    return per_run.select("run_id", "trip_time", "first_alarm", edt.alias("edt")).withColumn(
        "status", lt.edt_status()
    )


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frames matched to external scores: y = will-fail (60 s), pred = score > 0.5."""
    labelled = labelled_frames(spark, data_dir).select(*KEY, "fault_type", F.col("will_fail").alias("y"))
    joined = labelled.join(frame_scores(spark, data_dir), on=KEY, how="inner")
    return joined.withColumn("pred", F.when(_alarm(), 1).otherwise(0))


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.threshold_scores(frame_scores(spark, data_dir), ALARM_THRESHOLD).select(
        "run_id", "timestamp", "model", "score", "predicted"
    )


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """External scores lined up with their frames (inner match on run and time)."""
    frame_cols = frames(spark, data_dir).select(*KEY, "electrolyser_id", "fault_type", "is_tripped")
    return frame_cols.join(frame_scores(spark, data_dir), on=KEY, how="inner").select(
        *KEY, "electrolyser_id", "fault_type", "is_tripped", "model", "score"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.confusion_counts(scored_rows(spark, data_dir), ["model"]).select("model", "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.binary_metrics(scored_rows(spark, data_dir), ["model"]).select("model", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.roc_auc(scored_rows(spark, data_dir), ["model"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.roc_curve(scored_rows(spark, data_dir), ["model"])


def by_fault(scored: DataFrame, min_rows: int = 10) -> DataFrame:
    """Precision, recall and F1 of ``pred`` per (model, fault type), skipping 'none' and small groups."""
    counts = scored.filter(F.col("fault_type") != "none").groupBy("model", "fault_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("y") == 0) & (F.col("pred") == 0)).alias("tn"),
        F.count_if((F.col("y") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("y") == 1) & (F.col("pred") == 0)).alias("fn"),
        F.count_if((F.col("y") == 1) & (F.col("pred") == 1)).alias("tp"),
    ).filter(F.col("n_rows") >= min_rows)
    return mo.with_prf(counts).select("model", "fault_type", "n_rows", "precision", "recall", "f1")


def metrics_by_fault(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Metrics of the external scores per (model, fault type)."""
    return by_fault(scored_rows(spark, data_dir), min_rows)


def credibility_report(spark: SparkSession, data_dir: str, model: str = "boosted", auc_limit: float = 0.95) -> DataFrame:
    """Pass/fail data checks: future leakage, class balance, leaking features, suspicious AUC."""
    heuristic = lo.label_heuristic_ttf(frames(spark, data_dir))
    leakage = mo.ttf_integrity(heuristic).select(
        F.lit("no_future_leakage").alias("check"),
        (F.col("n_negative") == 0).alias("passed"),
        F.col("n_negative").cast("double").alias("detail"),
    )
    labelled = labelled_frames(spark, data_dir)
    overall = labelled.agg(F.avg(F.col("will_fail").cast("double")).alias("rate"))
    balance = overall.select(
        F.lit("class_balance").alias("check"),
        F.coalesce(mo.balance_verdict(F.col("rate")) == "balanced", F.lit(False)).alias("passed"),
        F.col("rate").alias("detail"),
    )
    flagged = mo.label_leakage(labelled, MEASURES).agg(F.count_if("leak").alias("n"))
    features = flagged.select(
        F.lit("no_label_leakage").alias("check"), (F.col("n") == 0).alias("passed"), F.col("n").cast("double").alias("detail")
    )
    auc_rows = mo.roc_auc(scored_rows(spark, data_dir).filter(F.col("model") == model), ["model"])
    auc = auc_rows.agg(F.max("auc").alias("auc")).select(
        F.lit("auc_not_suspicious").alias("check"),
        F.coalesce(F.col("auc") <= auc_limit, F.lit(True)).alias("passed"),
        F.col("auc").alias("detail"),
    )
    return leakage.unionByName(balance).unionByName(features).unionByName(auc)


def choose_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning time and false alarms of nineteen thresholds per external model, and the one to use."""
    usable = lo.with_trip_time(frames(spark, data_dir)).filter("trip_time IS NULL OR timestamp < trip_time").select(*KEY, "trip_time")
    scored = usable.join(frame_scores(spark, data_dir), on=KEY, how="inner")
    return lt.threshold_outcomes(scored, [k / 20 for k in range(1, 20)]).select(
        "model", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "mean_lead", "chosen"
    )
