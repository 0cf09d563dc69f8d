"""Early detection time (EDT): how long before a failure the first alarm comes.

Per run, the first alarm is the earliest alarmed frame; EDT = anchor time -
first alarm, where the anchor is either the failure itself (``'failure'``:
the trip time) or the frame where time to failure starts falling below a cap
(``'onset'``). Status: early (EDT > 0), late (< 0), exact (= 0), missed (no
alarm). Everything is one ``groupBy`` per run, then small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwise.operators.metrics import with_prf

# Lead-time gates: mean EDT above zero, early share above 70 %, no negative EDT, mean above 10 s.
GATE_MIN_EARLY_RATE = 0.70
GATE_MIN_MEAN_EDT = 10.0
HISTOGRAM_BINS = 20
# A threshold may be chosen above these shares of true alarms and of trips found.
CHOICE_MIN_PRECISION, CHOICE_MIN_RECALL = 0.85, 0.90


def edt_status(edt: str = "edt", first_alarm: str = "first_alarm"):
    e = F.col(edt)
    return (
        F.when(F.col(first_alarm).isNull(), "missed")
        .when(e > 0, "early")
        .when(e < 0, "late")
        .otherwise("exact")
    )


def first_alarms(scored: DataFrame, by: list[str], alarm, time: str = "timestamp") -> DataFrame:
    """Earliest alarmed time per group (NULL when the group never alarms)."""
    return scored.groupBy(*by).agg(F.min(F.when(alarm, F.col(time))).alias("first_alarm"))


def edt_rows(alarms: DataFrame, anchors: DataFrame, on: list[str]) -> DataFrame:
    """Join first alarms to anchors (``anchor``, ``anchor_time``) and compute EDT and status."""
    joined = alarms.join(anchors, on=on, how="inner")
    edt = F.col("anchor_time") - F.col("first_alarm")
    return joined.withColumn("edt", edt).withColumn("status", edt_status())


def edt_summary(per_run: DataFrame, by: list[str]) -> DataFrame:
    """Mean, exact median, population std, min and max of EDT over non-missed runs
    (0.0 when all are missed), plus status counts and the early rate."""
    hit = F.when(F.col("status") != "missed", F.col("edt"))
    status = F.col("status")
    out = per_run.groupBy(*by).agg(
        F.coalesce(F.avg(hit), F.lit(0.0)).alias("mean_edt"),
        F.coalesce(F.median(hit), F.lit(0.0)).alias("median_edt"),
        F.coalesce(F.stddev_pop(hit), F.lit(0.0)).alias("std_edt"),
        F.coalesce(F.min(hit), F.lit(0.0)).alias("min_edt"),
        F.coalesce(F.max(hit), F.lit(0.0)).alias("max_edt"),
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(status == "early").alias("n_early"),
        F.count_if(status == "late").alias("n_late"),
        F.count_if(status == "exact").alias("n_exact"),
        F.count_if(status == "missed").alias("n_missed"),
    )
    return out.withColumn("early_rate", F.try_divide(F.col("n_early").cast("double"), F.col("total_runs")))


def edt_gates(summary: DataFrame, by: list[str]) -> DataFrame:
    """Four lead-time gates per group, one row each, plus 'all'."""
    gates = summary.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("mean_edt_positive").alias("gate"), F.col("mean_edt").alias("value"), (F.col("mean_edt") > 0).alias("passed")),
                F.struct(F.lit("early_rate_sufficient").alias("gate"), F.col("early_rate").alias("value"), (F.col("early_rate") > GATE_MIN_EARLY_RATE).alias("passed")),
                F.struct(F.lit("no_negative_edt").alias("gate"), F.col("min_edt").alias("value"), (F.col("min_edt") >= 0).alias("passed")),
                F.struct(F.lit("meaningful_warning").alias("gate"), F.col("mean_edt").alias("value"), (F.col("mean_edt") > GATE_MIN_MEAN_EDT).alias("passed")),
            )
        ).alias("g"),
    ).select(*by, "g.gate", "g.value", F.coalesce(F.col("g.passed"), F.lit(False)).alias("passed"))
    overall = gates.groupBy(*by).agg(F.bool_and("passed").alias("passed")).select(
        *by, F.lit("all").alias("gate"), F.lit(None).cast("double").alias("value"), "passed"
    )
    return gates.unionByName(overall)


def _keyed(per_run: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table a constant group key so the joins below have one."""
    if by:
        return per_run, list(by)
    return per_run.withColumn("_all", F.lit(0)), ["_all"]


def edt_histogram(per_run: DataFrame, by: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width EDT bins from min to max per group, the last bin closed; empty bins kept."""
    per_run, keys = _keyed(per_run, by)
    return _histogram(per_run, keys, bins).drop("_all")


def _histogram(per_run: DataFrame, by: list[str], bins: int) -> DataFrame:
    hits = per_run.filter(F.col("status") != "missed")
    ranges = hits.groupBy(*by).agg(F.min("edt").alias("_lo"), F.max("edt").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    with_range = hits.join(ranges, on=by, how="inner")
    near = F.floor((F.col("edt") - F.col("_lo")) / width) + 1
    # division may round a value on an edge to the wrong side; the edges below decide
    near = near + F.when(F.col("edt") >= F.col("_lo") + near * width, 1).when(F.col("edt") < F.col("_lo") + (near - 1) * width, -1).otherwise(0)
    bin_of = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(near, F.lit(bins)).cast("int"))
    counts = with_range.groupBy(*by, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lo = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    hi = (
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
        .when(F.col("bin") == bins, F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin") * width)
    )
    return grid.join(counts, on=[*by, "bin"], how="left").select(
        *by, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def edt_box_stats(per_run: DataFrame, by: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier count per group."""
    per_run, keys = _keyed(per_run, by)
    return _box_stats(per_run, keys).drop("_all")


def _box_stats(per_run: DataFrame, by: list[str]) -> DataFrame:
    hits = per_run.filter(F.col("status") != "missed")
    q = hits.groupBy(*by).agg(F.percentile("edt", [0.25, 0.5, 0.75]).alias("_q")).select(
        *by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    fences = q.withColumns(
        {
            "_low_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_high_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    e = F.col("edt")
    whiskers = hits.join(fences, on=by, how="inner").groupBy(*by).agg(
        F.min(F.when(e >= F.col("_low_fence"), e)).alias("whisker_low"),
        F.max(F.when(e <= F.col("_high_fence"), e)).alias("whisker_high"),
        # Outside the fences is outside the whiskers: whiskers are the extreme values inside.
        F.count_if((e < F.col("_low_fence")) | (e > F.col("_high_fence"))).alias("n_outliers"),
    )
    return q.join(whiskers, on=by).select(
        *by, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def edt_timeline(per_run: DataFrame, n: int = 10, key: str = "run_id") -> DataFrame:
    """The first ``n`` runs by id with alarm time, anchor, midpoint and status (a top-n report)."""
    mid = F.when(F.col("status") != "missed", (F.col("first_alarm") + F.col("anchor_time")) / 2)
    return per_run.orderBy(key).limit(n).select(key, "first_alarm", "anchor_time", mid.alias("midpoint"), "status")


def threshold_outcomes(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """What each alarm threshold would have caught, per model, over runs that trip and runs that don't.

    ``scored`` holds run_id, model, timestamp, score and trip_time (NULL if the run
    never trips). ``chosen`` marks the threshold that warns earliest among the
    precise ones that miss few trips. One pass finds the first alarms of all thresholds.
    """
    alarms = [
        F.struct(F.lit(t).alias("threshold"), F.min(F.when(F.col("score") > t, F.col("timestamp"))).alias("first_alarm")) for t in thresholds
    ]
    runs = scored.groupBy("run_id", "model").agg(F.min("trip_time").alias("trip_time"), F.array(*alarms).alias("_alarms"))
    per_run = runs.select("model", "trip_time", F.inline("_alarms"))
    trips, alarmed = F.col("trip_time").isNotNull(), F.col("first_alarm").isNotNull()
    counts = per_run.groupBy("model", "threshold").agg(
        F.count_if(trips & alarmed).alias("tp"), F.count_if(~trips & alarmed).alias("fp"),
        F.count_if(trips & ~alarmed).alias("fn"), F.count_if(~trips & ~alarmed).alias("tn"),
        F.avg(F.col("trip_time") - F.col("first_alarm")).alias("mean_lead"),
    )
    rated = with_prf(counts).drop("f1")
    good = F.when((F.col("precision") > CHOICE_MIN_PRECISION) & (F.col("recall") > CHOICE_MIN_RECALL), F.struct("mean_lead", "threshold"))
    best = F.max(good).over(Window.partitionBy("model"))
    return rated.withColumn("chosen", F.coalesce(good == best, F.lit(False)))
