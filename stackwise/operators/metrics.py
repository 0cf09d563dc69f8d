"""Aggregate metrics: label profiles, data checks, classifier scores and curves.

All are hash aggregates with map-side partial aggregation, so only one small
row per group crosses the shuffle. Curves and AUC rank scores with the
bucketed running sums of :mod:`stackwise.operators.prefix`, never with a
single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.operators.prefix import running_sums

# Class-balance verdict limits on the positive rate.
BALANCE_WARNING = (0.1, 0.9)
BALANCE_SEVERE = (0.05, 0.95)
LEAKAGE_LIMIT = 0.99
SCORE_BUCKETS = 1024


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Count and share of rows per value of ``col``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the grouped table (one row per distinct value), not over rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(col, "n_rows", (F.col("n_rows") / total).alias("share"))


def ttf_profile(labelled: DataFrame, ttf: str = "time_to_failure") -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(ttf).alias("mean_ttf"),
        F.median(ttf).alias("median_ttf"),
        F.min(ttf).alias("min_ttf"),
        F.max(ttf).alias("max_ttf"),
    )


def approx_ttf_quantiles(labelled: DataFrame, ttf: str = "time_to_failure", accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile from a mergeable sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx(ttf, [0.25, 0.5, 0.75, 0.95], accuracy)
    return labelled.agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "n_rows",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        F.col("_q")[3].alias("q95"),
    )


def ttf_integrity(df: DataFrame, ttf: str = "time_to_failure") -> DataFrame:
    """Negative (future leakage), zero and infinite time-to-failure counts."""
    t = F.col(ttf)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t < 0).alias("n_negative"),
        F.count_if(t == 0).alias("n_zero"),
        F.count_if(t == float("inf")).alias("n_infinite"),
    ).withColumn("no_future_leakage", F.col("n_negative") == 0)


def run_yield(df: DataFrame, key: str = "run_id", flag: str = "is_tripped") -> DataFrame:
    """Distinct runs, runs that trip (kept), discarded runs and success rate."""
    per_run = df.groupBy(key).agg(F.max(F.when(F.col(flag) == 1, 1).otherwise(0)).alias("_trips"))
    return per_run.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("_trips") == 1).alias("kept_runs"),
    ).select(
        "total_runs",
        "kept_runs",
        (F.col("total_runs") - F.col("kept_runs")).alias("discarded_runs"),
        F.try_divide(F.col("kept_runs").cast("double"), F.col("total_runs")).alias("success_rate"),
    )


def balance_verdict(rate: Column) -> Column:
    return (
        F.when(rate.isNull(), F.lit(None).cast("string"))
        .when((rate < BALANCE_SEVERE[0]) | (rate > BALANCE_SEVERE[1]), "severe")
        .when((rate < BALANCE_WARNING[0]) | (rate > BALANCE_WARNING[1]), "warning")
        .otherwise("balanced")
    )


def class_balance(labelled: DataFrame, by: str = "fault_type", label: str = "will_fail") -> DataFrame:
    """Positive rate per group plus an overall row (group NULL), with a verdict."""
    out = labelled.rollup(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("positive_rate")
    )
    return out.withColumn("verdict", balance_verdict(F.col("positive_rate")))


def label_leakage(labelled: DataFrame, features: list[str], label: str = "will_fail") -> DataFrame:
    """Pearson r of each feature with the label over rows with the feature present.

    One pass computes every feature's covariance and standard deviations; r is
    NULL when either side is constant or under two rows.
    """
    y = F.col(label).cast("double")
    aggs = []
    for f in features:
        x = F.col(f)
        y_present = F.when(x.isNotNull(), y)
        aggs += [
            F.covar_samp(x, y_present).alias(f"{f}__cov"),
            F.stddev_samp(x).alias(f"{f}__sx"),
            F.stddev_samp(y_present).alias(f"{f}__sy"),
        ]
    stats = labelled.agg(*aggs)
    stacked = ", ".join(
        f"'{f}', try_divide(`{f}__cov`, `{f}__sx` * `{f}__sy`)" for f in features
    )
    long = stats.selectExpr(f"stack({len(features)}, {stacked}) as (feature, r)")
    return long.withColumn("leak", F.coalesce(F.abs("r") > LEAKAGE_LIMIT, F.lit(False)))


def confusion_counts(scored: DataFrame, by: list[str], label: str = "y", pred: str = "pred") -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return scored.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_prf(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the positive class from confusion counts; 0 when undefined."""
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    staged = counts.withColumns({"precision": precision, "recall": recall})
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return staged.withColumn("f1", f1)


def binary_metrics(scored: DataFrame, by: list[str], label: str = "y", pred: str = "pred") -> DataFrame:
    return with_prf(confusion_counts(scored, by, label, pred))


def _score_bucket(score: str) -> Column:
    return F.least(F.floor(F.col(score) * SCORE_BUCKETS), F.lit(SCORE_BUCKETS))


def score_counts(scored: DataFrame, by: list[str], label: str = "y", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (NULL scores left out)."""
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )


def roc_auc(scored: DataFrame, by: list[str], label: str = "y", score: str = "score") -> DataFrame:
    """AUC as the Mann-Whitney statistic: P(score+ > score-) with ties counting one half.

    Scores are grouped first, so the ranking works on distinct scores; the
    negatives below each score come from bucketed running sums. NULL when a
    group holds one class only.
    """
    counts = score_counts(scored, by, label, score)
    ranked = running_sums(
        counts, {"_neg_below": F.col("_neg")}, order_by=[score], bucket=_score_bucket(score), partition_by=by, inclusive=False
    )
    per_score = ranked.withColumn("_wins", F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg")))
    return per_score.groupBy(*by).agg(
        F.sum("_wins").alias("_wins"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    ).select(*by, F.try_divide(F.col("_wins"), F.col("_p").cast("double") * F.col("_n")).alias("auc"))


def roc_curve(scored: DataFrame, by: list[str], label: str = "y", score: str = "score") -> DataFrame:
    """False and true positive rates when predicting positive at score >= threshold."""
    counts = score_counts(scored, by, label, score)
    ranked = running_sums(
        counts,
        {"_pos_below": F.col("_pos"), "_neg_below": F.col("_neg")},
        order_by=[score],
        bucket=_score_bucket(score),
        partition_by=by,
        inclusive=False,
    )
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    joined = ranked.join(totals, on=by, how="inner")
    return joined.select(
        *by,
        F.col(score).alias("threshold"),
        F.try_divide((F.col("_n") - F.col("_neg_below")).cast("double"), F.when(F.col("_n") > 0, F.col("_n"))).alias("fpr"),
        F.try_divide((F.col("_p") - F.col("_pos_below")).cast("double"), F.when(F.col("_p") > 0, F.col("_p"))).alias("tpr"),
    )


def kth_value(values: DataFrame, column: str, k: int, few: int = 100_000) -> float:
    """The k-th smallest value, from 0, of a column without NULLs.

    A sketch proposes a narrow range around the rank, and exact counts tell on
    which side of its ends the rank lies. Only that part goes on, until few
    enough rows are left to sort.
    """
    values = values.select(F.col(column).cast("double").alias("v"))
    while (n := values.count()) > few:
        share = k / n
        low, high = values.agg(F.percentile_approx("v", [max(0.0, share - 0.001), min(1.0, share + 0.001)], 10_000)).first()[0]
        v = F.col("v")
        parts = [v < low, v == low, (v > low) & (v < high), (v == high) & (v != low), v > high]
        for part, size in zip(parts, values.agg(*[F.count_if(p) for p in parts]).first()):
            if k < size:
                break
            k -= size
        if part is parts[1] or part is parts[3]:
            return low if part is parts[1] else high
        values = values.filter(part)
    return values.orderBy("v").offset(k).limit(1).first()[0]


def exact_quantile(df: DataFrame, column: str, q: float, few: int = 100_000) -> float | None:
    """The q-quantile of a column, interpolated between neighbouring values; None without values."""
    values = df.select(column).dropna()
    place = (values.count() - 1) * q
    if place < 0:
        return None
    low = kth_value(values, column, int(place), few)
    up_to, above = values.agg(F.count_if(F.col(column) <= low), F.min(F.when(F.col(column) > low, F.col(column)))).first()
    share = place - int(place)
    return low if not share or up_to > int(place) + 1 else (1 - share) * low + share * above
