"""Model jobs: train, save, score and stress trip-prediction classifiers.

Training rows are the labelled pre-trip frames (will-fail within 60 s) split
in (run, time) order, 80 % train. They are written once per data folder to a
Parquet table below the checkpoint folder, which cuts the lineage every fit
would otherwise replay. Fitted models are saved with their preparation stage
and reused by the jobs that need "the trained model" within a session.

With no labelled rows (no run ever trips) there is nothing to train on and the
jobs return empty tables; training rows of one class only fail with
:class:`~stackwise.models.training.SingleClassError`.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.functions.hashing import hash_normal, hash_uniform
from stackwise.models import training as tr
from stackwise.operators import forecast as fc
from stackwise.operators import frames as fo
from stackwise.operators import live
from stackwise.operators import messages as msg
from stackwise.operators import metrics as met
from stackwise.operators import splits as so
from stackwise.operators import windows as wo
from stackwise.plans import frames as fp
from stackwise.plans import scores as sp
from stackwise.schemas import HORIZONS, MEASURES
from stackwise.session import work_path
from stackwise.sources import files
from stackwise.sources.tables import broker_log, frames, read_table

KEY = ["run_id", "timestamp"]
NOISE_LEVELS = (0.05, 0.10, 0.20)
MISSING_RATES = (0.1, 0.2, 0.3)
SEED = 42

_MEMO: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, name: str, build):
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), name)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _fit_many(jobs: list[tuple[tuple, dict]], workers: int = 4) -> list[tr.TripModel]:
    """Fit independent models together: their Spark jobs run side by side, which
    keeps the cluster busy while each small tree job waits on its stage barrier."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        return list(pool.map(lambda job: tr.fit_trip_model(*job[0], **job[1]), jobs))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frames with ``y`` and the ordered 80/20 ``split``, stored once as Parquet."""

    def build() -> str:
        labelled = fp.labelled_frames(spark, data_dir).withColumn("y", F.col("will_fail"))
        path = work_path(spark, "training_rows")
        so.ordered_split(labelled, 0.8).write.parquet(path)
        return path

    return spark.read.parquet(_memo(spark, data_dir, "training_rows", build))


def trained_models(spark: SparkSession, data_dir: str) -> dict[str, tuple[tr.TripModel, str]]:
    """Fit (once per session) the weighted logistic and boosted models and save them."""

    def build():
        rows = training_rows(spark, data_dir)
        train = rows.filter(F.col("split") == "train")
        base = work_path(spark, "models")

        def fit(kind: str):
            model = tr.fit_trip_model(train, MEASURES, kind=kind)
            path = f"{base}/{kind}"
            tr.save_model(model, path)
            return kind, (model, path)

        # The two fits are independent Spark jobs; submitting them together lets
        # the small logistic fit use the cores the tree jobs leave idle.
        with ThreadPoolExecutor(max_workers=2) as pool:
            return dict(pool.map(fit, ("logistic", "boosted")))

    return _memo(spark, data_dir, "trained_models", build)


METRICS_DDL = (
    "model string, split string, n_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "precision double, recall double, f1 double, auc double"
)


def train_fault_models(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Fit both models, save them, check a reloaded model reproduces its test
    scores, and report train and test metrics (also written as JSON)."""
    try:
        models = trained_models(spark, data_dir)
    except tr.NoTrainingData:
        return _empty(spark, METRICS_DDL)
    rows = training_rows(spark, data_dir)
    scored = None
    for kind, (model, path) in models.items():
        s = model.score(rows).withColumn("model", F.lit(kind))
        scored = s if scored is None else scored.unionByName(s)
    metrics = tr.evaluate(scored, ["model", "split"]).select(*[c.split()[0] for c in METRICS_DDL.split(", ")])
    boosted, path = models["boosted"]
    test = rows.filter(F.col("split") == "test")
    reloaded = tr.load_model(spark, path).score(test).select(*KEY, F.col("probability").alias("_p2"))
    original = boosted.score(test).select(*KEY, "probability")
    mismatched = original.join(reloaded, on=KEY).filter(F.abs(F.col("probability") - F.col("_p2")) > 1e-12).count()
    if mismatched:
        raise RuntimeError(f"reloaded model changed {mismatched} test scores")
    stored = report_dir or work_path(spark, "model_metrics")
    files.write_report(metrics, stored)
    return files.read_report(spark, stored, T._parse_datatype_string(METRICS_DDL))


def score_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every frame with the saved boosted model (loaded from its folder)."""
    try:
        _, path = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "run_id bigint, timestamp double, probability double, predicted int")
    model = tr.load_model(spark, path)
    return model.score(frames(spark, data_dir)).select(*KEY, "probability", "predicted")


def top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "rank int, feature string, importance double")
    pairs = sorted(model.importances(), key=lambda p: (-p[1], p[0]))[:k]
    return spark.createDataFrame(
        [(i + 1, f, v) for i, (f, v) in enumerate(pairs)], "rank int, feature string, importance double"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = train_fault_models(spark, data_dir).filter(F.col("split") == "test")
    return metrics.orderBy(F.desc("f1"), F.asc("model")).limit(1).select("model", "f1")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir).filter(F.col("split") == "test")


def metrics_by_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the boosted model on its test rows per fault type."""
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "model string, fault_type string, n_rows bigint, precision double, recall double, f1 double")
    scored = model.score(_test_rows(spark, data_dir))
    return sp.by_fault(scored.withColumns({"model": F.lit("boosted"), "pred": F.col("predicted")}))


def noise_robustness(spark: SparkSession, data_dir: str, levels=NOISE_LEVELS) -> DataFrame:
    """F1 of the fixed boosted model on test rows with seeded additive noise per level
    (level 0 = clean rows); all levels are scored in one pass."""
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "level double, n_rows bigint, f1 double")
    test = _test_rows(spark, data_dir)
    sds = test.agg(*[F.stddev_samp(c).alias(c) for c in MEASURES]).first()
    grid = test.withColumn("level", F.explode(F.array(*[F.lit(float(x)) for x in (0.0, *levels)])))
    noisy = grid.withColumns(
        {
            c: F.col(c) + hash_normal(SEED, KEY, c) * F.col("level") * F.lit(float(sds[c] or 0.0))
            for c in MEASURES
        }
    )
    return tr.f1_by(model.score(noisy), ["level"]).select("level", "n_rows", "f1")


def missing_robustness(spark: SparkSession, data_dir: str, rates=MISSING_RATES) -> DataFrame:
    """F1 of the fixed boosted model on test rows with seeded blanking and mean imputation per rate."""
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "rate double, n_rows bigint, f1 double")
    test = _test_rows(spark, data_dir)
    grid = test.withColumn("rate", F.explode(F.array(*[F.lit(float(r)) for r in rates])))
    masked = grid.withColumns(
        {c: F.when(hash_uniform(SEED, KEY, f"mask:{c}") >= F.col("rate"), F.col(c)) for c in MEASURES}
    )
    means = masked.groupBy("rate").agg(*[F.avg(c).alias(f"{c}__fill") for c in MEASURES])
    # One row per rate: a tiny table joined on the rate key.
    filled = masked.join(F.broadcast(means), on="rate").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"{c}__fill")) for c in MEASURES}
    )
    return tr.f1_by(model.score(filled), ["rate"]).select("rate", "n_rows", "f1")


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted boosted models (rate 0.3) on all features, without the top five, and on the top ten."""
    imp = top_features(spark, data_dir).orderBy("rank").collect()
    if not imp:
        return _empty(spark, "variant string, n_features int, f1 double")
    ranked = [r["feature"] for r in imp]
    ranked += [m for m in MEASURES if m not in ranked]
    variants = {
        "all_features": list(MEASURES),
        "no_top_5": [m for m in MEASURES if m not in ranked[:5]],
        "top_10_only": [m for m in MEASURES if m in ranked[:10]],
    }
    rows = training_rows(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    params = tr.BoostedParams(rate=0.3, weighted=False)
    fitted = _fit_many([((train, feats, "boosted", params), {}) for feats in variants.values()])
    out = None
    for (name, feats), model in zip(variants.items(), fitted):
        f1 = tr.f1_by(model.score(test), []).select(
            F.lit(name).alias("variant"), F.lit(len(feats)).alias("n_features"), "f1"
        )
        out = f1 if out is None else out.unionByName(f1)
    return out


def generalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 70 % of fault types by first appearance; F1 on unseen fault types."""
    rows = training_rows(spark, data_dir)
    groups = so.group_holdout(rows, "fault_type", 0.7)
    split = groups.select("fault_type", F.col("split").alias("group_split"))
    tagged = rows.join(F.broadcast(split), on="fault_type")
    counts = groups.agg(
        F.count_if(F.col("split") == "train").cast("int").alias("n_train_faults"),
        F.count_if(F.col("split") == "test").cast("int").alias("n_test_faults"),
    ).first()
    train, test = tagged.filter(F.col("group_split") == "train"), tagged.filter(F.col("group_split") == "test")
    try:
        model = tr.fit_trip_model(train, MEASURES, "boosted", tr.BoostedParams(weighted=False))
    except tr.NoTrainingData:
        return _empty(spark, "n_train_faults int, n_test_faults int, n_test_rows bigint, f1 double")
    f1 = tr.f1_by(model.score(test), [])
    return f1.select(
        F.lit(counts["n_train_faults"]).cast("int").alias("n_train_faults"),
        F.lit(counts["n_test_faults"]).cast("int").alias("n_test_faults"),
        F.col("n_rows").alias("n_test_rows"),
        "f1",
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frames with every derived feature and their part in each random split, stored once as Parquet.

    ``split_{h}s`` is train, validation or test (70/15/15 within each class of that
    horizon), ``split_two`` train or test (80/20, by the 60-second label). Features
    look back only, so frames from the trip on are not needed. The splits are drawn
    from keys and labels, and the wide rows are never shuffled.
    """

    def build() -> str:
        stored = work_path(spark, "labelled_frames")
        fp.labelled_frames(spark, data_dir).write.parquet(stored)
        labelled = spark.read.parquet(stored)
        drawn = wo.drop_warmup(labelled.select(*KEY, *[f"will_fail_{h}s" for h in HORIZONS]))
        for h in HORIZONS:
            drawn = so.stratified_split(drawn, f"will_fail_{h}s").withColumnRenamed("split", f"split_{h}s")
        drawn = so.stratified_split(drawn, "will_fail_60s", (0.8, 0.2), ("train", "test"), seed=SEED).withColumnRenamed("split", "split_two")
        parts = drawn.select(*KEY, "split_two", *[f"split_{h}s" for h in HORIZONS])
        path = work_path(spark, "feature_rows")
        wo.engineer_features(labelled.join(parts, KEY, "left")).write.parquet(path)
        return path

    return spark.read.parquet(_memo(spark, data_dir, "feature_rows", build))


def model_inputs(df: DataFrame) -> list[str]:
    """Every numeric column but keys, time and labels (the 289 model inputs)."""
    excluded = {"run_id", "timestamp", "electrolyser_id", "fault_type", "fault_active", "fault_severity", "is_tripped",
                "trip_time", "time_to_failure", "will_fail", "y", "split"}
    return [f.name for f in df.schema.fields if f.name not in excluded and not f.name.startswith("will_fail")
            and isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]


def multi_horizon(spark: SparkSession, data_dir: str, horizons=HORIZONS) -> DataFrame:
    """One weighted boosted model per horizon on a seeded 70/15/15 stratified split of the feature table."""
    rows = feature_rows(spark, data_dir)
    inputs = model_inputs(rows)
    splits = {h: rows.withColumns({"y": F.col(f"will_fail_{h}s"), "split": F.col(f"split_{h}s")}) for h in horizons}
    try:
        fitted = _fit_many(
            [((s.filter(F.col("split") == "train"), inputs, "boosted"), {"horizon": h}) for h, s in splits.items()]
        )
    except tr.NoTrainingData:
        return _empty(spark, "horizon int, split string, n_rows bigint, precision double, recall double, f1 double, auc double")
    scored = [
        model.score(split).select(F.lit(h).cast("int").alias("horizon"), "split", "y", "probability", "predicted")
        for (h, split), model in zip(splits.items(), fitted)
    ]
    stored = work_path(spark, "horizon_scores")
    reduce(DataFrame.unionByName, scored).write.parquet(stored)
    return tr.evaluate(spark.read.parquet(stored), ["horizon", "split"]).select(
        "horizon", "split", "n_rows", "precision", "recall", "f1", "auc"
    )


OUTCOMES_DDL = "tn bigint, fp bigint, fn bigint, tp bigint, precision double, recall double, f1 double"
FAULT_METRICS_DDL = f"fault_type string, n_rows bigint, {OUTCOMES_DDL}"
CROSS_FAULT_DDL = f"train_fault string, test_fault string, n_test bigint, {OUTCOMES_DDL}"


def feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table with ``y`` (trip within 60 seconds), each class split 80/20 by a seeded hash draw."""
    return feature_rows(spark, data_dir).withColumns({"y": F.col("will_fail_60s"), "split": F.col("split_two")})


def _outcomes(scored: DataFrame, by: list[str], min_rows: int, total: str = "n_rows") -> DataFrame:
    """Confusion counts and metrics of ``predicted`` per group of at least ``min_rows`` rows."""
    names = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = [F.count_if((F.col("y") == y) & (F.col("predicted") == p)).alias(name) for name, (y, p) in names.items()]
    counts = scored.groupBy(*by).agg(F.count("*").alias(total), *cells)
    return met.with_prf(counts.filter(F.col(total) >= min_rows)).select(*by, total, *names, "precision", "recall", "f1")


def model_metrics_by_fault(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Held-out metrics per fault type of one boosted model on the full feature table.

    Fault types with fewer than ``min_rows`` test rows are left out.
    """
    split = feature_split(spark, data_dir)
    try:
        model = tr.fit_trip_model(split.filter("split = 'train'"), model_inputs(split), "boosted")
    except tr.NoTrainingData:
        return _empty(spark, FAULT_METRICS_DDL)
    return _outcomes(model.score(split.filter("split = 'test' AND fault_type != 'none'")), ["fault_type"], min_rows)


def cross_fault_matrix(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """How well a model that knows one fault type foresees the trips of each other type.

    One boosted model learns from each fault type's training rows, and one named
    'all' from every training row. All are scored on the same test rows, by fault
    type; types with fewer than ``min_rows`` of them are left out. Where training
    rows hold one class, the model predicts that class for every row.
    """
    split = feature_split(spark, data_dir)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test' AND fault_type != 'none'")
    # one row per fault type of the catalog
    found = train.groupBy("fault_type").agg(F.count_if(F.col("y") == 0).alias("neg"), F.count_if(F.col("y") == 1).alias("pos")).collect()
    if not found:
        return _empty(spark, CROSS_FAULT_DDL)
    groups = {r["fault_type"]: (train.filter(F.col("fault_type") == r["fault_type"]), r["neg"], r["pos"]) for r in found if r["fault_type"] not in (None, "none")}
    groups["all"] = (train, sum(r["neg"] for r in found), sum(r["pos"] for r in found))
    inputs = model_inputs(split)
    fittable = [name for name, (_, neg, pos) in groups.items() if neg and pos]
    fitted = dict(zip(fittable, _fit_many([((groups[name][0], inputs, "boosted"), {}) for name in fittable])))
    scored = [
        (fitted[name].score(test) if name in fitted else test.withColumn("predicted", F.lit(int(pos > 0)))).select(
            F.lit(name).alias("train_fault"), F.col("fault_type").alias("test_fault"), "y", "predicted"
        )
        for name, (_, _, pos) in groups.items()
    ]
    return _outcomes(reduce(DataFrame.unionByName, scored), ["train_fault", "test_fault"], min_rows, "n_test")


def forecast_live_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First warning, trip and lead time of each live device by the trained boosted model.

    The batch form of :func:`stackwise.streaming.jobs.forecast_live_trips`. Without
    a model, since no recorded run trips or all do, warnings are NULL.
    """
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except (tr.NoTrainingData, tr.SingleClassError):
        model = None
    messages = live.arrival_watermark(msg.device_messages(broker_log(spark, data_dir, "telemetry")), clock="is_reading")
    outlooks = fc.device_outlooks(messages, read_table(spark, data_dir, "electrolysers"), model, fc.irradiance(messages))
    return fc.forecast(outlooks, model is not None)


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model against rule, quantile and moving-average alarms on the same test rows."""
    try:
        model, _ = trained_models(spark, data_dir)["boosted"]
    except tr.NoTrainingData:
        return _empty(spark, "method string, n_rows bigint, precision double, recall double, f1 double, f1_gain_vs_rule double")
    test = _test_rows(spark, data_dir)
    scored = model.score(test).select(*KEY, "y", F.col("predicted").alias("model"))
    all_frames = frames(spark, data_dir)
    alarms = wo.moving_average_alarm(all_frames, keep=KEY, name="moving_average")
    quant = fp.quantile_alarm_rows(frames(spark, data_dir)).select(*KEY, F.col("alarm").alias("quantile"))
    rule = frames(spark, data_dir).select(*KEY, fo.rule_alarm_expr().alias("rule"))
    joined = scored.join(rule, on=KEY).join(quant, on=KEY).join(alarms.select(*KEY, "moving_average"), on=KEY)
    long = joined.unpivot([*KEY, "y"], ["model", "rule", "quantile", "moving_average"], "method", "predicted")
    metrics = tr.f1_by(long, ["method"])
    # Four rows, one per method: the window spans the metric table, not the scored rows.
    rule_f1 = F.max(F.when(F.col("method") == "rule", F.col("f1"))).over(Window.partitionBy())
    return metrics.select(
        "method", "n_rows", "precision", "recall", "f1",
        F.try_divide(F.col("f1") - rule_f1, F.when(rule_f1 != 0, rule_f1)).alias("f1_gain_vs_rule"),
    )


def cross_validate(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Refit preparation, weights and both models on each expanding fold; per-fold F1 plus mean and population std."""
    rows = training_rows(spark, data_dir)
    stored_folds = work_path(spark, "cv_rows")
    so.expanding_folds(rows.drop("split"), k).write.parquet(stored_folds)
    folds = spark.read.parquet(stored_folds)
    parts = {
        fold: (folds.filter((F.col("fold") == fold) & (F.col("role") == "train")), folds.filter((F.col("fold") == fold) & (F.col("role") == "test")))
        for fold in range(1, k + 1)
    }
    classes = {
        r["fold"]: (r["neg"], r["pos"])
        for r in folds.filter(F.col("role") == "train").groupBy("fold").agg(
            F.count_if(F.col("y") == 0).alias("neg"), F.count_if(F.col("y") == 1).alias("pos")
        ).collect()
    }
    if not classes:
        return _empty(spark, "model string, fold int, n_test bigint, f1 double, std_f1 double")
    plan = [(fold, kind) for fold in range(1, k + 1) for kind in ("logistic", "boosted")]
    # A fold whose training rows hold one class gets no fit: its only possible
    # model predicts that class for every test row, and is scored as such.
    fittable = [(fold, kind) for fold, kind in plan if min(classes.get(fold, (0, 0))) > 0]
    fitted = dict(zip(fittable, _fit_many([((parts[fold][0], MEASURES, kind), {}) for fold, kind in fittable])))
    per_fold = None
    for fold, kind in plan:
        if (fold, kind) in fitted:
            scored = fitted[(fold, kind)].score(parts[fold][1])
        else:
            only = 1 if classes.get(fold, (0, 0))[1] > 0 else 0
            scored = parts[fold][1].withColumn("predicted", F.lit(only))
        m = tr.f1_by(scored, []).select(
            F.lit(kind).alias("model"), F.lit(fold).cast("int").alias("fold"), F.col("n_rows").alias("n_test"), "f1"
        )
        per_fold = m if per_fold is None else per_fold.unionByName(m)
    stored = work_path(spark, "cv_folds")
    per_fold.write.parquet(stored)
    per_fold = spark.read.parquet(stored)
    summary = per_fold.groupBy("model").agg(
        F.sum("n_test").alias("n_test"), F.avg("f1").alias("f1"), F.stddev_pop("f1").alias("std_f1")
    ).select("model", F.lit(0).alias("fold"), "n_test", "f1", "std_f1")
    return per_fold.withColumn("std_f1", F.lit(None).cast("double")).unionByName(summary)


def validation_verdict(spark: SparkSession, data_dir: str, robust_f1: float = 0.60) -> DataFrame:
    """Risk verdict: LOW when the lead-time gates pass and the model stays robust under noise."""
    gates_pass = sp.edt_gates(spark, data_dir).filter(
        (F.col("model") == "boosted") & (F.col("anchor") == "onset") & (F.col("gate") == "all")
    ).agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("g")).first()["g"]
    top_f1 = noise_robustness(spark, data_dir).agg(F.max_by("f1", "level").alias("f1")).first()["f1"]
    robust = top_f1 is not None and top_f1 > robust_f1
    held = int(bool(gates_pass)) + int(robust)
    risk = "LOW" if held == 2 else "MEDIUM" if held == 1 else "HIGH"
    return spark.createDataFrame([(bool(gates_pass), robust, risk)], "gates_pass boolean, robust boolean, risk string")
