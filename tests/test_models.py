"""Model training on a planted signal, save/load round trip, and one-class input."""

import pytest
from pyspark.sql import functions as F

from stackwise.models import training as tr
from stackwise.operators import metrics as mo

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def planted(spark):
    # The label depends on feature a only; b is noise and c is mostly missing.
    rows = []
    for i in range(600):
        a = (i * 37 % 100) / 100.0
        b = (i * 53 % 97) / 97.0
        c = None if i % 3 else float(i % 7)
        rows.append((i, float(i), a, b, c, 1 if a > 0.7 else 0))
    return spark.createDataFrame(rows, "run_id long, timestamp double, a double, b double, c double, y int")


def test_boosted_model_finds_the_planted_signal_and_round_trips(spark, planted, tmp_path):
    model = tr.fit_trip_model(planted, FEATURES, "boosted", tr.BoostedParams(trees=5, depth=3))
    scored = model.score(planted)
    f1 = mo.binary_metrics(scored, [], label="y", pred="predicted").first()["f1"]
    assert f1 > 0.95
    top = max(model.importances(), key=lambda p: p[1])[0]
    assert top == "a"
    path = str(tmp_path / "boosted")
    tr.save_model(model, path)
    again = tr.load_model(spark, path)
    assert again.features == FEATURES and again.kind == "boosted"
    a = scored.select("run_id", "probability")
    b = again.score(planted).select("run_id", F.col("probability").alias("p2"))
    assert a.join(b, "run_id").filter(F.abs(F.col("probability") - F.col("p2")) > 1e-12).count() == 0


def test_logistic_model_learns_the_signal(planted):
    model = tr.fit_trip_model(planted, FEATURES, "logistic")
    f1 = mo.binary_metrics(model.score(planted), [], label="y", pred="predicted").first()["f1"]
    assert f1 > 0.8


def test_one_class_training_fails_clearly(planted):
    with pytest.raises(tr.SingleClassError):
        tr.fit_trip_model(planted.withColumn("y", F.lit(0)), FEATURES, "boosted", tr.BoostedParams(trees=2))
    with pytest.raises(tr.NoTrainingData):
        tr.fit_trip_model(planted.limit(0), FEATURES, "logistic")


def test_auc_matches_pairwise_count(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (None, 1)]
    df = spark.createDataFrame(rows, "score double, y int").withColumn("g", F.lit("m"))
    auc = mo.roc_auc(df, ["g"]).first()["auc"]
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert auc == pytest.approx(wins / (len(pos) * len(neg)))
    curve = mo.roc_curve(df, ["g"]).orderBy("threshold").collect()
    assert curve[0]["tpr"] == 1.0 and curve[0]["fpr"] == 1.0
    assert all(a["tpr"] >= b["tpr"] and a["fpr"] >= b["fpr"] for a, b in zip(curve, curve[1:]))


def test_trees_are_grown_by_at_most_one_task_per_core(spark, monkeypatch):
    rows = spark.range(400).selectExpr("id % 7 AS x", "int(id % 2) AS y").repartition(40)
    tasks = []
    monkeypatch.setattr(tr.Pipeline, "fit", lambda self, df: tasks.append(df.rdd.getNumPartitions()))
    tr.fit_trip_model(rows, ["x"])
    assert tasks[0] <= spark.sparkContext.defaultParallelism
