"""Which tables the suites save."""

from pyspark.sql import functions as F

from stackwise.models import training as tr
from stackwise.plans import suites as su


def test_experiments_report_the_trained_model_by_fault_type(spark, monkeypatch, tmp_path):
    """Made-up rows whose label follows one input; the folder of tables is empty, so no external scores exist."""
    fault = F.when(F.col("id") < 5, "rare").otherwise(F.element_at(F.array(*map(F.lit, ("none", "leak", "dryout"))), (F.col("id") % 3 + 1).cast("int")))
    value = F.col("id") * 37 % 100 / 100
    rows = spark.range(600).select(value.alias("a"), (value > 0.7).cast("int").alias("y"), fault.alias("fault_type"), F.lit("test").alias("split")).cache()
    model = tr.fit_trip_model(rows, ["a"], "boosted", tr.BoostedParams(trees=2, depth=2))
    monkeypatch.setattr(su.mp, "training_rows", lambda *_: rows)
    monkeypatch.setattr(su.mp, "trained_models", lambda *_: {"boosted": (model, "")})
    for module, name in ((su.fp, "class_balance"), (su.mp, "multi_horizon"), (su.mp, "compare_baselines"), (su.mp, "top_features")):
        monkeypatch.setattr(module, name, lambda spark, _: spark.range(1))
    index = {r["table"]: r["path"] for r in su.run_experiment_suite(spark, str(tmp_path / "tables"), str(tmp_path / "out")).collect()}
    got = {r["fault_type"]: r for r in spark.read.json(index["metrics_by_fault"]).collect()}
    assert set(got) == {"leak", "dryout"} and all(r["model"] == "boosted" and r["f1"] > 0.95 for r in got.values())
