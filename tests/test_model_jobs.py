"""The model jobs on made-up runs whose tank pressure rises before they trip; small models keep the fits short."""

import functools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stackwise.models import training as tr
from stackwise.plans import models as mp
from stackwise.plans import scores as sp
from stackwise.schemas import FRAME_COLUMNS, MEASURES

FAULTS = ["leak", "dryout", "drift"]
SECONDS = 260


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Twelve runs that trip after 200 to 222 seconds, and three that never do."""
    rng = np.random.default_rng(11)
    parts = []
    for run in range(15):
        t = np.arange(SECONDS, dtype="float64")
        trip = 200 + 2 * run if run < 12 else np.inf
        df = pd.DataFrame({m: rng.normal(10 + i, 1, SECONDS) for i, m in enumerate(MEASURES)})
        left = np.clip(trip - t, 0, 1e6)
        df["tank_pressure"] = 30 + np.where(left < 60, (60 - left) / 10 + 1, 0) + rng.normal(0, 0.3, SECONDS)
        df["run_id"], df["timestamp"], df["electrolyser_id"] = run, t, f"EL{run}"
        started = t >= 30
        df["fault_type"] = np.where(started & (run < 12), FAULTS[run % 3], "none")
        df["fault_active"], df["fault_severity"], df["is_tripped"] = started.astype("int64"), np.where(started, 0.5, 0.0), (t >= trip).astype("int64")
        parts.append(df[FRAME_COLUMNS])
    frames = pd.concat(parts)
    folder = str(tmp_path_factory.mktemp("runs"))
    spark.createDataFrame(frames).write.parquet(f"{folder}/stack_frames.parquet")
    scores = frames[["run_id", "timestamp"]].assign(model="boosted", score=np.clip((frames["tank_pressure"] - 30) / 6, 0, 1))
    spark.createDataFrame(scores).write.parquet(f"{folder}/frame_scores.parquet")
    return folder


@pytest.fixture(scope="module", autouse=True)
def small_models():
    patch = pytest.MonkeyPatch()
    patch.setattr(tr, "BoostedParams", functools.partial(tr.BoostedParams, trees=3, depth=2))
    yield
    patch.undo()


def _f1(y, p):
    tp, wrong = int(((y == 1) & (p == 1)).sum()), int((y != p).sum())
    return 2 * tp / (2 * tp + wrong) if tp else 0.0


@pytest.fixture(scope="module")
def report(spark, tables):
    return mp.train_fault_models(spark, tables).toPandas().set_index(["model", "split"])


@pytest.fixture(scope="module")
def test_rows(spark, tables):
    scored = mp.score_frames(spark, tables)
    rows = mp.training_rows(spark, tables).filter("split = 'test'")
    return rows.join(scored, ["run_id", "timestamp"]).toPandas()


def test_training_report_equals_a_recount_of_the_scored_frames(spark, tables, report, test_rows):
    assert set(report.index) == {(m, s) for m in ("boosted", "logistic") for s in ("train", "test")}
    assert (report[["tn", "fp", "fn", "tp"]].sum(axis=1) == report["n_rows"]).all()
    boosted = report.loc[("boosted", "test")]
    assert boosted["n_rows"] == len(test_rows) and boosted["f1"] > 0.9
    assert boosted["f1"] == pytest.approx(_f1(test_rows["y"], test_rows["predicted"]))
    assert mp.score_frames(spark, tables).count() == 15 * SECONDS


def test_best_model_and_top_features(spark, tables, report):
    best = mp.best_model(spark, tables).first()
    tests = report.xs("test", level="split")["f1"]
    assert best["f1"] == tests.max() and tests[best["model"]] == tests.max()
    top = mp.top_features(spark, tables).orderBy("rank").collect()
    assert top[0]["feature"] == "tank_pressure" and [r["rank"] for r in top] == list(range(1, len(MEASURES) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:])) and sum(r["importance"] for r in top) == pytest.approx(1)


def test_noise_and_missing_values_lower_the_score(spark, tables, report):
    noise = {r["level"]: r for r in mp.noise_robustness(spark, tables).collect()}
    clean = report.loc[("boosted", "test")]
    assert set(noise) == {0.0, 0.05, 0.1, 0.2} and {r["n_rows"] for r in noise.values()} == {clean["n_rows"]}
    assert noise[0.0]["f1"] == pytest.approx(clean["f1"]) and noise[0.2]["f1"] <= noise[0.0]["f1"]
    missing = {r["rate"]: r["f1"] for r in mp.missing_robustness(spark, tables).collect()}
    assert set(missing) == {0.1, 0.2, 0.3} and clean["f1"] > missing[0.1] > missing[0.3]


def test_ablation_loses_the_signal_with_the_top_features(spark, tables):
    got = {r["variant"]: r for r in mp.ablation(spark, tables).collect()}
    assert {v: r["n_features"] for v, r in got.items()} == {"all_features": 17, "no_top_5": 12, "top_10_only": 10}
    assert got["all_features"]["f1"] > 0.9 and got["top_10_only"]["f1"] > 0.9 and got["no_top_5"]["f1"] < 0.6


def test_unseen_fault_types(spark, tables):
    got = mp.generalization(spark, tables).first()
    # in order of appearance: none, leak, dryout, drift; the first two are learned
    assert (got["n_train_faults"], got["n_test_faults"]) == (2, 2)
    labelled = mp.training_rows(spark, tables)
    assert got["n_test_rows"] == labelled.filter("fault_type IN ('dryout', 'drift')").count() and got["f1"] > 0.9


def test_baselines_are_compared_on_the_same_rows(spark, tables, report, test_rows):
    got = {r["method"]: r for r in mp.compare_baselines(spark, tables).collect()}
    assert set(got) == {"model", "rule", "quantile", "moving_average"} and {r["n_rows"] for r in got.values()} == {len(test_rows)}
    assert got["model"]["f1"] == pytest.approx(report.loc[("boosted", "test"), "f1"])
    pressure = spark.read.parquet(f"{tables}/stack_frames.parquet").select("tank_pressure").toPandas()["tank_pressure"]
    assert got["quantile"]["f1"] == pytest.approx(_f1(test_rows["y"], (test_rows["tank_pressure"] > pressure.quantile(0.75)).astype(int)))
    rule = got["rule"]["f1"]
    for r in got.values():
        assert r["f1_gain_vs_rule"] == (pytest.approx((r["f1"] - rule) / rule) if rule else None)


def test_cross_validation_summary(spark, tables):
    got = mp.cross_validate(spark, tables).toPandas()
    for _, rows in got.groupby("model"):
        folds, (summary,) = rows[rows["fold"] > 0], rows[rows["fold"] == 0].to_dict("records")
        assert sorted(folds["fold"]) == [1, 2, 3] and summary["n_test"] == folds["n_test"].sum()
        assert summary["f1"] == pytest.approx(folds["f1"].mean()) and summary["std_f1"] == pytest.approx(folds["f1"].std(ddof=0))
    assert set(got["model"]) == {"boosted", "logistic"}


def test_one_model_per_horizon(spark, tables):
    got = mp.multi_horizon(spark, tables, horizons=(30, 60)).toPandas()
    labelled = mp.feature_rows(spark, tables).count()
    assert set(zip(got["horizon"], got["split"])) == {(h, s) for h in (30, 60) for s in ("train", "validation", "test")}
    assert (got.groupby("horizon")["n_rows"].sum() == labelled).all() and (got["f1"] > 0.8).all()


def test_feature_rows_hold_the_splits_of_each_horizon(spark, tables):
    rows = mp.feature_rows(spark, tables)
    all_frames = mp.frames(spark, tables)
    labels = mp.fp.labelled_frames(spark, tables).select(*mp.KEY, "will_fail_30s", "will_fail_300s")
    plain = mp.wo.engineer_features(all_frames).join(labels, mp.KEY)
    for h in (30, 300):
        want = mp.so.stratified_split(plain, f"will_fail_{h}s").select(*mp.KEY, "split", "tank_pressure_slope_60s", "time_since_start")
        got = rows.select(*mp.KEY, f"split_{h}s", "tank_pressure_slope_60s", "time_since_start")
        got, want = (df.toPandas().sort_values(mp.KEY, ignore_index=True) for df in (got.withColumnRenamed(f"split_{h}s", "split"), want))
        pd.testing.assert_frame_equal(got, want)


def test_splits_by_fault_type_read_the_stored_features(spark, tables):
    assert sorted(mp.feature_split(spark, tables).inputFiles()) == sorted(mp.feature_rows(spark, tables).inputFiles())


def test_models_of_one_fault_type_meet_the_others(spark, tables):
    got = mp.cross_fault_matrix(spark, tables).toPandas()
    assert set(zip(got["train_fault"], got["test_fault"])) == {(a, b) for a in (*FAULTS, "all") for b in FAULTS}
    assert (got[["tn", "fp", "fn", "tp"]].sum(axis=1) == got["n_test"]).all() and (got.groupby("test_fault")["n_test"].nunique() == 1).all()
    assert (got["f1"] > 0.8).all()
    all_rows = got[got["train_fault"] == "all"].drop(columns="train_fault").rename(columns={"test_fault": "fault_type", "n_test": "n_rows"})
    alone = mp.model_metrics_by_fault(spark, tables).toPandas()
    pd.testing.assert_frame_equal(alone.sort_values("fault_type", ignore_index=True), all_rows.sort_values("fault_type", ignore_index=True))


def test_fault_type_with_one_class_predicts_it(spark, tables, monkeypatch):
    split = mp.feature_split(spark, tables).filter("fault_type != 'drift' OR y = 0").select("run_id", "timestamp", "tank_pressure", "fault_type", "y", "split")
    monkeypatch.setattr(mp, "feature_split", lambda *_: split)
    got = mp.cross_fault_matrix(spark, tables).filter("train_fault = 'drift'").collect()
    assert {r["test_fault"] for r in got} == set(FAULTS) and all(r["tp"] == r["fp"] == 0 and r["f1"] == 0 for r in got)
    monkeypatch.setattr(mp, "feature_split", lambda *_: split.limit(0))
    assert mp.cross_fault_matrix(spark, tables).count() == 0


def test_credibility_and_verdict(spark, tables):
    checks = {r["check"]: r for r in sp.credibility_report(spark, tables).collect()}
    labelled = mp.training_rows(spark, tables)
    assert checks["no_future_leakage"]["passed"] and checks["class_balance"]["detail"] == pytest.approx(labelled.agg(F.avg("y")).first()[0])
    assert checks["no_label_leakage"]["passed"] == (checks["no_label_leakage"]["detail"] == 0)
    assert checks["auc_not_suspicious"]["detail"] > 0.95 and not checks["auc_not_suspicious"]["passed"]
    verdict = mp.validation_verdict(spark, tables).first()
    gates = sp.edt_gates(spark, tables).filter("model = 'boosted' AND anchor = 'onset' AND gate = 'all'").first()["passed"]
    noisy = mp.noise_robustness(spark, tables).filter("level = 0.2").first()["f1"]
    held = int(gates) + int(noisy > 0.6)
    assert (verdict["gates_pass"], verdict["robust"], verdict["risk"]) == (gates, noisy > 0.6, ("HIGH", "MEDIUM", "LOW")[held])


def test_timeline_lists_the_first_runs(spark, tables):
    per_run = {r["run_id"]: r for r in sp.edt_per_run(spark, tables).filter("model = 'boosted' AND anchor = 'onset'").collect()}
    got = sp.edt_timeline(spark, tables).collect()
    assert [r["run_id"] for r in got] == sorted(per_run)[:10]
    for r in got:
        source = per_run[r["run_id"]]
        assert r["midpoint"] == (None if source["status"] == "missed" else (source["first_alarm"] + source["anchor_time"]) / 2)
