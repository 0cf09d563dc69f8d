"""Scaling, class weights, noise, masking and label correlation against NumPy on random rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stackwise.operators import metrics
from stackwise.operators import prep as po

N = 4000


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"run_id": np.arange(N) // 100, "timestamp": np.arange(N) % 100 * 1.0, "a": rng.normal(5, 2, N), "b": rng.exponential(3, N), "flat": 7.0})
    df["y"] = (df["a"] > 7).astype(int)
    df.loc[rng.random(N) < 0.1, "b"] = np.nan
    return df


@pytest.fixture(scope="module")
def rows(spark, table):
    df = spark.createDataFrame(table)
    return df.withColumn("b", F.when(~F.isnan("b"), F.col("b"))).cache()


def _back(df):
    return df.orderBy("run_id", "timestamp").toPandas()


def test_scaling_uses_the_training_rows_only(rows, table):
    got = _back(po.standardize(rows.filter("run_id < 30"), rows, ["a", "b", "flat"]))
    train = table[table["run_id"] < 30]
    for c in ("a", "b"):
        np.testing.assert_allclose(got[f"{c}_z"], (table[c] - train[c].mean()) / train[c].std(ddof=0), atol=1e-9)
    assert (got["flat_z"] == 0).all()


def test_class_weights(rows, table):
    got = {r["label"]: r for r in po.class_weights(rows).collect()}
    neg, pos = (table["y"] == 0).sum(), (table["y"] == 1).sum()
    assert (got[0]["n_rows"], got[1]["n_rows"]) == (neg, pos)
    assert (got[0]["weight_boosting"], got[1]["weight_boosting"]) == (1.0, pytest.approx(neg / pos))
    assert (got[0]["weight_balanced"], got[1]["weight_balanced"]) == (pytest.approx(N / 2 / neg), pytest.approx(N / 2 / pos))
    (only,) = po.class_weights(rows.filter("y = 0")).collect()
    assert (only["weight_boosting"], only["weight_balanced"]) == (1.0, 0.5)


def test_noise_has_the_stated_size_and_repeats(rows, table):
    noisy = _back(po.add_noise(rows, ["a", "b"], level=0.2))
    for c in ("a", "b"):
        e = (noisy[c] - table[c]).dropna() / (0.2 * table[c].std())
        assert abs(e.mean()) < 0.06 and abs(e.std() - 1) < 0.05
        assert noisy[c].isna().equals(table[c].isna())
    assert abs(np.corrcoef((noisy["a"] - table["a"])[noisy["b"].notna()], (noisy["b"] - table["b"]).dropna())[0, 1]) < 0.06
    pd.testing.assert_frame_equal(noisy, _back(po.add_noise(rows.repartition(7, "a"), ["a", "b"], level=0.2, stds=po.sample_stds(rows, ["a", "b"]))))
    assert not _back(po.add_noise(rows, ["a"], seed=43))["a"].equals(noisy["a"])
    scaled = _back(po.add_noise(rows, ["a"], level=0.1, mode="multiplicative"))["a"] / table["a"] - 1
    assert scaled.std() == pytest.approx(0.1, rel=0.06)


def test_masked_cells_are_filled_with_the_mean_of_the_rest(rows, table):
    got = _back(po.mask_and_impute(rows, ["a", "b"], rate=0.3))
    for c in ("a", "b"):
        kept = np.isclose(got[c], table[c])
        assert kept.sum() == pytest.approx(0.7 * table[c].notna().sum(), rel=0.05)
        np.testing.assert_allclose(got[c][~kept], table[c][kept].mean())


def test_label_correlation_flags_a_copy_of_the_label(rows, table):
    got = {r["feature"]: r for r in metrics.label_leakage(rows.withColumn("copy", F.col("y") * 2.0 + 1), ["a", "b", "flat", "copy"], "y").collect()}
    for c in ("a", "b"):
        assert got[c]["r"] == pytest.approx(table[c].corr(table["y"])) and not got[c]["leak"]
    assert got["flat"]["r"] is None and not got["flat"]["leak"]
    assert got["copy"]["r"] == pytest.approx(1) and got["copy"]["leak"]
