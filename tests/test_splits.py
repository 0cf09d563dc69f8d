"""Splits: sizes, disjointness and independence from partitioning."""

from pyspark.sql import functions as F

from stackwise.operators import prefix
from stackwise.operators import splits as so


def _rows(spark, runs=7, per_run=53, positive_every=9):
    data = [(r * 1000 + 7, float(t), 1 if (r * per_run + t) % positive_every == 0 else 0, f"f{r % 3}") for r in range(runs) for t in range(per_run)]
    return spark.createDataFrame(data, "run_id long, timestamp double, y int, fault_type string")


def test_positions_match_a_plain_sort(spark):
    df = _rows(spark)
    got = [r["position"] for r in prefix.global_position(df, ["run_id", "timestamp"], "run_id").orderBy("run_id", "timestamp").collect()]
    assert got == list(range(1, df.count() + 1))


def test_ordered_split_takes_the_first_eighty_percent(spark):
    df = _rows(spark)
    n = df.count()
    out = so.ordered_split(df, 0.8)
    train = out.filter(F.col("split") == "train")
    assert train.count() == int(0.8 * n)
    last_train = train.agg(F.max(F.struct("run_id", "timestamp"))).first()[0]
    first_test = out.filter(F.col("split") == "test").agg(F.min(F.struct("run_id", "timestamp"))).first()[0]
    assert tuple(last_train) < tuple(first_test)


def test_stratified_split_is_partition_independent_and_balanced(spark):
    df = _rows(spark)
    a = {(r["run_id"], r["timestamp"]): r["split"] for r in so.stratified_split(df.repartition(1), "y").collect()}
    b = {(r["run_id"], r["timestamp"]): r["split"] for r in so.stratified_split(df.repartition(7, "timestamp"), "y").collect()}
    assert a == b
    counts = so.stratified_split(df, "y").groupBy("y", "split").count().collect()
    totals = {r["y"]: r["n"] for r in df.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = {"train": 0.7, "validation": 0.15, "test": 0.15}
    for r in counts:
        assert abs(r["count"] - share[r["split"]] * totals[r["y"]]) <= 1


def test_expanding_folds_layout(spark):
    df = _rows(spark)
    n = df.count()
    m = n // 4
    folds = so.expanding_folds(df, 3)
    for i in (1, 2, 3):
        f = folds.filter(F.col("fold") == i)
        assert f.filter(F.col("role") == "test").count() == m
        assert f.filter(F.col("role") == "train").count() == n - (4 - i) * m


def test_group_holdout_orders_by_first_appearance(spark):
    df = _rows(spark)
    out = so.group_holdout(df, "fault_type", 0.7).orderBy("order").collect()
    assert [r["fault_type"] for r in out] == ["f0", "f1", "f2"]
    assert [r["split"] for r in out] == ["train", "train", "test"]


def test_positions_over_more_runs_than_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix, "RANGES", 5)
    df = _rows(spark, runs=40, per_run=3)
    odd = df.withColumn("run_id", F.when(F.col("run_id") != 7, F.col("run_id")))
    ranked = so.with_run_order_position(odd).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(4, 121)) and {r["position_total"] for r in ranked} == {120}
