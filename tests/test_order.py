import random

from pyspark.sql import functions as F

from stackwise.operators.order import numbered


def test_places_follow_the_order_without_gaps(spark):
    rng = random.Random(5)
    # one key holds most rows, and many rows are equal
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = sorted(numbered(df, [F.asc_nulls_first("a"), "b"]).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(3000))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_an_empty_table_has_no_places(spark):
    assert numbered(spark.createDataFrame([], "a int"), ["a"], "n").collect() == []
