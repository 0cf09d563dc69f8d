"""CSV round trip of frame tables and JSON reports lose nothing."""

import math

from pyspark.sql import types as T

from stackwise.sources import files

SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("flag", T.IntegerType()),
    ]
)


def test_csv_round_trip_keeps_nulls_spaces_and_exact_doubles(spark, tmp_path):
    rows = [
        (1, "none", 0.1 + 0.2, 0),
        (2, "  padded, with comma  ", 1e-300, 1),
        (3, "", float("inf"), None),
        (4, None, None, 1),
        (5, 'say "hi"', -0.0, 0),
        (6, "Ünïcode", 1.2345678901234567e17, 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "frames_csv")
    files.write_frames(df, path, "csv")
    back = sorted(files.read_frames_csv(spark, path, SCHEMA).collect(), key=lambda r: r["run_id"])
    assert len(back) == len(rows)
    for got, want in zip(back, rows):
        assert got["run_id"] == want[0] and got["label"] == want[1] and got["flag"] == want[3]
        if want[2] is None:
            assert got["x"] is None
        else:
            assert got["x"] == want[2] and math.copysign(1, got["x"]) == math.copysign(1, want[2])


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("boosted", 0.75, 3)], "model string, f1 double, n bigint")
    path = str(tmp_path / "report")
    files.write_report(df, path)
    back = files.read_report(spark, path, T._parse_datatype_string("model string, f1 double, n bigint")).first()
    assert tuple(back) == ("boosted", 0.75, 3)
