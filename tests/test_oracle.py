"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from stackwise.plans import frames as fp
from stackwise.plans import live as lp
from stackwise.plans import prep as pp
from stackwise.plans import scores as sp
from stackwise.plans.oracle import oracle_queries

JOB_MODULES = [fp, sp, pp, lp]
SQL = oracle_queries()


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)) or (hasattr(value, "ndim") and getattr(value, "ndim", 0) == 1):
        return tuple(_norm(v) for v in list(value))
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isinf(a) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, trip_dir, name):
    got = _job(name)(spark, trip_dir)
    columns = got.columns
    spark_rows = _rows(got.toPandas(), columns)
    con = _duck(trip_dir)
    ref = con.execute(SQL[name]).fetchdf()
    assert sorted(ref.columns) == sorted(columns), (name, ref.columns)
    duck_rows = _rows(ref, columns)
    assert len(spark_rows) == len(duck_rows), name
    for a, b in zip(sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)):
        assert all(_same(x, y) for x, y in zip(a, b)), (name, a, b)
