"""Trailing-window features of long runs, computed in run chunks with vectorised kernels.

Spark's bounded row frames re-aggregate every row's window from scratch, so
210 rolling columns cost rows x (10 + 30 + 60) updates per sensor and
statistic, and a window partitioned by run puts a whole run in one task. Here
each run is cut into chunks of ``chunk_rows`` consecutive frames; a chunk also
receives the ``max(windows) - 1`` frames before it (its halo), so every window
is complete inside one chunk. Chunks are independent ``applyInPandas`` groups,
so a very long run spreads over many tasks, and the kernels are vectorised
NumPy over all windows of a chunk at once.

Positions inside a run come from bucketed running counts (no single-task
window), which is also what the halo assignment needs.
"""

from __future__ import annotations

import sys
import warnings

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.operators.prefix import global_position
from stackwise.schemas import RUN_KEY, RUN_TIME_BUCKET_SECONDS, SENSORS, TIME, TIME_BUCKET_COL

DEFAULT_WINDOWS = (10, 30, 60)
DEFAULT_LAGS = (1, 5, 10)
CHUNK_ROWS = 20_000
TIME_BUCKET = RUN_TIME_BUCKET_SECONDS
STATS = ("mean", "std", "min", "max", "slope")

# Ship the kernels by value, so Python workers need only NumPy and pandas,
# not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trailing_stats(x: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Mean, sample std, min, max and least-squares slope on window position of
    the last ``n`` values ending at each element, skipping NaN."""
    length = len(x)
    padded = np.concatenate([np.full(n - 1, np.nan), x.astype("float64")])
    w = np.lib.stride_tricks.sliding_window_view(padded, n)[:length]
    present = ~np.isnan(w)
    cnt = present.sum(axis=1).astype("float64")
    with np.errstate(invalid="ignore", divide="ignore"), warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        filled = np.where(present, w, 0.0)
        mean = filled.sum(axis=1) / cnt
        dev = np.where(present, w - mean[:, None], 0.0)
        ss = (dev * dev).sum(axis=1)
        std = np.sqrt(ss / (cnt - 1))
        std[cnt < 2] = np.nan
        q = np.arange(n, dtype="float64")
        qbar = (present * q).sum(axis=1) / cnt
        qdev = np.where(present, q[None, :] - qbar[:, None], 0.0)
        sqq = (qdev * qdev).sum(axis=1)
        slope = (qdev * dev).sum(axis=1) / sqq
        slope[cnt < 2] = np.nan
        lo = np.nanmin(w, axis=1)
        hi = np.nanmax(w, axis=1)
    mean[cnt == 0] = np.nan
    return {"mean": mean, "std": std, "min": lo, "max": hi, "slope": slope}


def trailing_mean(x: np.ndarray, n: int) -> np.ndarray:
    return trailing_stats(x, n)["mean"]


def feature_names(sensors=SENSORS, windows=DEFAULT_WINDOWS, stats=STATS) -> list[str]:
    return [f"{c}_{s}_{n}s" for c in sensors for n in windows for s in stats]


def _kernel(sensors, windows, stats, lags, extras, carried):
    def run_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable")
        out = {}
        for c in sensors:
            x = pdf[c].to_numpy(dtype="float64", na_value=np.nan)
            for n in windows:
                st = trailing_stats(x, n)
                for s in stats:
                    out[f"{c}_{s}_{n}s"] = st[s]
            for k in lags:
                shifted = np.full(len(x), np.nan)
                if k < len(x):
                    shifted[k:] = x[:-k]
                out[f"{c}_lag_{k}"] = shifted
        if "gradients" in extras:
            for src, name in (("stack_temperature", "temp_gradient"), ("tank_pressure", "pressure_gradient")):
                x = pdf[src].to_numpy(dtype="float64", na_value=np.nan)
                prev = np.concatenate([[np.nan], x[:-1]])
                out[name] = x - prev
        if "efficiency_deviation" in extras:
            e = pdf["efficiency"].to_numpy(dtype="float64", na_value=np.nan)
            out["efficiency_deviation"] = e - trailing_mean(e, 30)
        # Nullable floats turn "no value" (NaN) into NULL on the way back to Spark.
        result = pd.DataFrame(out, index=pdf.index).astype("Float64")
        keep = ~pdf["_halo"].to_numpy()
        return pd.concat([pdf[carried], result], axis=1)[keep]

    return run_chunk


def chunked(df: DataFrame, halo: int, chunk_rows: int = CHUNK_ROWS, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Rows with run position ``_pos``, ``_chunk`` and ``_halo`` (a copy lent to the next chunk)."""
    # Reuse the hour bucket the frames were partitioned by, if present, so the
    # position scan needs no shuffle of its own.
    bucket = F.col(TIME_BUCKET_COL) if TIME_BUCKET_COL in df.columns else F.floor(F.col(time) / TIME_BUCKET)
    ranked = global_position(df, order_by=[time], bucket=bucket, partition_by=[key], name="_pos")
    chunk = F.floor((F.col("_pos") - 1) / chunk_rows)
    lend = ((F.col("_pos") - 1) % chunk_rows) >= (chunk_rows - halo)
    copies = F.when(
        lend & F.lit(halo > 0),
        F.array(F.struct(chunk.alias("c"), F.lit(False).alias("h")), F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))),
    ).otherwise(F.array(F.struct(chunk.alias("c"), F.lit(False).alias("h"))))
    return ranked.withColumn("_copy", F.explode(copies)).select(
        "*", F.col("_copy.c").alias("_chunk"), F.col("_copy.h").alias("_halo")
    ).drop("_copy")


def run_window_features(
    df: DataFrame,
    sensors=SENSORS,
    windows=DEFAULT_WINDOWS,
    stats=STATS,
    lags=(),
    extras=(),
    chunk_rows: int = CHUNK_ROWS,
    key: str = RUN_KEY,
    time: str = TIME,
    passthrough: list[str] = (),
) -> DataFrame:
    """Key columns, ``_pos`` (1-based position in the run), the ``passthrough``
    columns and trailing-window statistics (and optional lags, gradients,
    efficiency deviation) of each frame within its run; one row per input row."""
    if chunk_rows < max([*windows, *lags, 1]):
        raise ValueError("chunk_rows must be at least the largest window")
    halo = max([*windows, *[k + 1 for k in lags], 2 if "gradients" in extras else 1, 30 if "efficiency_deviation" in extras else 1]) - 1
    inputs = list(dict.fromkeys([*sensors, *(["stack_temperature", "tank_pressure"] if "gradients" in extras else []),
                                 *(["efficiency"] if "efficiency_deviation" in extras else [])]))
    carried = list(dict.fromkeys([key, time, *passthrough]))
    bucket = [TIME_BUCKET_COL] if TIME_BUCKET_COL in df.columns else []
    staged = chunked(df.select(*dict.fromkeys([*carried, *inputs, *bucket])), halo, chunk_rows, key, time)
    fields = [df.schema[c] for c in carried] + [T.StructField("_pos", T.LongType())]
    carried = [*carried, "_pos"]
    names = [f"{c}_{s}_{n}s" for c in sensors for n in windows for s in stats]
    names += [f"{c}_lag_{k}" for c in sensors for k in lags]
    if "gradients" in extras:
        names += ["temp_gradient", "pressure_gradient"]
    if "efficiency_deviation" in extras:
        names += ["efficiency_deviation"]
    schema = T.StructType(fields + [T.StructField(n, T.DoubleType()) for n in names])
    return staged.groupBy(key, "_chunk").applyInPandas(_kernel(sensors, windows, stats, lags, extras, carried), schema)
