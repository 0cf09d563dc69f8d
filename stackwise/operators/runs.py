"""Per-run building blocks that never put a whole run into one task.

A run can be very long (one device may produce a third of all frames), and a
window partitioned by run would sort and scan it in a single task. Instead:

* whole-run aggregates (trip time, first and last time, first tank reading)
  are a ``groupBy`` by run joined back on the run key;
* ordered scans cut each run into chunks of consecutive frames
  (:func:`stackwise.operators.rolling.chunked`), lend each chunk the frames of
  the previous chunk that its lookback needs (the halo), and run the window
  per (run, chunk);
* running aggregates (a latch, a cumulative sum) add the total of all earlier
  chunks, taken from a small per-chunk table, to the running value inside
  the chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stackwise.operators import rolling
from stackwise.schemas import RUN_KEY, TIME

CHUNK = "_chunk"
HALO = "_halo"
POS = "_pos"


def with_run_stats(df: DataFrame, aggs: dict[str, Column], key: str = RUN_KEY) -> DataFrame:
    """Attach per-run aggregates: one row per run, joined back on the run key."""
    stats = df.groupBy(key).agg(*[e.alias(n) for n, e in aggs.items()])
    return df.join(stats, on=key, how="inner")


def chunked(df: DataFrame, halo: int, chunk_rows: int = rolling.CHUNK_ROWS, key: str = RUN_KEY, time: str = TIME) -> DataFrame:
    """Rows with run position, chunk number and halo flag (see :func:`rolling.chunked`)."""
    return rolling.chunked(df, halo, chunk_rows, key, time)


def in_chunk(key: str = RUN_KEY) -> WindowSpec:
    return Window.partitionBy(key, CHUNK).orderBy(POS)


def running_in_chunk(key: str = RUN_KEY) -> WindowSpec:
    return in_chunk(key).rowsBetween(Window.unboundedPreceding, 0)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and the chunk bookkeeping."""
    return df.filter(~F.col(HALO)).drop(CHUNK, HALO, POS)


def chunk_carry(chunks: DataFrame, aggs: dict[str, Column], carried: dict[str, Column], key: str = RUN_KEY) -> DataFrame:
    """Per (run, chunk): ``aggs`` over the chunk's own rows, then ``carried``
    window expressions over the earlier chunks of the run (a small table)."""
    per_chunk = chunks.filter(~F.col(HALO)).groupBy(key, CHUNK).agg(*[e.alias(n) for n, e in aggs.items()])
    return per_chunk.select(key, CHUNK, *[e.alias(n) for n, e in carried.items()])


def earlier_chunks(key: str = RUN_KEY) -> WindowSpec:
    return Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
