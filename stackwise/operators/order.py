"""Row numbers over a whole table, with no task that holds more than its range of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.session import work_path

#: Row numbers written by Spark hold the task's number above this bit and the place inside the task below it.
_TASK_BIT = 33


def numbered(df: DataFrame, order_by: list[str | Column], name: str = "position") -> DataFrame:
    """Add each row's place, from 0 without gaps, in the order of ``order_by``.

    Spark cuts the order into ranges of about equal size, one task each. Rows
    that are equal in ``order_by`` may be many: they are dealt to several tasks
    by their place in the input. The ordered rows are saved once, so that a
    task that runs again cannot change a number.
    """
    order = [*order_by, "_tie"]
    placed = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id())
    )
    path = work_path(df.sparkSession, "numbered")
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    # one row per task, however many rows there are
    sizes = placed.groupBy(F.shiftright("_at", _TASK_BIT).alias("_task")).count()
    before = F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_task", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << _TASK_BIT) - 1)
    joined = placed.join(F.broadcast(starts), F.shiftright("_at", _TASK_BIT) == F.col("_task"))
    return joined.select(*df.columns, place.alias(name))
