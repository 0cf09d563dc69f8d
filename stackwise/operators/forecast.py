"""Trip forecasts on live telemetry: score every tick, keep each device's first warning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwise.models.training import TripModel
from stackwise.operators import frames as fo
from stackwise.operators import live
from stackwise.operators import messages as mo
from stackwise.schemas import PLANT_DEVICE

OUTLOOK_SCHEMA = "el string, n_ticks bigint, n_warnings bigint, first_warning timestamp, tripped_at timestamp"
SUN_SCHEMA = "plant string, channel int, ts timestamp, sequence_id bigint, value double"


def irradiance(messages: DataFrame) -> DataFrame:
    """Readings of the plants' irradiance sensors that hold a value."""
    return live.plant_irradiance(messages.filter("is_reading AND value IS NOT NULL")).select("plant", "channel", "ts", "sequence_id", "value")


def merge_outlooks(rows: DataFrame) -> DataFrame:
    """One outlook per device from outlooks over different ticks."""
    return rows.groupBy("el").agg(
        F.coalesce(F.sum("n_ticks"), F.lit(0)).alias("n_ticks"), F.coalesce(F.sum("n_warnings"), F.lit(0)).alias("n_warnings"),
        F.min("first_warning").alias("first_warning"), F.min("tripped_at").alias("tripped_at"),
    )


def device_outlooks(messages: DataFrame, devices: DataFrame, model: TripModel | None, sun: DataFrame) -> DataFrame:
    """Ticks, warnings, first warning and first reported trip of each device.

    ``messages`` has the columns of :func:`stackwise.operators.messages.device_messages`
    and holds whole ticks; ``sun`` the irradiance up to the last of them. A warning is a tick whose trip
    probability is above 0.5; measures that a tick lacks are imputed as in training.
    """
    ticks = live.ticks(messages.filter("is_reading")).withColumn("tick_time", mo.epoch_to_timestamp(F.col("timestamp")))
    lit = live.with_irradiance(ticks, sun, devices).withColumns({"stack_voltage": live.stack_voltage(), "irradiance": F.col("_irr.value")})
    warns = F.lit(False)
    if model:
        lit = model.score(fo.process_metrics(lit))
        warns = F.col("probability") > 0.5
    outlooks = lit.select("el", F.lit(1).alias("n_ticks"), warns.cast("int").alias("n_warnings"), F.when(warns, F.col("tick_time")).alias("first_warning"), F.lit(None).cast("timestamp").alias("tripped_at"))
    tripped = messages.filter((F.col("status") == "TRIPPED") & (F.col("el") != PLANT_DEVICE)).select("el", F.col("ts").alias("tripped_at"))
    return merge_outlooks(outlooks.unionByName(tripped, allowMissingColumns=True))


def forecast(outlooks: DataFrame, has_model: bool = True) -> DataFrame:
    """The outlook of each device with a tick, and the seconds from its first warning to its trip."""
    lead = (F.unix_micros("tripped_at") - F.unix_micros("first_warning")) / 1_000_000
    return outlooks.filter("n_ticks > 0").select(
        "el", "n_ticks", F.when(F.lit(has_model), F.col("n_warnings")).alias("n_warnings"), "first_warning", "tripped_at", lead.alias("lead_seconds")
    )
