"""Jobs over the broker logs: decoding, topic checks, device state, windows and faults.

These are the batch forms of the live jobs in :mod:`stackwise.streaming`.
Where a job is defined over the log read as a stream, the batch form applies
the same arrival-order watermark row by row (see
:func:`stackwise.operators.live.arrival_watermark`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.operators import drift
from stackwise.operators import frames as fo
from stackwise.operators import labels as lo
from stackwise.operators import live
from stackwise.operators import messages as mo
from stackwise.operators import signatures as sig
from stackwise.schemas import CELLS, HORIZONS, PLANT_DEVICE
from stackwise.session import work_path
from stackwise.sources import files
from stackwise.sources.tables import broker_log, frames, read_table
from stackwise.streaming import jobs

CELL_SUBSCRIPTION = "electrolyser/+/+/cell/#"


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker_log(spark, data_dir, "telemetry")


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.readings(telemetry(spark, data_dir))


def kept_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass the 10-minute arrival watermark, redeliveries counted once."""
    return mo.dedupe_readings(live.arrival_watermark(all_readings(spark, data_dir)))


def decode_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded messages; rejected payloads are written with their topic to a quarantine table."""
    decoded, rejects = mo.decode_messages(telemetry(spark, data_dir))
    files.write_frames(rejects, quarantine_dir or work_path(spark, "quarantine"), "parquet")
    return decoded


def filter_topics(spark: SparkSession, data_dir: str, subscription: str = CELL_SUBSCRIPTION) -> DataFrame:
    return mo.filter_topics(telemetry(spark, data_dir), subscription)


def parse_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.parse_topics(telemetry(spark, data_dir))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.route_topics(
        all_readings(spark, data_dir), read_table(spark, data_dir, "sensor_types"), read_table(spark, data_dir, "electrolysers")
    )


def audit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.audit_topics(telemetry(spark, data_dir), read_table(spark, data_dir, "sensor_types"))


def frames_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.frames_to_messages(
        frames(spark, data_dir), read_table(spark, data_dir, "sensor_types"), read_table(spark, data_dir, "electrolysers")
    )


def status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    with_trips = lo.detect_trips(frames(spark, data_dir))
    return mo.status_messages(with_trips, read_table(spark, data_dir, "electrolysers"))


def validate_envelopes(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Flattened envelopes with their errors; invalid ones are written to a quarantine table."""
    checked = mo.validate_envelopes(broker_log(spark, data_dir, "envelopes"))
    files.write_frames(checked.filter(~F.col("valid")), quarantine_dir or work_path(spark, "envelope_quarantine"), "parquet")
    return checked


def readings_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide frame per device tick, stack voltage = sum of the present cells."""
    return live.ticks(all_readings(spark, data_dir)).select(
        "el", "sequence_id", "timestamp", *CELLS, "stack_current", live.stack_voltage().alias("stack_voltage"),
        "stack_pressure", "h2_flow_rate", "o2_flow_rate", "water_flow", "tank_pressure",
    )


def expand_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, an array of cell voltages (NULL where absent, trimmed after the
    last present cell) expanded into five columns padded with zero."""
    rows = all_readings(spark, data_dir).filter(F.col("el") != PLANT_DEVICE)
    cell = mo.cell_number(F.col("sensor"))
    per_cell = rows.filter(cell.isNotNull()).groupBy("el", "sequence_id", cell.alias("cell")).agg(
        F.max("value").alias("v")
    )
    arrays = per_cell.groupBy("el", "sequence_id").agg(
        F.max(F.when(F.col("v").isNotNull(), F.col("cell"))).alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("cell", "v"))).alias("_m"),
    ).withColumn(
        "cells",
        F.transform(F.sequence(F.lit(1), F.coalesce(F.col("_last"), F.lit(0))), lambda i: F.try_element_at(F.col("_m"), i)),
    )
    return fo.expand_cells(arrays).select("el", "sequence_id", *[f"cell_{i}_voltage" for i in range(1, 6)])


def attach_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest irradiance of each tick's plant sensor at or before the tick (as-of join)."""
    rows = mo.dedupe_readings(all_readings(spark, data_dir))
    tick_rows = rows.filter(F.col("el") != PLANT_DEVICE).groupBy("el", "sequence_id").agg(F.min("ts").alias("tick_time"))
    irr = live.plant_irradiance(rows).filter(F.col("value").isNotNull())
    joined = live.with_irradiance(tick_rows, irr, read_table(spark, data_dir, "electrolysers"))
    return joined.select("el", "sequence_id", "tick_time", "plant_id", F.col("_irr.value").alias("irradiance"))


def _intervals(spark: SparkSession, data_dir: str, inactive_first: bool = True) -> DataFrame:
    return live.fault_intervals(
        mo.control_commands(broker_log(spark, data_dir, "fault_commands")),
        read_table(spark, data_dir, "electrolysers"),
        read_table(spark, data_dir, "fault_types"),
        inactive_first=inactive_first,
    )


def fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir)


def label_active_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = all_readings(spark, data_dir).filter(F.col("el") != PLANT_DEVICE)
    tick_rows = rows.groupBy("el", "sequence_id").agg(F.min("ts").alias("tick_time"))
    return live.label_active_faults(tick_rows, _intervals(spark, data_dir))


def active_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults whose latest command is an activation (ties: inactive wins), with the
    time their current active state began."""
    open_iv = _intervals(spark, data_dir, inactive_first=False).filter(F.col("end_time").isNull())
    return open_iv.select("el", "fault", F.col("start_time").alias("since"))


def _snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_readings(spark, data_dir)


def unit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.unit_health(live.device_state(_snapshot_rows(spark, data_dir)))


def cell_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.cell_bands(live.device_state(_snapshot_rows(spark, data_dir)))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_readings(spark, data_dir).select("el", "sensor", "timestamp", "sequence_id", "received_at", "topic", "value")


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.latest_by_topic(kept_readings(spark, data_dir))


def device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.device_snapshot(kept_readings(spark, data_dir), read_table(spark, data_dir, "electrolysers"))


def window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.window_history(kept_readings(spark, data_dir))


def device_events(messages: DataFrame) -> DataFrame:
    """Device, plant and event time of the messages that devices (not the plant) sent, each once."""
    return messages.filter(F.col("el") != PLANT_DEVICE).select("el", "ts", mo.topic_plant(F.col("topic")).alias("plant")).distinct()


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of each device. The log is parsed once; its event times are saved for the passes over them."""
    events = _stored(spark, device_events(mo.device_messages(telemetry(spark, data_dir))), "event_times")
    return live.consecutive_gaps(events, "el", "ts")


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.latch_trips(live.ticks(kept_readings(spark, data_dir)))


def live_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature rules that fire per device and 4-second window. The log is parsed once and saved for both kinds of rule."""
    messages = _stored(spark, mo.device_messages(telemetry(spark, data_dir)).drop("status", "reason"), "device_messages")
    fired = sig.fire_rules(sig.window_inputs(mo.dedupe_readings(mo.only_readings(messages))))
    return fired.unionByName(sig.dropout_firings(device_events(messages)))


def signature_scorecard(spark: SparkSession, data_dir: str, within_seconds: int = 4) -> DataFrame:
    """Per fault episode: did its own rule fire on its device within the first seconds?"""
    episodes = _intervals(spark, data_dir).select("el", "fault", "start_time")
    firings = _stored(spark, live_fault_detection(spark, data_dir), "firings")
    registry = read_table(spark, data_dir, "electrolysers").select(F.col("electrolyser_id").alias("device"), F.col("plant_id").alias("plant"))
    device_firings = firings.filter(F.col("el") != PLANT_DEVICE).select("el", "fault", "window_start", "window_end")
    plant_firings = firings.filter(F.col("el") == PLANT_DEVICE).join(registry, on="plant", how="inner").select(
        F.col("device").alias("el"), "fault", "window_start", "window_end"
    )
    targets = device_firings.unionByName(plant_firings)
    e, f = episodes.alias("e"), targets.alias("f")
    cond = (
        (F.col("e.el") == F.col("f.el"))
        & (F.col("e.fault") == F.col("f.fault"))
        & (F.col("f.window_end") > F.col("e.start_time"))
        & (F.col("f.window_start") <= F.col("e.start_time") + F.make_interval(secs=F.lit(within_seconds)))
    )
    joined = e.join(f, cond, how="left")
    return joined.groupBy(F.col("e.el").alias("el"), F.col("e.fault").alias("fault"), F.col("e.start_time").alias("start_time")).agg(
        F.min("f.window_start").alias("first_window")
    ).withColumn("detected", F.col("first_window").isNotNull()).select("el", "fault", "start_time", "detected", "first_window")


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points: catalog readings past the arrival watermark, redeliveries once."""
    return live.ingest_rows(kept_readings(spark, data_dir), read_table(spark, data_dir, "sensor_types"))


def sensor_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of stored values per device, sensor and UTC minute."""
    stored = ingest_telemetry(spark, data_dir)
    return stored.groupBy("el", "sensor", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of catalog readings of which every copy came too late for :func:`ingest_telemetry`.

    :func:`stackwise.streaming.jobs.backfill_late_readings` adds them to a series store.
    """
    rows = live.with_lateness(all_readings(spark, data_dir))
    in_time = rows.groupBy(*mo.READING_KEY).agg(F.min("late").alias("late"), F.min(F.struct(*mo.FIRST_COPY)).alias("_first"))
    late = in_time.filter("late").select(*mo.READING_KEY, "_first.*")
    return live.ingest_rows(late, read_table(spark, data_dir, "sensor_types"))


def production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrogen made, energy used and efficiency per plant and hour."""
    ticks = live.ticks(all_readings(spark, data_dir), plant=F.max(mo.topic_plant(F.col("topic"))))
    return live.production(ticks.withColumn("stack_voltage", live.stack_voltage()))


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time up and down of each device, with its trips and their reasons."""
    return live.availability(_statuses(spark, data_dir))


UNION_MEASURES = [*CELLS, "stack_current", "stack_voltage", "stack_temperature", "stack_pressure", "h2_flow_rate", "o2_flow_rate", "water_flow", "tank_pressure"]


def union_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded frames and live ticks in one table; a device's live ticks are a run named after it."""
    recorded = read_table(spark, data_dir, "stack_frames").select(
        F.lit("recorded").alias("source"), F.col("run_id").cast("string").alias("run"), F.col("timestamp").cast("double").alias("timestamp"),
        *[mo.nan_to_null(F.col(c)).alias(c) for c in UNION_MEASURES],
    )
    ticks = live.ticks(all_readings(spark, data_dir)).withColumn("stack_voltage", live.stack_voltage())
    starts = ticks.groupBy("el").agg(F.min("timestamp").alias("_start"))
    lived = ticks.join(starts, "el").select(
        F.lit("live").alias("source"), F.col("el").alias("run"), (F.col("timestamp") - F.col("_start")).alias("timestamp"), *UNION_MEASURES
    )
    return fo.union_runs(recorded, lived)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """A table computed once, for jobs that read it several times."""
    path = work_path(spark, name)
    files.write_frames(df, path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


def ingest_envelopes(spark: SparkSession, data_dir: str, store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Add the second gateway's telemetry to a folder of the series store (a new one by default)."""
    checked = _stored(spark, mo.validate_envelopes(broker_log(spark, data_dir, "envelopes"), "payload"), "checked_envelopes")
    return jobs.ingest_envelopes(
        checked, read_table(spark, data_dir, "sensor_types"), store or work_path(spark, "envelope_points"), quarantine or work_path(spark, "envelope_quarantine")
    )


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.status_events(telemetry(spark, data_dir)).filter("sequence_id IS NOT NULL")


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live trip with its reason and length, the faults active then, and the rules that fired in the five minutes before."""
    found = live.status_changes(_statuses(spark, data_dir)).filter("down").select(
        "el", "sequence_id", F.col("ts").alias("tick_time"), F.array_max("reasons").alias("reason"), mo.epoch_to_timestamp(F.col("next_change")).alias("restored_at")
    )
    trips = _stored(spark, found, "trips")
    key = ["el", "sequence_id", "tick_time"]
    faults = live.faults_at(trips.select(*key), _intervals(spark, data_dir)).groupBy(*key).agg(
        F.array_sort(F.collect_set("fault")).alias("active_faults"), F.min("start_time").alias("_since")
    )
    signatures = live.firings_before(trips, live_fault_detection(spark, data_dir))
    return trips.join(faults, key, "left").join(signatures, key, "left").select(
        "el", F.col("tick_time").alias("tripped_at"), "sequence_id", "reason", "restored_at", "active_faults",
        ((F.unix_micros("tick_time") - F.unix_micros("_since")) / 1_000_000).alias("fault_seconds"),
        F.coalesce("signatures", F.array().cast("array<string>")).alias("signatures"),
    )


def live_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticks before real trips as labelled frames, written as Parquet to ``out_dir`` (a new folder by default)."""
    readings = all_readings(spark, data_dir)
    ticks = live.ticks(readings).withColumns({"stack_voltage": live.stack_voltage(), "tick_time": mo.epoch_to_timestamp(F.col("timestamp"))})
    sun = live.plant_irradiance(mo.dedupe_readings(readings)).filter("value IS NOT NULL")
    labelled = live.time_to_trip(ticks, _statuses(spark, data_dir))
    measured = fo.process_metrics(live.with_irradiance(labelled, sun, read_table(spark, data_dir, "electrolysers")).withColumn("irradiance", F.col("_irr.value")))
    flags = [(F.col("time_to_failure") <= h).cast("int").alias(f"will_fail_{h}s") for h in HORIZONS]
    rows = _stored(spark, measured.select("el", "sequence_id", "timestamp", "tick_time", *UNION_MEASURES, "h2_o2_ratio", "efficiency", "power", "irradiance", "trip_time", "time_to_failure", *flags), "live_frames")
    if rows.filter("time_to_failure <= 0").count():
        raise ValueError("some live frames have a time to failure that is not positive")
    faults = live.label_active_faults(rows.select("el", "sequence_id", "tick_time"), _intervals(spark, data_dir)).drop("tick_time")
    first = [c for c in rows.columns[: rows.columns.index("trip_time")] if c != "tick_time"]
    target = out_dir or work_path(spark, "live_training_set")
    files.write_frames(rows.join(faults, ["el", "sequence_id"]).select(*first, "active_faults", *rows.columns[rows.columns.index("trip_time"):]), target, "parquet")
    return spark.read.parquet(target)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the live values of each measure lie from the recorded ones."""
    recorded = frames(spark, data_dir, by_run=False).select(F.lit(False).alias("is_new"), *UNION_MEASURES)
    ticks = live.ticks(all_readings(spark, data_dir)).withColumn("stack_voltage", live.stack_voltage())
    counts = _stored(spark, drift.value_counts(recorded.unionByName(ticks.select(F.lit(True).alias("is_new"), *UNION_MEASURES)), UNION_MEASURES), "value_counts")
    measures = spark.createDataFrame([(m,) for m in UNION_MEASURES], "measure string")
    return measures.join(drift.compared(counts), "measure", "left").select(
        "measure", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_recorded", "n_live")], "mean_recorded", "mean_live", "shift", "ks"
    )
