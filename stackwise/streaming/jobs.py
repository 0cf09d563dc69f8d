"""Structured Streaming jobs over the broker log.

Every job reads the log as a stream of (received_at, topic, payload) rows,
decodes it with the same operators as the batch jobs, bounds its state with a
10-minute event-time watermark, and keeps its progress in a checkpoint folder,
so a stopped or failed query resumes where it left off without loss or
duplicates.

Sinks:

* append-only tables (stored points, window history, fault firings, deduped
  readings, silences) are Parquet file sinks, exactly-once through the checkpoint;
* keyed tables (latest value per topic, device snapshot, trip latch, active
  faults, trip forecasts) keep their running state in Spark's state store. Each
  micro-batch writes only the keys that it changed
  (:class:`stackwise.streaming.keyed.KeyedTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stackwise.models.training import load_model
from stackwise.operators import forecast as fc
from stackwise.operators import live
from stackwise.operators import messages as mo
from stackwise.operators import signatures as sig
from stackwise.schemas import PLANT_DEVICE
from stackwise.streaming.keyed import KeyedTable
from stackwise.streaming.state import FAULT_SCHEMA, SILENCE_SCHEMA, FaultSwitch, Silences

WATERMARK = "10 minutes"
READING_KEY = ["el", "sensor", "timestamp", "sequence_id"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BROKER_LOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def read_broker_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    schema: T.StructType = BROKER_LOG_FILE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A broker log folder of Parquet files as a stream, with a declared schema.

    ``received_at`` becomes a session-time-zone timestamp.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumn("received_at", F.col("received_at").cast("timestamp"))


def kept_readings(log: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Readings under an event-time watermark, each redelivery dropped while its
    original is within the watermark."""
    return mo.readings(log).withWatermark("ts", delay).dropDuplicatesWithinWatermark(READING_KEY)


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, sink: str | None, partition_by=None, trigger=None, foreach=None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger:
        writer = writer.trigger(**trigger)
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").start(sink)


def ingest_telemetry(
    log: DataFrame, sensor_types: DataFrame, sink: str, quarantine: str, checkpoint: str, trigger=None, delay: str = WATERMARK
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stored points, appended to Parquet partitioned by date, and a quarantine
    table of rejected payloads with the reason."""
    points = live.ingest_rows(kept_readings(log, delay), sensor_types)
    main = _start(points, "ingest_points", f"{checkpoint}/points", "append", sink, ["date"], trigger)
    rejected = quarantine_rows(log, sensor_types)
    side = _start(rejected, "ingest_quarantine", f"{checkpoint}/quarantine", "append", quarantine, None, trigger)
    return main, side


def quarantine_rows(log: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Payloads that are not stored, with the reason: not a JSON object, neither a
    complete reading nor a status message, or a sensor missing from the catalog."""
    parsed = mo.with_parsed(log)
    m = F.col("_msg")
    is_obj = F.col("_obj").isNotNull()
    is_status = is_obj & F.map_contains_key("_obj", "status")
    complete = (
        m["el"].isNotNull() & m["sensor"].isNotNull() & m["timestamp"].isNotNull()
        & m["value"].isNotNull() & m["sequence_id"].isNotNull()
    )
    catalog = F.broadcast(sensor_types.select(F.col("sensor").alias("_known")))
    staged = parsed.join(catalog, m["sensor"] == F.col("_known"), "left")
    reason = (
        F.when(~is_obj, "not a JSON object")
        .when(is_status, F.lit(None))
        .when(~complete, "incomplete reading")
        .when(F.col("_known").isNull(), "unknown sensor")
    )
    return staged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "received_at", "topic", "payload", "reason"
    )


def dedupe_readings(log: DataFrame, sink: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    out = kept_readings(log, delay).select(*READING_KEY, "received_at", "topic", "value")
    return _start(out, "dedupe_readings", checkpoint, "append", sink, None, trigger)


def window_history(log: DataFrame, sink: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Per (device, sensor) 4-second windows, emitted once the watermark closes them."""
    return _start(live.window_history(kept_readings(log, delay)), "window_history", checkpoint, "append", sink, None, trigger)


def silences(log: DataFrame, gap_seconds: float = live.GAP_SECONDS, delay: str = WATERMARK) -> DataFrame:
    """Gaps between neighbouring messages of a device, each once the watermark has passed its end."""
    events = mo.device_messages(log).filter(F.col("el") != PLANT_DEVICE).withWatermark("ts", delay)
    rows = events.select("el", mo.topic_plant(F.col("topic")).alias("plant"), F.unix_micros("ts").alias("time"), "ts")
    found = rows.groupBy("el").transformWithStateInPandas(Silences(int(gap_seconds * 1_000_000)), SILENCE_SCHEMA, "append", "eventTime")
    return found.select("el", "plant", F.timestamp_micros("gap_start").alias("gap_start"), F.timestamp_micros("gap_end").alias("gap_end"))


def _start_with_state(df: DataFrame, *args, **kwargs) -> StreamingQuery:
    """Start a query whose state needs the RocksDB store; other queries keep the session's setting."""
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _start(df, *args, **kwargs)
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def live_fault_detection(log: DataFrame, sink: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Signature rules per device window, appended as firings when a window closes.

    ``telemetry_dropout`` fires in the window of the first message after a silence.
    """
    fired = sig.fire_rules(sig.window_inputs(kept_readings(log, delay)))
    dropout = sig.dropout_windows(silences(log, delay=delay))
    return _start_with_state(fired.unionByName(dropout), "live_fault_detection", checkpoint, "append", sink, None, trigger)


def telemetry_gaps(log: DataFrame, sink: str, checkpoint: str, gap_seconds: float = live.GAP_SECONDS, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Device silences with start, end and length, appended as they are settled."""
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000
    found = silences(log, gap_seconds, delay).select("el", "gap_start", "gap_end", seconds.alias("seconds"))
    return _start_with_state(found, "telemetry_gaps", checkpoint, "append", sink, None, trigger)


# ---------------------------------------------------------------- keyed tables


def _greatest(key: list[str], order: list[str], others: list[str]):
    """Merge to the row of each key that is greatest by ``order``."""

    def merge(rows: DataFrame) -> DataFrame:
        last = F.max(F.struct(*order, *others)).alias("_last")
        return rows.groupBy(*key).agg(last).select(*key, "_last.*").select(*rows.columns)

    return merge


def latest_table(path: str) -> KeyedTable:
    schema = "topic string, timestamp double, sequence_id bigint, value double, el string, sensor string, ts timestamp"
    return KeyedTable(path, schema, _greatest(["topic"], ["timestamp", "sequence_id", "value"], ["el", "sensor", "ts"]))


def latest_readings(log: DataFrame, table: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Keep the latest reading of each topic by (timestamp, sequence_id, value)."""
    latest = latest_table(table)
    changed = latest.merge(kept_readings(log, delay).select("topic", "timestamp", "sequence_id", "value", "el", "sensor", "ts"))
    return _start(changed, "latest_readings", checkpoint, "update", None, None, trigger, latest.write)


def read_latest_readings(spark: SparkSession, table: str) -> DataFrame:
    return latest_table(table).read(spark).select("topic", "el", "sensor", "ts", "value")


def sensor_table(path: str) -> KeyedTable:
    """Latest reading of each sensor of each device; plant sensors by topic, since all plants share one device name."""
    schema = "el string, sensor string, topic string, timestamp double, sequence_id bigint, value double"
    return KeyedTable(path, schema, _greatest(["el", "sensor", "topic"], ["timestamp", "sequence_id", "value"], []))


def device_snapshot(log: DataFrame, table: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Keep the latest value of each sensor, from which :func:`read_device_snapshot` builds device states."""
    sensors = sensor_table(table)
    changed = sensors.merge(kept_readings(log, delay).select("el", "sensor", "topic", "timestamp", "sequence_id", "value"))
    return _start(changed, "device_snapshot", checkpoint, "update", None, None, trigger, sensors.write)


def read_device_snapshot(spark: SparkSession, table: str, devices: DataFrame) -> DataFrame:
    """Cell map, stack voltage, plant irradiance and sensor values of each device."""
    return live.device_snapshot(sensor_table(table).read(spark), devices)


def _merge_trips(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct("last_timestamp", "last_sequence_id", "reason")).alias("_last")
    return rows.groupBy("el").agg(F.min("first_violation").alias("first_violation"), last).select("el", "first_violation", "_last.*")


def trip_table(path: str) -> KeyedTable:
    return KeyedTable(path, "el string, first_violation double, last_timestamp double, last_sequence_id bigint, reason string", _merge_trips)


def stream_trips(log: DataFrame, table: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Latch each device's first safety trip, with the reason of its latest one.

    Ticks are assembled per (device, sequence, event time) and checked when the
    watermark closes them. A micro-batch adds the devices that broke a rule in it.
    """
    trips = trip_table(table)
    rows = kept_readings(log, delay).filter(F.col("el") != PLANT_DEVICE)
    sensors = ["cell_1_voltage", "cell_2_voltage", "cell_3_voltage", "cell_4_voltage", "cell_5_voltage", "water_flow", "tank_pressure"]
    tick_rows = rows.groupBy("el", "sequence_id", "ts").agg(
        F.min("timestamp").alias("timestamp"), *[F.max(F.when(F.col("sensor") == s, F.col("value"))).alias(s) for s in sensors]
    )
    violations = tick_rows.withColumn("reason", live.tick_trip_reason()).filter("reason IS NOT NULL").select(
        "el", F.col("timestamp").alias("first_violation"), F.col("timestamp").alias("last_timestamp"), F.col("sequence_id").alias("last_sequence_id"), "reason"
    )
    return _start(violations, "stream_trips", checkpoint, "append", None, None, trigger, lambda batch, epoch: trips.write(trips.merge(batch), epoch))


def read_trips(spark: SparkSession, table: str) -> DataFrame:
    return trip_table(table).read(spark).select("el", mo.epoch_to_timestamp(F.col("first_violation")).alias("tripped_at"), "reason")


def fault_table(path: str) -> KeyedTable:
    return KeyedTable(path, f"{FAULT_SCHEMA}, epoch bigint", _greatest(["el", "fault"], ["epoch"], ["active", "since"]))


def active_faults(commands_log: DataFrame, devices: DataFrame, fault_types: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Switch faults on and off per device from the control stream; 'PLANT' means every device.

    At equal times a command that switches off wins, and repeating the current
    state leaves ``since`` at the start of the active spell.
    """
    faults = fault_table(table)
    targets = devices.select(F.col("electrolyser_id").alias("device"), F.explode(F.array("electrolyser_id", F.lit(PLANT_DEVICE))).alias("el"))
    known = F.broadcast(fault_types.select(F.col("fault_name").alias("fault")))
    commands = mo.control_commands(commands_log).join(targets, "el").join(known, "fault", "left_semi")
    rows = commands.select(F.col("device").alias("el"), "fault", "active", F.unix_micros("time").alias("time"))
    changed = rows.groupBy("el", "fault").transformWithStateInPandas(FaultSwitch(), FAULT_SCHEMA, "update", "none")
    return _start_with_state(
        changed, "active_faults", checkpoint, "update", None, None, trigger, lambda batch, epoch: faults.write(batch.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
    )


def read_active_faults(spark: SparkSession, table: str) -> DataFrame:
    return fault_table(table).read(spark).filter("active").select("el", "fault", F.timestamp_micros("since").alias("since"))


def _outlook_tables(path: str) -> tuple[KeyedTable, KeyedTable]:
    """Outlooks of devices, and the latest irradiance of each plant sensor."""
    path = path.rstrip("/")
    sun = KeyedTable(f"{path}/irradiance", fc.SUN_SCHEMA, _greatest(["plant", "channel"], ["ts", "sequence_id", "value"], []))
    return KeyedTable(f"{path}/devices", fc.OUTLOOK_SCHEMA, fc.merge_outlooks), sun


def forecast_live_trips(log: DataFrame, devices: DataFrame, model_path: str, table: str, checkpoint: str, trigger=None, delay: str = WATERMARK) -> StreamingQuery:
    """Score live ticks with a saved trip model and keep each device's first warning and trip.

    Messages are held in state, copies as one, until the watermark has passed
    them. So a micro-batch gets whole ticks in time order, and the
    irradiance before its first tick is what earlier ones left behind.
    """
    model = load_model(log.sparkSession, model_path)
    outlooks, latest_sun = _outlook_tables(table)
    settled = mo.device_messages(log).withWatermark("ts", delay).groupBy(
        "el", "sensor", "topic", "timestamp", "ts", "sequence_id", "status", "is_reading"
    ).agg(F.max("value").alias("value"))

    def score(batch: DataFrame, epoch: int) -> None:
        sun = fc.irradiance(batch)
        before = latest_sun.read(batch.sparkSession)
        outlooks.write(fc.device_outlooks(batch, devices, model, sun.unionByName(before)), epoch)
        # last, so that a repeated micro-batch still finds the irradiance before it
        latest_sun.write(latest_sun.merge(sun), epoch)

    return _start(settled, "forecast_live_trips", checkpoint, "append", None, None, trigger, score)


def read_forecast(spark: SparkSession, table: str) -> DataFrame:
    return fc.forecast(_outlook_tables(table)[0].read(spark))


# ---------------------------------------------------------------- series store


def read_series(spark: SparkSession, store: str, late_store: str) -> DataFrame:
    """All stored points: those that :func:`ingest_telemetry` appended and those that were added later."""
    stored = spark.read.schema(live.POINT_SCHEMA).parquet(store)
    fs, path = KeyedTable._fs(spark, late_store)
    return stored.unionByName(spark.read.schema(live.POINT_SCHEMA).parquet(late_store)) if fs.exists(path) else stored


def add_points(points: DataFrame, stored: DataFrame | None, target: str) -> None:
    """Append the points that ``stored`` lacks to a folder, under their dates."""
    key = ["date", "el", "sensor", "ts", "sequence_id"]
    if stored is not None:
        dates = [row["date"] for row in points.select("date").distinct().collect()]
        points = points.join(stored.filter(F.col("date").isin(dates)).select(*key), key, "left_anti")
    spread = points.repartition("date", F.pmod(F.hash("el", "sensor"), F.lit(16)))
    spread.write.mode("append").partitionBy("date").parquet(target)


def ingest_envelopes(checked: DataFrame, sensor_types: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Add the points of checked envelopes to a folder of the series store, and the invalid ones to a quarantine table.

    ``checked`` comes from a saved table, since it is read several times. Running again
    adds no point and no invalid envelope. Returns the points of these envelopes.
    """
    spark = checked.sparkSession
    points = live.envelope_points(checked, sensor_types)

    def known(path: str, schema: str | T.StructType) -> DataFrame | None:
        fs, folder = KeyedTable._fs(spark, path)
        return spark.read.schema(schema).parquet(path) if fs.exists(folder) else None

    add_points(points, known(store, live.POINT_SCHEMA), store)
    invalid = checked.filter("NOT valid")
    before = known(quarantine, invalid.schema)
    if before is not None:
        same = F.col("new.received_at").eqNullSafe(F.col("old.received_at")) & F.col("new.payload").eqNullSafe(F.col("old.payload"))
        invalid = invalid.alias("new").join(before.alias("old"), same, "left_anti")
    invalid.write.mode("append").parquet(quarantine)
    return points


def backfill_late_readings(log: DataFrame, sensor_types: DataFrame, store: str, late_store: str) -> None:
    """Add the catalog readings of a recorded log that a series store lacks, under their dates.

    ``late_store`` lies beside the stream's own folder, so the stream may go on
    meanwhile. Only the dates of the log are compared, and running again adds nothing.
    """
    points = live.ingest_rows(mo.dedupe_readings(mo.readings(log)), sensor_types)
    add_points(points, read_series(log.sparkSession, store, late_store), late_store)
