"""Live-telemetry operators: arrival watermark, device state, windows, gaps, trips, faults.

Batch forms of the streaming jobs. Each keys its state by device (or device
and sensor) and finds "latest" values with ``max`` over a struct whose first
fields are the ordering keys, which is an ordinary partial aggregate. Ordered
scans over a device's timeline are cut into time buckets, with a small
per-bucket table carrying values across bucket edges, so a hot device never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.functions.physics import H2_DENSITY, H2_KWH_PER_KG
from stackwise.operators import messages as mo
from stackwise.schemas import CELLS, PLANT_DEVICE, TRIP_CELL_VOLTAGE, TRIP_MIN_WATER_FLOW, TRIP_TANK_PRESSURE

DEFAULT_DELAY_SECONDS = 600
BUCKET_SECONDS = 60
SIGNATURE_WINDOW = "4 seconds"
GAP_SECONDS = 4.0


def _epoch(ts: Column) -> Column:
    return F.unix_micros(ts)


def arrival_watermark(rows: DataFrame, **settings) -> DataFrame:
    """Rows that are not late (see :func:`with_lateness`)."""
    return with_lateness(rows, **settings).filter("NOT late").drop("late")


def with_lateness(rows: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, bucket_seconds: int = 1, clock: str = "true") -> DataFrame:
    """Add ``late``: the event time ``ts`` is more than ``delay_seconds`` behind the
    greatest event time of the rows that arrived strictly before.

    Only rows that meet the condition ``clock`` move the greatest event time on.

    This is the per-row statement of a streaming watermark over rows read in
    ``received_at`` order. The running maximum is computed per arrival-time
    bucket, with the maxima of earlier buckets carried in from a small
    per-bucket table, so no task scans more than one second of the log. Carried
    maxima are found in two levels: over days, then inside each day.
    """
    arrival = _epoch(F.col("received_at"))
    # Bucket maxima are taken where the rows lie, so rows move only once, for the in-bucket scan.
    staged = rows.withColumns(
        {"_arr": arrival, "_bucket": F.floor(arrival / (bucket_seconds * 1_000_000)), "_evt": F.when(F.expr(clock), _epoch(F.col("ts")))}
    )
    per_bucket = staged.groupBy("_bucket").agg(F.max("_evt").alias("_bmax"))
    per_bucket = per_bucket.withColumn("_day", F.floor(F.col("_bucket") * bucket_seconds / 86_400))
    # One row per day of log, so this ordered window is over a small table.
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_bucket.groupBy("_day").agg(F.max("_bmax").alias("_dmax")).select("_day", F.max("_dmax").over(earlier_days).alias("_before"))
    same_day = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Every day is found. A left join adds no filter, so both uses of the bucket table share one pass over the log.
    carried = per_bucket.join(days, on="_day", how="left").select(
        "_bucket", F.greatest("_before", F.max("_bmax").over(same_day)).alias("_carry")
    )
    inside = Window.partitionBy("_bucket").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    joined = staged.join(carried, on="_bucket", how="inner")
    seen = F.greatest(F.col("_carry"), F.max("_evt").over(inside))
    late = F.coalesce(_epoch(F.col("ts")) < seen - delay_seconds * 1_000_000, F.lit(False))
    return joined.withColumn("late", late).drop("_arr", "_bucket", "_evt", "_carry")


def latest_struct(*fields: str | Column) -> Column:
    return F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])


def latest_by_topic(kept: DataFrame) -> DataFrame:
    """Latest reading per topic by (timestamp, sequence_id), ties by greatest value."""
    last = F.max(latest_struct("timestamp", "sequence_id", "value", "el", "sensor", "ts")).alias("_l")
    return kept.groupBy("topic").agg(last).select(
        "topic", F.col("_l.el").alias("el"), F.col("_l.sensor").alias("sensor"), F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value")
    )


def latest_per_sensor(rows: DataFrame) -> DataFrame:
    """Latest value of each (el, sensor) by (timestamp, sequence_id), ties by greatest value."""
    last = F.max(latest_struct("timestamp", "sequence_id", "value")).alias("_l")
    return rows.groupBy("el", "sensor").agg(last).select("el", "sensor", F.col("_l.value").alias("value"))


SNAPSHOT_SENSORS = [
    "stack_current", "stack_temperature", "stack_pressure", "h2_flow_rate", "o2_flow_rate", "water_flow", "tank_pressure",
]


def device_state(rows: DataFrame) -> DataFrame:
    """Dashboard state per device: each sensor's latest value (0 until seen, NaN as 0)
    and ``cells``, a map of cell number to latest voltage of each seen cell."""
    latest = latest_per_sensor(rows.filter(F.col("el") != PLANT_DEVICE)).withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0.0))
    )
    cell = mo.cell_number(F.col("sensor"))
    aggs = [
        F.map_from_entries(
            F.filter(F.collect_list(F.when(cell.isNotNull(), F.struct(cell.alias("k"), F.col("value").alias("v")))), lambda x: x.isNotNull())
        ).alias("cells")
    ]
    aggs += [F.coalesce(F.max(F.when(F.col("sensor") == s, F.col("value"))), F.lit(0.0)).alias(s) for s in SNAPSHOT_SENSORS]
    aggs += [F.coalesce(F.max(F.when(F.col("sensor") == c, F.col("value"))), F.lit(0.0)).alias(c) for c in CELLS]
    return latest.groupBy("el").agg(*aggs)


def plant_irradiance(rows: DataFrame) -> DataFrame:
    """Irradiance readings of the plant sensors with plant (topic segment 2) and channel."""
    return rows.filter(F.col("el") == PLANT_DEVICE).select(
        "*",
        mo.topic_plant(F.col("topic")).alias("plant"),
        mo.irradiance_channel(F.col("sensor")).try_cast("int").alias("channel"),
    ).filter(F.col("channel").isNotNull())


def device_snapshot(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Device state plus stack voltage (sum of the cell map) and the latest
    irradiance of the device's plant and channel (0 if none)."""
    state = device_state(rows)
    irr = plant_irradiance(rows)
    latest_irr = irr.groupBy("plant", "channel").agg(
        F.max(latest_struct("timestamp", "sequence_id", "value")).alias("_l")
    ).select("plant", "channel", F.col("_l.value").alias("irradiance"))
    registry = devices.select(
        F.col("electrolyser_id").alias("el"), F.col("plant_id").alias("plant"), F.col("irradiance_channel").alias("channel")
    )
    with_irr = registry.join(latest_irr, on=["plant", "channel"], how="inner").select("el", "irradiance")
    stack_voltage = F.aggregate(F.map_values("cells"), F.lit(0.0), lambda acc, v: acc + v)
    return state.join(with_irr, on="el", how="left").select(
        "el",
        "cells",
        stack_voltage.alias("stack_voltage"),
        F.coalesce(F.col("irradiance"), F.lit(0.0)).alias("irradiance"),
        *SNAPSHOT_SENSORS,
    )


def unit_health(state: DataFrame) -> DataFrame:
    """Running, fault, pump fault and tank fill from a device state row."""
    cells_bad = F.exists(F.map_values("cells"), lambda v: (v > 2.3) | (v < 1.3))
    fault = (F.col("stack_temperature") > 80) | (F.col("tank_pressure") > 35) | F.coalesce(cells_bad, F.lit(False))
    fill = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.lit(100.0) * F.col("tank_pressure") / 40))
    return state.select(
        "el",
        (F.col("stack_current") > 0.1).alias("running"),
        fault.alias("fault"),
        (fault & (F.col("water_flow") < 0.1)).alias("pump_fault"),
        fill.alias("tank_fill_pct"),
    )


def cell_bands(state: DataFrame, n_cells: int = 5) -> DataFrame:
    """Band per cell from its latest voltage: error beyond 1.0-2.4 V, warning beyond 1.4-2.2 V."""
    exploded = state.select("el", "cells", F.explode(F.sequence(F.lit(1), F.lit(n_cells))).alias("cell"))
    v = F.coalesce(F.try_element_at(F.col("cells"), F.col("cell")), F.lit(0.0))
    band = F.when((v > 2.4) | (v < 1.0), "error").when((v > 2.2) | (v < 1.4), "warning").otherwise("ok")
    return exploded.select("el", F.col("cell").cast("int").alias("cell"), v.alias("voltage"), band.alias("band"))


def window_history(kept: DataFrame, size: str = SIGNATURE_WINDOW) -> DataFrame:
    """Latest value, maximum and count per (device, sensor) and tumbling event-time window."""
    return kept.groupBy("el", "sensor", F.window("ts", size).alias("w")).agg(
        F.max(latest_struct("timestamp", "sequence_id", "value")).alias("_l"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        "el",
        "sensor",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("_l.value").alias("latest"),
        "max_value",
        "n",
    )


def consecutive_gaps(events: DataFrame, key: str, time_col: str, min_gap_seconds: float = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between consecutive distinct times per key.

    Times are cut into (key, time bucket) groups: inside a group ``lead`` finds
    the next time, and the first time of the next non-empty bucket (from a
    small per-bucket table) closes each bucket's last time.
    """
    micros = _epoch(F.col(time_col))
    distinct = events.select(F.col(key), micros.alias("_t")).distinct().withColumn(
        "_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000))
    )
    buckets = distinct.groupBy(key, "_bucket").agg(F.min("_t").alias("_bmin"))
    nxt = Window.partitionBy(key).orderBy("_bucket")
    following = buckets.select(key, "_bucket", F.lead("_bmin").over(nxt).alias("_next_bucket_first"))
    inside = Window.partitionBy(key, "_bucket").orderBy("_t")
    joined = distinct.join(following, on=[key, "_bucket"], how="inner")
    with_next = joined.withColumn("_next", F.coalesce(F.lead("_t").over(inside), F.col("_next_bucket_first")))
    gaps = with_next.filter(F.col("_next").isNotNull() & ((F.col("_next") - F.col("_t")) > min_gap_seconds * 1_000_000))
    return gaps.select(
        F.col(key),
        F.timestamp_micros("_t").alias("gap_start"),
        F.timestamp_micros("_next").alias("gap_end"),
        ((F.col("_next") - F.col("_t")) / 1_000_000).alias("seconds"),
    )


def stack_voltage() -> Column:
    """Sum of the present cells of a tick, NULL without any."""
    present = F.greatest(*[F.col(c).isNotNull().cast("int") for c in CELLS]) == 1
    return F.when(present, sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CELLS), F.lit(0.0)))


def ticks(rows: DataFrame, **others: Column) -> DataFrame:
    """Device ticks (el, sequence_id) with tick time and the pivoted latest value per sensor.

    A tick's value for a sensor is the greatest of its copies (NaN read as NULL).
    ``others`` are further aggregates of a tick's readings.
    """
    sensors = [*CELLS, *SNAPSHOT_SENSORS]
    return rows.filter(F.col("el") != PLANT_DEVICE).groupBy("el", "sequence_id").agg(
        F.min("timestamp").alias("timestamp"),
        *[F.max(F.when(F.col("sensor") == s, F.col("value"))).alias(s) for s in sensors],
        *[value.alias(name) for name, value in others.items()],
    )


def tick_trip_reason() -> Column:
    """Safety rule violated by a tick (the last in rule order); missing inputs never violate."""
    cells_avg = sum((F.col(c) for c in CELLS), F.lit(0.0)) / len(CELLS)
    return (
        F.when(F.col("tank_pressure") > TRIP_TANK_PRESSURE, F.lit("over_pressure"))
        .when(F.col("water_flow") < TRIP_MIN_WATER_FLOW, F.lit("low_water"))
        .when(cells_avg > TRIP_CELL_VOLTAGE, F.lit("over_voltage"))
    )


def latch_trips(tick_rows: DataFrame) -> DataFrame:
    """Per device with a violating tick: first violation time and the latest violation's reason."""
    violating = tick_rows.withColumn("_reason", tick_trip_reason()).filter(F.col("_reason").isNotNull())
    return violating.groupBy("el").agg(
        F.min("timestamp").alias("_first"),
        F.max(F.struct("timestamp", "sequence_id", "_reason")).alias("_last"),
    ).select("el", mo.epoch_to_timestamp(F.col("_first")).alias("tripped_at"), F.col("_last._reason").alias("reason"))


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    time_col: str,
    value: Column,
    bucket_seconds: int = BUCKET_SECONDS,
    name: str = "asof",
    right_time: str | None = None,
) -> DataFrame:
    """As-of join: for each left row, the greatest ``value`` struct of the right rows
    with the same ``by`` keys and time at or before the left row's time.

    ``value`` must be a struct whose first field is the right row's time, so
    its maximum is the latest. Both sides are unioned, cut into time buckets,
    and scanned with a running maximum; each bucket starts from the maximum of
    all earlier buckets, taken from a per-bucket table.
    """
    value_type = right.select(value.alias("v")).schema["v"].dataType
    lhs = left.withColumns({"_t": _epoch(F.col(time_col)), "_side": F.lit(1), "_v": F.lit(None).cast(value_type)})
    rhs = right.select(*by, _epoch(F.col(right_time or time_col)).alias("_t"), F.lit(0).alias("_side"), value.alias("_v"))
    left_cols = [c for c in lhs.columns if c not in ("_t", "_side", "_v")]
    for c in left_cols:
        if c not in by:
            rhs = rhs.withColumn(c, F.lit(None).cast(lhs.schema[c].dataType))
    both = lhs.unionByName(rhs).withColumn("_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    per_bucket = both.filter(F.col("_side") == 0).groupBy(*by, "_bucket").agg(F.max("_v").alias("_bmax"))
    # Buckets holding only left rows still need the carry from the last bucket with right rows.
    left_buckets = both.filter(F.col("_side") == 1).select(*by, "_bucket").distinct()
    all_buckets = left_buckets.join(per_bucket, on=[*by, "_bucket"], how="full")
    prior = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = all_buckets.select(*by, "_bucket", F.max("_bmax").over(prior).alias("_carry"))
    inside = Window.partitionBy(*by, "_bucket").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    # a left row without a key stays and has no match
    keyed = F.lit(True)
    for c in by:
        keyed = keyed & F.col(c).isNotNull()
    scanned = both.join(carry, on=[*by, "_bucket"], how="left").withColumn(
        name, F.when(keyed, F.greatest(F.col("_carry"), F.max("_v").over(inside)))
    )
    return scanned.filter(F.col("_side") == 1).drop("_t", "_side", "_v", "_bucket", "_carry")


def with_irradiance(tick_rows: DataFrame, sun: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``plant_id`` and ``_irr``, the latest irradiance (ts, sequence_id, value) of the
    device's plant sensor at or before ``tick_time``."""
    registry = devices.select(
        F.col("electrolyser_id").alias("el"), F.col("plant_id"), F.col("irradiance_channel").alias("channel")
    )
    left = tick_rows.join(registry, on="el", how="left").withColumn("plant", F.col("plant_id"))
    return asof_latest(
        left, sun, by=["plant", "channel"], time_col="tick_time",
        value=F.struct("ts", "sequence_id", "value"), name="_irr", right_time="ts",
    )


def fault_intervals(commands: DataFrame, devices: DataFrame, fault_types: DataFrame, inactive_first: bool = True) -> DataFrame:
    """On/off commands to intervals per (device, fault).

    'PLANT' addresses every registered device; unregistered devices and unknown
    faults are ignored. Commands are ordered by time (at equal times inactive
    first, or last with ``inactive_first=False``); a command that repeats the
    current state (initially inactive) changes nothing. An interval starts at an
    activation and ends at the next deactivation (NULL while still active).
    """
    targets = devices.select(
        F.col("electrolyser_id").alias("device"),
        F.explode(F.array(F.col("electrolyser_id"), F.lit(PLANT_DEVICE))).alias("el"),
    )
    known = F.broadcast(fault_types.select(F.col("fault_name").alias("fault")))
    expanded = commands.join(targets, on="el", how="inner").join(known, on="fault", how="left_semi")
    tie = F.col("active") if inactive_first else ~F.col("active")
    w = Window.partitionBy("device", "fault").orderBy("time", tie)
    changes = expanded.withColumn("_prev", F.coalesce(F.lag("active").over(w), F.lit(False))).filter(
        F.col("active") != F.col("_prev")
    )
    w2 = Window.partitionBy("device", "fault").orderBy("time", tie)
    with_end = changes.withColumn("end_time", F.lead("time").over(w2))
    return with_end.filter(F.col("active")).select(
        F.col("device").alias("el"), "fault", F.col("time").alias("start_time"), "end_time"
    )


def faults_at(tick_rows: DataFrame, intervals: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each tick with each fault interval that holds its time (one row without a fault when none does).

    Intervals are laid out in time buckets from the first to the last tick, so
    that a tick meets only those of its device and bucket.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000))

    # bounds for intervals that began long before the ticks or never end
    first, last = (F.lit(t).cast("timestamp") for t in tick_rows.agg(F.min("tick_time"), F.max("tick_time")).first())
    within = intervals.withColumns({"_from": F.greatest("start_time", first), "_to": F.least("end_time", last)}).filter("_from <= _to")
    iv = within.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_from")), bucket(F.col("_to"))))).drop("_from", "_to")
    ticks_at = tick_rows.withColumn("_bucket", bucket(F.col("tick_time")))
    cond = (
        (ticks_at["el"] == iv["el"]) & (ticks_at["_bucket"] == iv["_bucket"])
        & (iv["start_time"] <= ticks_at["tick_time"])
        & (iv["end_time"].isNull() | (ticks_at["tick_time"] < iv["end_time"]))
    )
    return ticks_at.join(iv, cond, how="left").select(ticks_at["el"], "sequence_id", "tick_time", "fault", "start_time")


def label_active_faults(tick_rows: DataFrame, intervals: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Sorted distinct faults active on the tick's device at its time (empty when none)."""
    return faults_at(tick_rows, intervals, bucket_seconds).groupBy("el", "sequence_id", "tick_time").agg(
        F.array_sort(F.array_distinct(F.collect_list("fault"))).alias("active_faults")
    )


POINT_SCHEMA = "el string, plant string, sensor string, cell int, unit string, ts timestamp, value double, sequence_id bigint, date date"


def ingest_rows(readings_df: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Tag readings for the series store: plant, catalog cell and unit, 'LPM' as 'L/min', UTC date.

    Readings of sensors missing from the catalog are not stored.
    """
    catalog = F.broadcast(
        sensor_types.select("sensor", F.col("cell").alias("_cat_cell"), F.col("unit").alias("_cat_unit"))
    )
    unit = F.when(F.col("unit") == "LPM", F.lit("L/min")).otherwise(F.coalesce(F.col("unit"), F.col("_cat_unit")))
    return readings_df.join(catalog, on="sensor", how="inner").select(
        "el",
        mo.topic_plant(F.col("topic")).alias("plant"),
        "sensor",
        F.coalesce(F.col("cell"), F.col("_cat_cell")).alias("cell"),
        unit.alias("unit"),
        "ts",
        "value",
        "sequence_id",
        F.to_date("ts").alias("date"),
    )


def envelope_points(checked: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Points for the series store from the valid rows of checked envelopes that still have their ``payload``.

    Sensors missing from the catalog are kept, without a cell. Of envelopes with one
    device, sensor, time and number, the first to arrive counts.
    """
    sensor = F.lower(F.regexp_replace("sensor_id", r"(?U)^\s+|\s+$", ""))
    key = ["el", "sensor", "ts", "sequence_id"]
    named = checked.filter("valid").select(
        F.col("stack_id").alias("el"), F.col("site_id").alias("plant"), sensor.alias("sensor"), "ts", F.col("seq").alias("sequence_id"),
        F.when(F.col("unit") == "LPM", "L/min").otherwise(F.col("unit")).alias("unit"), "value", "received_at", "payload",
    )
    first = named.groupBy(*key).agg(F.min(F.struct("received_at", "payload", "plant", "unit", "value")).alias("_first")).select(*key, "_first.*")
    cells = F.broadcast(sensor_types.select("sensor", "cell"))
    return first.join(cells, "sensor", "left").select("el", "plant", "sensor", "cell", "unit", "ts", "value", "sequence_id", F.to_date("ts").alias("date"))


def production(tick_rows: DataFrame, max_hold: float = GAP_SECONDS) -> DataFrame:
    """Hydrogen, energy and efficiency per plant and UTC hour, from ticks with ``plant`` and ``stack_voltage``.

    A tick's values hold until the device's next tick, or not at all when that is
    more than ``max_hold`` seconds away. Timelines are cut into minutes; only the
    next minute's first tick can follow a minute's last one closely enough.
    """
    minute = F.floor(F.col("timestamp") / BUCKET_SECONDS)
    staged = tick_rows.withColumn("_minute", minute)
    firsts = staged.groupBy("el", (F.col("_minute") - 1).alias("_minute")).agg(F.min("timestamp").alias("_first"))
    following = F.lead("timestamp").over(Window.partitionBy("el", "_minute").orderBy("timestamp", "sequence_id"))
    held = F.coalesce(following, F.col("_first")) - F.col("timestamp")
    rows = staged.join(firsts, ["el", "_minute"], "left").withColumn("_d", F.when(held <= max_hold, held).otherwise(0.0))
    totals = rows.groupBy("plant", F.date_trunc("hour", mo.epoch_to_timestamp(F.col("timestamp"))).alias("hour")).agg(
        F.count_distinct("el").alias("devices"),
        F.coalesce(F.sum(F.col("h2_flow_rate") / 60 * 0.001 * H2_DENSITY * F.col("_d")), F.lit(0.0)).alias("h2_kg"),
        F.coalesce(F.sum(F.col("stack_voltage") * F.col("stack_current") * F.col("_d") / 3_600_000), F.lit(0.0)).alias("energy_kwh"),
    )
    efficiency = F.when(F.col("energy_kwh") > 0, H2_KWH_PER_KG * F.col("h2_kg") / F.when(F.col("energy_kwh") > 0, F.col("energy_kwh")))
    return totals.withColumn("efficiency", efficiency)


def status_timeline(statuses: DataFrame) -> DataFrame:
    """Each device's status messages with how long they held and whether it was down before.

    A status holds until the device's next message; only 'TRIPPED' is down. Copies
    of a message count once, and are down if one of them is. Timelines are cut
    into minutes, which a small table of each minute's first and last message connects.
    """
    down = F.col("status") == "TRIPPED"
    time = F.round(F.col("timestamp") * 1_000_000).cast("long")
    rows = statuses.groupBy("el", "timestamp", "sequence_id").agg(
        F.max(down).alias("down"), F.collect_set(F.when(down, F.col("reason"))).alias("reasons")
    ).withColumns({"_t": time, "_minute": F.floor(time / (BUCKET_SECONDS * 1_000_000))})
    minutes = rows.groupBy("el", "_minute").agg(F.min("_t").alias("_first"), F.max_by("down", F.struct("_t", "sequence_id")).alias("_last"))
    by_minute = Window.partitionBy("el").orderBy("_minute")
    edges = minutes.select("el", "_minute", F.lead("_first").over(by_minute).alias("_then"), F.lag("_last").over(by_minute).alias("_before"))
    inside = Window.partitionBy("el", "_minute").orderBy("_t", "sequence_id")
    return rows.join(edges, ["el", "_minute"]).withColumns(
        {
            "_held": F.coalesce(F.lead("_t").over(inside), F.col("_then"), F.col("_t")) - F.col("_t"),
            "_was_down": F.coalesce(F.lag("down").over(inside), F.col("_before"), F.lit(False)),
        }
    )


def status_changes(statuses: DataFrame) -> DataFrame:
    """Where devices go down or come up again: ``ts``, and the time of the next change (NULL when none).

    A device counts as up before its first message, so its first change is a trip.
    """
    changes = status_timeline(statuses).filter("down != _was_down")
    following = F.lead("timestamp").over(Window.partitionBy("el").orderBy("_t", "sequence_id"))
    return changes.select("el", "sequence_id", "timestamp", F.timestamp_micros("_t").alias("ts"), "down", "reasons", following.alias("next_change"))


def time_to_trip(tick_rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Ticks of devices that are up and will trip, with ``trip_time`` and ``time_to_failure`` in seconds.

    ``tick_rows`` needs ``el``, ``timestamp`` and ``tick_time``.
    """
    changes = status_changes(statuses)
    state = changes.select("el", "ts", "sequence_id", "down", F.col("next_change").alias("trip_time"))
    # up from the beginning of time until the first trip
    start = changes.groupBy("el").agg(F.min("timestamp").alias("trip_time")).select(
        "el", F.timestamp_micros(F.lit(0)).alias("ts"), F.lit(None).cast("long").alias("sequence_id"), F.lit(False).alias("down"), "trip_time"
    )
    value = F.struct("ts", "sequence_id", "down", "trip_time")
    known = asof_latest(tick_rows, state.unionByName(start), by=["el"], time_col="tick_time", value=value, name="_state", right_time="ts")
    ahead = known.filter("NOT _state.down AND _state.trip_time IS NOT NULL").withColumn("trip_time", F.col("_state.trip_time")).drop("_state")
    return ahead.withColumn("time_to_failure", F.round(F.col("trip_time") - F.col("timestamp"), 6))


def firings_before(trips: DataFrame, firings: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Sorted distinct faults whose rules fired on a device in the time before its trips.

    Both sides are laid out in time buckets, so that a trip meets only the windows around it.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (within_seconds * 1_000_000))

    since = F.col("tick_time") - F.make_interval(secs=F.lit(within_seconds))
    around = trips.select("el", "sequence_id", "tick_time", F.explode(F.sequence(bucket(since), bucket(F.col("tick_time")) + 1)).alias("_bucket"))
    windows = firings.select("el", "fault", "window_start", "window_end", bucket(F.col("window_end")).alias("_bucket"))
    met = around.join(windows, ["el", "_bucket"]).filter((F.col("window_end") > since) & (F.col("window_start") <= F.col("tick_time")))
    return met.groupBy("el", "sequence_id", "tick_time").agg(F.array_sort(F.collect_set("fault")).alias("signatures"))


def availability(statuses: DataFrame) -> DataFrame:
    """Time up and down, trips and their reasons per device, from its status messages."""
    totals = status_timeline(statuses).groupBy("el").agg(
        F.timestamp_micros(F.min("_t")).alias("first_seen"), F.timestamp_micros(F.max("_t")).alias("last_seen"),
        F.count_if(F.col("down") & ~F.col("_was_down")).alias("trips"),
        (F.sum(F.when(F.col("down"), 0).otherwise(F.col("_held"))) / 1_000_000).alias("up_seconds"),
        (F.sum(F.when(F.col("down"), F.col("_held")).otherwise(0)) / 1_000_000).alias("down_seconds"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
    )
    total = F.col("up_seconds") + F.col("down_seconds")
    return totals.select(
        "el", "first_seen", "last_seen", "trips", "up_seconds", "down_seconds",
        F.when(total > 0, F.col("up_seconds") / F.when(total > 0, total)).alias("availability"), "reasons",
    )
