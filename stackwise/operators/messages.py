"""Broker messages: decode payloads, match and split topics, encode frames as messages.

Payloads are JSON text. A payload is a valid message when it parses as a JSON
object (tested by parsing it as a string map); its typed fields come from one
``from_json`` against the declared payload schema, where a field of the wrong
JSON type reads as NULL. All of this runs on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise.schemas import (
    CONTROL_PAYLOAD_SCHEMA,
    ENVELOPE_PAYLOAD_SCHEMA,
    MESSAGE_PAYLOAD_SCHEMA,
    PLANT_DEVICE,
    TYPED_MESSAGE_SCHEMA,
)

_OBJECT = T.MapType(T.StringType(), T.StringType())
TOPIC_ROOT = "electrolyser"


def sole_value(payload: Column, kind: T.DataType) -> Column:
    """The payload as ``kind`` when it is one JSON value and nothing more, else NULL.

    The parser stops at the end of the first value. Read as the only element of
    a list that another list follows, a payload with more text around its value
    does not parse, or gives more elements.
    """
    lists = F.from_json(F.concat(F.lit("[["), payload, F.lit("],[]]")), T.ArrayType(T.ArrayType(kind)))
    # the name of a lambda stands for one parse, where the expression itself would parse at each mention
    sole = F.transform(F.array(lists), lambda found: F.when((F.size(found) == 2) & (F.size(F.get(found, 0)) == 1), F.get(F.get(found, 0), 0)))
    return F.get(sole, 0)


def json_object(payload: Column) -> Column:
    """The payload as a string map when it is one JSON object and nothing more, else NULL."""
    return sole_value(payload, _OBJECT)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (fractional) to a timestamp rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(seconds * 1_000_000).cast("long"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def with_parsed(
    df: DataFrame, payload: str = "payload", schema: T.StructType = MESSAGE_PAYLOAD_SCHEMA, need_object: bool = True
) -> DataFrame:
    """Add ``_msg`` (typed struct) and, with ``need_object``, ``_obj`` (string map,
    NULL unless the payload is a JSON object).

    Jobs that need certain fields present skip the object test: a payload that
    is not a JSON object parses to a struct of NULLs, so the field checks
    reject it anyway, and the payload is parsed once instead of twice.
    """
    cols = [F.from_json(F.col(payload), schema).alias("_msg")]
    if need_object:
        cols.append(json_object(F.col(payload)).alias("_obj"))
    # Parsing inside a one-row generator keeps it a single evaluation per payload:
    # filters on the parsed fields cannot be pushed below the generator, where the
    # optimizer would otherwise re-parse the payload once per referenced field.
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def decode_messages(broker_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the broker log into decoded messages and rejects.

    Decoded rows keep every JSON-object payload (repeats stay) with typed tags
    and fields; ``kind`` is 'status' when the payload has a status key. Rejects
    are payloads that are not JSON objects, with their topic and arrival time.
    """
    parsed = with_parsed(broker_log)
    m = F.col("_msg")
    decoded = parsed.filter(F.col("_obj").isNotNull()).select(
        "received_at",
        "topic",
        F.when(F.map_contains_key("_obj", "status"), "status").otherwise("reading").alias("kind"),
        m["el"].alias("el"),
        m["sensor"].alias("sensor"),
        m["cell"].alias("cell"),
        m["unit"].alias("unit"),
        epoch_to_timestamp(m["timestamp"]).alias("ts"),
        nan_to_null(m["value"]).alias("value"),
        m["sequence_id"].alias("sequence_id"),
        m["status"].alias("status"),
        m["reason"].alias("reason"),
    )
    rejects = parsed.filter(F.col("_obj").isNull()).select("received_at", "topic", "payload")
    return decoded, rejects


def _text(name: str) -> Column:
    """A field of the parsed message if it holds JSON text, else NULL."""
    return F.when(F.schema_of_variant(f"_typed.{name}") == "STRING", F.try_variant_get(f"_typed.{name}", "$", "string"))


def device_messages(broker_log: DataFrame) -> DataFrame:
    """Readings and status messages, with one parse of each payload.

    Both are JSON objects with text el and numeric timestamp. A reading
    (``is_reading``) also has text sensor and numeric value and sequence_id; a
    status message has text status. A value NaN counts as a number, and reads as
    NULL; text such as "NaN" or "5" does not.

    Columns: received_at, topic, el, sensor, cell, unit, timestamp (epoch
    seconds), ts (event time), value, sequence_id, status, reason, is_reading.
    """
    parsed = sole_value(F.col("payload"), TYPED_MESSAGE_SCHEMA)
    # the one-row generators keep filters from being pushed below the parse, which would repeat it
    typed = broker_log.select("*", F.inline(F.array(F.struct(parsed.alias("_typed")))))
    number = F.schema_of_variant("_typed.value") != "STRING"
    fields = F.struct(
        _text("el").alias("el"), _text("sensor").alias("sensor"), "_typed.cell", "_typed.unit", "_typed.timestamp",
        F.when(number, F.try_variant_get("_typed.value", "$", "double")).alias("_number"), "_typed.sequence_id",
        _text("status").alias("status"), "_typed.reason",
    )
    is_reading = F.col("sensor").isNotNull() & F.col("_number").isNotNull() & F.col("sequence_id").isNotNull()
    rows = typed.select("received_at", "topic", F.inline(F.array(fields))).withColumn("is_reading", is_reading)
    # the text "NaN" is read as a number too, and no time is infinite
    timed = F.abs("timestamp") < float("inf")
    return rows.filter(F.col("el").isNotNull() & timed & (F.col("is_reading") | F.col("status").isNotNull())).select(
        "received_at", "topic", "el", "sensor", "cell", "unit", "timestamp", epoch_to_timestamp(F.col("timestamp")).alias("ts"),
        nan_to_null(F.col("_number")).alias("value"), "sequence_id", "status", "reason", "is_reading",
    )


def readings(broker_log: DataFrame) -> DataFrame:
    """Sensor readings of a broker log (see :func:`only_readings`)."""
    return only_readings(device_messages(broker_log))


def only_readings(messages: DataFrame) -> DataFrame:
    """The sensor readings among parsed :func:`device_messages`.

    Columns: received_at, topic, el, sensor, cell, unit, timestamp (epoch
    seconds), ts (event time), value, sequence_id.
    """
    return messages.filter("is_reading").select(
        "received_at", "topic", "el", "sensor", "cell", "unit", "timestamp", "ts", "value", "sequence_id"
    )


def status_events(broker_log: DataFrame) -> DataFrame:
    """Status messages of :func:`device_messages`."""
    return device_messages(broker_log).filter("status IS NOT NULL").select(
        "received_at", "topic", "el", "timestamp", "ts", "status", "reason", "sequence_id"
    )


READING_KEY = ["el", "sensor", "timestamp", "sequence_id"]


#: The least of these structs is the copy that arrived first.
FIRST_COPY = ["received_at", "topic", "value", "cell", "unit", "ts"]


def dedupe_readings(rows: DataFrame) -> DataFrame:
    """One row per (el, sensor, timestamp, sequence_id): the copy that arrived first."""
    return rows.groupBy(*READING_KEY).agg(F.min(F.struct(*FIRST_COPY)).alias("_first")).select(*READING_KEY, "_first.*")


def topic_segments(topic: Column) -> Column:
    return F.split(topic, "/")


def topic_matches(topic: Column, subscription: str) -> Column:
    """MQTT subscription match: '+' is one segment, a final '#' one or more segments,
    other segments equal (case-sensitive)."""
    parts = subscription.split("/")
    seg = topic_segments(topic)
    n = F.size(seg)
    cond = F.lit(True)
    for i, part in enumerate(parts):
        last = i == len(parts) - 1
        if part == "#" and last:
            cond = cond & (n >= i + 1)
            return cond
        if part == "+":
            cond = cond & (n > i)
        else:
            cond = cond & (F.get(seg, i) == F.lit(part))
    return cond & (n == len(parts))


def filter_topics(broker_log: DataFrame, subscription: str) -> DataFrame:
    return broker_log.filter(topic_matches(F.col("topic"), subscription))


def parse_topics(broker_log: DataFrame) -> DataFrame:
    """Root, plant, device, irradiance channel and sensor suffix of each topic."""
    seg = topic_segments(F.col("topic"))
    third = F.get(seg, 2)
    is_irr = F.coalesce(third == "irradiance", F.lit(False))
    rest = F.when(F.size(seg) >= 4, F.array_join(F.slice(seg, 4, F.size(seg) - 3), "/"))
    return broker_log.select(
        "received_at",
        "topic",
        F.get(seg, 0).alias("root"),
        F.get(seg, 1).alias("plant"),
        F.when(~is_irr, third).alias("el"),
        F.when(is_irr, F.get(seg, 3).try_cast("int")).alias("channel"),
        F.when(is_irr, F.lit("irradiance")).otherwise(rest).alias("suffix"),
    )


def topic_plant(topic: Column) -> Column:
    return F.get(topic_segments(topic), 1)


def device_topic(plant: Column, el: Column, suffix: Column) -> Column:
    return F.concat(F.lit(f"{TOPIC_ROOT}/"), plant, F.lit("/"), el, F.lit("/"), suffix)


def irradiance_channel(sensor: Column) -> Column:
    """n of a sensor named 'irradiance_<n>', else NULL."""
    n = F.regexp_extract(sensor, r"^irradiance_(.+)$", 1)
    return F.when(n != "", n)


def cell_number(sensor: Column) -> Column:
    """i of a sensor named 'cell_<i>_voltage', else NULL."""
    return F.regexp_extract(sensor, r"^cell_(\d+)_voltage$", 1).try_cast("int")


def round_half_up(value: Column, decimals: Column, max_decimals: int = 10) -> Column:
    """Round to a per-row number of decimals (HALF_UP on the decimal form).

    No number of decimals leaves the value as it is; more than ``max_decimals`` is an error.
    """
    out = None
    for d in range(max_decimals + 1):
        out = F.when(decimals == d, F.round(value, d)) if out is None else out.when(decimals == d, F.round(value, d))
    unknown = F.raise_error(F.concat(F.lit("cannot round to this many decimals: "), decimals.cast("string"))).cast("double")
    return out.when(decimals.isNull(), value).otherwise(unknown)


def route_topics(readings_df: DataFrame, sensor_types: DataFrame, devices: DataFrame) -> DataFrame:
    """Expected topic of each (device, sensor) seen in readings; unknown sensors
    use their own name as suffix, unregistered devices give NULL."""
    pairs = readings_df.filter(F.col("el") != PLANT_DEVICE).select("el", "sensor").distinct()
    catalog = F.broadcast(sensor_types.select("sensor", "topic_suffix"))
    registry = devices.select(F.col("electrolyser_id").alias("el"), F.col("plant_id").alias("plant"))
    joined = pairs.join(catalog, on="sensor", how="left").join(registry, on="el", how="left")
    suffix = F.coalesce(F.col("topic_suffix"), F.col("sensor"))
    return joined.select("el", "sensor", "plant", device_topic(F.col("plant"), F.col("el"), suffix).alias("expected_topic"))


def audit_topics(broker_log: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Readings published on a topic other than the one their device and sensor use."""
    parsed = with_parsed(broker_log, need_object=False)
    m = F.col("_msg")
    rows = parsed.filter(m["sensor"].isNotNull()).select(
        "received_at", "topic", m["el"].alias("el"), m["sensor"].alias("sensor")
    )
    catalog = F.broadcast(sensor_types.select("sensor", "topic_suffix"))
    joined = rows.join(catalog, on="sensor", how="left")
    plant = topic_plant(F.col("topic"))
    channel = irradiance_channel(F.col("sensor"))
    expected = F.when(
        F.col("el") == PLANT_DEVICE,
        F.concat(F.lit(f"{TOPIC_ROOT}/"), plant, F.lit("/irradiance/"), channel),
    ).otherwise(device_topic(plant, F.col("el"), F.col("topic_suffix")))
    flagged = joined.withColumn("expected_topic", expected).filter(
        F.col("expected_topic").isNull() | (F.col("topic") != F.col("expected_topic"))
    )
    return flagged.select("received_at", "topic", "el", "sensor", "expected_topic")


def frames_to_messages(frames_df: DataFrame, sensor_types: DataFrame, devices: DataFrame) -> DataFrame:
    """Each frame as the per-sensor reading messages its device publishes.

    The frame is joined to the registry (plant), unpivoted over the device sensors
    of the catalog and joined to it (unit, suffix, rounding); the value is rounded
    half-up, and a NULL value leaves the key out of the payload.
    """
    device_sensors = [
        "cell_1_voltage", "cell_2_voltage", "cell_3_voltage", "cell_4_voltage", "cell_5_voltage",
        "stack_current", "stack_temperature", "stack_pressure", "h2_flow_rate", "o2_flow_rate",
        "tank_pressure", "water_flow",
    ]
    registered = frames_df.join(devices.select("electrolyser_id", "plant_id"), on="electrolyser_id", how="inner")
    long = registered.unpivot(
        ["run_id", "timestamp", "electrolyser_id", "plant_id"], device_sensors, "sensor", "raw_value"
    )
    catalog = F.broadcast(
        sensor_types.filter(~F.col("plant_level")).select("sensor", "cell", "unit", "topic_suffix", "decimals")
    )
    joined = long.join(catalog, on="sensor", how="inner")
    value = round_half_up(F.col("raw_value"), F.col("decimals"))
    staged = joined.withColumns(
        {"value": value, "sequence_id": F.floor("timestamp").cast("long")}
    )
    payload = F.to_json(
        F.struct(
            F.col("electrolyser_id").alias("el"),
            F.col("sensor"),
            F.col("cell"),
            F.col("unit"),
            F.col("timestamp"),
            F.col("value"),
            F.col("sequence_id"),
        )
    )
    return staged.select(
        "run_id",
        "timestamp",
        "sensor",
        device_topic(F.col("plant_id"), F.col("electrolyser_id"), F.col("topic_suffix")).alias("topic"),
        "value",
        payload.alias("payload"),
    )


def status_messages(frames_with_trips: DataFrame, devices: DataFrame) -> DataFrame:
    """One status message per frame: TRIPPED with the latched reason, or OPERATIONAL."""
    registry = devices.select("electrolyser_id", "plant_id")
    tripped = F.col("is_tripped") == 1
    staged = frames_with_trips.join(registry, on="electrolyser_id", how="inner").withColumns(
        {
            "status": F.when(tripped, "TRIPPED").otherwise("OPERATIONAL"),
            "reason": F.when(tripped, F.col("trip_reason")),
            "sequence_id": F.floor("timestamp").cast("long"),
        }
    )
    payload = F.to_json(
        F.struct(
            F.col("electrolyser_id").alias("el"), "timestamp", "status", "reason", "sequence_id"
        )
    )
    return staged.select(
        "run_id",
        "timestamp",
        device_topic(F.col("plant_id"), F.col("electrolyser_id"), F.lit("status")).alias("topic"),
        "status",
        "reason",
        payload.alias("payload"),
    )


# An ISO-8601 date and time with optional seconds, fraction and zone offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

ENVELOPE_FIELDS = [
    "ts", "site_id", "stack_id", "sensor_id", "metrics.value", "metrics.unit",
    "quality.qos", "quality.status", "quality.seq",
]


def _of_kind(path: str, text: bool) -> Column:
    """A parsed field if the payload holds JSON text there (or, without ``text``, anything else), else NULL.

    The typed parse alone reads numbers and objects as text, and the text "NaN" as a number.
    """
    field = F.try_variant_get(F.try_parse_json(F.col("payload")), f"$.{path}", "variant")
    is_text = F.schema_of_variant(field) == "STRING"
    return F.when(F.coalesce(is_text if text else ~is_text, F.lit(True)), F.col(f"_msg.{path}"))


def validate_envelopes(envelopes: DataFrame, *others: str) -> DataFrame:
    """Flatten nested envelopes and list each required field that is missing,
    NULL or of the wrong JSON type; a non-object payload gives ['payload'].
    ``others`` are columns of the envelopes to keep."""
    parsed = with_parsed(envelopes, schema=ENVELOPE_PAYLOAD_SCHEMA)
    m = F.col("_msg")
    is_obj = F.col("_obj").isNotNull()
    # ISO-8601 date-time text only: Spark's parser also accepts words such as 'yesterday'.
    iso = m["ts"].rlike(ISO_DATETIME)
    ts = F.when(iso, F.try_to_timestamp(m["ts"]))
    fields = {
        "ts": ts,
        "site_id": _of_kind("site_id", text=True),
        "stack_id": _of_kind("stack_id", text=True),
        "sensor_id": _of_kind("sensor_id", text=True),
        "metrics.value": _of_kind("metrics.value", text=False),
        "metrics.unit": _of_kind("metrics.unit", text=True),
        "quality.qos": m["quality"]["qos"],
        "quality.status": _of_kind("quality.status", text=True),
        "quality.seq": m["quality"]["seq"],
    }
    missing = F.array_compact(F.array(*[F.when(fields[f].isNull(), F.lit(f)) for f in ENVELOPE_FIELDS]))
    errors = F.when(is_obj, missing).otherwise(F.array(F.lit("payload")))

    def keep(c: Column) -> Column:
        return F.when(is_obj, c)

    return parsed.select(
        "received_at",
        keep(ts).alias("ts"),
        keep(fields["site_id"]).alias("site_id"),
        keep(fields["stack_id"]).alias("stack_id"),
        keep(fields["sensor_id"]).alias("sensor_id"),
        keep(fields["metrics.value"]).alias("value"),
        keep(fields["metrics.unit"]).alias("unit"),
        keep(fields["quality.qos"]).alias("qos"),
        keep(fields["quality.status"]).alias("quality_status"),
        keep(fields["quality.seq"]).alias("seq"),
        errors.alias("errors"),
        *others,
    ).withColumn("valid", F.size("errors") == 0)


def control_commands(fault_commands: DataFrame) -> DataFrame:
    """Fault on/off commands: JSON objects with text el and fault; active defaults to true."""
    parsed = with_parsed(fault_commands, schema=CONTROL_PAYLOAD_SCHEMA, need_object=False)
    m = F.col("_msg")
    ok = m["el"].isNotNull() & m["fault"].isNotNull()
    return parsed.filter(ok).select(
        F.col("received_at").alias("time"),
        m["el"].alias("el"),
        m["fault"].alias("fault"),
        F.coalesce(m["active"], F.lit(True)).alias("active"),
    )
