"""Column names, schemas and the plant constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

RUN_KEY = "run_id"
TIME = "timestamp"

# Runs are split into hours of run time for partitioning and ordered scans.
RUN_TIME_BUCKET_SECONDS = 3600.0
TIME_BUCKET_COL = "_time_bucket"

# The 17 measures of a run frame, in table order.
MEASURES = [
    "cell_1_voltage",
    "cell_2_voltage",
    "cell_3_voltage",
    "cell_4_voltage",
    "cell_5_voltage",
    "stack_current",
    "stack_voltage",
    "stack_temperature",
    "stack_pressure",
    "h2_flow_rate",
    "o2_flow_rate",
    "water_flow",
    "tank_pressure",
    "h2_o2_ratio",
    "efficiency",
    "power",
    "irradiance",
]

# Measures that are computed from others and get no rolling or lag features.
DERIVED_MEASURES = ["h2_o2_ratio", "efficiency", "power"]

# The 14 sensors that get rolling and lag features.
SENSORS = [m for m in MEASURES if m not in DERIVED_MEASURES]

CELLS = [f"cell_{i}_voltage" for i in range(1, 6)]

LABEL_COLUMNS = ["fault_type", "fault_active", "fault_severity", "is_tripped"]

FRAME_COLUMNS = [RUN_KEY, "electrolyser_id", TIME, *MEASURES, *LABEL_COLUMNS]

FRAME_SCHEMA = T.StructType(
    [
        T.StructField(RUN_KEY, T.LongType()),
        T.StructField("electrolyser_id", T.StringType()),
        T.StructField(TIME, T.DoubleType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("fault_type", T.StringType()),
        T.StructField("fault_active", T.LongType()),
        T.StructField("fault_severity", T.DoubleType()),
        T.StructField("is_tripped", T.LongType()),
    ]
)

HORIZONS = (30, 60, 120, 300)
DEFAULT_HORIZON = 60

LABELLED_SCHEMA = T.StructType(
    FRAME_SCHEMA.fields
    + [
        T.StructField("trip_time", T.DoubleType()),
        T.StructField("time_to_failure", T.DoubleType()),
        T.StructField("will_fail", T.IntegerType()),
        *[T.StructField(f"will_fail_{h}s", T.IntegerType()) for h in HORIZONS],
    ]
)

# Reading and status payload of the broker log (one JSON object per message).
MESSAGE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("el", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("cell", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The same message where the JSON type of a field decides whether it counts.
TYPED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.name in ("el", "sensor", "value", "status") else f.dataType)
        for f in MESSAGE_PAYLOAD_SCHEMA
    ]
)

BROKER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

CONTROL_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("el", T.StringType()),
        T.StructField("fault", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

ENVELOPE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("stack_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField(
            "metrics",
            T.StructType(
                [T.StructField("value", T.DoubleType()), T.StructField("unit", T.StringType())]
            ),
        ),
        T.StructField(
            "quality",
            T.StructType(
                [
                    T.StructField("qos", T.IntegerType()),
                    T.StructField("status", T.StringType()),
                    T.StructField("seq", T.LongType()),
                ]
            ),
        ),
    ]
)

# Plant device that stands for the two irradiance sensors shared by a plant.
PLANT_DEVICE = "PLANT"

# Safety trip limits of the plant: cell voltage, minimum water flow, tank pressure.
TRIP_CELL_VOLTAGE = 2.2
TRIP_MIN_WATER_FLOW = 0.5
TRIP_TANK_PRESSURE = 30.0
CELLS_PER_STACK = 5
