"""Schemas of the event, device, silver, gold and frame tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of one element of an event's ``users`` array.
USER_FIELDS = ["user_id", "name", "email", "role", "department"]
USER_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n in USER_FIELDS])

# The fixed 21-field firewall event, in its stored column order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.TimestampType()),
    ("source_ip", T.StringType()),
    ("destination_ip", T.StringType()),
    ("source_port", T.IntegerType()),
    ("destination_port", T.IntegerType()),
    ("protocol", T.StringType()),
    ("action", T.StringType()),
    ("bytes", T.IntegerType()),
    ("packets", T.IntegerType()),
    ("duration", T.StringType()),
    ("rule_name", T.StringType()),
    ("rule_id", T.StringType()),
    ("policy_name", T.StringType()),
    ("firewall_name", T.StringType()),
    ("direction", T.StringType()),
    ("application", T.StringType()),
    ("user", T.StringType()),
    ("location", T.StringType()),
    ("threat_level", T.StringType()),
    ("threat_description", T.StringType()),
    ("users", T.ArrayType(USER_STRUCT)),
]
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

PARTITION_COLUMNS = ["partition_date", "partition_hour"]
BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Silver: one row per user; the user's fields first, ``users`` dropped.
SILVER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in USER_FIELDS]
    + [f for f in EVENT_SCHEMA.fields if f.name != "users"]
    + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
    + [T.StructField("parsed_date", T.DateType())]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("failed_rules", T.ArrayType(T.StringType()))]
)

DEVICE_FIELDS: list[tuple[str, T.DataType]] = [
    ("firewall_name", T.StringType()),
    ("firewall_vendor", T.StringType()),
    ("firewall_vendor_version", T.StringType()),
    ("last_updated_date", T.DateType()),
    ("do_not_use_after_date", T.DateType()),
]
DEVICE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in DEVICE_FIELDS])
DEVICE_COLUMNS = DEVICE_SCHEMA.fieldNames()

ENRICHED_SCHEMA = T.StructType(SILVER_SCHEMA.fields + DEVICE_SCHEMA.fields[1:])
ENRICHED_COLUMNS = ENRICHED_SCHEMA.fieldNames()

HOURLY_GOLD_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("partition_date", T.StringType()),
        T.StructField("partition_hour", T.StringType()),
        T.StructField("threat_description", T.LongType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

BOOKMARK_SCHEMA = T.StructType(
    [T.StructField("max_date", T.TimestampType()), T.StructField("saved_at", T.TimestampType())]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_idx", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
)
FRAME_KEY = ["video_id", "frame_idx"]

# The threat description that marks an event as suspicious.
SUSPICIOUS = "Suspicious Activity Detected"
