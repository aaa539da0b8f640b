"""Schemas and fixed values of the user-profile change feed."""

from __future__ import annotations

from pyspark.sql import types as T

# Row image carried in the `before` and `after` slots of a change envelope.
IMAGE_DDL = "struct<user_id:bigint,name:string,email:string,country_code:string>"
IMAGE_TYPE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)
IMAGE_FIELDS = ("user_id", "name", "email", "country_code")

# The change envelope as it appears in a JSON message.
ENVELOPE_TYPE = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("before", IMAGE_TYPE),
        T.StructField("after", IMAGE_TYPE),
        T.StructField("timestamp_ms", T.LongType()),
    ]
)
ENVELOPE_FIELDS = ("op", "before", "after", "timestamp_ms")

# Columns of a change topic as a consumer receives it.
HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
TOPIC_TYPE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

# The keyed target table, in column order.
TARGET_TYPE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("email_domain", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("is_corporate", T.BooleanType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
TARGET_COLUMNS = tuple(f.name for f in TARGET_TYPE.fields)

# Operation codes: create, update, delete.
VALID_OPS = ("c", "u", "d")

# Email domains that mark a user as corporate (exact, case-sensitive match).
CORPORATE_DOMAINS = ("contoso.com", "autodesk.com", "company.com")

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range an event time may take.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

# Rejection reasons, in the order they are checked.
REASONS = ("malformed", "missing_op", "unknown_op", "missing_ts", "ts_out_of_range", "missing_key")

# Lateness bound of the event-time watermark.
WATERMARK_DELAY_MS = 10_000
