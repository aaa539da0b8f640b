"""Reports over the change topic: decoding views, rejects and ingestion statistics.

Redelivered copies of a message are identical rows (same offset, same
content), so "one row per distinct offset" is a `distinct()` over the needed
columns: a hash aggregate on the offset that spreads evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import event_instant, format_epoch_millis, in_event_range, utc_day
from tidemark.operators.envelope import (
    chosen_image,
    decode,
    encode_envelope,
    flatten,
    literal_invalid_filter,
    route,
    skip_malformed,
    valid_changes,
    valid_only,
)
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE, instant_sql
from tidemark.schemas import MAX_EVENT_MS, MIN_EVENT_MS
from tidemark.session import run_folder, use_utc
from tidemark.sinks.publish import publish
from tidemark.sinks.staging import stage
from tidemark.sources import tables


def distinct_messages(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per log offset (redelivered copies removed), limited to `columns`."""
    topic = tables.change_topic(spark, folder)
    return (topic.select(*columns) if columns else topic).distinct()


def decoded_messages(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct messages with their decoded envelope and `is_malformed`.

    Every delivery is decoded where it is read; copies are then removed by
    offset, so only the columns a job uses are shuffled and not the JSON text.
    """
    topic = tables.change_topic(spark, folder).select(*dict.fromkeys(("msg_offset", *extra, "value")))
    return decode(topic, keep=("msg_offset", *extra)).dropDuplicates(["msg_offset"])


def routed_messages(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return route(decoded_messages(spark, folder, extra))


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic with redelivered copies removed: one row per offset, columns unchanged."""
    return distinct_messages(spark, folder)


DEDUPE_REDELIVERED_SQL = "SELECT DISTINCT * FROM cdc_messages"


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message's JSON text as a typed envelope, with a malformed flag."""
    return decoded_messages(spark, folder)


DECODE_ENVELOPE_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT msg_offset, op, "before", "after", timestamp_ms, is_malformed FROM decoded"""


def skip_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages, dropping those whose text is not a JSON object."""
    return skip_malformed(decoded_messages(spark, folder))


SKIP_MALFORMED_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT msg_offset, op, "before", "after", timestamp_ms FROM decoded WHERE NOT is_malformed"""


def route_batch(spark: SparkSession, folder: str, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Route the topic once: rejects go to `out_folder/dead_letters`, valid events to `out_folder/valid`.

    Dead letters carry the reason and the raw text (the original text when
    malformed, else the decoded envelope as JSON with explicit nulls).  Valid
    events are written as flat change rows for the main path.  Returns both,
    read back.
    """
    routed = stage(spark, routed_messages(spark, folder, extra=("value",)), "routed")
    raw = F.when(F.col("reason") == "malformed", F.col("value")).otherwise(encode_envelope(explicit_nulls=True))
    routed.filter(F.col("reason").isNotNull()).select("msg_offset", "reason", raw.alias("raw")).write.mode(
        "errorifexists").parquet(f"{out_folder}/dead_letters")
    image = chosen_image()
    valid = valid_only(routed).select("msg_offset", "op", "timestamp_ms",
                                      *[image[f].alias(f) for f in ("user_id", "name", "email", "country_code")],
                                      (F.col("op") == "d").alias("is_deleted"))
    valid.write.mode("errorifexists").parquet(f"{out_folder}/valid")
    return spark.read.parquet(f"{out_folder}/dead_letters"), spark.read.parquet(f"{out_folder}/valid")


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message with the first reason that rejects it (NULL when valid).

    The messages are decoded and routed once and staged; rejects are sent to
    a dead-letter folder and valid events passed on as flat changes
    (`route_batch`), both under a fresh folder of the checkpoint root.
    """
    out = run_folder(spark, "routed-events")
    dead, valid = route_batch(spark, folder, out)
    rejected = dead.select("msg_offset", "reason")
    return rejected.unionByName(valid.select("msg_offset", F.lit(None).cast("string").alias("reason")))


ROUTE_EVENTS_SQL = "WITH " + TOPIC_ROUTED_CTE + "\nSELECT msg_offset, reason FROM routed"


def invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """The literal dead-letter filter: op not c/u/d or timestamp missing (three-valued logic)."""
    return literal_invalid_filter(skip_malformed_messages(spark, folder)).select("msg_offset", "op", "timestamp_ms")


INVALID_EVENTS_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT msg_offset, op, timestamp_ms FROM decoded
WHERE NOT is_malformed AND (op NOT IN ('c', 'u', 'd') OR timestamp_ms IS NULL)"""


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time instant of each decoded message; NULL when missing or out of range."""
    use_utc(spark)
    return skip_malformed_messages(spark, folder).select(
        "msg_offset", "timestamp_ms", event_instant("timestamp_ms").alias("ts"))


EVENT_TIME_SQL = "WITH " + TOPIC_ROUTED_CTE + f"""
SELECT msg_offset, timestamp_ms,
       CASE WHEN timestamp_ms BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS} THEN {instant_sql('timestamp_ms')} END AS ts
FROM decoded WHERE NOT is_malformed"""


def format_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Readable UTC date-time text of each in-range event time."""
    use_utc(spark)
    msgs = skip_malformed_messages(spark, folder).filter(in_event_range("timestamp_ms"))
    return msgs.select("msg_offset", "timestamp_ms", format_epoch_millis("timestamp_ms").alias("text"))


FORMAT_EPOCH_MILLIS_SQL = "WITH " + TOPIC_ROUTED_CTE + f"""
SELECT msg_offset, timestamp_ms,
       CASE WHEN timestamp_ms % 1000 = 0 THEN strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d %H:%M:%S.%f') END AS text
FROM decoded WHERE NOT is_malformed AND timestamp_ms BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS}"""


def normalize_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded envelope as one flat change row, with no filtering."""
    use_utc(spark)
    return flatten(skip_malformed_messages(spark, folder), keep=("msg_offset",))


NORMALIZE_CHANGES_SQL = "WITH " + TOPIC_ROUTED_CTE + f"""
SELECT msg_offset,
       CASE WHEN op = 'd' THEN "before".user_id ELSE "after".user_id END AS user_id,
       CASE WHEN op = 'd' THEN "before".name ELSE "after".name END AS name,
       CASE WHEN op = 'd' THEN "before".email ELSE "after".email END AS email,
       CASE WHEN op = 'd' THEN "before".country_code ELSE "after".country_code END AS country_code,
       op = 'd' AS is_deleted,
       CASE WHEN timestamp_ms BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS} THEN {instant_sql('timestamp_ms')} END AS ts
FROM decoded WHERE NOT is_malformed"""


def dead_letter_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per rejection reason, with valid ones grouped as 'valid'."""
    routed = route(decode(tables.change_topic(spark, folder), keep=("msg_offset",))).select("msg_offset", "reason").distinct()
    return (routed.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


DEAD_LETTER_REASON_COUNTS_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT coalesce(reason, 'valid') AS reason, count(*) AS messages FROM routed GROUP BY 1"""


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, offset range, last arrival, keyless messages.

    Copies are first counted per offset (an even hash aggregate), so the
    per-partition step sees one row per message and no distinct aggregate.
    """
    topic = tables.change_topic(spark, folder)
    per_message = topic.groupBy("partition_id", "msg_offset", "msg_key", "arrived_at").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_message.groupBy("partition_id").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(F.when(F.col("msg_key").isNull(), F.lit(1))).alias("keyless"),
    )


PARTITION_PROGRESS_SQL = """
SELECT partition_id, count(*) AS delivered, count(DISTINCT msg_offset) AS distinct_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(arrived_at) AS last_arrival,
       count(DISTINCT CASE WHEN msg_key IS NULL THEN msg_offset END) AS keyless
FROM cdc_messages GROUP BY partition_id"""


def heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Producer keys holding at least `share` of the distinct keyed messages.

    Counts are exact (a partial aggregate per key), so every reported count
    equals the true count and the threshold is applied without error.  The
    per-key counts are staged once; the total is their sum.
    """
    keyed = distinct_messages(spark, folder, ("msg_offset", "msg_key")).filter(F.col("msg_key").isNotNull())
    counts = stage(spark, keyed.groupBy("msg_key").agg(F.count(F.lit(1)).alias("est_messages")), "key-counts")
    total = counts.agg(F.sum("est_messages")).scalar()
    return counts.filter(F.col("est_messages") >= F.lit(share) * total)


HEAVY_HITTERS_SQL = """
WITH keyed AS (SELECT DISTINCT msg_offset, msg_key FROM cdc_messages WHERE msg_key IS NOT NULL)
SELECT msg_key, count(*) AS est_messages FROM keyed GROUP BY msg_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM keyed)"""


def valid_events(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid events of the topic, one row per distinct offset, as flat rows."""
    return valid_changes(tables.change_topic(spark, folder), extra=extra, dedupe=True)


def lateness_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Daily 50th, 90th and 99th percentiles of arrival minus event time for valid events.

    `percentile_approx` merges fixed-size sketches per day, so memory does
    not grow with the day's volume; its rank error is 1/accuracy of the count.
    """
    use_utc(spark)
    valid = valid_events(spark, folder, extra=("arrived_at",))
    lag = F.unix_millis("arrived_at") - F.col("timestamp_ms")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy(utc_day("arrived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("day", "events", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))


def distinct_users_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Valid events per event-time day, with an estimate of the distinct users changed.

    The estimate is a HyperLogLog++ sketch with relative standard deviation
    `rsd`; sketches merge across tasks, so no user list is shuffled.
    """
    use_utc(spark)
    valid = valid_changes(tables.change_topic(spark, folder)).select("msg_offset", "op", "timestamp_ms", "user_id").distinct()
    day = utc_day(F.timestamp_millis("timestamp_ms"))
    return valid.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users"))


def hot_keys_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k users with the most valid events (ties to the smaller id), with their share.

    Per-user counts are staged once: the top k and the total both read them,
    so the topic is parsed once.  The top k is a per-task top-k merged on one
    task (bounded by k), never a global sort.
    """
    valid = valid_events(spark, folder)
    counts = stage(spark, valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("events")), "user-counts")
    total = counts.agg(F.sum("events")).scalar()
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "events",
                      (F.col("events") / total).alias("share"))


HOT_KEYS_TOP_SQL = "WITH " + TOPIC_ROUTED_CTE + """,
counts AS (SELECT user_id, count(*) AS events FROM valid_events GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / (SELECT count(*) FROM valid_events) AS share
FROM counts ORDER BY events DESC, user_id LIMIT 20"""


def changes_per_day_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of valid creates, updates and deletes by event time, with distinct users."""
    use_utc(spark)
    valid = valid_changes(tables.change_topic(spark, folder)).select("msg_offset", "op", "timestamp_ms", "user_id").distinct()
    day = utc_day(F.timestamp_millis("timestamp_ms"))
    return valid.groupBy(day.alias("day"), "op").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


CHANGES_PER_DAY_BY_OP_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, op, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM valid_events GROUP BY 1, 2"""


def user_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: valid events in total and by op, first and last event time, redelivered copies.

    Copies are counted per event first; the per-user step then sums small
    per-event rows, and its partial aggregate absorbs a hot user map-side.
    """
    use_utc(spark)
    delivered = valid_changes(tables.change_topic(spark, folder))
    per_event = delivered.groupBy("user_id", "msg_offset", "op", "timestamp_ms").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_event.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "c", 1)).alias("creates"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.timestamp_millis(F.min("timestamp_ms")).alias("first_at"),
        F.timestamp_millis(F.max("timestamp_ms")).alias("last_at"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
    )


USER_CHANGE_SUMMARY_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
copies AS (SELECT msg_offset, count(*) - 1 AS extra FROM cdc_messages GROUP BY msg_offset)
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE op = 'c') AS creates,
       count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes,
       {instant_sql('min(timestamp_ms)')} AS first_at, {instant_sql('max(timestamp_ms)')} AS last_at,
       sum(c.extra) AS redelivered
FROM valid_events v JOIN copies c USING (msg_offset) GROUP BY user_id"""


def _valid_routed(spark: SparkSession, folder: str) -> DataFrame:
    return valid_only(routed_messages(spark, folder))


def changed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """For valid updates carrying both images of one user, which fields changed (null-safe, exact)."""
    ups = _valid_routed(spark, folder).filter(
        (F.col("op") == "u") & F.col("before").isNotNull()
        & (F.col("before.user_id") == F.col("after.user_id")))

    def changed(f: str):
        return ~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}"))

    return ups.select("msg_offset", F.col("after.user_id").alias("user_id"),
                      changed("name").alias("name_changed"), changed("email").alias("email_changed"),
                      changed("country_code").alias("country_changed"))


CHANGED_FIELDS_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT msg_offset, "after".user_id AS user_id,
       "before".name IS DISTINCT FROM "after".name AS name_changed,
       "before".email IS DISTINCT FROM "after".email AS email_changed,
       "before".country_code IS DISTINCT FROM "after".country_code AS country_changed
FROM valid_events WHERE op = 'u' AND "before" IS NOT NULL AND "before".user_id = "after".user_id"""


def key_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid updates that move a record from one user id to another."""
    use_utc(spark)
    ups = _valid_routed(spark, folder).filter(
        (F.col("op") == "u") & F.col("before.user_id").isNotNull()
        & (F.col("before.user_id") != F.col("after.user_id")))
    return ups.select("msg_offset", F.col("before.user_id").alias("old_user_id"),
                      F.col("after.user_id").alias("new_user_id"),
                      F.timestamp_millis("timestamp_ms").alias("changed_at"))


KEY_CHANGE_EVENTS_SQL = "WITH " + TOPIC_ROUTED_CTE + f"""
SELECT msg_offset, "before".user_id AS old_user_id, "after".user_id AS new_user_id,
       {instant_sql('timestamp_ms')} AS changed_at
FROM valid_events WHERE op = 'u' AND "before".user_id IS NOT NULL AND "before".user_id <> "after".user_id"""


def publish_roundtrip(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Re-encode each decoded envelope as a JSON message with its original key, and publish it.

    NULL fields are left out of the text; decoding the text again gives the
    same envelope, including Unicode text, padding and NULLs.
    """
    decoded = skip_malformed(decoded_messages(spark, folder, extra=("msg_key",)))
    encoded = decoded.select("msg_offset", "msg_key", encode_envelope().alias("encoded"))
    publish(encoded.select(F.col("msg_key").alias("key"), F.col("encoded").alias("value")),
            folder=out_folder or run_folder(spark, "published"))
    return encoded


def retry_header_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, messages marked with a `retry` header against messages really delivered more than once.

    A large gap between the two shows that a producer's retry settings are
    wrong.  Copies are counted per message first, so a partition's counts are
    sums over small rows.
    """
    marked = F.coalesce(F.exists("headers", lambda h: h["key"] == "retry"), F.lit(False))
    per_message = tables.change_topic(spark, folder).groupBy("partition_id", "msg_offset").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(marked).alias("marked"))
    copied = F.col("rows") > 1
    return per_message.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("marked"), 1)).alias("retry_marked"),
        F.count(F.when(copied, 1)).alias("redelivered"),
        F.count(F.when(copied & F.col("marked"), 1)).alias("marked_and_redelivered"),
        F.sum(F.col("rows") - 1).alias("extra_copies"))


RETRY_HEADER_REDELIVERIES_SQL = """
WITH messages AS (
  SELECT partition_id, msg_offset, count(*) AS n,
         bool_or(coalesce(len(list_filter(headers, lambda h: h.key = 'retry')) > 0, false)) AS marked
  FROM cdc_messages GROUP BY 1, 2)
SELECT partition_id, count(*) AS messages, count(*) FILTER (WHERE marked) AS retry_marked,
       count(*) FILTER (WHERE n > 1) AS redelivered, count(*) FILTER (WHERE n > 1 AND marked) AS marked_and_redelivered,
       sum(n - 1) AS extra_copies
FROM messages GROUP BY 1"""


def producer_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer (the `producer` message header): distinct messages, rejected ones and their share.

    Messages without headers or without a producer header form one NULL group.
    """
    routed = routed_messages(spark, folder, extra=("headers",))
    producer = F.get(F.filter("headers", lambda h: h["key"] == "producer"), F.lit(0))["value"]
    return routed.groupBy(producer.alias("producer")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    ).withColumn("reject_share", F.col("rejected") / F.col("messages"))


PRODUCER_REJECT_RATES_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT list_filter(headers, lambda h: h.key = 'producer')[1].value AS producer, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS reject_share
FROM routed GROUP BY 1"""
