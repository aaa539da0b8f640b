"""Per-user histories and event-time progress over the valid change events.

Every ordered computation here goes through `tidemark.operators.sequence`,
which splits each user's sequence into balanced ranges of its ordering so
that a hot account does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.envelope import chosen_image, decode, route
from tidemark.operators.sequence import neighbours, range_bucketed, running_max
from tidemark.plans.topic_reports import decoded_messages, key_change_events, valid_events
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE, instant_sql
from tidemark.schemas import WATERMARK_DELAY_MS
from tidemark.sinks.staging import stage
from tidemark.sources import tables

EVENT_ORDER = ("timestamp_ms", "msg_offset")


def _ordered(spark: SparkSession, folder: str, carry: tuple[str, ...]) -> DataFrame:
    """Valid events with their neighbours in each user's event-time order (see `neighbours`)."""
    ranged = range_bucketed(valid_events(spark, folder), ("user_id",), EVENT_ORDER, "user-histories")
    return neighbours(ranged, "user_id", EVENT_ORDER, F.col("_bucket"), carry)


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's valid events from newest (1) to oldest by event time, then arrival."""
    ranked = _ordered(spark, folder, ("msg_offset",))
    return ranked.select("msg_offset", "user_id", "timestamp_ms",
                         (F.col("_size") - F.col("_pos") + 1).cast("long").alias("rn"))


RANK_VERSIONS_SQL = "WITH " + TOPIC_ROUTED_CTE + """
SELECT msg_offset, user_id, timestamp_ms,
       row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) AS rn
FROM valid_events"""


def revived_users(spark: SparkSession, folder: str) -> DataFrame:
    """Creates whose immediately preceding event of the same user is a delete."""
    seq = _ordered(spark, folder, ("op", "timestamp_ms"))
    revived = seq.filter((F.col("op") == "c") & (F.col("_prev.op") == "d"))
    return revived.select("msg_offset", "user_id", F.timestamp_millis("_prev.timestamp_ms").alias("deleted_at"),
                          F.timestamp_millis("timestamp_ms").alias("revived_at"))


REVIVED_USERS_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  ordered AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(timestamp_ms) OVER w AS prev_ms FROM valid_events
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, msg_offset))
SELECT msg_offset, user_id, {instant_sql('prev_ms')} AS deleted_at, {instant_sql('timestamp_ms')} AS revived_at
FROM ordered WHERE op = 'c' AND prev_op = 'd'"""


def user_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's versions with validity intervals [valid_from, valid_to) from the valid events."""
    seq = _ordered(spark, folder, ("timestamp_ms",))
    return seq.select(
        "user_id", F.col("_pos").cast("long").alias("version"), "msg_offset", "name", "email", "country_code",
        "is_deleted", F.timestamp_millis("timestamp_ms").alias("valid_from"),
        F.timestamp_millis("_next.timestamp_ms").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


USER_HISTORY_SCD2_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  ordered AS (
    SELECT *, row_number() OVER w AS version, lead(timestamp_ms) OVER w AS next_ms FROM valid_events
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, msg_offset))
SELECT user_id, version, msg_offset, name, email, country_code, is_deleted,
       {instant_sql('timestamp_ms')} AS valid_from,
       CASE WHEN next_ms IS NOT NULL THEN {instant_sql('next_ms')} END AS valid_to, next_ms IS NULL AS is_current
FROM ordered"""


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events that arrived after a newer event of the same user, and how far they trail it."""
    ranged = range_bucketed(valid_events(spark, folder), ("user_id",), ("msg_offset",), "user-arrivals")
    prior = running_max(ranged, "user_id", ("msg_offset",), F.col("_bucket"), "timestamp_ms", inclusive=False,
                        out="newest_ms")
    late = prior.filter(F.col("newest_ms") > F.col("timestamp_ms"))
    return late.select("msg_offset", "user_id", "timestamp_ms", "newest_ms",
                       (F.col("newest_ms") - F.col("timestamp_ms")).alias("behind_ms"))


OUT_OF_ORDER_STREAM_SQL = "WITH " + TOPIC_ROUTED_CTE + """,
  prior AS (
    SELECT *, max(timestamp_ms) OVER (PARTITION BY user_id ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
    FROM valid_events)
SELECT msg_offset, user_id, timestamp_ms, newest_ms, newest_ms - timestamp_ms AS behind_ms
FROM prior WHERE newest_ms > timestamp_ms"""


def watermark_marks(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, floor_ms: int | None = None) -> DataFrame:
    """Classify each valid event against the watermark `delay_ms` behind the newest event so far.

    The newest event so far is a running maximum over arrival order across
    all users, computed per offset range and combined across ranges.
    `floor_ms` is the newest event time of earlier messages that are not in
    `valid` (those of earlier micro-batches when run as a stream).
    """
    ranged = range_bucketed(valid, (), ("msg_offset",), "arrivals")
    progress = running_max(ranged, None, ("msg_offset",), F.col("_bucket"), "timestamp_ms", inclusive=True,
                           out="max_ms")
    if floor_ms is not None:
        progress = progress.withColumn("max_ms", F.greatest("max_ms", F.lit(floor_ms).cast("long")))
    behind = F.col("max_ms") - F.col("timestamp_ms")
    return progress.select(
        "*", F.timestamp_millis(F.col("max_ms") - F.lit(delay_ms)).alias("watermark"), behind.alias("behind_ms"),
        (behind > F.lit(delay_ms)).alias("is_late"))


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time progress 10 s behind the newest valid event seen, and each event's lateness."""
    marks = watermark_marks(valid_events(spark, folder))
    return marks.select("msg_offset", "timestamp_ms", "max_ms", "watermark", "behind_ms", "is_late")


WATERMARK_PROGRESS_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  progress AS (
    SELECT *, max(timestamp_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ms
    FROM valid_events)
SELECT msg_offset, timestamp_ms, max_ms, {instant_sql('max_ms - 10000')} AS watermark,
       max_ms - timestamp_ms AS behind_ms, max_ms - timestamp_ms > 10000 AS is_late
FROM progress"""


def message_rows(topic: DataFrame) -> DataFrame:
    """One row per message of a topic slice: its arrival, rejection reason, event time and delivered copies."""
    routed = route(decode(topic, keep=("msg_offset", "arrived_at", "value"))).select(
        "msg_offset", "arrived_at", "reason", "timestamp_ms")
    return routed.groupBy("msg_offset", "arrived_at", "reason", "timestamp_ms").agg(
        F.count(F.lit(1)).alias("copies"))


def daily_ingest_metrics(messages: DataFrame, floor_ms: int | None = None) -> DataFrame:
    """Per arrival day: deliveries, distinct messages, copies, valid, rejected and late events.

    `messages` holds one row per message with its number of delivered copies
    (see `message_rows`); `floor_ms` is passed on to `watermark_marks`.
    """
    valid = watermark_marks(messages.filter(F.col("reason").isNull()), floor_ms=floor_ms).select(
        "arrived_at", "copies", F.lit(True).alias("_valid"), F.col("is_late").alias("_late"))
    rejected = messages.filter(F.col("reason").isNotNull()).select(
        "arrived_at", "copies", F.lit(False).alias("_valid"), F.lit(False).alias("_late"))
    return valid.unionByName(rejected).groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("_valid"), 1)).alias("rejected"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    )


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingestion metrics by arrival date: deliveries, copies, valid, rejected and late events.

    Each delivery is decoded and routed where it is read; copies are then
    counted per offset (an even hash aggregate) and the per-message rows are
    staged once, because both the watermark and the daily counts read them.
    """
    per_message = stage(spark, message_rows(tables.change_topic(spark, folder)), "ingest-messages")
    return daily_ingest_metrics(per_message)


INGEST_METRICS_SQL = "WITH " + TOPIC_ROUTED_CTE + """,
  progress AS (
    SELECT msg_offset, max(timestamp_ms) OVER (ORDER BY msg_offset
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - timestamp_ms > 10000
             AS is_late
    FROM valid_events),
  copies AS (SELECT msg_offset, count(*) AS copies FROM cdc_messages GROUP BY msg_offset)
SELECT CAST(timezone('UTC', r.arrived_at) AS DATE) AS day, sum(c.copies) AS delivered, count(*) AS distinct_messages,
       sum(c.copies) - count(*) AS redelivered, count(*) FILTER (WHERE r.reason IS NULL) AS valid,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS rejected, count(*) FILTER (WHERE p.is_late) AS late
FROM routed r JOIN copies c USING (msg_offset) LEFT JOIN progress p USING (msg_offset)
GROUP BY 1"""


def key_change_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between user ids from valid key-changing updates."""
    return key_change_events(spark, folder).select("old_user_id", "new_user_id")


def key_change_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Key-changing updates whose new user id already held a live row, which they overwrite.

    The overwritten version is the newest one before the update, from the
    stored target or an earlier event.  Updates older than the stored row are
    left out, since the version guard ignores them.  Only users that some
    key-changing update names are put in order.
    """
    decoded = route(decoded_messages(spark, folder)).filter(F.col("reason").isNull())
    image = chosen_image()
    moved = (F.col("op") == "u") & (F.col("before.user_id") != F.col("after.user_id"))
    events = stage(spark, decoded.select(
        "msg_offset", image["user_id"].alias("user_id"), F.timestamp_millis("timestamp_ms").alias("at"),
        image["name"].alias("name"), image["email"].alias("email"), (F.col("op") == "d").alias("is_deleted"),
        F.when(moved, F.col("before.user_id")).alias("old_user_id")), "key-change-events")
    stored = tables.stored_target(spark, folder).select(
        F.lit(None).cast("long").alias("msg_offset"), "user_id", F.col("updated_at").alias("at"), "name", "email",
        F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"), F.lit(None).cast("long").alias("old_user_id"))
    named = events.filter(F.col("old_user_id").isNotNull()).select("user_id").distinct()
    versions = events.unionByName(stored).join(named, "user_id", "left_semi")
    order = ("at", "msg_offset")
    ranged = range_bucketed(versions, ("user_id",), order, "key-change-versions")
    seq = neighbours(ranged, "user_id", order, F.col("_bucket"), ("name", "email", "at", "is_deleted"))
    hits = seq.filter(F.col("old_user_id").isNotNull() & ~F.col("_prev.is_deleted"))
    guard = stored.select("user_id", F.col("at").alias("_stored_at"))
    applied = hits.join(guard, "user_id", "left").filter(
        F.col("_stored_at").isNull() | (F.col("at") >= F.col("_stored_at")))
    return applied.select(
        "msg_offset", "old_user_id", F.col("user_id").alias("new_user_id"), F.col("at").alias("changed_at"),
        F.col("_prev.name").alias("overwritten_name"), F.col("_prev.email").alias("overwritten_email"),
        F.col("_prev.at").alias("overwritten_at"))


KEY_CHANGE_CONFLICTS_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  versions AS (
    SELECT user_id, {instant_sql('timestamp_ms')} AS moment, msg_offset, name, email, is_deleted,
           CASE WHEN op = 'u' AND "before".user_id <> "after".user_id THEN "before".user_id END AS old_user_id
    FROM valid_events
    UNION ALL SELECT user_id, updated_at, NULL, name, email, coalesce(is_deleted, false), NULL FROM users_current),
  ordered AS (
    SELECT *, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(moment) OVER w AS p_at,
           lag(is_deleted) OVER w AS p_deleted
    FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY moment, msg_offset NULLS FIRST))
SELECT o.msg_offset, o.old_user_id, o.user_id AS new_user_id, o.moment AS changed_at, p_name AS overwritten_name,
       p_email AS overwritten_email, p_at AS overwritten_at
FROM ordered o LEFT JOIN users_current u ON u.user_id = o.user_id
WHERE o.old_user_id IS NOT NULL AND NOT p_deleted AND (u.user_id IS NULL OR o.moment >= u.updated_at)"""


def lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a user's history does not join up, and the time span to export again.

    A create after a live version lost a delete, a change after a delete lost
    a create, and an update or delete whose old image differs from the version
    before it lost an update.  Key-changing updates are never reported but count as the
    version before the next event.
    """
    decoded = route(decoded_messages(spark, folder)).filter(F.col("reason").isNull())
    fields = ("name", "email", "country_code")
    image = chosen_image()
    same_user = F.col("before.user_id") == image["user_id"]
    events = decoded.select(
        "msg_offset", image["user_id"].alias("user_id"), "timestamp_ms", "op",
        F.struct(*[image[f].alias(f) for f in fields]).alias("now"),
        F.when(same_user, F.struct(*[F.col(f"before.{f}").alias(f) for f in fields])).alias("was"),
        ((F.col("op") == "u") & F.coalesce(~same_user, F.lit(False))).alias("moved"))
    ranged = range_bucketed(events, ("user_id",), EVENT_ORDER, "change-histories")
    seq = neighbours(ranged, "user_id", EVENT_ORDER, F.col("_bucket"), ("op", "timestamp_ms", "now"))
    op, before = F.col("op"), F.col("_prev.op")
    lost = (F.when((op == "c") & (before != "d"), "delete").when((op != "c") & (before == "d"), "create")
            .when((op != "c") & F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("_prev.now")), "update"))
    found = seq.filter(F.col("_prev").isNotNull() & ~F.col("moved")).withColumn("lost", lost)
    return found.filter(F.col("lost").isNotNull()).select(
        "msg_offset", "user_id", "lost", F.timestamp_millis("_prev.timestamp_ms").alias("lost_after"),
        F.timestamp_millis("timestamp_ms").alias("lost_before"))


LOST_CHANGES_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  ordered AS (
    SELECT *, lag(op) OVER w AS p_op, lag(timestamp_ms) OVER w AS p_ms, lag(name) OVER w AS p_name,
           lag(email) OVER w AS p_email, lag(country_code) OVER w AS p_country
    FROM valid_events WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, msg_offset)),
  judged AS (
    SELECT *, CASE WHEN op = 'c' AND p_op <> 'd' THEN 'delete' WHEN op <> 'c' AND p_op = 'd' THEN 'create'
                   WHEN op <> 'c' AND "before".user_id = user_id
                        AND ("before".name IS DISTINCT FROM p_name OR "before".email IS DISTINCT FROM p_email
                             OR "before".country_code IS DISTINCT FROM p_country) THEN 'update' END AS lost
    FROM ordered
    WHERE p_op IS NOT NULL AND NOT (op = 'u' AND coalesce("before".user_id <> "after".user_id, false)))
SELECT msg_offset, user_id, lost, {instant_sql('p_ms')} AS lost_after, {instant_sql('timestamp_ms')} AS lost_before
FROM judged WHERE lost IS NOT NULL"""


def key_rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Identity clusters of user ids linked by key-changing updates, transitively."""
    labels = connected_components(key_change_links(spark, folder))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("cluster_id"),
                                              "cluster_size")
