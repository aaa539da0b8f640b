"""Checks and repairs of the stored target against the logs it was made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_instant
from tidemark.operators.enrich import enrich
from tidemark.operators.envelope import valid_changes
from tidemark.operators.sequence import neighbours, range_bucketed
from tidemark.plans.current_state import topic_latest
from tidemark.plans.merges import ARCHIVE_LATEST_CTE, archive_changes
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE, enriched_sql, instant_sql
from tidemark.schemas import IMAGE_FIELDS, TARGET_COLUMNS
from tidemark.session import run_folder
from tidemark.sinks.staging import stage
from tidemark.sinks.target import ARCHIVE_RANK, TOPIC_RANK, ranked, user_target
from tidemark.sources import tables

VALUE_COLUMNS = TARGET_COLUMNS[1:]
_CHANGE = (*IMAGE_FIELDS, "is_deleted", "timestamp_ms")


def source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes of the topic and the archive together, copies included.

    `_rank` and `_seq` order changes with equal event times: the topic comes
    after the archive, and later positions after earlier ones.
    """
    topic = valid_changes(tables.change_topic(spark, folder))
    archive = archive_changes(spark, folder)
    return topic.select(*_CHANGE, F.lit(TOPIC_RANK).alias("_rank"), F.col("msg_offset").alias("_seq")).unionByName(
        archive.select(*_CHANGE, F.lit(ARCHIVE_RANK).alias("_rank"), F.col("seq").alias("_seq")))


def differing_columns(left: Column, right: Column, columns: tuple[str, ...] = VALUE_COLUMNS) -> Column:
    """Names of the columns in which two structs differ, in the given order; NULL equals NULL."""
    return F.array_compact(F.array(*[F.when(~left[c].eqNullSafe(right[c]), F.lit(c)) for c in columns]))


def target_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every user of the target or the logs: does the stored row say what the logs said at its version?

    `status` is `missing` (no stored row), `untraced` (no change that old),
    `different` or `equal`.  The stored rows are lined up with the changes by
    time, and the change right before each is the one it should show: an as-of
    join without a join, so a user with very many changes is spread over many
    tasks.
    """
    stored = tables.stored_target(spark, folder).select(*TARGET_COLUMNS)
    changes = source_changes(spark, folder)
    at = F.col("timestamp_ms") * 1000
    line = changes.select("user_id", at.alias("_at"), "_rank", "_seq", F.struct(*_CHANGE).alias("_change"), F.lit(None).alias("_stored")).unionByName(
        stored.select("user_id", F.unix_micros("updated_at").alias("_at"), F.lit(TOPIC_RANK + 1).alias("_rank"), F.lit(0).cast("long").alias("_seq"),
                      F.lit(None).alias("_change"), F.struct(*TARGET_COLUMNS).alias("_stored")))
    order = ("_at", "_rank", "_seq")
    lined = neighbours(range_bucketed(line, ("user_id",), order, "audited-changes"), "user_id", order, F.col("_bucket"), ("_change",))
    found = lined.filter(F.col("_stored").isNotNull()).select("_stored", F.col("_prev._change").alias("_change"))
    traced = enrich(found.filter(F.col("_change").isNotNull()).select("_change.*", "_stored"), tables.country_dimension(spark, folder), carry=("_stored",))
    expected = F.struct(*VALUE_COLUMNS)
    judged = traced.select("user_id", differing_columns(F.col("_stored"), expected).alias("differing"), F.col("updated_at").alias("expected_at"))
    none = F.array().cast("array<string>").alias("differing"), F.lit(None).cast("timestamp").alias("expected_at")
    untraced = found.filter(F.col("_change").isNull()).select("_stored.user_id", F.lit("untraced").alias("status"), *none)
    missing = changes.select("user_id").distinct().join(stored.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.lit("missing").alias("status"), *none)
    status = F.when(F.size("differing") > 0, "different").otherwise("equal")
    return judged.select("user_id", status.alias("status"), "differing", "expected_at").unionByName(untraced).unionByName(missing)


_DIFFERING_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in VALUE_COLUMNS) + "], lambda x: x IS NOT NULL)"

TARGET_AUDIT_SQL = "WITH " + TOPIC_ROUTED_CTE + "," + ARCHIVE_LATEST_CTE + f""",
  logged AS (
    SELECT user_id, name, email, country_code, is_deleted, timestamp_ms, 1 AS source, msg_offset AS position FROM valid_events
    UNION ALL SELECT user_id, name, email, country_code, is_deleted, timestamp_ms, 0, seq FROM archive_valid),
  as_of AS (
    SELECT l.* FROM logged l JOIN users_current u ON l.user_id = u.user_id AND {instant_sql('l.timestamp_ms')} <= u.updated_at
    QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY timestamp_ms DESC, source DESC, position DESC) = 1),
  expected AS ({enriched_sql('as_of')}),
  users AS (SELECT user_id FROM users_current UNION SELECT user_id FROM logged)
SELECT a.user_id,
       CASE WHEN s.user_id IS NULL THEN 'missing' WHEN e.user_id IS NULL THEN 'untraced'
            WHEN len({_DIFFERING_SQL}) > 0 THEN 'different' ELSE 'equal' END AS status,
       CASE WHEN s.user_id IS NULL OR e.user_id IS NULL THEN [] ELSE {_DIFFERING_SQL} END AS differing, e.updated_at AS expected_at
FROM users a LEFT JOIN users_current s ON a.user_id = s.user_id LEFT JOIN expected e ON a.user_id = e.user_id"""

FAULTY_PRODUCER = "sync-bot/0.7"


def producer_rollback(spark: SparkSession, folder: str, producer: str = FAULTY_PRODUCER, target_root: str | None = None) -> DataFrame:
    """Users whose row came from one faulty producer, with the row they have without its messages.

    A message's producer is its header `producer`.  A user goes back to the
    newest event of another origin or to the row stored before; `remains` is
    false if there is neither.  The target at `target_root` (a fresh folder by
    default) first takes in the topic as it is, and then gets the older rows put back.
    """
    topic = tables.change_topic(spark, folder).withColumn("_faulty", F.coalesce(F.exists(
        "headers", lambda h: h["key"].eqNullSafe("producer") & h["value"].eqNullSafe(producer)), F.lit(False)))
    changes = valid_changes(topic, extra=("_faulty",))
    order, sound = F.struct("timestamp_ms", "msg_offset"), ~F.col("_faulty")
    newest = changes.groupBy("user_id").agg(
        F.max_by(F.struct("_faulty", "timestamp_ms"), order).alias("_last"),
        F.max_by(F.when(sound, F.struct(*_CHANGE)), F.when(sound, order)).alias("_sound"))
    stored = tables.stored_target(spark, folder).select("user_id", F.struct(*TARGET_COLUMNS).alias("_stored"))
    affected = newest.filter("_last._faulty").join(stored, "user_id", "left").filter(
        F.col("_stored").isNull() | (event_instant("_last.timestamp_ms") >= F.col("_stored.updated_at")))
    fresh = enrich(affected.select("user_id", *[F.col("_sound")[c].alias(c) for c in _CHANGE if c != "user_id"], "_stored",
                                   F.col("_sound").isNotNull().alias("_found")), tables.country_dimension(spark, folder), carry=("_stored", "_found"))
    applies = F.col("_found") & (F.col("_stored").isNull() | (F.col("updated_at") >= F.col("_stored.updated_at")))
    restored = stage(spark, fresh.select(
        "user_id", (applies | F.col("_stored").isNotNull()).alias("remains"),
        *[F.when(applies, F.col(c)).otherwise(F.col("_stored")[c]).alias(c) for c in VALUE_COLUMNS]), "restored-users")
    target = user_target(spark, target_root or run_folder(spark, "repaired-target"), tables.stored_target(spark, folder))
    target.append(ranked(enrich(topic_latest(spark, folder), tables.country_dimension(spark, folder), carry=("msg_offset",)), TOPIC_RANK, "msg_offset"), 0)
    target.put_back(ranked(restored.filter("remains")), restored.select("user_id"))
    return restored


_RESTORED_SQL = ", ".join(f"CASE WHEN e.user_id IS NOT NULL AND (u.user_id IS NULL OR e.updated_at >= u.updated_at) THEN e.{c} ELSE u.{c} END AS {c}"
                          for c in VALUE_COLUMNS)

PRODUCER_ROLLBACK_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  marked AS (
    SELECT v.*, coalesce(len(list_filter(m.headers, lambda h: h.key = 'producer' AND h.value = '{FAULTY_PRODUCER}')) > 0, false) AS faulty
    FROM valid_events v JOIN distinct_messages m ON v.msg_offset = m.msg_offset),
  winners AS (SELECT * FROM marked QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1),
  sound AS (
    SELECT * FROM marked WHERE NOT faulty QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1),
  enriched AS ({enriched_sql('sound')})
SELECT w.user_id, e.user_id IS NOT NULL OR u.user_id IS NOT NULL AS remains, {_RESTORED_SQL}
FROM winners w LEFT JOIN users_current u ON w.user_id = u.user_id LEFT JOIN enriched e ON w.user_id = e.user_id
WHERE w.faulty AND (u.user_id IS NULL OR {instant_sql('w.timestamp_ms')} >= u.updated_at)"""
