"""What changes in the target when a job that takes every event is replaced by one that guards it.

The unguarded job takes rejected events too and overwrites stored rows whatever
their version.  The guarded one is the main job of this library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import in_event_range
from tidemark.operators.enrich import enrich
from tidemark.operators.envelope import chosen_image, decode, route
from tidemark.plans.merges import TOPIC_INTO_TARGET_SQL
from tidemark.plans.repairs import VALUE_COLUMNS, differing_columns
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE, enriched_sql
from tidemark.schemas import IMAGE_FIELDS, TARGET_COLUMNS
from tidemark.sources import tables

_VALUES = (*IMAGE_FIELDS[1:], "is_deleted", "timestamp_ms")


def switchover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose row differs between the two jobs' targets, the columns that do, and the event and reason behind it.

    Each user's newest event of any kind and newest valid event come out of one
    aggregation over the topic.
    """
    image = chosen_image()
    events = route(decode(tables.change_topic(spark, folder), keep=("msg_offset", "value"))).select(
        "msg_offset", "reason", *[image[f].alias(f) for f in IMAGE_FIELDS], (F.col("op") == "d").alias("is_deleted"), "timestamp_ms").filter(
        F.col("user_id").isNotNull() & in_event_range("timestamp_ms"))
    order, valid, row = F.struct("timestamp_ms", "msg_offset"), F.col("reason").isNull(), F.struct(*_VALUES)
    newest = events.groupBy("user_id").agg(
        F.max_by(F.struct(*_VALUES, "msg_offset", "reason"), order).alias("_any"),
        F.max_by(F.when(valid, row), F.when(valid, order)).alias("_valid"))

    def enriched(rows: DataFrame, event: str, out: str, carry: tuple[str, ...]) -> DataFrame:
        flat = rows.select("user_id", *[F.col(event)[c].alias(c) for c in _VALUES], *carry)
        return enrich(flat, tables.country_dimension(spark, folder), carry=carry).select("user_id", F.struct(*TARGET_COLUMNS).alias(out), *carry)

    old = enriched(newest, "_any", "_old", ("_any", "_valid"))
    both = enriched(old, "_valid", "_fresh", ("_any", "_valid", "_old"))
    stored = tables.stored_target(spark, folder).select("user_id", F.struct(*TARGET_COLUMNS).alias("_stored"))
    compared = both.join(stored, "user_id", "left").select("user_id", "_any", "_old", _guarded().alias("_new"))
    differing = F.when(F.col("_new").isNull(), F.array(*[F.lit(c) for c in VALUE_COLUMNS])).otherwise(
        differing_columns(F.col("_old"), F.col("_new")))
    return compared.select("user_id", F.coalesce("_any.reason", F.lit("stale")).alias("cause"), differing.alias("differing"),
                           F.col("_any.msg_offset").alias("old_offset")).filter(F.size("differing") > 0)


def _guarded() -> Column:
    """The row that a version-guarded upsert leaves: the newest valid event's unless the stored one is newer."""
    stored_is_newer = F.coalesce(F.col("_stored.updated_at") > F.col("_fresh.updated_at"), F.lit(False))
    return F.when(F.col("_valid").isNull() | stored_is_newer, F.col("_stored")).otherwise(F.col("_fresh"))


_DIFFERING_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN n.user_id IS NULL OR o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in VALUE_COLUMNS) + "], lambda x: x IS NOT NULL)"

SWITCHOVER_REPORT_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  dated AS (
    SELECT msg_offset, reason, timestamp_ms, op = 'd' AS is_deleted, unnest(CASE WHEN op = 'd' THEN "before" ELSE "after" END)
    FROM routed WHERE timestamp_ms IS NOT NULL AND coalesce(reason, '') NOT IN ('malformed', 'missing_ts')
      AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999),
  newest AS (
    SELECT * FROM dated WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1),
  unguarded AS ({enriched_sql('newest')}),
  guarded AS ({TOPIC_INTO_TARGET_SQL})
SELECT e.user_id, coalesce(e.reason, 'stale') AS cause, {_DIFFERING_SQL} AS differing, e.msg_offset AS old_offset
FROM newest e JOIN unguarded o ON e.user_id = o.user_id LEFT JOIN guarded n ON e.user_id = n.user_id
WHERE len({_DIFFERING_SQL}) > 0"""
