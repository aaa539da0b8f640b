"""What a stopped keep-latest stream has saved, held against the topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import valid_changes
from tidemark.plans.current_state import topic_latest
from tidemark.plans.topic_sql import TOPIC_LATEST_CTE
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import KeyedTable, write_table
from tidemark.sinks.staging import stage
from tidemark.sources import tables
from tidemark.sources.topic_stream import export_segments, read_segment_stream
from tidemark.streaming.jobs import AVAILABLE_NOW, latest_row_shape, latest_state, start_keyed_upsert_stream

STOP_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def saved_winners(spark: SparkSession, checkpoint: str) -> DataFrame:
    """`user_id` and `saved_offset` of every winner in the state of a `latest_state` query.

    The rows come from the query's state store as of its last finished batch,
    so the query need not run and its output is not touched.
    """
    state = spark.read.format("statestore").load(checkpoint)
    winner = state.schema["value"].dataType.fieldNames()[0]
    return state.select("key.user_id", F.col("value")[winner]["msg_offset"].alias("saved_offset"))


def audit_winners(saved: DataFrame, latest: DataFrame, unread: DataFrame) -> DataFrame:
    """Per user of `latest`: whether the saved winner is the newest one, and how many events wait to be read.

    `unread` holds the valid changes that the stream has not read; copies count once.
    """
    pending = unread.select("user_id", "msg_offset").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("pending"))
    status = F.when(F.col("saved_offset").isNull(), "missing").when(F.col("saved_offset") != F.col("newest_offset"), "behind").otherwise("current")
    return (latest.select("user_id", F.col("msg_offset").alias("newest_offset")).join(saved, "user_id", "left").join(pending, "user_id", "left")
            .select("user_id", status.alias("status"), "saved_offset", "newest_offset", F.coalesce("pending", F.lit(0)).alias("pending")))


def checkpoint_audit(spark: SparkSession, folder: str, stop_at: dt.datetime = STOP_AT, work: str | None = None) -> DataFrame:
    """Audit of a keep-latest stream that stopped after the messages that arrived before `stop_at`.

    The stream then resumes from its checkpoint with the rest of the topic, and a
    second audit is written to `audit-at-end` in the folder `work`.
    """
    work = work or run_folder(spark, "checkpoint-audit")
    topic = tables.change_topic(spark, folder)
    stop = F.lit(stop_at.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    late = topic.filter(F.col("arrived_at") >= stop)
    latest = stage(spark, topic_latest(spark, folder).select("user_id", "msg_offset"), "newest-offsets")  # both audits read it

    def read_on() -> None:
        updates = latest_state(read_segment_stream(spark, f"{work}/topic/*"))
        table = KeyedTable(spark, f"{work}/latest", latest_row_shape(updates).schema)
        table.create()
        start_keyed_upsert_stream(updates, table, f"{work}/checkpoint", latest_row_shape, AVAILABLE_NOW).awaitTermination()

    export_segments(topic.filter(F.col("arrived_at") < stop), f"{work}/topic/before")
    read_on()
    audit = stage(spark, audit_winners(saved_winners(spark, f"{work}/checkpoint"), latest, valid_changes(late)), "stopped-stream")
    export_segments(late, f"{work}/topic/after")
    read_on()
    write_table(audit_winners(saved_winners(spark, f"{work}/checkpoint"), latest, valid_changes(late.limit(0))), f"{work}/audit-at-end")
    return audit


CHECKPOINT_AUDIT_SQL = "WITH " + TOPIC_LATEST_CTE + """,
  saved AS (
    SELECT user_id, msg_offset FROM valid_events WHERE arrived_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1),
  unread AS (SELECT user_id, count(*) AS n FROM valid_events WHERE arrived_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY user_id)
SELECT l.user_id, CASE WHEN s.user_id IS NULL THEN 'missing' WHEN s.msg_offset <> l.msg_offset THEN 'behind' ELSE 'current' END AS status,
       s.msg_offset AS saved_offset, l.msg_offset AS newest_offset, coalesce(u.n, 0) AS pending
FROM latest l LEFT JOIN saved s ON l.user_id = s.user_id LEFT JOIN unread u ON l.user_id = u.user_id"""
