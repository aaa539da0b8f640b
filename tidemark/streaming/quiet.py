"""Users who went quiet: no change of theirs has arrived for some days.

Each micro-batch adds a user's first and last arrival in every span of
`idle_days`.  Arrivals within one span are never too far apart, so a silence
always lies between two spans, and the smallest and greatest arrival of each say
all about it.  These figures can be put together in any order and more than
once, so neither late messages nor the way the stream is cut changes the result.
A user has at most one row for each span, however busy they are.

Readers see a silence as soon as a finished micro-batch holds a message from after its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.envelope import chosen_image, decode, route
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import partitions, write_partitions
from tidemark.sources import tables
from tidemark.sources.topic_stream import SEGMENT_MESSAGES, export_segments, read_segment_stream
from tidemark.streaming.jobs import AVAILABLE_NOW, CONTINUOUS, MERGE_EVERY

IDLE_DAYS = 7
DAY_MICROS = 86_400_000_000

_SCHEMA = "user_id long, span long, first_at timestamp, last_at timestamp, batch long"


def _joined(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id", "span").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def arrivals(messages: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """First and last arrival of each user's valid events per span; all rejected messages count as those of user NULL."""
    user = F.when(F.col("reason").isNull(), chosen_image()["user_id"])
    span = F.floor(F.unix_micros("arrived_at") / F.lit(idle_days * DAY_MICROS))
    return _joined(route(decode(messages, keep=("arrived_at", "value"))).select(
        user.alias("user_id"), span.alias("span"), F.col("arrived_at").alias("first_at"), F.col("arrived_at").alias("last_at")))


def stored_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """What all finished micro-batches have added: the last summary of earlier ones, and those since."""
    summed = max(partitions(spark, f"{root}/summaries"), default=-1)
    found = spark.createDataFrame([], _SCHEMA)
    if summed >= 0:
        found = spark.read.schema(_SCHEMA).parquet(f"{root}/summaries").filter(F.col("batch") == summed)
    if any(b > summed for b in partitions(spark, f"{root}/arrivals")):
        found = found.unionByName(spark.read.schema(_SCHEMA).parquet(f"{root}/arrivals").filter(F.col("batch") > summed))
    return _joined(found)


def start_quiet_stream(source: DataFrame, root: str, checkpoint: str, idle_days: int = IDLE_DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Keep the arrivals under `root`; a repeated micro-batch replaces what it wrote before."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_partitions(arrivals(batch, idle_days).withColumn("batch", F.lit(batch_id)), f"{root}/arrivals", "batch")
        if (batch_id + 1) % MERGE_EVERY == 0:
            summary = stored_arrivals(batch.sparkSession, root).withColumn("batch", F.lit(batch_id))
            write_partitions(summary, f"{root}/summaries", "batch")

    return (source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**(trigger or CONTINUOUS)).start())


def read_silences(spark: SparkSession, root: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Every silence so far: `user_id, last_seen, quiet_at` and, once the user is back, `back_at`."""
    spans = stored_arrivals(spark, root)
    newest = F.timestamp_micros(F.lit(spans.agg(F.unix_micros(F.max("last_at"))).first()[0]))
    following = F.lead("first_at").over(Window.partitionBy("user_id").orderBy("span"))
    seen = spans.filter(F.col("user_id").isNotNull()).select("user_id", F.col("last_at").alias("last_seen"), following.alias("back_at"))
    quiet_at = F.timestamp_micros(F.unix_micros("last_seen") + F.lit(idle_days * DAY_MICROS))
    return seen.select("user_id", "last_seen", quiet_at.alias("quiet_at"), "back_at").filter(F.coalesce(F.col("back_at"), newest) > F.col("quiet_at"))


def quiet_users(spark: SparkSession, folder: str, idle_days: int = IDLE_DAYS, per_segment: int = SEGMENT_MESSAGES,
                segments_per_batch: int | None = None) -> DataFrame:
    """Silences of more than `idle_days` in the topic, read as a stream until it is drained."""
    work = run_folder(spark, "quiet-users")
    export_segments(tables.change_topic(spark, folder), f"{work}/topic", per_segment)
    source = read_segment_stream(spark, f"{work}/topic", segments_per_batch)
    start_quiet_stream(source, f"{work}/quiet", f"{work}/checkpoint", idle_days, AVAILABLE_NOW).awaitTermination()
    return read_silences(spark, f"{work}/quiet", idle_days)


QUIET_USERS_SQL = "WITH " + TOPIC_ROUTED_CTE + f""",
  seen AS (
    SELECT user_id, arrived_at AS last_seen, lead(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at) AS back_at
    FROM (SELECT DISTINCT user_id, arrived_at FROM valid_events))
SELECT user_id, last_seen, last_seen + INTERVAL {24 * IDLE_DAYS} HOUR AS quiet_at, back_at
FROM seen WHERE coalesce(back_at, (SELECT max(arrived_at) FROM cdc_messages)) > last_seen + INTERVAL {24 * IDLE_DAYS} HOUR"""
