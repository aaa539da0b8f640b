"""Daily change counts that are published once, when the stream's event time has passed the day.

A day closes with the first event dated `CLOSING_DELAY_MS` or more after its end,
wherever in a micro-batch that event stands, so the counts don't depend on how
the stream is cut.  (Spark's own watermark moves between micro-batches only.)
Events that come after the closing one count as late and never change what is
published.

Each micro-batch adds a partition to three small tables: `figures` (its counts
by day), `closings` (the events that closed days, with the span of days each
closed) and `published` (the days it closed).  A repeated micro-batch replaces
its partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import utc_day
from tidemark.operators.envelope import valid_changes
from tidemark.operators.sequence import range_bucketed, running_max
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE
from tidemark.schemas import WATERMARK_DELAY_MS
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import partitions, write_partitions
from tidemark.sources import tables
from tidemark.sources.topic_stream import SEGMENT_MESSAGES, export_segments, read_segment_stream
from tidemark.streaming.jobs import AVAILABLE_NOW, CONTINUOUS

CLOSING_DELAY_MS = WATERMARK_DELAY_MS
DAY_MS = 86_400_000

COUNTS = {"creates": "c", "updates": "u", "deletes": "d"}
_SCHEMAS = {
    "figures": "day long, creates long, updates long, deletes long, late long, batch long",
    "closings": "first_day long, last_day long, closed_by long, newest_ms long, last_offset long, batch long",
    "published": "day long, creates long, updates long, deletes long, closed_by long, batch long",
}


def _day(ms: Column) -> Column:
    """Days from 1970-01-01 to the date of an epoch time."""
    return F.unix_date(utc_day(F.timestamp_millis(ms))).cast("long")


def _last_closed(newest_ms: Column) -> Column:
    """The latest day that is closed once an event of this time has been seen."""
    return _day(newest_ms - CLOSING_DELAY_MS) - 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not partitions(spark, f"{root}/{name}"):
        return spark.createDataFrame([], _SCHEMAS[name])
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{root}/{name}")


def _apply(spark: SparkSession, root: str, batch: DataFrame, number: int) -> None:
    earlier = _table(spark, root, "closings").filter(F.col("batch") < number)
    before = earlier.agg(F.max("newest_ms").alias("ms"), F.max("last_offset").alias("offset")).first()
    events = valid_changes(batch, dedupe=True).select("msg_offset", "op", "timestamp_ms")
    if before["offset"] is not None:
        events = events.filter(F.col("msg_offset") > before["offset"])  # copies of what was counted
    seen = running_max(range_bucketed(events, (), ("msg_offset",), "dated-changes"), None, ("msg_offset",), F.col("_bucket"), "timestamp_ms",
                       inclusive=False, out="newest_ms")
    closed = _last_closed(F.greatest("newest_ms", F.lit(before["ms"]).cast("long")))
    dated = seen.select("msg_offset", "op", "timestamp_ms", _day(F.col("timestamp_ms")).alias("day"), closed.alias("closed"),
                        _last_closed(F.col("timestamp_ms")).alias("closes"))
    late = F.coalesce(F.col("day") <= F.col("closed"), F.lit(False))
    figures = dated.groupBy("day").agg(*[F.count(F.when(~late & (F.col("op") == op), 1)).alias(name) for name, op in COUNTS.items()],
                                       F.count(F.when(late, 1)).alias("late"))
    write_partitions(figures.withColumn("batch", F.lit(number)).coalesce(1), f"{root}/figures", "batch")
    # a last row without days carries how far the stream has come
    closings = dated.filter(F.col("closed").isNull() | (F.col("closes") > F.col("closed"))).select(
        (F.col("closed") + 1).alias("first_day"), F.col("closes").alias("last_day"), F.col("msg_offset").alias("closed_by"),
        F.lit(None).cast("long").alias("newest_ms"), F.lit(None).cast("long").alias("last_offset"))
    progress = dated.agg(F.max("timestamp_ms").alias("newest_ms"), F.max("msg_offset").alias("last_offset"))
    write_partitions(closings.unionByName(progress, allowMissingColumns=True).withColumn("batch", F.lit(number)).coalesce(1), f"{root}/closings", "batch")
    counted = _table(spark, root, "figures").filter(F.col("batch") <= number).groupBy("day").agg(*[F.sum(name).alias(name) for name in COUNTS])
    on_time = counted.filter(F.greatest(*COUNTS) > 0)
    published = _closed(on_time, _table(spark, root, "closings").filter(F.col("batch") == number))
    write_partitions(published.withColumn("batch", F.lit(number)).coalesce(1), f"{root}/published", "batch")


def _closed(days: DataFrame, closings: DataFrame) -> DataFrame:
    """The days that `closings` closed, with `closed_by`.  Both tables have about one row for each day."""
    spans = closings.filter(F.col("last_day").isNotNull()).select("first_day", "last_day", "closed_by")
    return days.join(spans, (F.coalesce("first_day", F.col("day")) <= F.col("day")) & (F.col("day") <= F.col("last_day"))).drop("first_day", "last_day")


def start_day_counts(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the counts of each day as it closes, under `root`.  The stream has to come in the order of its offsets."""
    spark = source.sparkSession
    return (source.writeStream.foreachBatch(lambda batch, number: _apply(spark, root, batch, number)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())


def read_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published counts of all closed days, with the events that came too late; such days may have late events only."""
    late = _table(spark, root, "figures").groupBy("day").agg(F.sum("late").alias("late"))
    published = _table(spark, root, "published").drop("batch", "closed_by")
    days = _closed(late, _table(spark, root, "closings")).join(published, "day", "left")
    return days.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), *[F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS],
                       "late", "closed_by")


def closed_day_counts(spark: SparkSession, folder: str, per_segment: int = SEGMENT_MESSAGES, segments_per_batch: int = 1000) -> DataFrame:
    """Creates, updates and deletes of every day that the topic has closed, with later arrivals counted apart."""
    work = run_folder(spark, "closed-days")
    export_segments(tables.change_topic(spark, folder), f"{work}/topic", per_segment)
    source = read_segment_stream(spark, f"{work}/topic", segments_per_batch)
    start_day_counts(source, f"{work}/days", f"{work}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return read_day_counts(spark, f"{work}/days")


CLOSED_DAY_COUNTS_SQL = "WITH " + TOPIC_ROUTED_CTE + """,
  dated AS (SELECT *, CAST(floor(timestamp_ms / 86400000) AS BIGINT) AS day FROM valid_events),
  closed AS (
    SELECT day, min(c.msg_offset) AS closed_by FROM (SELECT DISTINCT day FROM dated) d
    JOIN (SELECT msg_offset, timestamp_ms FROM valid_events) c ON c.timestamp_ms >= (day + 1) * 86400000 + 10000 GROUP BY day)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, count(*) FILTER (WHERE op = 'c' AND msg_offset < closed_by) AS creates,
       count(*) FILTER (WHERE op = 'u' AND msg_offset < closed_by) AS updates, count(*) FILTER (WHERE op = 'd' AND msg_offset < closed_by) AS deletes,
       count(*) FILTER (WHERE msg_offset > closed_by) AS late, closed_by
FROM dated JOIN closed USING (day) GROUP BY day, closed_by"""
