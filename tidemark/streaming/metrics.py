"""Daily ingestion metrics published after every micro-batch of the change topic.

Each micro-batch is reduced to one row per message (arrival, rejection
reason, event time, delivered copies) and written to a message log
partitioned by batch.  Because the `late` count depends on the newest event
time among all earlier messages, a small carry table keeps, per batch, the
highest offset and the newest valid event time seen so far.

* A batch whose offsets all follow the carried offset (the normal case:
  a topic partition is read in offset order) adds its own counts to the
  previous metrics, with its watermark starting from the carried event time.
  Its cost is that of the batch.
* A batch that reaches back to earlier offsets (a redelivered copy split
  from its original, or segments picked up out of order) recomputes the
  metrics from the whole message log, so the published figures always equal
  those of the batch job over everything read so far.

Figures and carry are kept for the last two batches only, in two partitions
that take turns, so a retried micro-batch still finds what came before it and
writes the same figures again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.history import daily_ingest_metrics, message_rows
from tidemark.sinks.keyed_table import partitions, write_partitions
from tidemark.streaming.jobs import CONTINUOUS

METRIC_COLUMNS = ("delivered", "distinct_messages", "redelivered", "valid", "rejected", "late")
METRICS_TYPE = T.StructType([T.StructField("day", T.DateType())]
                            + [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS])
CARRY_TYPE = T.StructType([T.StructField("max_offset", T.LongType()), T.StructField("max_ms", T.LongType())])


def _publish(figures: DataFrame, path: str, version: int) -> None:
    """Write the figures after batch `version` over those of two batches before."""
    write_partitions(figures.withColumns({"version": F.lit(version), "turn": F.lit(version % 2)}), path, "turn")


def _published(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The figures after batch `version`, or the newest ones."""
    if not partitions(spark, path):
        return spark.createDataFrame([], schema)
    figures = spark.read.parquet(path)
    wanted = figures.agg(F.max("version")).first()[0] if version is None else version
    return figures.filter(F.col("version") == wanted).select(*schema.fieldNames())


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The daily metrics as last published."""
    return _published(spark, path, METRICS_TYPE)


def _add(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Sum two sets of daily metrics; redelivered is recomputed from the sums."""
    both = previous.select(*METRICS_TYPE.fieldNames()).unionByName(delta.select(*METRICS_TYPE.fieldNames()))
    sums = both.groupBy("day").agg(*[F.sum(c).alias(c) for c in METRIC_COLUMNS if c != "redelivered"])
    return sums.select("day", "delivered", "distinct_messages",
                       (F.col("delivered") - F.col("distinct_messages")).alias("redelivered"),
                       "valid", "rejected", "late")


def _logged_messages(spark: SparkSession, log_root: str, last_batch: int) -> DataFrame:
    """Every message in the log up to `last_batch`, copies summed over the batches that delivered it."""
    log = spark.read.parquet(log_root).filter(F.col("batch_id") <= last_batch)
    return log.groupBy("msg_offset", "arrived_at", "reason", "timestamp_ms").agg(F.sum("copies").alias("copies"))


def start_ingest_metrics_stream(source: DataFrame, metrics: str, carry: str, log_root: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Publish the daily ingestion metrics of a topic stream to the folder `metrics` after each micro-batch.

    `carry` is the folder of the carry table; `read_metrics` reads the result.
    """
    spark = source.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        part = f"{log_root}/batch_id={batch_id}"
        message_rows(batch).write.mode("overwrite").parquet(part)
        messages = spark.read.parquet(part)
        stats = messages.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"),
                             F.max(F.when(F.col("reason").isNull(), F.col("timestamp_ms"))).alias("ms")).first()
        carried = _published(spark, carry, CARRY_TYPE, version - 1)
        previous = _published(spark, metrics, METRICS_TYPE, version - 1)
        if stats["lo"] is None:
            _publish(carried, carry, version)
            _publish(previous, metrics, version)
            return
        before = carried.first()
        carried_offset = before["max_offset"] if before else None
        carried_ms = before["max_ms"] if before else None
        if carried_offset is None or stats["lo"] > carried_offset:
            published = _add(previous, daily_ingest_metrics(messages, floor_ms=carried_ms))
        else:
            published = daily_ingest_metrics(_logged_messages(spark, log_root, batch_id))
        newest = [v for v in (carried_ms, stats["ms"]) if v is not None]
        _publish(spark.createDataFrame(
            [(max(carried_offset or stats["hi"], stats["hi"]), max(newest) if newest else None)], CARRY_TYPE), carry, version)
        _publish(published.select(*METRICS_TYPE.fieldNames()), metrics, version)

    return (source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())
