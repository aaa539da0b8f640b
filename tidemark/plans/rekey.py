"""The change topic rewritten by user id, so that each user's changes lie in one partition, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.partitioner import key_partition
from tidemark.operators.envelope import chosen_image, decode
from tidemark.operators.sequence import neighbours, range_bucketed
from tidemark.plans.topic_reports import distinct_messages
from tidemark.session import run_folder

PARTITIONS = 12


def rekeyed(messages: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Messages with `new_key`, `new_partition` and `new_offset`; each must come once.

    The key is the user id of the image that the message's op selects.  Messages
    without one keep their partition.  A partition's offsets are counted range by
    range, so a busy one is spread over many tasks.
    """
    def placed(rows: DataFrame) -> DataFrame:
        keyed = decode(rows).withColumn("new_key", chosen_image()["user_id"].cast("string"))
        return keyed.select(*messages.columns, "new_key", F.when(F.col("new_key").isNull(), F.col("partition_id")).otherwise(
            key_partition(F.col("new_key"), partitions)).alias("new_partition"))

    # Ranges of the old offsets alone, so that their sample needs no decoded message.
    ranged = range_bucketed(messages, (), ("msg_offset",), "rekeyed-messages", derive=placed)
    numbered = neighbours(ranged, "new_partition", ("msg_offset",), F.col("_bucket"), ("msg_offset",))
    return numbered.select(*messages.columns, "new_key", "new_partition", (F.col("_pos") - 1).cast("long").alias("new_offset"))


def rekey_topic(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every message of the topic with its new key, partition and offset.

    The messages are written with their headers to `out_folder` (a fresh one by
    default), one folder for each new partition.
    """
    out = out_folder or run_folder(spark, "rekeyed-topic")
    messages = rekeyed(distinct_messages(spark, folder))
    messages.write.mode("errorifexists").partitionBy("new_partition").parquet(out)
    return spark.read.schema(messages.schema).parquet(out).select("msg_offset", "new_key", "new_partition", "new_offset", "value")
