"""Publishing change messages to a topic, or to a folder of JSON lines where no broker is reachable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings: acknowledgement by all in-sync replicas, three retries,
# and a 10 ms linger so records are batched per partition.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.linger.ms": "10"}


def publish(messages: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
            folder: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write `messages` (columns `value` and optionally `key`, both strings) as UTF-8 messages.

    With `bootstrap_servers` and `topic` the rows go to the broker through
    Spark's Kafka sink, each task producing its own share in parallel.
    Otherwise they are appended to `folder` as JSON lines with the same
    columns.
    """
    cols = [F.col("value").cast("string").alias("value")]
    if "key" in messages.columns:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    out = messages.select(*cols)
    if bootstrap_servers and topic:
        (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
         .options(**PRODUCER_OPTIONS).options(**(options or {})).save())
    elif folder:
        out.write.mode("append").json(folder)
    else:
        raise ValueError("publish needs a broker and topic, or a folder")
