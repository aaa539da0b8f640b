"""The main batch job: current enriched state of every user from the change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import enrich
from tidemark.operators.envelope import decode, flatten, route, valid_changes
from tidemark.operators.latest import latest_by_key
from tidemark.plans.topic_sql import TOPIC_LATEST_CTE
from tidemark.session import run_folder, use_utc
from tidemark.sinks.keyed_table import write_table
from tidemark.sources import tables


def topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's newest valid event in the change topic, as a flat row.

    Columns: user_id, msg_offset, op, timestamp_ms, name, email, country_code,
    is_deleted.  Ties on event time go to the later arrival (greater offset).
    """
    changes = valid_changes(tables.change_topic(spark, folder))
    return latest_by_key(changes, "user_id", ("timestamp_ms", "msg_offset"))


def topic_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched target rows built from the topic alone (no prior target)."""
    return enrich(topic_latest(spark, folder), tables.country_dimension(spark, folder))


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, DataFrame]:
    """Expose the job's stages as SQL views: changes, latest rows, dimension and enriched rows.

    `users_changes` holds every decoded message as a flat change with its
    rejection reason (NULL when valid); `users_latest` each user's newest
    valid change; `country_dim` the dimension; `users_enriched` the target
    rows.  Each view is a lazy plan, so SQL over them is optimized as one
    query.
    """
    topic = tables.change_topic(spark, folder)
    changes = flatten(route(decode(topic, keep=("msg_offset", "value"))), keep=("msg_offset", "op", "reason"))
    views = {
        f"{prefix}users_changes": changes,
        f"{prefix}users_latest": topic_latest(spark, folder),
        f"{prefix}country_dim": tables.country_dimension(spark, folder),
        f"{prefix}users_enriched": topic_enriched(spark, folder),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def cdc_batch_job(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Current enriched state of every user from the whole change topic.

    Valid events only; redelivered copies count once; per user the event with
    the greatest event time wins, ties to the later arrival.  Tombstones are
    kept.  The stages are exposed as SQL views (`register_views`), and the
    enriched rows are written as the keyed target table (to `target_path`, or
    a fresh folder under the checkpoint root) and read back.
    """
    use_utc(spark)
    enriched = register_views(spark, folder)["users_enriched"]
    path = target_path or run_folder(spark, "users_enriched")
    write_table(enriched, path)
    return spark.read.parquet(path)


CDC_BATCH_JOB_SQL = "WITH " + TOPIC_LATEST_CTE + "\nSELECT * FROM enriched"


def latest_by_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's newest valid change as one flat row, tombstones included."""
    use_utc(spark)
    latest = topic_latest(spark, folder)
    return latest.select(
        "user_id", "name", "email", "country_code", "is_deleted",
        F.timestamp_millis("timestamp_ms").alias("updated_at"), "msg_offset",
    )


LATEST_BY_KEY_SQL = "WITH " + TOPIC_LATEST_CTE + """
SELECT user_id, name, email, country_code, is_deleted,
       timezone('UTC', make_timestamp(timestamp_ms * 1000)) AS updated_at, msg_offset
FROM latest"""
