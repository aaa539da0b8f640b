"""Reports over the current enriched state derived from the change topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import enrich, lookup
from tidemark.operators.envelope import valid_changes
from tidemark.operators.latest import latest_by_key
from tidemark.plans.current_state import topic_enriched, topic_latest
from tidemark.plans.topic_sql import TOPIC_LATEST_CTE, TOPIC_ROUTED_CTE, enriched_sql
from tidemark.sources import tables


def _live(spark: SparkSession, folder: str) -> DataFrame:
    # The soft-delete filter runs after keep-latest: filtering earlier would
    # let an older version of a deleted user win again.
    return topic_enriched(spark, folder).filter(~F.col("is_deleted"))


def active_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Live users per country name (unmatched codes form one NULL group), with the corporate share."""
    live = _live(spark, folder)
    counts = live.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("is_corporate"), 1)).alias("corporate"))
    return counts.select("country_name", "users", "corporate",
                         (F.col("corporate") / F.col("users")).alias("corporate_share"))


ACTIVE_USERS_BY_COUNTRY_SQL = "WITH " + TOPIC_LATEST_CTE + """
SELECT country_name, count(*) AS users, count(*) FILTER (WHERE is_corporate) AS corporate,
       count(*) FILTER (WHERE is_corporate) / count(*) AS corporate_share
FROM enriched WHERE NOT is_deleted GROUP BY country_name"""


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live users per exact email domain, with the domain's kind from the reference list.

    Users are counted per domain first; only the (much smaller) per-domain
    counts meet the domain list.
    """
    live = _live(spark, folder)
    counts = live.groupBy("email_domain").agg(F.count(F.lit(1)).alias("users"))
    kinds = tables.email_domain_kinds(spark, folder).select(F.col("domain").alias("email_domain"), "kind")
    return lookup(counts, kinds, "email_domain", ("kind",)).select("email_domain", "kind", "users")


EMAIL_DOMAIN_COUNTS_SQL = "WITH " + TOPIC_LATEST_CTE + """
SELECT e.email_domain, d.kind, count(*) AS users
FROM enriched e LEFT JOIN email_domains d ON e.email_domain = d.domain
WHERE NOT e.is_deleted GROUP BY e.email_domain, d.kind"""


def tombstone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose current state is a soft delete, with the deleted image and the deletion time."""
    latest = topic_latest(spark, folder).filter(F.col("is_deleted"))
    return latest.select("user_id", "name", "email", "country_code",
                         F.timestamp_millis("timestamp_ms").alias("deleted_at"))


TOMBSTONE_REPORT_SQL = "WITH " + TOPIC_LATEST_CTE + """
SELECT user_id, name, email, country_code, updated_at AS deleted_at FROM enriched WHERE is_deleted"""

DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def point_in_time_snapshot(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Enriched state of every user as of an instant: only events with event time at or before it count.

    The event-time bound is a plain filter below keep-latest, so it is
    applied while scanning and before any shuffle.
    """
    as_of_ms = int(as_of.astimezone(dt.timezone.utc).timestamp() * 1000)
    changes = valid_changes(tables.change_topic(spark, folder)).filter(F.col("timestamp_ms") <= F.lit(as_of_ms))
    latest = latest_by_key(changes, "user_id", ("timestamp_ms", "msg_offset"))
    return enrich(latest, tables.country_dimension(spark, folder))


POINT_IN_TIME_SNAPSHOT_SQL = "WITH " + TOPIC_ROUTED_CTE + """,
  latest AS (
    SELECT * FROM valid_events WHERE timestamp_ms <= 1773619200000
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, msg_offset DESC) = 1)
""" + enriched_sql("latest")
