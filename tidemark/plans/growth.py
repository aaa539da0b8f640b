"""Live users per country at the end of every day, with those gained and lost since the day before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.enrich import lookup
from tidemark.operators.latest import latest_by_key
from tidemark.plans.merges import ARCHIVE_LATEST_CTE
from tidemark.plans.repairs import source_changes
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE, instant_sql
from tidemark.sources import tables

FIRST_DAY, LAST_DAY = dt.date(2025, 6, 1), dt.date(2026, 3, 29)


def daily_moves(changes: DataFrame, country_dim: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """`day, country_name, gained, lost`: users that came to or left a country on a day.

    Everything before `first_day` counts as one day, the one before it.  Each user's
    last change of a day is found first, so that no user has more rows than the period has days.
    """
    day = F.greatest(utc_day(F.timestamp_millis("timestamp_ms")), F.lit(first_day - dt.timedelta(1)))
    dated = changes.select("user_id", day.alias("day"), "timestamp_ms", "_rank", "_seq", "is_deleted", "country_code").filter(F.col("day") <= F.lit(last_day))
    ends = lookup(latest_by_key(dated, ("user_id", "day"), ("timestamp_ms", "_rank", "_seq")), country_dim, "country_code", ("country_name",))
    home = F.when(~F.col("is_deleted"), F.struct("country_name"))  # NULL for a user who isn't live
    moves = ends.select("day", home.alias("_to"), F.lag(home).over(Window.partitionBy("user_id").orderBy("day")).alias("_from")).filter(
        ~F.col("_to").eqNullSafe(F.col("_from")))
    sides = moves.select("day", F.inline(F.array(F.struct(F.col("_to").alias("_home"), F.lit(1).alias("_gained"), F.lit(0).alias("_lost")),
                                                 F.struct(F.col("_from").alias("_home"), F.lit(0).alias("_gained"), F.lit(1).alias("_lost")))))
    return sides.filter(F.col("_home").isNotNull()).groupBy("day", F.col("_home.country_name").alias("country_name")).agg(
        F.sum("_gained").alias("gained"), F.sum("_lost").alias("lost"))


def live_users_by_day(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """One row per day and country with live users at that day's end or the day before's; unknown countries are one group."""
    moves = daily_moves(source_changes(spark, folder), tables.country_dimension(spark, folder), first_day, last_day)
    # one row per country and day from here on
    days = F.explode(F.sequence(F.lit(first_day - dt.timedelta(1)), F.lit(last_day))).alias("day")
    none = F.lit(0).cast("long")
    calendar = moves.select("country_name").distinct().select(days, "country_name", none.alias("gained"), none.alias("lost"))
    figures = moves.unionByName(calendar).groupBy("day", "country_name").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    so_far = Window.partitionBy("country_name").orderBy("day")
    live = figures.withColumn("live", F.sum(F.col("gained") - F.col("lost")).over(so_far))
    return live.filter((F.col("day") >= F.lit(first_day)) & ((F.col("live") > 0) | (F.col("lost") > 0))).select(
        "day", "country_name", "live", "gained", "lost")


LIVE_USERS_BY_DAY_SQL = "WITH " + TOPIC_ROUTED_CTE + "," + ARCHIVE_LATEST_CTE + f""",
  logged AS (
    SELECT user_id, country_code, is_deleted, timestamp_ms, 1 AS source, msg_offset AS position FROM valid_events
    UNION ALL SELECT user_id, country_code, is_deleted, timestamp_ms, 0, seq FROM archive_valid),
  versions AS (
    SELECT *, {instant_sql('timestamp_ms')} AS since,
           lead({instant_sql('timestamp_ms')}) OVER (PARTITION BY user_id ORDER BY timestamp_ms, source, position) AS until
    FROM logged),
  days AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}' - INTERVAL 1 DAY, DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day),
  live AS (
    SELECT day, user_id, coalesce(country_name, '?') AS country
    FROM days JOIN versions ON since < CAST(day + 1 AS TIMESTAMPTZ) AND (until IS NULL OR until >= CAST(day + 1 AS TIMESTAMPTZ))
    LEFT JOIN country_dim USING (country_code) WHERE NOT is_deleted),
  pairs AS (
    SELECT coalesce(t.day, y.day + 1) AS day, coalesce(t.country, y.country) AS country, t.user_id AS today, y.user_id AS yesterday
    FROM live t FULL JOIN live y ON t.user_id = y.user_id AND t.country = y.country AND t.day = y.day + 1)
SELECT day, nullif(country, '?') AS country_name, count(today) AS live, count(*) FILTER (yesterday IS NULL) AS gained,
       count(*) FILTER (today IS NULL) AS lost
FROM pairs WHERE day BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' GROUP BY ALL"""
