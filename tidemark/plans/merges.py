"""Backfills and keyed merges into the stored target.

The incoming side of every merge is one enriched row per user (the user's
newest valid event); the merge itself is one union-and-reduce per key (see
`tidemark.operators.merge`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.enrich import enrich
from tidemark.operators.envelope import chosen_image, decode, rejection_reason, valid_changes
from tidemark.operators.latest import latest_by_key
from tidemark.operators.merge import guarded_upsert, merge_outcomes, upsert_by_key
from tidemark.plans.current_state import topic_enriched
from tidemark.plans.topic_sql import (
    REASON_SQL,
    TOPIC_LATEST_CTE,
    decode_sql,
    enriched_sql,
)
from tidemark.schemas import IMAGE_FIELDS, TARGET_COLUMNS
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import partitions, write_table
from tidemark.sinks.staging import stage
from tidemark.sinks.target import TOPIC_RANK, ranked, read_target, user_target
from tidemark.sources import tables


# ---------------------------------------------------------------- archive

def archive_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows (exact repeats counted once) with the first reason that rejects them."""
    archive = tables.change_archive(spark, folder).distinct()
    return archive.withColumn("reason", rejection_reason(F.lit(False)))


def archive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid archive rows as flat changes: seq, op, timestamp_ms, image fields, is_deleted.

    Repeated export rows are not removed here: keep-latest is idempotent.
    """
    archive = tables.change_archive(spark, folder)
    valid = archive.filter(rejection_reason(F.lit(False)).isNull())
    image = chosen_image()
    return valid.select("seq", "op", "timestamp_ms", *[image[f].alias(f) for f in IMAGE_FIELDS],
                        (F.col("op") == "d").alias("is_deleted"))


def archive_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_key(archive_changes(spark, folder), "user_id", ("timestamp_ms", "seq"))


def latest_by_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid archive version per user as one whole row (aggregate form of keep-latest)."""
    latest = archive_latest(spark, folder)
    return latest.select("user_id", "name", "email", "country_code", "is_deleted",
                         F.timestamp_millis("timestamp_ms").alias("updated_at"), "seq")


ARCHIVE_LATEST_CTE = f"""
  archive AS (SELECT DISTINCT *, false AS is_malformed FROM change_archive),
  archive_routed AS (SELECT *, {REASON_SQL} AS reason FROM archive),
  archive_valid AS (
    SELECT seq, op, timestamp_ms,
           CASE WHEN op = 'd' THEN "before".user_id ELSE "after".user_id END AS user_id,
           CASE WHEN op = 'd' THEN "before".name ELSE "after".name END AS name,
           CASE WHEN op = 'd' THEN "before".email ELSE "after".email END AS email,
           CASE WHEN op = 'd' THEN "before".country_code ELSE "after".country_code END AS country_code,
           op = 'd' AS is_deleted
    FROM archive_routed WHERE reason IS NULL),
  archive_latest AS (
    SELECT * FROM archive_valid
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, seq DESC) = 1),
  archive_enriched AS ({enriched_sql('archive_latest')})"""

LATEST_BY_AGGREGATE_SQL = "WITH " + ARCHIVE_LATEST_CTE + """
SELECT user_id, name, email, country_code, is_deleted,
       timezone('UTC', make_timestamp(timestamp_ms * 1000)) AS updated_at, seq
FROM archive_latest"""


def archive_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(archive_latest(spark, folder), tables.country_dimension(spark, folder))


def run_archive_backfill(spark: SparkSession, folder: str, target_root: str, rejects_path: str) -> DataFrame:
    """Rebuild the enriched target from the archive, and keep the rejected rows with their reason.

    Every run adds a version under `target_root` that replaces the one before, of which no file is
    deleted; rejects are written to a new folder for later repair.
    """
    version = f"{target_root}/version={max(partitions(spark, target_root), default=-1) + 1}"
    write_table(archive_enriched(spark, folder), version)
    rejects = archive_routed(spark, folder).filter(F.col("reason").isNotNull())
    write_table(rejects, rejects_path)
    return spark.read.parquet(version)


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched user table rebuilt from the decoded change archive in one batch."""
    run = run_folder(spark, "archive-backfill")
    return run_archive_backfill(spark, folder, f"{run}/target", f"{run}/rejects")


ARCHIVE_BACKFILL_SQL = "WITH " + ARCHIVE_LATEST_CTE + "\nSELECT * FROM archive_enriched"


# ---------------------------------------------------------------- merges into users_current

def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_target(spark, folder).select(*TARGET_COLUMNS)


def guarded_archive_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Version-guarded upsert of the archive's newest rows into the stored target."""
    merged = guarded_upsert(_stored(spark, folder), archive_enriched(spark, folder))
    return stage(spark, merged, "guarded-upsert")


def _guarded_sql(incoming: str) -> str:
    return f"""
  merge_input AS (
    SELECT *, 0 AS side FROM users_current UNION ALL BY NAME SELECT *, 1 AS side FROM {incoming}),
  merged AS (
    SELECT * FROM merge_input
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, side DESC) = 1)"""


_TARGET_COLS_SQL = ", ".join(TARGET_COLUMNS)

GUARDED_UPSERT_SQL = "WITH " + ARCHIVE_LATEST_CTE + "," + _guarded_sql("archive_enriched") + \
    f"\nSELECT {_TARGET_COLS_SQL} FROM merged"


def upsert_topic_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key upsert of the topic's newest rows with no version check."""
    merged = upsert_by_key(_stored(spark, folder), topic_enriched(spark, folder))
    return stage(spark, merged, "upsert-by-key")


UPSERT_BY_KEY_SQL = "WITH " + TOPIC_LATEST_CTE + f""",
  merge_input AS (
    SELECT *, 0 AS side FROM users_current UNION ALL BY NAME SELECT *, 1 AS side FROM enriched)
SELECT {_TARGET_COLS_SQL} FROM merge_input
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY side DESC) = 1"""


def topic_merge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What a guarded upsert of the topic's newest rows does to each user."""
    return merge_outcomes(_stored(spark, folder), topic_enriched(spark, folder))


MERGE_OUTCOMES_SQL = "WITH " + TOPIC_LATEST_CTE + """
SELECT coalesce(t.user_id, i.user_id) AS user_id,
       CASE WHEN i.user_id IS NULL THEN 'untouched' WHEN t.user_id IS NULL THEN 'inserted'
            WHEN i.updated_at > t.updated_at THEN 'newer' WHEN i.updated_at = t.updated_at THEN 'tied'
            ELSE 'stale' END AS outcome,
       t.updated_at AS stored_at, i.updated_at AS incoming_at
FROM users_current t FULL OUTER JOIN enriched i ON t.user_id = i.user_id"""


def topic_into_target(spark: SparkSession, folder: str) -> DataFrame:
    """The stored target after a guarded upsert of each user's newest topic event (batch form)."""
    return guarded_upsert(_stored(spark, folder), topic_enriched(spark, folder))


TOPIC_INTO_TARGET_SQL = "WITH " + TOPIC_LATEST_CTE + "," + _guarded_sql("enriched") + \
    f"\nSELECT {_TARGET_COLS_SQL} FROM merged"


def idempotent_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the same batch twice with the guarded upsert; the table equals one application."""
    table = user_target(spark, run_folder(spark, "replay"), _stored(spark, folder))
    batch = stage(spark, ranked(topic_enriched(spark, folder), TOPIC_RANK), "replayed-batch")
    for number in (0, 1):
        table.append(batch, number)
        table.merge()
    return read_target(table)


DEFAULT_SINCE = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def changes_since(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Target rows the topic changed after `since`, as an incremental feed (tombstones included).

    A topic row ends up in the target when no stored row is newer (the >=
    guard).  Only incoming rows newer than `since` can qualify, so they are
    filtered first and meet just the stored keys and versions, not the whole
    stored rows.
    """
    since_lit = F.lit(since.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    incoming = topic_enriched(spark, folder).filter(F.col("updated_at") > since_lit)
    stored = tables.stored_target(spark, folder).select("user_id", F.col("updated_at").alias("_stored_at"))
    joined = incoming.join(stored, "user_id", "left")
    applied = joined.filter(F.col("_stored_at").isNull() | (F.col("updated_at") >= F.col("_stored_at")))
    return applied.select(*TARGET_COLUMNS)


CHANGES_SINCE_SQL = "WITH " + TOPIC_LATEST_CTE + "," + _guarded_sql("enriched") + f"""
SELECT {_TARGET_COLS_SQL} FROM merged WHERE side = 1 AND updated_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'"""


# ---------------------------------------------------------------- archive then topic

def backfill_then_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Final target of: stored rows, then the archive backfill, then the topic, each version-guarded.

    On equal versions the topic beats the archive, which beats the stored row.
    """
    stored = _stored(spark, folder).withColumn("_source_rank", F.lit(0))
    archive = archive_enriched(spark, folder).withColumn("_source_rank", F.lit(1))
    topic = topic_enriched(spark, folder).withColumn("_source_rank", F.lit(2))
    cols = (*TARGET_COLUMNS, "_source_rank")
    after_archive = guarded_upsert(stored, archive, tie_breaks=("_source_rank",), columns=cols)
    return guarded_upsert(after_archive, topic, tie_breaks=("_source_rank",), columns=cols).select(*TARGET_COLUMNS)


BACKFILL_THEN_STREAM_SQL = "WITH " + TOPIC_LATEST_CTE + "," + ARCHIVE_LATEST_CTE + f""",
  candidates AS (
    SELECT *, 0 AS rank FROM users_current
    UNION ALL BY NAME SELECT *, 1 AS rank FROM archive_enriched
    UNION ALL BY NAME SELECT *, 2 AS rank FROM enriched)
SELECT {_TARGET_COLS_SQL} FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, rank DESC) = 1"""


# ---------------------------------------------------------------- daily batches

def daily_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and arrival day: the day's enriched incoming row and what the day's guarded merge does with it.

    Per user and arrival day the day's batch holds the newest valid event.  A
    guarded merge keeps, per user, the greatest version seen so far, so the
    day's row is applied exactly when its version is >= the greatest of the
    stored version and all earlier days' rows.  That turns the sequence of
    daily merges into window functions over (user, day) rows, computed in one
    pass instead of one full-table rewrite per day.

    Columns: the nine target columns, `day`, `_applied`, `_inserted` (first
    row of a user the stored target lacks) and `_tomb_delta` (change in the
    tombstone count when the row is applied).
    """
    topic = tables.change_topic(spark, folder)
    changes = valid_changes(topic, extra=("arrived_at",)).withColumn("day", utc_day("arrived_at")).drop("arrived_at")
    per_day = latest_by_key(changes, ("user_id", "day"), ("timestamp_ms", "msg_offset"))
    incoming = enrich(per_day, tables.country_dimension(spark, folder), carry=("day",))
    stored = tables.stored_target(spark, folder).select(
        "user_id", F.unix_micros("updated_at").alias("_stored_us"),
        F.coalesce("is_deleted", F.lit(False)).alias("_stored_tomb"), F.lit(True).alias("_stored"))
    rows = incoming.join(stored, "user_id", "left").withColumn("_us", F.unix_micros("updated_at"))
    w = Window.partitionBy("user_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.greatest(F.max("_us").over(before), F.col("_stored_us"))
    rows = rows.withColumn("_applied", prior_max.isNull() | (F.col("_us") >= prior_max))
    tomb = F.coalesce("is_deleted", F.lit(False)).cast("int")
    applied_w = Window.partitionBy("user_id", "_applied").orderBy("day")
    prev_tomb = F.lag(tomb).over(applied_w)
    return rows.select(
        *TARGET_COLUMNS, "day", "_applied",
        (F.col("_applied") & (F.row_number().over(applied_w) == 1) & F.col("_stored").isNull()).alias("_inserted"),
        F.when(F.col("_applied"), tomb - F.coalesce(prev_tomb, F.col("_stored_tomb").cast("int"), F.lit(0)))
        .otherwise(F.lit(0)).alias("_tomb_delta"),
    )


def daily_report(spark: SparkSession, folder: str, decisions: DataFrame) -> DataFrame:
    """Per arrival day: users applied and stale, then target rows and tombstones after the day's merge.

    The per-day counts are small (one row per day), so the running sums over
    days run in a single task on a bounded input.
    """
    topic = tables.change_topic(spark, folder)
    per_day = decisions.groupBy("day").agg(
        F.count(F.when(F.col("_applied"), 1)).alias("applied"),
        F.count(F.when(~F.col("_applied"), 1)).alias("stale"),
        F.count(F.when(F.col("_inserted"), 1)).alias("_inserts"),
        F.sum("_tomb_delta").alias("_tomb_delta"))
    days = topic.select(utc_day("arrived_at").alias("day")).distinct()
    base = tables.stored_target(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_deleted"), 1)).alias("t"))
    report = days.join(per_day, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return report.select(
        "day",
        F.coalesce("applied", F.lit(0)).cast("long").alias("applied"),
        F.coalesce("stale", F.lit(0)).cast("long").alias("stale"),
        (F.sum(F.coalesce("_inserts", F.lit(0))).over(running) + base.select("n").scalar()).cast("long")
        .alias("target_rows"),
        (F.sum(F.coalesce("_tomb_delta", F.lit(0))).over(running) + base.select("t").scalar()).cast("long")
        .alias("tombstones"),
    )


def daily_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of applying the topic to the stored target one arrival day at a time (no writes)."""
    return daily_report(spark, folder, daily_decisions(spark, folder))


def incremental_daily_merge(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Apply the topic to the stored target one arrival day at a time, and report each day's merge.

    Every day is a batch of the target's changes, numbered by `day_number`, so
    the target after day d is the one read up to d.  All days are written
    together, since what each of them does is known from one pass
    (`daily_decisions`).  The report is computed from the written changes.
    """
    table = user_target(spark, target_root or run_folder(spark, "daily-target"), tables.stored_target(spark, folder))
    table.append(daily_decisions(spark, folder).select(
        "*", day_number(F.col("day")).alias("_batch"), F.lit(TOPIC_RANK).alias("_rank"), day_number(F.col("day")).alias("_seq")))
    return daily_report(spark, folder, table.changes())


def day_number(day: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(day).cast("long")


# ---------------------------------------------------------------- dead letters

def dead_letter_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters judged under today's rules: dl_id, reason, user_id, and the decoded event."""
    log = tables.dead_letter_log(spark, folder)
    decoded = decode(log, value="raw", keep=("dl_id", "raw", "attempts", "failed_at"))
    return decoded.select(
        "dl_id", "raw", "attempts", "failed_at", "op", "timestamp_ms",
        rejection_reason().alias("reason"),
        F.when(~F.col("is_malformed"), chosen_image()["user_id"]).alias("user_id"),
        *[chosen_image()[f].alias(f"_{f}") for f in IMAGE_FIELDS if f != "user_id"],
    )


def dead_letter_outcomes(spark: SparkSession, folder: str,
                         judged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, applied target rows): each dead letter's new reason and outcome, and the rows to upsert."""
    judged = dead_letter_judged(spark, folder) if judged is None else judged
    valid = judged.filter(F.col("reason").isNull()).select(
        "user_id", "dl_id", "op", "timestamp_ms", F.col("_name").alias("name"), F.col("_email").alias("email"),
        F.col("_country_code").alias("country_code"), (F.col("op") == "d").alias("is_deleted"))
    winners = latest_by_key(valid, "user_id", ("timestamp_ms", "dl_id"))
    enriched = enrich(winners, tables.country_dimension(spark, folder), carry=("dl_id",))
    stored = tables.stored_target(spark, folder).select("user_id", F.col("updated_at").alias("_stored_at"))
    applied = enriched.join(stored, "user_id", "left").filter(
        F.col("_stored_at").isNull() | (F.col("updated_at") >= F.col("_stored_at")))
    report = judged.join(applied.select("dl_id", F.lit(True).alias("_applied")), "dl_id", "left").select(
        "dl_id", "reason", "user_id",
        F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_applied"), "applied")
        .otherwise("stale").alias("outcome"))
    return report, applied.select(*TARGET_COLUMNS)


def dead_letter_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters that today's rules still reject, per reason and week of failure, to size repair work.

    `attempts` adds up the known delivery attempts; `attempts_unknown` counts
    the letters without a figure.  Weeks start on Monday, in UTC.
    """
    rejected = dead_letter_judged(spark, folder).filter(F.col("reason").isNotNull())
    return rejected.groupBy("reason", F.date_trunc("week", "failed_at").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.count(F.when(F.col("attempts").isNull(), 1)).alias("attempts_unknown"))


DEAD_LETTER_BACKLOG_SQL = f"""
WITH decoded AS ({decode_sql('dead_letter_log', 'raw')}), judged AS (SELECT *, {REASON_SQL} AS today FROM decoded)
SELECT today AS reason, CAST(date_trunc('week', timezone('UTC', failed_at)) AS DATE) AS week_start,
       count(*) AS dead_letters, coalesce(sum(attempts), 0) AS attempts,
       count(*) FILTER (WHERE attempts IS NULL) AS attempts_unknown
FROM judged WHERE today IS NOT NULL GROUP BY 1, 2"""


def dead_letter_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Re-check earlier dead letters, upsert the now-valid ones, and rewrite the still-rejected ones.

    Applied rows are merged into the target; still-rejected rows are
    written with their new reason and one more attempt.
    """
    judged = stage(spark, dead_letter_judged(spark, folder), "dead-letters-judged")
    report, applied = dead_letter_outcomes(spark, folder, judged)
    run = run_folder(spark, "dead-letter-reprocess")
    target = user_target(spark, f"{run}/target", _stored(spark, folder))
    target.append(ranked(applied, TOPIC_RANK), 0)
    target.merge()
    still_rejected = judged.filter(F.col("reason").isNotNull()).select(
        "dl_id", "raw", "reason", "failed_at", (F.coalesce("attempts", F.lit(0)) + 1).alias("attempts"))
    write_table(still_rejected, f"{run}/dead_letters")
    return report


DEAD_LETTER_REPROCESS_SQL = f"""
WITH decoded AS ({decode_sql('(SELECT dl_id, raw FROM dead_letter_log)', 'raw')}),
  judged AS (
    SELECT *, {REASON_SQL} AS reason,
           CASE WHEN NOT is_malformed THEN (CASE WHEN op = 'd' THEN "before".user_id ELSE "after".user_id END) END
             AS user_id
    FROM decoded),
  winners AS (
    SELECT * FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, dl_id DESC) = 1),
  applied AS (
    SELECT w.dl_id FROM winners w LEFT JOIN users_current u ON w.user_id = u.user_id
    WHERE u.user_id IS NULL OR timezone('UTC', make_timestamp(w.timestamp_ms * 1000)) >= u.updated_at)
SELECT j.dl_id, j.reason, j.user_id,
       CASE WHEN j.reason IS NOT NULL THEN 'rejected' WHEN a.dl_id IS NOT NULL THEN 'applied' ELSE 'stale' END
         AS outcome
FROM judged j LEFT JOIN applied a ON j.dl_id = a.dl_id"""

