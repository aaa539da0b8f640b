"""Reports and checks over the stored keyed target (`users_current`).

All of them are row-local projections, with at most a broadcast lookup into
a fixed-size reference table; only the key check of `conform_to_target`
shuffles, and then only keys and counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.email import email_domain, is_listed
from tidemark.functions.time import iso_weekday
from tidemark.operators.enrich import lookup
from tidemark.plans.topic_sql import corporate_sql, email_domain_sql
from tidemark.schemas import CORPORATE_DOMAINS, TARGET_TYPE
from tidemark.session import run_folder, use_utc
from tidemark.sinks.staging import stage
from tidemark.sinks.target import ranked, read_target, user_target
from tidemark.sources import tables

_EMAIL_DOMAIN = "substr(email, strpos(email, '@') + 1)"


def email_domains_of_users(spark: SparkSession, folder: str) -> DataFrame:
    """Email domain of every stored user, recomputed from the email."""
    users = tables.stored_target(spark, folder)
    return users.select("user_id", "email", email_domain("email").alias("email_domain"))


EMAIL_DOMAIN_SQL = f"SELECT user_id, email, {_EMAIL_DOMAIN} AS email_domain FROM users_current"


def corporate_flag(spark: SparkSession, folder: str, domains: tuple[str, ...] = CORPORATE_DOMAINS) -> DataFrame:
    """Corporate flag by exact domain match; the stored flag is ignored."""
    users = tables.stored_target(spark, folder).select("user_id", email_domain("email").alias("email_domain"))
    return users.select("user_id", "email_domain", is_listed("email_domain", domains).alias("is_corporate"))


CORPORATE_FLAG_SQL = f"""
SELECT user_id, {_EMAIL_DOMAIN} AS email_domain,
       coalesce({_EMAIL_DOMAIN} IN ('contoso.com', 'autodesk.com', 'company.com'), false) AS is_corporate
FROM users_current"""


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country name of every stored user by exact code; the stored name is ignored."""
    users = tables.stored_target(spark, folder).select("user_id", "country_code")
    dim = tables.country_dimension(spark, folder)
    return lookup(users, dim, "country_code", ("country_name",))


COUNTRY_LOOKUP_SQL = """
SELECT u.user_id, u.country_code, d.country_name
FROM users_current u LEFT JOIN country_dim d ON u.country_code = d.country_code"""


def disposable_email_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag users whose exact email domain is listed as disposable."""
    users = tables.stored_target(spark, folder).select("user_id", email_domain("email").alias("email_domain"))
    disposable = (tables.email_domain_kinds(spark, folder).filter(F.col("kind") == "disposable")
                  .select(F.col("domain").alias("email_domain"), F.lit(True).alias("listed")))
    flagged = lookup(users, disposable, "email_domain", ("listed",))
    return flagged.select("user_id", "email_domain", F.coalesce("listed", F.lit(False)).alias("is_disposable"))


DISPOSABLE_EMAIL_FLAG_SQL = f"""
SELECT u.user_id, {_EMAIL_DOMAIN} AS email_domain, d.domain IS NOT NULL AS is_disposable
FROM users_current u
LEFT JOIN (SELECT domain FROM email_domains WHERE kind = 'disposable') d ON {_EMAIL_DOMAIN} = d.domain"""


def country_locale_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Currency, time zone and local wall-clock update time of every stored user."""
    use_utc(spark)
    users = tables.stored_target(spark, folder).select("user_id", "country_code", "updated_at")
    dim = tables.country_dimension(spark, folder)
    joined = lookup(users, dim, "country_code", ("currency", "time_zone"))
    local = F.from_utc_timestamp(F.col("updated_at"), F.col("time_zone")).cast("timestamp_ntz")
    return joined.select("user_id", "country_code", "currency", "time_zone",
                         F.when(F.col("time_zone").isNotNull(), local).alias("local_updated_at"))


COUNTRY_LOCALE_ENRICHMENT_SQL = """
SELECT u.user_id, u.country_code, d.currency, d.time_zone,
       CASE WHEN d.time_zone IS NOT NULL THEN timezone(d.time_zone, u.updated_at) END AS local_updated_at
FROM users_current u LEFT JOIN country_dim d ON u.country_code = d.country_code"""


def updated_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """ISO weekday number and English name of each stored user's last change (UTC)."""
    use_utc(spark)
    users = tables.stored_target(spark, folder)
    return users.select("user_id", iso_weekday("updated_at").alias("day_of_week"),
                        F.date_format("updated_at", "EEEE").alias("day_name"))


UPDATED_DAY_OF_WEEK_SQL = """
SELECT user_id, CAST(isodow(timezone('UTC', updated_at)) AS INTEGER) AS day_of_week,
       dayname(timezone('UTC', updated_at)) AS day_name
FROM users_current"""


def _blank(c: str):
    # NULL, or only white space (Unicode-aware).
    return F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$")


def data_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value and length checks on each stored user's name and email."""
    users = tables.stored_target(spark, folder)
    at_signs = F.length("email") - F.length(F.regexp_replace("email", "@", ""))
    return users.select(
        "user_id",
        _blank("name").alias("name_missing"),
        _blank("email").alias("email_missing"),
        F.length("name").cast("int").alias("name_length"),
        F.length("email").cast("int").alias("email_length"),
        F.coalesce(at_signs, F.lit(0)).cast("int").alias("email_at_signs"),
    )


DATA_QUALITY_FLAGS_SQL = """
SELECT user_id,
       name IS NULL OR regexp_matches(name, '^\\s*$') AS name_missing,
       email IS NULL OR regexp_matches(email, '^\\s*$') AS email_missing,
       CAST(length(name) AS INTEGER) AS name_length,
       CAST(length(email) AS INTEGER) AS email_length,
       CAST(coalesce(length(email) - length(replace(email, '@', '')), 0) AS INTEGER) AS email_at_signs
FROM users_current"""

DEFAULT_STALE_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def stale_event_flag(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_STALE_AS_OF,
                     stale_days: int = 30) -> DataFrame:
    """Age in whole days of each stored user's last change, and whether it is older than `stale_days`."""
    use_utc(spark)
    users = tables.stored_target(spark, folder)
    as_of_lit = F.lit(as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    age_us = F.unix_micros(as_of_lit) - F.unix_micros("updated_at")
    limit = as_of_lit - F.make_dt_interval(F.lit(stale_days))
    return users.select("user_id", "updated_at", F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"),
                        (F.col("updated_at") < limit).alias("is_stale"))


STALE_EVENT_FLAG_SQL = """
SELECT user_id, updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(updated_at)) / 86400000000) AS INTEGER)
         AS age_days,
       updated_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 30 DAY AS is_stale
FROM users_current"""


def target_ordered_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored target, tombstones included, in ascending user id order."""
    return tables.stored_target(spark, folder).select(*TARGET_TYPE.fieldNames()).orderBy("user_id")


TARGET_ORDERED_SCAN_SQL = "SELECT * FROM users_current ORDER BY user_id"


def contract_violations(df: DataFrame) -> DataFrame:
    """Keys that break the target contract: NULL key, NULL version, or a key on more than one row.

    Only keys and counts are shuffled, after a partial aggregate, so a key
    repeated on a large share of the rows costs one row per task.
    """
    per_key = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("updated_at").isNull(), 1)).alias("null_versions"))
    return per_key.filter(F.col("user_id").isNull() | (F.col("rows") > 1) | (F.col("null_versions") > 0))


def conform(df: DataFrame) -> DataFrame:
    """Shape rows to the target contract, failing on a broken key or version.

    Columns come out in target order and type.  A column the writer omitted
    is added: the two flags default to false, others to NULL.  A stored NULL
    flag stays NULL.  A NULL key, a NULL version or a repeated key raises
    `ValueError` before any row is returned; the rows themselves are not
    shuffled.
    """
    present = set(df.columns)
    cols = []
    for field in TARGET_TYPE.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("is_corporate", "is_deleted"):
            cols.append(F.lit(False).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    shaped = df.select(*cols)
    broken = contract_violations(shaped).limit(5).collect()
    if broken:
        raise ValueError(f"target contract violated for keys {[r['user_id'] for r in broken]}")
    return shaped


def conform_to_target(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored rows, checked and shaped against the table contract, brought into the target at `root`.

    The target is created if absent, in a fresh folder if no `root` is given.
    """
    shaped = conform(tables.stored_target(spark, folder))
    target = user_target(spark, root or run_folder(spark, "conformed-target"))
    target.put_back(ranked(shaped), shaped.select("user_id"))
    return read_target(target)


def target_enrichment_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users with their derived columns brought up to today's dimension and rules.

    Versions and all other columns stay as stored, so the version guard treats
    later changes as before.  `is_refreshed` marks rows in which the email
    domain, country name or corporate flag changed.  The rows are written as a
    new table.
    """
    derived = ("email_domain", "country_name", "is_corporate")
    old = tables.stored_target(spark, folder).withColumnsRenamed({c: f"_{c}" for c in derived})
    fresh = lookup(old, tables.country_dimension(spark, folder), "country_code", ("country_name",))
    fresh = fresh.withColumn("email_domain", email_domain("email")).withColumn(
        "is_corporate", is_listed("email_domain", CORPORATE_DOMAINS))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in derived]
    refreshed = fresh.select(*TARGET_TYPE.fieldNames(), (~(same[0] & same[1] & same[2])).alias("is_refreshed"))
    return stage(spark, refreshed, "refreshed-target")


TARGET_ENRICHMENT_REFRESH_SQL = f"""
WITH fresh AS (
  SELECT u.* REPLACE ({email_domain_sql('u.email')} AS email_domain, d.country_name AS country_name,
                      {corporate_sql(email_domain_sql('u.email'))} AS is_corporate),
         u.email_domain AS old_domain, u.country_name AS old_country, u.is_corporate AS old_corporate
  FROM users_current u LEFT JOIN country_dim d ON u.country_code = d.country_code)
SELECT user_id, name, email, email_domain, country_code, country_name, is_corporate, is_deleted, updated_at,
       email_domain IS DISTINCT FROM old_domain OR country_name IS DISTINCT FROM old_country
         OR is_corporate IS DISTINCT FROM old_corporate AS is_refreshed
FROM fresh"""


CONFORM_TO_TARGET_SQL = """
SELECT user_id, name, email, email_domain, country_code, country_name, is_corporate, is_deleted, updated_at
FROM users_current"""
