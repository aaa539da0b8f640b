"""Enrichment of latest rows into the nine-column target shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.email import email_domain, is_listed
from tidemark.functions.time import event_instant
from tidemark.schemas import CORPORATE_DOMAINS, TARGET_COLUMNS

def lookup(df: DataFrame, dim: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Left lookup of `columns` from `dim` on identical `key` values.

    Every row of `df` is kept once (the dimension's key is unique).  NULL,
    unknown, lower-case or padded keys find nothing and get NULLs.  Columns of
    `df` keep their order and the looked-up columns follow.  The planner
    broadcasts `dim` if its size in bytes allows.
    """
    right = dim.select(F.col(key).alias("_dim_key"), *columns)
    joined = df.join(right, df[key] == right["_dim_key"], "left")
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in columns])


def enrich(latest: DataFrame, country_dim: DataFrame, corporate_domains: tuple[str, ...] = CORPORATE_DOMAINS,
           carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest change rows to target rows.

    Input columns: `user_id, name, email, country_code, is_deleted,
    timestamp_ms`; `carry` names further columns kept after the nine target
    columns, the rest are dropped.  Adds the email domain, the country name by
    exact code, the corporate flag (exact domain match, false for NULL) and
    `updated_at` as the UTC instant of the event time.
    """
    dim = country_dim.select("country_code", "country_name")
    with_domain = latest.select(
        "user_id", "name", "email", email_domain("email").alias("email_domain"), "country_code",
        "is_deleted", event_instant("timestamp_ms").alias("updated_at"), *carry,
    )
    named = lookup(with_domain, dim, "country_code", ("country_name",))
    return named.select(
        "user_id", "name", "email", "email_domain", "country_code", "country_name",
        is_listed("email_domain", corporate_domains).alias("is_corporate"),
        "is_deleted", "updated_at", *carry,
    ).select(*TARGET_COLUMNS, *carry)
