"""Builders of small table folders, the stored table folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile

import duckdb

from tidemark.schemas import TARGET_TYPE, TOPIC_TYPE

UTC = dt.timezone.utc

# 2025-02-11 08:30:00
START_MS = 1_739_262_600_000

COUNTRIES = [
    ("US", "United States", "USD", "America/New_York"),
    ("IN", "India", "INR", "Asia/Kolkata"),
    ("DE", "Germany", "EUR", "Europe/Berlin"),
    ("SG", "Singapore", "SGD", "Asia/Singapore"),
]
DOMAINS = [("contoso.com", "corporate"), ("inbox.test", "free"), ("tempbox.test", "disposable")]


def instant(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def envelope(op, ts, before=None, after=None, **extra) -> str:
    body = {"op": op, "timestamp_ms": ts}
    if before is not None:
        body["before"] = before
    if after is not None:
        body["after"] = after
    body.update(extra)
    return json.dumps(body)


def image(user_id, name=None, email=None, country_code=None) -> dict:
    return {"user_id": user_id, "name": name, "email": email, "country_code": country_code}


def topic_rows(values, start_offset: int = 100, arrived_ms: int = START_MS):
    """Topic rows from message texts, in arrival order (one offset and one second apart)."""
    rows = []
    for i, value in enumerate(values):
        rows.append((start_offset + i, i % 3, None, value, instant(arrived_ms + 1000 * i),
                     [{"key": "producer", "value": "test"}]))
    return rows


def write_tables(spark, topic=None, users=None, countries=COUNTRIES, domains=DOMAINS, archive=None,
                 dead_letters=None, files=None) -> str:
    """Write the given rows as a table folder and return its path."""
    folder = tempfile.mkdtemp(prefix="tidemark-tables-")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save("cdc_messages", topic or [], TOPIC_TYPE)
    save("users_current", users or [], TARGET_TYPE)
    save("country_dim", countries, "country_code string, country_name string, currency string, time_zone string")
    save("email_domains", domains, "domain string, kind string")
    img = "struct<user_id:bigint,name:string,email:string,country_code:string>"
    save("change_archive", archive or [], f"seq bigint, op string, before {img}, after {img}, timestamp_ms bigint")
    save("dead_letter_log", dead_letters or [],
         "dl_id bigint, raw string, reason string, failed_at timestamp, attempts int")
    save("event_files", files or [], "file_path string, body string, modified_at timestamp")
    return folder


# A made-up feed: user 8 is deleted before an older update arrives, user 7's newest change arrives 40 s
# behind the feed, and user 9 lives in a country that the dimension lacks.
SAMPLE_EVENTS = [
    envelope("c", START_MS, after=image(7, "Tomasz", "tomasz@inbox.test", "DE")),
    envelope("c", START_MS + 45_000, after=image(8, "Amara", "amara@inbox.test", "SG")),
    envelope("d", START_MS + 70_000, before=image(8, "Amara O.", None, "SG")),
    envelope("u", START_MS + 60_000, after=image(8, "Amara", "late@inbox.test", "US")),
    envelope("u", START_MS + 30_000, after=image(7, "Tomasz W.", "tw@company.com", "IN")),
    envelope("c", START_MS + 90_000, after=image(9, "Noor", "no-at-sign", "FR")),
]

SAMPLE_TARGET = [
    (7, "Tomasz W.", "tw@company.com", "company.com", "IN", "India", True, False, dt.datetime(2025, 2, 11, 8, 30, 30)),
    (8, "Amara O.", None, None, "SG", "Singapore", False, True, dt.datetime(2025, 2, 11, 8, 31, 10)),
    (9, "Noor", "no-at-sign", "no-at-sign", "FR", None, False, False, dt.datetime(2025, 2, 11, 8, 31, 30)),
]

TABLES = ("cdc_messages", "change_archive", "users_current", "dead_letter_log", "event_files",
          "country_dim", "email_domains")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = normalize_rows(df.collect())
    want = normalize_rows(duckdb_rows(folder, sql))
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
