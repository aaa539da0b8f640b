"""Closed days and the audit of a stopped stream, on events worked out by hand and cut into many micro-batches."""

from __future__ import annotations

import datetime as dt

from helpers import START_MS, assert_same_rows, data_folder, envelope, image, instant, topic_rows, write_tables
from pyspark.sql import functions as F

from tidemark.streaming import audit, days

DAY = days.DAY_MS
FIRST = START_MS - START_MS % DAY  # midnight of the first day


def test_days_close_once_however_the_stream_is_cut(spark):
    def event(op, ms):
        return envelope(op, ms, before=image(1), after=image(1))

    rows = topic_rows([
        event("c", FIRST), event("u", FIRST + DAY + 9_999), event("d", FIRST + 5), event("u", FIRST + DAY + 10_000),  # 103 closes the first day
        event("u", FIRST + 6), event("c", FIRST - 3 * DAY), "{broken", event("u", FIRST + 5 * DAY), event("u", FIRST + DAY), event("c", FIRST + 9 * DAY)])
    folder = write_tables(spark, topic=[*rows, rows[0]])
    first = dt.date(2025, 2, 11)
    want = [(first - dt.timedelta(3), 0, 0, 0, 1, 100), (first, 1, 0, 1, 1, 103), (first + dt.timedelta(1), 0, 2, 0, 1, 107),
            (first + dt.timedelta(5), 0, 1, 0, 0, 109)]
    for per_segment, segments in ((1, 1), (3, 1), (100, 10)):
        assert sorted(tuple(r) for r in days.closed_day_counts(spark, folder, per_segment, segments).collect()) == want


def test_closed_days_equal_their_sql(spark):
    folder = data_folder("odd")
    assert_same_rows(days.closed_day_counts(spark, folder, per_segment=4000, segments_per_batch=1), folder, days.CLOSED_DAY_COUNTS_SQL)


def test_audit_of_a_stopped_stream(spark):
    names = [(1, 5), (2, 5), (3, 5), (1, 9), (2, 1), (4, 5)]
    rows = topic_rows([envelope("u", START_MS + s, after=image(u)) for u, s in names])
    folder = write_tables(spark, topic=[*rows, rows[4]])
    got = audit.checkpoint_audit(spark, folder, stop_at=instant(START_MS + 2_500), work=f"{folder}/work")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "behind", 100, 103, 1), (2, "current", 101, 101, 1), (3, "current", 102, 102, 0), (4, "missing", None, 105, 1)]
    at_end = spark.read.parquet(f"{folder}/work/audit-at-end").collect()
    assert len(at_end) == 4 and {(r["status"], r["pending"]) for r in at_end} == {("current", 0)}


def test_both_audits_use_one_search_for_the_newest_events(spark, monkeypatch):
    found = spark.sparkContext.accumulator(0)
    topic_latest = audit.topic_latest

    def count(offset):
        found.add(1)
        return offset

    def counted_latest(*args):
        return topic_latest(*args).withColumn("msg_offset", F.udf(count, "long").asNondeterministic()("msg_offset"))

    monkeypatch.setattr(audit, "topic_latest", counted_latest)
    rows = topic_rows([envelope("u", START_MS, after=image(1)), None, "", envelope("u", START_MS, after=image(None)), envelope("d", START_MS, before=image(2))])
    folder = write_tables(spark, topic=[*rows, rows[4], rows[1]])
    got = audit.checkpoint_audit(spark, folder, stop_at=instant(START_MS + 2_500), work=f"{folder}/work")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "current", 100, 100, 0), (2, "missing", None, 104, 1)]
    assert spark.read.parquet(f"{folder}/work/audit-at-end").count() == found.value == 2
