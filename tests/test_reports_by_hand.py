"""Reports over small made-up tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import START_MS, envelope, image, instant, normalize_rows, topic_rows, write_tables

from tidemark.plans import history, merges, state_reports, target_reports, topic_reports


def _at(seconds: float) -> dt.datetime:
    return instant(START_MS + int(1000 * seconds)).replace(tzinfo=None)


def _event(op, seconds, before=None, after=None) -> str:
    return envelope(op, START_MS + 1000 * seconds, before=before, after=after)


def _stored(user_id, seconds=0.0, name=None, email=None, country_code=None):
    return (user_id, name, email, None, country_code, None, None, None, instant(START_MS + int(1000 * seconds)))


@pytest.fixture(scope="module")
def feed(spark):
    """User 1 is renamed, deleted by a message that comes late, deleted again (delivered twice), made anew at
    that same instant, and takes over user 2's record; one message is not JSON."""
    old, new = image(1, "Ann", None, "DE"), image(1, "ann", None, "DE")
    rows = topic_rows([_event("c", 0, after=old), _event("u", 30, old, new), _event("d", 20, before=old),
                       _event("d", 40, before=new), _event("c", 40, after=image(1, "Ann B")), "not json",
                       _event("u", 50, image(2), image(1, "Bo", "bo@company.com", "IN"))])
    rows[1] = (*rows[1][:2], "1", *rows[1][3:])
    return write_tables(spark, topic=[*rows, rows[3]])


def test_history_orders_by_event_time_then_offset(spark, feed):
    got = [tuple(r) for r in history.user_history_scd2(spark, feed).orderBy("version").collect()]
    assert got == [
        (1, 1, 100, "Ann", None, "DE", False, _at(0), _at(20), False),
        (1, 2, 102, "Ann", None, "DE", True, _at(20), _at(30), False),
        (1, 3, 101, "ann", None, "DE", False, _at(30), _at(40), False),
        (1, 4, 103, "ann", None, "DE", True, _at(40), _at(40), False),
        (1, 5, 104, "Ann B", None, None, False, _at(40), _at(50), False),
        (1, 6, 106, "Bo", "bo@company.com", "IN", False, _at(50), None, True)]


def test_late_event_trails_the_newest_before_it(spark, feed):
    got = [tuple(r) for r in history.out_of_order_events(spark, feed).collect()]
    assert got == [(102, 1, START_MS + 20_000, START_MS + 30_000, 10_000)]


def test_only_a_create_right_after_a_delete_revives(spark, feed):
    got = history.revived_users(spark, feed).collect()
    assert [(r.msg_offset, r.user_id, r.deleted_at, r.revived_at) for r in got] == [(104, 1, _at(40), _at(40))]


def test_changed_fields_count_case_and_skip_key_changes(spark, feed):
    assert [tuple(r) for r in topic_reports.changed_fields(spark, feed).collect()] == [(101, 1, True, False, False)]


def test_summary_counts_a_copy_once_and_apart(spark, feed):
    assert [tuple(r) for r in topic_reports.user_change_summary(spark, feed).collect()] == [
        (1, 6, 2, 2, 2, _at(0), _at(50), 1)]


def test_partitions_count_copies_and_messages(spark, feed):
    assert normalize_rows(topic_reports.partition_progress(spark, feed).collect()) == [
        (0, 4, 3, 100, 106, _at(6), 3), (1, 2, 2, 101, 104, _at(4), 1), (2, 2, 2, 102, 105, _at(5), 2)]


def test_producers_share_of_rejected_messages(spark, feed):
    assert normalize_rows(topic_reports.producer_reject_rates(spark, feed).collect()) == [("test", 7, 1, round(1 / 7, 9))]


@pytest.mark.parametrize(("seconds", "row"), [
    (19, (1, "Ann", None, None, "DE", "Germany", False, False, _at(0))),
    (20, (1, "Ann", None, None, "DE", "Germany", False, True, _at(20))),
    (50, (1, "Bo", "bo@company.com", "company.com", "IN", "India", True, False, _at(50)))])
def test_snapshot_as_of_an_instant(spark, feed, seconds, row):
    as_of = instant(START_MS + 1000 * seconds)
    assert [tuple(r) for r in state_reports.point_in_time_snapshot(spark, feed, as_of).collect()] == [row]


def test_changes_since_an_instant(spark):
    """User 1 ties with its stored row and wins, 2 loses, 3 changed at the instant itself, 4 was deleted after it."""
    folder = write_tables(
        spark, users=[_stored(1, 50, "old"), _stored(2, 60, "newer"), _stored(5, 70, "untouched")],
        topic=topic_rows([_event("u", 50, after=image(1, "new")), _event("u", 55, after=image(2, "late")),
                          _event("c", 40, after=image(3)), _event("d", 41, before=image(4, "gone"))]))
    got = merges.changes_since(spark, folder, instant(START_MS + 40_000))
    assert sorted((r.user_id, r.name, r.is_deleted) for r in got.collect()) == [(1, "new", False), (4, "gone", True)]


def test_dead_letters_are_judged_anew(spark):
    letters = [_event("c", 5, after=image(1)), _event("u", 10, after=image(1)), _event("u", 10, after=image(1)), "{}",
               '{"op": "c", "after": {"user_id": 2}}', f" {_event('c', 0, after=image(6))}\n", "{"]
    folder = write_tables(spark, users=[_stored(1, 10)],
                          dead_letters=[(i, raw, "malformed", instant(START_MS), 1) for i, raw in enumerate(letters, 1)])
    assert sorted(tuple(r) for r in merges.dead_letter_reprocess(spark, folder).collect()) == [
        (1, None, 1, "stale"), (2, None, 1, "stale"), (3, None, 1, "applied"), (4, "missing_op", None, "rejected"),
        (5, "missing_ts", 2, "rejected"), (6, None, 6, "applied"), (7, "malformed", None, "rejected")]


def test_local_time_follows_daylight_saving(spark):
    winter, summer = dt.datetime(2025, 1, 15, 12), dt.datetime(2025, 7, 15, 12)
    users = [(*_stored(i, country_code=code)[:-1], at.replace(tzinfo=dt.timezone.utc))
             for i, (code, at) in enumerate([("US", winter), ("US", summer), ("IN", summer), ("us", summer), (None, summer)])]
    got = target_reports.country_locale_enrichment(spark, write_tables(spark, users=users)).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [
        (0, "US", "USD", "America/New_York", winter.replace(hour=7)), (1, "US", "USD", "America/New_York", summer.replace(hour=8)),
        (2, "IN", "INR", "Asia/Kolkata", summer.replace(hour=17, minute=30)), (3, "us", None, None, None), (4, None, None, None, None)]


def test_lengths_are_code_points_and_white_space_is_missing(spark):
    folder = write_tables(spark, users=[_stored(1, name=" \t\n", email="a@@b"), _stored(2, name="e\u0301😀", email=""), _stored(3)])
    assert sorted(tuple(r) for r in target_reports.data_quality_flags(spark, folder).collect()) == [
        (1, True, False, 3, 4, 2), (2, False, True, 3, 0, 0), (3, True, True, None, None, 0)]


def test_stale_is_strictly_older_than_the_limit(spark):
    month = 30 * 86_400
    folder = write_tables(spark, users=[_stored(1, -month), _stored(2, -month - 0.001), _stored(3, 0.001), _stored(4)])
    got = target_reports.stale_event_flag(spark, folder, instant(START_MS), 30)
    assert sorted((r.user_id, r.age_days, r.is_stale) for r in got.collect()) == [
        (1, 30, False), (2, 30, True), (3, -1, False), (4, 0, False)]
