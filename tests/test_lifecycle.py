"""Growth, quiet users, rekeying, switchover and erasure on histories worked out by hand, and against their SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import START_MS, assert_same_rows, data_folder, envelope, image, instant, topic_rows, write_tables
from pyspark.sql import functions as F

from tidemark.functions.redact import redact_users
from tidemark.operators.envelope import decode
from tidemark.plans import erasure, growth, rekey, switchover
from tidemark.sources import tables
from tidemark.streaming import quiet

DAY = 86_400_000


def _plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", [
    (growth.live_users_by_day, growth.LIVE_USERS_BY_DAY_SQL), (switchover.switchover_report, switchover.SWITCHOVER_REPORT_SQL),
    (quiet.quiet_users, quiet.QUIET_USERS_SQL), (erasure.erase_deleted_users, erasure.ERASE_DELETED_USERS_SQL)])
def test_reports_equal_their_sql(spark, job, sql):
    folder = data_folder("odd")
    assert_same_rows(job(spark, folder), folder, sql)


def test_live_users_of_made_up_days(spark):
    def event(op, user, day, country):
        row = image(user, country_code=country)
        return envelope(op, START_MS + day * DAY, before=row, after=row)

    archive = [(1, "c", None, (1, None, None, "DE"), START_MS - 900 * DAY), (2, "c", None, (2, None, None, "xx"), START_MS + DAY)]
    folder = write_tables(spark, archive=archive, topic=topic_rows([
        event("u", 1, 1, "US"), event("d", 1, 3, "US"), event("c", 3, 1, "DE"), event("d", 3, 1, "DE"), event("u", 2, 1, None), event("c", 4, 9, "US")]))
    first = dt.date(2025, 2, 11)
    got = growth.live_users_by_day(spark, folder, first, first + dt.timedelta(4)).collect()
    assert _plain(got) == _plain([
        (first, "Germany", 1, 0, 0), (first + dt.timedelta(1), "Germany", 0, 0, 1), (first + dt.timedelta(1), "United States", 1, 1, 0),
        (first + dt.timedelta(2), "United States", 1, 0, 0), (first + dt.timedelta(3), "United States", 0, 0, 1),
        *[(first + dt.timedelta(d), None, 1, int(d == 1), 0) for d in (1, 2, 3, 4)]])


def test_summaries_replace_earlier_batches(spark, monkeypatch):
    monkeypatch.setattr(quiet, "MERGE_EVERY", 2)
    folder = data_folder("odd")
    assert_same_rows(quiet.quiet_users(spark, folder, per_segment=2500, segments_per_batch=1), folder, quiet.QUIET_USERS_SQL)


def test_rekeyed_messages(spark):
    keys = {3099999999001: 11, 3099999999017: 8}  # as Kafka places them among 12 partitions
    texts = [envelope("x", None, after=image(3099999999001)), envelope("d", 1, before=image(3099999999017), after=image(5)), "{broken",
             envelope("u", 2, after=image(3099999999001)), envelope("u", 2, after=image(None))]
    rows = topic_rows(texts)
    folder = write_tables(spark, topic=[*rows, rows[0]])
    got = rekey.rekey_topic(spark, folder, f"{folder}/rekeyed")
    a, b = keys
    assert _plain(got.drop("value").collect()) == [
        (100, str(a), 11, 0), (101, str(b), 8, 0), (102, None, 2, 0), (103, str(a), 11, 1), (104, None, 1, 0)]
    written = spark.read.parquet(f"{folder}/rekeyed")
    assert {(r["msg_offset"], r["value"], r["headers"][0]["value"]) for r in written.collect()} == {(100 + i, t, "test") for i, t in enumerate(texts)}


def test_rekeying_decodes_each_message_once(spark, monkeypatch):
    decoded = spark.sparkContext.accumulator(0)

    def count(text):
        decoded.add(1)
        return text

    def counted_decode(rows):
        return decode(rows.withColumn("value", F.udf(count, "string").asNondeterministic()("value")))

    monkeypatch.setattr(rekey, "decode", counted_decode)
    rows = topic_rows([envelope("u", 1, after=image(7)), None, "", envelope("u", 2, after=image(7)), envelope("d", 3, after=image(7))])
    got = rekey.rekey_topic(spark, write_tables(spark, topic=[*rows, rows[3], rows[1]]))
    assert sorted((r["msg_offset"], r["new_key"], r["new_offset"]) for r in got.filter("new_key IS NOT NULL").collect()) == [(100, "7", 0), (103, "7", 1)]
    assert sorted((r["msg_offset"], r["new_partition"]) for r in got.filter("new_key IS NULL").collect()) == [(101, 1), (102, 2), (104, 1)]
    assert decoded.value == len(rows)


def test_switchover_of_made_up_users(spark):
    def event(op, user, second, name):
        return envelope(op, START_MS + 1000 * second, before=image(user, name), after=image(user, name))

    def stored(user, name, second):
        return (user, name, None, None, None, None, False, False, instant(START_MS + 1000 * second))

    folder = write_tables(spark, users=[stored(1, "stored", 9), stored(2, "stored", 1), stored(6, "stored", 1)], topic=topic_rows([
        event("u", 1, 5, "older"), event("u", 2, 5, "sound"), event("u", 3, 5, "sound"), event("r", 3, 6, "snapshot"), event(None, 4, 5, "only"),
        event("r", 5, 1, "sound"), event("u", 5, 2, "sound")]))
    got = {r["user_id"]: (r["cause"], r["differing"], r["old_offset"] - 100) for r in switchover.switchover_report(spark, folder).collect()}
    assert got == {1: ("stale", ["name", "updated_at"], 0), 3: ("unknown_op", ["name", "updated_at"], 3),
                   4: ("missing_op", list(erasure.TARGET_COLUMNS[1:]), 4)}


def test_erasure_of_made_up_users(spark):
    # Names and addresses made up for this test; user 12 is deleted, 3 and 112 are not.
    ann, bob = image(12, "Ann", "ann@inbox.test", "DE"), image(3, "Bob 12", "bob@inbox.test", "US")
    gone, kept = envelope("d", START_MS + 5000, before=ann), envelope("u", START_MS, after=bob)
    moved = envelope("u", START_MS, before=ann, after=bob)
    cut = envelope("u", START_MS, after=ann)[:-25]
    folder = write_tables(
        spark, topic=topic_rows([gone, kept, moved, cut, envelope("u", START_MS, after=image(112, "Cid"))]),
        archive=[(1, "u", (12, "Ann", "a", "DE"), (3, "Bob", "b", "US"), 5), (2, "x", None, (112, "Cid", None, None), None), (3, None, None, None, None)],
        dead_letters=[(7, "{oops " + moved, None, instant(START_MS), 1), (8, "012", None, instant(START_MS), 1)],
        files=[("p/a.json", f"[{kept},\n{cut}", instant(START_MS)), ("p/b.json", "[]", instant(START_MS))])
    found = erasure.erase_deleted_users(spark, folder, f"{folder}/erased")
    assert {(r["store"], r["record"], r["user_id"]) for r in found.collect()} == {
        *[("cdc_messages", str(o), 12) for o in (100, 101, 102, 103)], ("change_archive", "1", 12), ("dead_letter_log", "7", 12), ("event_files", "p/a.json", 12)}

    clean = f"{folder}/erased"
    blank = image(12)
    texts = {r["msg_offset"]: r["value"] for r in tables.change_topic(spark, clean).collect()}
    assert json.loads(texts[100])["before"] == blank and texts[101] == kept
    assert json.loads(texts[102])["before"] == blank and json.loads(texts[102])["after"] == bob
    assert "Ann" not in texts[103] and "inbox" not in texts[103]
    archive = {r["seq"]: r for r in tables.change_archive(spark, clean).collect()}
    assert tuple(archive[1]["before"]) == (12, None, None, None) and archive[1]["after"]["name"] == "Bob" and archive[3]["after"] is None
    body = {r["file_path"]: r["body"] for r in tables.event_files(spark, clean).collect()}["p/a.json"]
    assert kept in body and "Ann" not in body
    assert "Ann" not in {r["dl_id"]: r["raw"] for r in tables.dead_letter_log(spark, clean).collect()}[7]
    users = {r["user_id"]: r for r in tables.stored_target(spark, clean).collect()}
    assert users[12]["name"] is None and users[12]["is_deleted"] and users[12]["updated_at"] and users[3]["name"] == "Bob 12"


@pytest.mark.parametrize("text,want", [
    ('{"name":"A \\"} B","user_id" : 5}', '{"name":null,"user_id" : 5}'),
    ('{"n\\u0061me":"A","user_id":"5"}', '{"n\\u0061me":null,"user_id":"5"}'),
    ('{"name":"user_id\\":5","user_id":6}', None), ("", None), ("5", None), ('{"user_id":55,"name":"A"}', None),
    ('{"before":{"user_id":5,"name":"A"},"after":{"name":"B', '{"before":{"user_id":5,"name":null},"after":{"name":null'),
    ('[{"after":{"user_id":5,"name":"A"}},{"after":{"name":"B"}}]', '[{"after":{"user_id":5,"name":null}},{"after":{"name":"B"}}]')])
def test_redaction_of_made_up_texts(text, want):
    assert redact_users(text, {5}) == (text if want is None else want)
