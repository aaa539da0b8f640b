"""Approximate reports against exact answers, identity clusters against union-find, event files."""

from __future__ import annotations

import datetime as dt
import json

from helpers import START_MS, data_folder, duckdb_rows, envelope, image, instant, topic_rows, write_tables
from pyspark.sql import functions as F

from tidemark.operators.sequence import neighbours, range_bucketed
from tidemark.plans import event_files, history, merges, target_reports, topic_reports
from tidemark.plans.topic_sql import TOPIC_ROUTED_CTE
from tidemark.sources import tables
from tidemark.sources.event_files import unparsable_files


def test_distinct_users_estimate_within_five_percent(spark):
    folder = data_folder("sf0.01")
    got = {r["day"]: (r["events"], r["users"]) for r in topic_reports.distinct_users_per_day(spark, folder).collect()}
    exact = duckdb_rows(folder, "WITH " + TOPIC_ROUTED_CTE + """
        SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE), count(*), count(DISTINCT user_id)
        FROM valid_events GROUP BY 1""")
    assert set(got) == {d for d, _, _ in exact}
    for day, events, users in exact:
        assert got[day][0] == events
        assert abs(got[day][1] - users) <= 0.05 * users


def test_lateness_quantiles_have_rank_error_within_one_percent(spark):
    folder = data_folder("sf0.01")
    lags = duckdb_rows(folder, "WITH " + TOPIC_ROUTED_CTE + """
        SELECT CAST(timezone('UTC', arrived_at) AS DATE), epoch_us(arrived_at) // 1000 - timestamp_ms FROM valid_events""")
    by_day: dict[dt.date, list[int]] = {}
    for day, lag in lags:
        by_day.setdefault(day, []).append(lag)
    for row in topic_reports.lateness_quantiles(spark, folder).collect():
        values = sorted(by_day[row["day"]])
        n = len(values)
        assert row["events"] == n
        for q, got in ((0.5, row["p50_ms"]), (0.9, row["p90_ms"]), (0.99, row["p99_ms"])):
            assert got in values
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), set()).add(x)
    return {x: (min(ms), len(ms)) for ms in members.values() for x in ms}


def test_key_clusters_match_union_find(spark):
    # A chain 1-2-3-4-5 arriving out of order, a separate pair, and a cycle.
    links = [(4, 5), (1, 2), (3, 4), (2, 3), (10, 11), (20, 21), (21, 22), (22, 20)]
    values = [envelope("u", 100 + i, before=image(a), after=image(b)) for i, (a, b) in enumerate(links)]
    folder = write_tables(spark, topic=topic_rows(values))
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in history.key_rename_chains(spark, folder).collect()}
    assert got == _union_find(links)


def test_key_clusters_on_shared_tables(spark):
    folder = data_folder("sf0.01")
    pairs = [(r["old_user_id"], r["new_user_id"]) for r in topic_reports.key_change_events(spark, folder).collect()]
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in history.key_rename_chains(spark, folder).collect()}
    assert got == _union_find(pairs)


def test_event_files_keep_order_and_skip_unparsable(spark):
    good = json.dumps([json.loads(envelope("c", 1, after=image(1, "é"))), json.loads(envelope("u", 2, after=image(1)))],
                      indent=2, ensure_ascii=False) + "\n\n"
    files = [("a.json", good, dt.datetime(2026, 3, 2)), ("b.json", "[]", dt.datetime(2026, 3, 2)),
             ("c.json", good[:40], dt.datetime(2026, 3, 2))]
    folder = write_tables(spark, files=files)
    rows = event_files.event_file_scan(spark, folder).orderBy("file_path", "position").collect()
    assert [(r["file_path"], r["position"], r["op"]) for r in rows] == [("a.json", 0, "c"), ("a.json", 1, "u")]
    assert rows[0]["after"]["name"] == "é"
    published = event_files.event_file_publish(spark, folder).orderBy("position").collect()
    assert [json.loads(r["value"]) for r in published] == json.loads(good)
    assert [r["file_path"] for r in unparsable_files(tables.event_files(spark, folder)).collect()] == ["c.json"]


def test_heavy_hitters_threshold(spark):
    folder = data_folder("sf0.01")
    got = {r["msg_key"]: r["est_messages"] for r in topic_reports.heavy_hitters(spark, folder).collect()}
    exact = dict(duckdb_rows(folder, """
        WITH k AS (SELECT DISTINCT msg_offset, msg_key FROM cdc_messages WHERE msg_key IS NOT NULL)
        SELECT msg_key, count(*) FROM k GROUP BY 1"""))
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and exact[k] <= c <= exact[k] + 0.001 * n for k, c in got.items())


def test_hot_key_with_tied_times_is_split_and_ranked_exactly(spark):
    """One user holds a third of the events, many at the same instant; ranks stay exact across buckets."""
    rows = [(1, 1000 + i % 7, i) for i in range(300)] + [(u, 5, 1000 + u) for u in range(2, 602)]
    df = spark.createDataFrame(rows, "user_id long, timestamp_ms long, msg_offset long")
    ranged = range_bucketed(df, ("user_id",), ("timestamp_ms", "msg_offset"), "hot-key", buckets=16)
    assert ranged.filter("user_id = 1").select("_bucket").distinct().count() > 3
    out = neighbours(ranged, "user_id", ("timestamp_ms", "msg_offset"), F.col("_bucket"), ("msg_offset",))
    got = {r["msg_offset"]: (r["_pos"], r["_size"], r["_prev"] and r["_prev"]["msg_offset"]) for r in out.collect()}
    hot = sorted((t, o) for u, t, o in rows if u == 1)
    for pos, (_, offset) in enumerate(hot, start=1):
        assert got[offset] == (pos, 300, hot[pos - 2][1] if pos > 1 else None)


def _changes(*events):
    """Topic rows and stored users of a short made-up history; times are seconds after the start."""
    return topic_rows([envelope(op, START_MS + 1000 * s, before=before, after=after) for op, s, before, after in events])


def test_lost_changes_by_hand(spark):
    ann, bob = image(1, "Ann"), image(1, "Bob")
    folder = write_tables(spark, topic=_changes(
        ("c", 0, None, ann), ("c", 10, None, ann), ("u", 20, bob, bob), ("d", 30, bob, None), ("u", 40, None, ann),
        ("u", 50, ann, image(2, "Ann")), ("u", 60, None, bob)))
    lost = {r["msg_offset"]: r["lost"] for r in history.lost_changes(spark, folder).collect()}
    assert lost == {101: "delete", 102: "update", 104: "create"}


def test_key_change_conflicts_by_hand(spark):
    folder = write_tables(
        spark,
        topic=_changes(("c", 0, None, image(2, "live")), ("u", 5, image(1), image(2, "from 1")),
                       ("d", 6, image(2, "gone"), None), ("u", 7, image(3), image(2, "from 3")),
                       ("u", 8, image(3), image(4, "new")), ("u", 9, image(3), image(5, "stale"))),
        users=[(4, "stored", None, None, None, None, None, None, instant(START_MS)),
               (5, "newer", None, None, None, None, None, False, instant(START_MS + 60_000))])
    rows = sorted((r["msg_offset"], r["old_user_id"], r["new_user_id"], r["overwritten_name"])
                  for r in history.key_change_conflicts(spark, folder).collect())
    assert rows == [(101, 1, 2, "live"), (104, 3, 4, "stored")]


def test_retry_marks_against_copies_by_hand(spark):
    rows = topic_rows(["{}", "{}", "{}", "{}"])
    marked = (*rows[3][:5], [{"key": "retry", "value": None}, {"key": "retry", "value": "2"}])
    folder = write_tables(spark, topic=[rows[0], rows[0], rows[0], rows[1], (*rows[2][:5], None), marked, marked])
    got = sorted(tuple(r) for r in topic_reports.retry_header_redeliveries(spark, folder).collect())
    assert got == [(0, 2, 1, 2, 1, 3), (1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]


def test_dead_letter_backlog_by_hand(spark):
    monday = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc)
    letters = [(1, "{}", None, monday, 2), (2, "{}\n", "malformed", monday + dt.timedelta(days=6), None),
               (3, "{}", None, monday + dt.timedelta(days=7), None), (4, "x", None, monday, 1),
               (5, envelope("c", START_MS, after=image(1)), "missing_op", monday, 9)]
    got = sorted(tuple(r) for r in merges.dead_letter_backlog(spark, write_tables(spark, dead_letters=letters)).collect())
    first, second = monday.date(), monday.date() + dt.timedelta(days=7)
    assert got == [("malformed", first, 1, 1, 0), ("missing_op", first, 2, 2, 1), ("missing_op", second, 1, 0, 1)]


def test_backfill_replaces_an_existing_target(spark):
    old = write_tables(spark, archive=[(1, "c", None, (1, "old", None, None), START_MS)])
    new = write_tables(spark, archive=[(1, "c", None, (2, "new", None, None), START_MS)])
    merges.run_archive_backfill(spark, old, f"{old}/target", f"{old}/rejects")
    got = merges.run_archive_backfill(spark, new, f"{old}/target", f"{new}/rejects").collect()
    assert [r["name"] for r in got] == ["new"]


def test_conform_creates_the_target_and_refresh_repeats_nothing(spark):
    folder = write_tables(spark, users=[
        (1, "a", "a@company.com", "old.test", "DE", None, None, None, instant(START_MS)),
        (2, "b", None, None, "xx", None, False, True, instant(START_MS))])
    assert target_reports.conform_to_target(spark, folder, f"{folder}/target").count() == 2
    first = target_reports.target_enrichment_refresh(spark, folder)
    assert {r["user_id"]: r["is_refreshed"] for r in first.collect()} == {1: True, 2: False}
    again = write_tables(spark, users=first.drop("is_refreshed").collect())
    assert target_reports.target_enrichment_refresh(spark, again).filter("is_refreshed").count() == 0
