"""Keep-latest ordering rules, key changes, guarded and unguarded merges, and merge outcomes."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from helpers import data_folder, envelope, image, normalize_rows, topic_rows, write_tables
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.latest import latest_by_key
from tidemark.operators.merge import guarded_upsert, merge_outcomes, upsert_by_key
from tidemark.plans import current_state, merges, target_reports
from tidemark.plans.topic_reports import valid_events

ORDER_CASES = {
    "late delete loses": ([("c", 1), ("u", 3), ("d", 2)], ("u", 3)),
    "newer delete wins": ([("c", 1), ("d", 3), ("u", 2)], ("d", 3)),
    "newer create revives": ([("c", 1), ("d", 2), ("c", 3)], ("c", 3)),
    "lone delete": ([("d", 1)], ("d", 1)),
    "tie goes to later arrival": ([("u", 2), ("u", 2)], ("u", 2)),
}


def _events(seq, user=1):
    out = []
    for i, (op, t) in enumerate(seq):
        img = image(user, f"v{i}", f"u{i}@x.test", "US")
        out.append(envelope(op, t, before=img) if op == "d" else envelope(op, t, after=img))
    return out


@pytest.mark.parametrize("case", list(ORDER_CASES))
def test_keep_latest_order(spark, case):
    seq, (op, t) = ORDER_CASES[case]
    folder = write_tables(spark, topic=topic_rows(_events(seq)))
    row = current_state.latest_by_key_report(spark, folder).first()
    winner = max(range(len(seq)), key=lambda i: (seq[i][1], i))
    assert row["is_deleted"] == (op == "d")
    assert row["name"] == f"v{winner}"
    assert row["msg_offset"] == 100 + winner


def test_newer_null_replaces_older_value(spark):
    folder = write_tables(spark, topic=topic_rows([envelope("c", 1, after=image(1, "Ann")),
                                                   envelope("u", 2, after=image(1, None))]))
    assert current_state.latest_by_key_report(spark, folder).first()["name"] is None


def test_key_change_leaves_old_key_live(spark):
    folder = write_tables(spark, topic=topic_rows([
        envelope("c", 1, after=image(1, "Old")), envelope("u", 2, before=image(1, "Old"), after=image(2, "New"))]))
    rows = {r["user_id"]: r for r in current_state.cdc_batch_job(spark, folder).collect()}
    assert set(rows) == {1, 2} and rows[1]["is_deleted"] is False and rows[2]["name"] == "New"


def _target(spark, rows):
    return spark.createDataFrame(rows, "user_id long, v string, updated_at timestamp")


T0 = dt.datetime(2026, 3, 1)


def test_guarded_upsert_rules(spark):
    stored = _target(spark, [(1, "s1", T0), (2, "s2", T0), (3, "s3", T0), (4, "s4", T0)])
    incoming = _target(spark, [(1, "newer", T0 + dt.timedelta(1)), (2, "tied", T0),
                               (3, "stale", T0 - dt.timedelta(1)), (5, "insert", T0)])
    merged = {r["user_id"]: r["v"] for r in guarded_upsert(stored, incoming).collect()}
    assert merged == {1: "newer", 2: "tied", 3: "s3", 4: "s4", 5: "insert"}
    again = guarded_upsert(guarded_upsert(stored, incoming), incoming)
    assert normalize_rows(again.collect()) == normalize_rows(guarded_upsert(stored, incoming).collect())
    plain = {r["user_id"]: r["v"] for r in upsert_by_key(stored, incoming).collect()}
    assert plain[3] == "stale"
    outcomes = {r["user_id"]: r["outcome"] for r in merge_outcomes(stored, incoming).collect()}
    assert outcomes == {1: "newer", 2: "tied", 3: "stale", 4: "untouched", 5: "inserted"}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4)), min_size=1, max_size=10), st.data())
def test_guarded_merges_commute(spark, events, data):
    """Applying batches in any split and order gives the one-shot result (version, then sequence)."""
    rows = [(u, f"e{i}", T0 + dt.timedelta(hours=t), i) for i, (u, t) in enumerate(events)]
    schema = "user_id long, v string, updated_at timestamp, seq long"
    cols = ("user_id", "v", "updated_at", "seq")
    cut = data.draw(st.integers(0, len(rows)))
    order = data.draw(st.permutations([rows[:cut], rows[cut:]]))
    table = spark.createDataFrame([], schema)
    for part in order:
        table = guarded_upsert(table, spark.createDataFrame(part, schema), tie_breaks=("seq",), columns=cols)
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[3]) > (best[r[0]][2], best[r[0]][3]):
            best[r[0]] = r
    assert normalize_rows(table.collect()) == normalize_rows(best.values())


def test_conform_fails_on_repeated_key(spark):
    bad = spark.createDataFrame([(1, T0), (1, T0), (2, T0)], "user_id long, updated_at timestamp")
    with pytest.raises(ValueError, match=r"\[1\]"):
        target_reports.conform(bad).collect()
    ok = target_reports.conform(spark.createDataFrame([(1, T0)], "user_id long, updated_at timestamp")).first()
    assert ok["is_corporate"] is False and ok["is_deleted"] is False and ok["name"] is None


def test_conform_keeps_stored_null_flags(spark):
    rows = spark.createDataFrame([(1, None, T0)], "user_id long, is_deleted boolean, updated_at timestamp")
    assert target_reports.conform(rows).first()["is_deleted"] is None


def test_conform_fails_on_null_version(spark):
    with pytest.raises(ValueError):
        target_reports.conform(spark.createDataFrame([(1, None)], "user_id long, updated_at timestamp")).collect()
    with pytest.raises(ValueError):
        target_reports.conform(spark.createDataFrame([(None, T0)], "user_id long, updated_at timestamp")).collect()


def _naive_utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _daily_bruteforce(spark, folder):
    """Apply each arrival day's batch in order, in plain Python, with the >= guard."""
    stored = {r["user_id"]: (_naive_utc(r["updated_at"]), bool(r["is_deleted"]))
              for r in spark.read.parquet(f"{folder}/users_current.parquet").collect()}
    events = valid_events(spark, folder, extra=("arrived_at",)).collect()
    days = sorted({r["arrived_at"].astimezone(dt.timezone.utc).date()
                   for r in spark.read.parquet(f"{folder}/cdc_messages.parquet").collect()})
    out = []
    for day in days:
        batch = {}
        for e in events:
            if e["arrived_at"].astimezone(dt.timezone.utc).date() != day:
                continue
            key = (e["timestamp_ms"], e["msg_offset"])
            if e["user_id"] not in batch or key > batch[e["user_id"]][0]:
                batch[e["user_id"]] = (key, e["is_deleted"])
        applied = stale = 0
        for user, ((ms, _), deleted) in batch.items():
            version = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)
            if user not in stored or version >= stored[user][0]:
                stored[user] = (version, deleted)
                applied += 1
            else:
                stale += 1
        out.append((day, applied, stale, len(stored), sum(1 for _, d in stored.values() if d)))
    return out


def test_daily_merge_report_on_odd_tables(spark):
    folder = data_folder("odd")
    report = sorted(tuple(r) for r in merges.daily_merge_report(spark, folder).collect())
    assert report == _daily_bruteforce(spark, folder)


def test_idempotent_replay_equals_single_application(spark):
    folder = data_folder("sf0.001")
    once = merges.topic_into_target(spark, folder)
    assert normalize_rows(merges.idempotent_replay(spark, folder).collect()) == normalize_rows(once.collect())


def test_permutations_of_small_history_agree(spark):
    """Arrival order does not matter when event times are distinct."""
    seq = [("c", 1), ("u", 4), ("d", 3), ("u", 2)]
    results = set()
    for perm in itertools.islice(itertools.permutations(seq), 4):
        folder = write_tables(spark, topic=topic_rows(_events(list(perm))))
        row = current_state.latest_by_key_report(spark, folder).first()
        results.add((row["is_deleted"], row["updated_at"]))
    assert len(results) == 1


def test_composite_key_merges_and_keep_latest(spark):
    """The operators are generic over the key: here a (tenant, account) pair with its own payload."""
    schema = "tenant string, account long, plan string, updated_at timestamp"
    stored = spark.createDataFrame([("a", 1, "free", T0), ("b", 1, "pro", T0)], schema)
    incoming = spark.createDataFrame([("a", 1, "pro", T0 + dt.timedelta(1)), ("b", 1, "free", T0 - dt.timedelta(1)),
                                      ("a", 2, "team", T0)], schema)
    merged = {(r["tenant"], r["account"]): r["plan"]
              for r in guarded_upsert(stored, incoming, key=("tenant", "account")).collect()}
    assert merged == {("a", 1): "pro", ("b", 1): "pro", ("a", 2): "team"}
    outcomes = {(r["tenant"], r["account"]): r["outcome"]
                for r in merge_outcomes(stored, incoming, key=("tenant", "account")).collect()}
    assert outcomes == {("a", 1): "newer", ("b", 1): "stale", ("a", 2): "inserted"}
    history = spark.createDataFrame([("a", 1, "x", 5, 1), ("a", 1, "y", 5, 2), ("a", 2, "z", 1, 3)],
                                    "tenant string, account long, plan string, ts long, seq long")
    latest = {(r["tenant"], r["account"]): r["plan"]
              for r in latest_by_key(history, ("tenant", "account"), ("ts", "seq")).collect()}
    assert latest == {("a", 1): "y", ("a", 2): "z"}
