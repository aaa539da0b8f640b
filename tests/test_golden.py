"""A small sample feed: batch, stream and merge forms of the job agree on the three-row target."""

from __future__ import annotations

from helpers import SAMPLE_EVENTS, SAMPLE_TARGET, data_folder, normalize_rows, topic_rows, write_tables

from tidemark.operators.envelope import valid_changes
from tidemark.operators.latest import latest_by_key, latest_by_window
from tidemark.plans import current_state, history, merges, topic_reports
from tidemark.sources import tables


def _sample_folder(spark):
    return write_tables(spark, topic=topic_rows(SAMPLE_EVENTS))


def test_batch_job_gives_three_rows(spark):
    got = current_state.cdc_batch_job(spark, _sample_folder(spark))
    assert normalize_rows(got.collect()) == normalize_rows(SAMPLE_TARGET)


def test_late_update_loses_to_earlier_arrived_delete(spark):
    folder = _sample_folder(spark)
    latest = {r["user_id"]: r for r in current_state.latest_by_key_report(spark, folder).collect()}
    assert latest[8]["is_deleted"] is True
    assert latest[8]["name"] == "Amara O."


def test_no_dead_letters(spark):
    routed = topic_reports.route_events(spark, _sample_folder(spark)).collect()
    assert all(r["reason"] is None for r in routed)


def test_event_exactly_at_the_watermark_is_kept_and_not_late(spark):
    marks = {r["msg_offset"]: r for r in history.watermark_progress(spark, _sample_folder(spark)).collect()}
    assert marks[103]["behind_ms"] == 10_000 and marks[103]["is_late"] is False
    assert marks[104]["behind_ms"] == 40_000 and marks[104]["is_late"] is True


def test_guarded_stream_into_empty_target_matches(spark):
    assert normalize_rows(merges.topic_into_target(spark, _sample_folder(spark)).collect()) == \
        normalize_rows(SAMPLE_TARGET)


def test_stages_are_sql_views(spark):
    folder = _sample_folder(spark)
    current_state.cdc_batch_job(spark, folder)
    joined = spark.sql("""
        SELECT e.user_id, l.timestamp_ms, d.country_name
        FROM users_enriched e JOIN users_latest l USING (user_id) LEFT JOIN country_dim d USING (country_code)""")
    assert sorted((r[0], r[2]) for r in joined.collect()) == [(7, "India"), (8, "Singapore"), (9, None)]
    reasons = spark.sql("SELECT count(*) FROM users_changes WHERE reason IS NULL").first()[0]
    assert reasons == 6


def test_window_form_of_keep_latest_matches_aggregate(spark):
    changes = valid_changes(tables.change_topic(spark, data_folder("odd")))
    by_window = latest_by_window(changes).select(*sorted(changes.columns))
    by_aggregate = latest_by_key(changes).select(*sorted(changes.columns))
    assert normalize_rows(by_window.collect()) == normalize_rows(by_aggregate.collect())
