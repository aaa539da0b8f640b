"""Each batch job equals its reference SQL (DuckDB) over the shared test tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_folder

from tidemark.plans import current_state, event_files, history, merges, state_reports, target_reports, topic_reports

PAIRS = [
    (current_state.cdc_batch_job, current_state.CDC_BATCH_JOB_SQL),
    (current_state.latest_by_key_report, current_state.LATEST_BY_KEY_SQL),
    (topic_reports.dedupe_redelivered, topic_reports.DEDUPE_REDELIVERED_SQL),
    (topic_reports.decode_envelope, topic_reports.DECODE_ENVELOPE_SQL),
    (topic_reports.skip_malformed_messages, topic_reports.SKIP_MALFORMED_SQL),
    (topic_reports.route_events, topic_reports.ROUTE_EVENTS_SQL),
    (topic_reports.invalid_events, topic_reports.INVALID_EVENTS_SQL),
    (topic_reports.event_time, topic_reports.EVENT_TIME_SQL),
    (topic_reports.format_event_times, topic_reports.FORMAT_EPOCH_MILLIS_SQL),
    (topic_reports.normalize_changes, topic_reports.NORMALIZE_CHANGES_SQL),
    (topic_reports.dead_letter_reason_counts, topic_reports.DEAD_LETTER_REASON_COUNTS_SQL),
    (topic_reports.partition_progress, topic_reports.PARTITION_PROGRESS_SQL),
    (topic_reports.heavy_hitters, topic_reports.HEAVY_HITTERS_SQL),
    (topic_reports.hot_keys_top, topic_reports.HOT_KEYS_TOP_SQL),
    (topic_reports.changes_per_day_by_op, topic_reports.CHANGES_PER_DAY_BY_OP_SQL),
    (topic_reports.user_change_summary, topic_reports.USER_CHANGE_SUMMARY_SQL),
    (topic_reports.changed_fields, topic_reports.CHANGED_FIELDS_SQL),
    (topic_reports.key_change_events, topic_reports.KEY_CHANGE_EVENTS_SQL),
    (topic_reports.producer_reject_rates, topic_reports.PRODUCER_REJECT_RATES_SQL),
    (target_reports.email_domains_of_users, target_reports.EMAIL_DOMAIN_SQL),
    (target_reports.corporate_flag, target_reports.CORPORATE_FLAG_SQL),
    (target_reports.country_lookup, target_reports.COUNTRY_LOOKUP_SQL),
    (target_reports.disposable_email_flag, target_reports.DISPOSABLE_EMAIL_FLAG_SQL),
    (target_reports.country_locale_enrichment, target_reports.COUNTRY_LOCALE_ENRICHMENT_SQL),
    (target_reports.updated_day_of_week, target_reports.UPDATED_DAY_OF_WEEK_SQL),
    (target_reports.data_quality_flags, target_reports.DATA_QUALITY_FLAGS_SQL),
    (target_reports.stale_event_flag, target_reports.STALE_EVENT_FLAG_SQL),
    (target_reports.target_ordered_scan, target_reports.TARGET_ORDERED_SCAN_SQL),
    (target_reports.conform_to_target, target_reports.CONFORM_TO_TARGET_SQL),
    (state_reports.active_users_by_country, state_reports.ACTIVE_USERS_BY_COUNTRY_SQL),
    (state_reports.email_domain_counts, state_reports.EMAIL_DOMAIN_COUNTS_SQL),
    (state_reports.tombstone_report, state_reports.TOMBSTONE_REPORT_SQL),
    (state_reports.point_in_time_snapshot, state_reports.POINT_IN_TIME_SNAPSHOT_SQL),
    (merges.latest_by_aggregate, merges.LATEST_BY_AGGREGATE_SQL),
    (merges.archive_backfill, merges.ARCHIVE_BACKFILL_SQL),
    (merges.guarded_archive_upsert, merges.GUARDED_UPSERT_SQL),
    (merges.upsert_topic_by_key, merges.UPSERT_BY_KEY_SQL),
    (merges.topic_merge_outcomes, merges.MERGE_OUTCOMES_SQL),
    (merges.topic_into_target, merges.TOPIC_INTO_TARGET_SQL),
    (merges.changes_since, merges.CHANGES_SINCE_SQL),
    (merges.backfill_then_topic, merges.BACKFILL_THEN_STREAM_SQL),
    (merges.dead_letter_reprocess, merges.DEAD_LETTER_REPROCESS_SQL),
    (merges.dead_letter_backlog, merges.DEAD_LETTER_BACKLOG_SQL),
    (topic_reports.retry_header_redeliveries, topic_reports.RETRY_HEADER_REDELIVERIES_SQL),
    (target_reports.target_enrichment_refresh, target_reports.TARGET_ENRICHMENT_REFRESH_SQL),
    (history.key_change_conflicts, history.KEY_CHANGE_CONFLICTS_SQL),
    (history.lost_changes, history.LOST_CHANGES_SQL),
    (history.rank_versions, history.RANK_VERSIONS_SQL),
    (history.revived_users, history.REVIVED_USERS_SQL),
    (history.user_history_scd2, history.USER_HISTORY_SCD2_SQL),
    (history.out_of_order_events, history.OUT_OF_ORDER_STREAM_SQL),
    (history.watermark_progress, history.WATERMARK_PROGRESS_SQL),
    (history.ingest_metrics, history.INGEST_METRICS_SQL),
    (event_files.event_file_scan, event_files.EVENT_FILE_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_target_scan_is_ordered(spark):
    ids = [r["user_id"] for r in target_reports.target_ordered_scan(spark, data_folder("odd")).collect()]
    assert ids == sorted(ids)
