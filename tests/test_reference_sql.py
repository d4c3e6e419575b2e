"""Each job against an independent DuckDB statement of its result, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from orderly.plans import batches, histories, landing, msg_sessions, purchases, raw, series, visits
from orderly.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    (visits.purchase_sessions, visits.PURCHASE_SESSIONS_SQL),
    (visits.user_event_sequence, visits.USER_EVENT_SEQUENCE_SQL),
    (msg_sessions.sort_gap_sessions, msg_sessions.GAP_SESSIONS_SQL),
    (msg_sessions.collect_gap_sessions, msg_sessions.COLLECT_SESSIONS_SQL),
    (msg_sessions.drop_keys, msg_sessions.DROP_KEYS_SQL),
    (msg_sessions.sort_marker_sessions, msg_sessions.MARKER_SESSIONS_SQL),
    (msg_sessions.sort_until_marker, msg_sessions.UNTIL_MARKER_SQL),
    (msg_sessions.index_marker_sessions, msg_sessions.MARKER_SESSION_ROWS_SQL),
    (msg_sessions.time_sorted, msg_sessions.TIME_SORTED_SQL),
    (msg_sessions.sequence_number, msg_sessions.GAP_SEQUENCE_SQL),
    (msg_sessions.assign_sessions, msg_sessions.GAP_LABELS_SQL),
    (msg_sessions.session_event_time, msg_sessions.SESSION_EVENT_TIME_SQL),
    (msg_sessions.close_after_marker, msg_sessions.MARKER_LABELS_SQL),
    (msg_sessions.marker_seen, msg_sessions.MARKER_SEEN_SQL),
    (msg_sessions.session_summaries, msg_sessions.SESSION_SUMMARIES_SQL),
    (msg_sessions.open_marker_buffers, msg_sessions.OPEN_BUFFERS_SQL),
    (msg_sessions.marker_quality, msg_sessions.MARKER_QUALITY_SQL),
    (msg_sessions.daily_session_counts, msg_sessions.DAILY_SESSION_COUNTS_SQL),
    (msg_sessions.largest_sessions, msg_sessions.LARGEST_SESSIONS_SQL),
    (msg_sessions.single_session, msg_sessions.SINGLE_SESSION_SQL),
    (msg_sessions.same_events, msg_sessions.SAME_EVENTS_SQL),
    (msg_sessions.inter_event_gaps, msg_sessions.INTER_EVENT_GAPS_SQL),
    (msg_sessions.sessions_by_gap, msg_sessions.SESSIONS_BY_GAP_SQL),
    (msg_sessions.dedup_marker_sessions, msg_sessions.DEDUP_MARKER_SESSIONS_SQL),
    (landing.assign_event_time, landing.ASSIGN_EVENT_TIME_SQL),
    (landing.key_by, landing.KEY_BY_SQL),
    (landing.validate_events, landing.VALIDATE_EVENTS_SQL),
    (landing.drop_redeliveries, landing.DROP_REDELIVERIES_SQL),
    (landing.redelivery_report, landing.REDELIVERY_REPORT_SQL),
    (landing.largest_keys, landing.LARGEST_KEYS_SQL),
    (landing.arrival_disorder, landing.ARRIVAL_DISORDER_SQL),
    (landing.max_lateness, landing.MAX_LATENESS_SQL),
    (landing.late_rows_for_delay, landing.LATE_ROWS_FOR_DELAY_SQL),
    (landing.key_variants, landing.KEY_VARIANTS_SQL),
    (batches.flatten_event_batches, batches.FLATTEN_EVENT_BATCHES_SQL),
    (batches.is_sorted, batches.IS_SORTED_SQL),
    (batches.sort_events, batches.SORT_EVENTS_SQL),
    (batches.batch_order_report, batches.BATCH_ORDER_REPORT_SQL),
    (batches.duplicate_uploads, batches.DUPLICATE_UPLOADS_SQL),
    (batches.batch_upload_sessions, batches.BATCH_UPLOAD_SESSIONS_SQL),
    (raw.duplicate_deliveries, raw.DUPLICATE_DELIVERIES_SQL),
    (raw.ingest_raw_messages, raw.ACCEPTED_MESSAGES_SQL),
    (raw.quarantine_reasons, raw.QUARANTINE_REASONS_SQL),
    (raw.raw_message_sessions, raw.MESSAGE_SESSIONS_SQL),
    (landing.arrival_inversions, landing.ARRIVAL_INVERSIONS_SQL),
    (landing.late_rows_by_key, landing.LATE_ROWS_BY_KEY_SQL),
    (visits.visit_transitions, visits.VISIT_TRANSITIONS_SQL),
    (histories.missing_events, histories.MISSING_EVENTS_SQL),
    (histories.offline_periods, histories.OFFLINE_PERIODS_SQL),
    (histories.unified_history, histories.UNIFIED_HISTORY_SQL),
    (purchases.purchase_features, purchases.PURCHASE_FEATURES_SQL),
    (series.hourly_values, series.HOURLY_VALUES_SQL),
    (series.ordered_replay_log, series.REPLAY_LOG_SQL),
    (jobs.latest_events_stream, histories.LATEST_EVENTS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), base, sql)
