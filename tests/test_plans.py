"""Physical plans of the batch jobs: no Python in the plan, only the needed columns
read, and the validity tests pushed to the Parquet scan."""

from __future__ import annotations

import pytest

from orderly.plans import batches, landing, msg_sessions, raw, visits

BATCH_JOBS = [
    visits.visit_sessions, visits.purchase_sessions, msg_sessions.sort_gap_sessions,
    msg_sessions.sort_marker_sessions, msg_sessions.index_marker_sessions,
    msg_sessions.time_sorted, msg_sessions.marker_seen, msg_sessions.sessions_by_gap,
    landing.reorder_buffer_peak, landing.arrival_inversions, raw.ingest_raw_messages,
    raw.raw_message_sessions, batches.batch_upload_sessions, batches.sort_events,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_gap_sessions_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(msg_sessions.sort_gap_sessions(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert schemas and pushed
    assert all("headers" not in line for line in schemas)
    assert all("IsNotNull(msg_key)" in line and "GreaterThan(event_timestamp,0)" in line
               for line in pushed)
