"""Streaming jobs replay the landing tables in arrival batches (each batch a restart
from the checkpoint) and, when no row lags by more than the watermark delay, give
exactly the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderly.plans import batches, landing, msg_sessions, raw
from orderly.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_root

PAIRS = [
    (jobs.sort_gap_sessions_stream, msg_sessions.sort_gap_sessions),
    (jobs.sort_marker_sessions_stream, msg_sessions.sort_marker_sessions),
    (jobs.index_marker_sessions_stream, msg_sessions.index_marker_sessions),
    (jobs.time_sorted_stream, msg_sessions.time_sorted),
    (jobs.raw_message_sessions_stream, raw.raw_message_sessions),
    (jobs.ingest_raw_messages_stream, raw.ingest_raw_messages),
    (jobs.flatten_event_batches_stream, batches.flatten_event_batches),
]


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("stream,batch", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, small, stream, batch):
    want = batch(spark, small)
    got = stream(spark, small).select(*want.columns)
    assert spark_rows(got) == spark_rows(want)


def test_replay_keeps_every_row_once_in_landing_order(spark, small):
    out = jobs.replay_stream(spark, small)
    src = landing.read_msg_events(spark, small)
    assert spark_rows(out.drop("arrival_batch")) == spark_rows(src)
    bad = out.alias("a").join(out.alias("b"), (F.col("a.ingest_ts") < F.col("b.ingest_ts"))
                              & (F.col("a.arrival_batch") > F.col("b.arrival_batch")))
    assert bad.limit(1).count() == 0


def test_redelivery_stream_matches_first_copies(spark, small):
    got = jobs.drop_redeliveries_stream(spark, small)
    want = landing.drop_redeliveries(spark, small).drop("n_copies").select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def test_arrival_buffer_flushes_marked_keys(spark, small):
    got = jobs.sort_until_marker_stream(spark, small)
    marked = msg_sessions.sort_until_marker(spark, small).select("msg_key")
    assert {r[0] for r in got.select("msg_key").collect()} <= {r[0] for r in marked.collect()}
    assert got.filter(F.col("n_events") != F.size("events")).count() == 0
