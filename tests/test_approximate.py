"""Approximate reports stay within their stated error: distinct keys within 5% (or 1
below 20), quantiles within the stated rank error of the exact distribution."""

from __future__ import annotations

import bisect
import os

import duckdb
import pytest

from orderly.plans import landing, msg_sessions
from tests.conftest import data_root

VALID = """FROM '{p}' WHERE msg_key IS NOT NULL AND msg_key <> '' AND event_timestamp IS NOT NULL
  AND event_timestamp > 0 AND event_timestamp <= floor(epoch_us(ingest_ts) / 1000)"""


def _within_rank(values, v, q, e):
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return below <= (q + e) * n and at_or_below >= (q - e) * n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_active_keys_estimate(spark, base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.sql(f"""SELECT date_trunc('hour', make_timestamp(event_timestamp * 1000)),
        count(DISTINCT msg_key) {VALID.format(p=base + '/msg_events.parquet')} GROUP BY 1""").fetchall())
    got = landing.approx_active_keys(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[r["hour"].replace(tzinfo=None)]
        assert abs(r["approx_keys"] - want) <= (1 if want < 20 else 0.05 * want)


def test_lateness_quantiles(spark, base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(f"""SELECT CAST(ingest_ts AS DATE) AS d,
        CAST(floor(epoch_us(ingest_ts) / 1000) AS BIGINT) - event_timestamp AS delay
        {VALID.format(p=base + '/msg_events.parquet')}""").fetchall()
    by_day = {}
    for d, delay in rows:
        by_day.setdefault(d, []).append(delay)
    for r in landing.lateness_quantiles(spark, base).collect():
        values = sorted(by_day[r["ingest_date"]])
        assert r["n_rows"] == len(values)
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms"), (0.999, "p999_ms")]:
            assert _within_rank(values, r[col], q, 0.001)


def test_gap_and_session_length_quantiles(spark, base):
    gaps = sorted(r[0] for r in msg_sessions.inter_event_gaps(spark, base)
                  .filter("prev_gap_ms IS NOT NULL").select("prev_gap_ms").collect())
    g = msg_sessions.gap_quantiles(spark, base).first()
    assert g["n_gaps"] == len(gaps)
    for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms"), (0.999, "p999_ms")]:
        assert _within_rank(gaps, g[col], q, 0.001)
    sessions = msg_sessions.sort_gap_sessions(spark, base).collect()
    sizes = sorted(r["n_events"] for r in sessions)
    lengths = sorted(int((r["event_time"] - r["session_start"]).total_seconds() * 1000)
                     for r in sessions)
    for r in msg_sessions.session_length_quantiles(spark, base).collect():
        values = sizes if r["metric"] == "n_events" else lengths
        assert r["n_sessions"] == len(values) and r["max_value"] == values[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _within_rank(values, r[col], q, 0.005)
