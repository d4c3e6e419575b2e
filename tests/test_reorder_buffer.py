"""The reorder-buffer peak against a step-by-step simulation of the buffer, and the
inversion count against a pair-by-pair count."""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

import duckdb
import pytest

from orderly.plans import landing
from tests.compare import assert_same
from tests.conftest import data_root

VALID = """SELECT msg_key, event_timestamp, epoch_us(ingest_ts) AS arr, msg_id FROM '{p}'
WHERE msg_key IS NOT NULL AND msg_key <> '' AND event_timestamp IS NOT NULL
  AND event_timestamp > 0 AND event_timestamp <= floor(epoch_us(ingest_ts) / 1000)
ORDER BY arr, msg_id, event_timestamp"""


def simulate(rows, delay_ms=600_000):
    """Process rows one at a time, holding each until the watermark reaches it."""
    top = None
    stats = defaultdict(lambda: [0, 0, 0])
    live = defaultdict(int)
    heap = []
    for key, t, _at, _id in rows:
        s = stats[key]
        s[0] += 1
        if top is not None and t <= top - delay_ms:
            s[1] += 1
        else:
            heapq.heappush(heap, (t, key))
            live[key] += 1
        top = t if top is None else max(top, t)
        w = top - delay_ms
        while heap and heap[0][0] <= w:
            _, k = heapq.heappop(heap)
            live[k] -= 1
        s[2] = max(s[2], live[key])
    return {k: tuple(v) for k, v in stats.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reorder_buffer_peak_matches_simulation(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = duckdb.connect().sql(VALID.format(p=f"{base}/msg_events.parquet")).fetchall()
    want = simulate(rows)
    got = {r["msg_key"]: (r["n_rows"], r["n_dropped"], r["peak_held"])
           for r in landing.reorder_buffer_peak(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_inversions_matches_pair_count(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(landing.arrival_inversions(spark, base), base, landing.ARRIVAL_INVERSIONS_SQL)
