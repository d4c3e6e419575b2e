"""Recurring paths against a plain enumeration, and the files of the replay log."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq

from orderly.plans.common import valid_msg_events
from orderly.plans.purchases import recurring_paths
from orderly.plans.series import write_replay_log


def test_paths_match_enumeration(spark, scratch_dir):
    draw = random.Random(5)
    # Made-up sessions, with users without an id, an empty one and repeated ones.
    sessions = [(draw.choice([None, 1, 2, 3]), draw.choices("abcd", k=draw.randrange(8))) for _ in range(40)] * 2 + [(7, [])]
    holders = defaultdict(list)
    for user, types in sessions:
        for path in {p for n in range(1, len(types) + 1) for p in combinations(types, n)}:
            holders[path].append(user)
    expected = {(path, len(users), len(set(users))) for path, users in holders.items() if len(users) * 100 >= 10 * len(sessions)}
    found = recurring_paths(spark.createDataFrame(sessions, "user_id long, types array<string>"), scratch_dir + "/paths", 10)
    assert sorted((tuple(r.path), r.n_sessions, r.n_users) for r in found.collect()) == sorted(expected)
    assert max(len(path) for path, _, _ in expected) > 2


def test_no_sessions_no_paths(spark, scratch_dir):
    assert recurring_paths(spark.createDataFrame([], "user_id long, types array<string>"), scratch_dir + "/paths").count() == 0


def test_log_files_follow_each_other(spark, sf0001, scratch_dir):
    write_replay_log(valid_msg_events(spark, sf0001), scratch_dir + "/log")
    files = [pq.read_table(f, columns=["log_pos", "event_timestamp"]).to_pydict() for f in sorted(Path(scratch_dir, "log").glob("*.parquet"))]
    files = [f for f in files if f["log_pos"]]
    assert len(files) > 1
    assert [p for f in files for p in f["log_pos"]] == list(range(valid_msg_events(spark, sf0001).count()))
    assert all(a["event_timestamp"][-1] < b["event_timestamp"][0] for a, b in zip(files, files[1:]))
