"""Sessions published without late rows, once repaired, are the sessions of all rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from orderly.operators.sessions import ordered_list
from orderly.plans import landing, msg_sessions
from orderly.plans.repairs import repaired, repairs, split_late
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_complete_the_prompt_sessions(spark, folder, scratch_dir):
    base = os.path.join(data_root(), folder)
    prompt, late = split_late(spark, base, scratch_dir + "/late")
    corrected, early = repairs(prompt, late), msg_sessions.gap_session_lists(prompt)
    final = msg_sessions.sort_gap_sessions(spark, base)
    assert spark_rows(repaired(early, corrected)) == spark_rows(final)
    n_late, replaced, count = corrected.agg(F.sum("n_late"), F.sum("n_replaced"), F.count("*")).first()
    assert n_late == late.count() == landing.late_rows_for_delay(spark, base, [600]).first()["n_late_gap"] > 0
    assert early.count() - replaced + count == final.count()


def test_rows_are_gathered_without_a_second_copy(spark, capsys):
    rows = spark.createDataFrame([(2, "b"), (1, "c"), (1, "a")], "at int, value string")
    lists = rows.agg(ordered_list(["at", "value"], ["value", "at"]).alias("events"))
    assert [tuple(e) for e in lists.first()["events"]] == [("a", 1), ("c", 1), ("b", 2)]
    capsys.readouterr()
    lists.explain()
    gathered = re.search(r"partial_collect_list(.*)", capsys.readouterr().out).group(1)
    assert gathered.count("value#") == 1
