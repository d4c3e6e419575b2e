"""Jobs whose results depend on the order of arrival, micro-batch by micro-batch. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderly.sources.tables import MSG_EVENTS_SCHEMA, RAW_MESSAGES_SCHEMA
from orderly.streaming.arrivals import ArrivalBuffers, FirstCopies
from orderly.streaming.jobs import IngestTable

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_copies_go_while_they_keep_coming_within_the_window(spark, scratch_dir):
    copies = FirstCopies(scratch_dir, dt.timedelta(hours=24))
    batches = [[(1, 0), (1, 0), (1, 20), (2, 1), (3, 21)], [(1, 44), (2, 48), (3, 45), (4, 90)], [(1, 100), (4, 91)]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([(i, "k", 0, 5, None, hours(h), None) for i, h in rows], MSG_EVENTS_SCHEMA)
        for _ in range(2):  # a micro-batch that is repeated replaces what it wrote
            copies.write(batch, number)
    kept = sorted((r["msg_id"], r["ingest_ts"]) for r in copies.results(spark, MSG_EVENTS_SCHEMA)
                  .selectExpr("msg_id", "(unix_seconds(ingest_ts) - %d) div 3600 as ingest_ts" % START.timestamp()).collect())
    assert kept == [(1, 0), (1, 100), (2, 1), (2, 48), (3, 21), (4, 90)]
    assert {r["msg_id"] for r in spark.read.parquet(f"{scratch_dir}/seen/batch=2").collect()} == {1, 4}
    assert copies.results(spark, MSG_EVENTS_SCHEMA).columns == batch.columns


def test_buffers_wait_for_a_marker_and_a_quiet_gap(spark, scratch_dir):
    buffers = ArrivalBuffers(scratch_dir, gap_ms=30_000, delay_ms=3_600_000)
    batches = [[("a", 2, None), ("a", 1, None), ("b", 1, True)], [("a", 3, True), ("b", 4, None), ("b", 1, None)],
               [("c", 9, None)], [("a", 20, True), ("c", 21, None), ("a", 2, None)], [("c", 30, None)]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([(n, key, n, int(hours(h).timestamp() * 1000), marker, hours(40), None)
                                       for n, (key, h, marker) in enumerate(rows)], MSG_EVENTS_SCHEMA)
        for _ in range(2):  # a micro-batch that is repeated replaces what it wrote
            buffers.write(batch, number)
    got = sorted((r["msg_key"], [(e["event_timestamp"] / 1000 - START.timestamp()) / 3600 for e in r["events"]])
                 for r in buffers.results(spark).collect())
    # What comes later than an hour after its time is dropped: 1 o'clock and the second 2 o'clock.
    assert got == [("a", [1, 2, 3]), ("a", [20]), ("b", [1, 4])]


def test_messages_are_parsed_into_typed_rows_and_a_quarantine(spark, scratch_dir):
    table = IngestTable(scratch_dir)
    good = '{"msgKey":"k","value":%d,"eventTimestamp":5}'
    for number, bodies in enumerate([[good % 1, "{", None], [good % 2], ["[]"]]):
        batch = spark.createDataFrame([(10 * number + i, START, "t", b) for i, b in enumerate(bodies)], RAW_MESSAGES_SCHEMA)
        for _ in range(2):  # a micro-batch that is repeated replaces what it wrote
            table.write(batch, number)
    assert sorted((r["delivery_id"], r["value"]) for r in table.accepted(spark).collect()) == [(0, 1), (10, 2)]
    quarantine = spark.read.parquet(scratch_dir).filter("reason is not null")
    assert sorted((r["delivery_id"], r["body"], r["reason"]) for r in quarantine.collect()) == [
        (1, "{", "malformed"), (2, None, "malformed"), (20, "[]", "malformed")]
