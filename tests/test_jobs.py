"""The job runner writes result and quarantine tables and reports their counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderly.plans import jobs, landing


def test_time_sorted_job_writes_ordered_table_and_quarantine(spark, sf001, scratch_dir):
    report = jobs.run(spark, "time_sorted", sf001, scratch_dir)
    rejected = landing.validate_events(spark, sf001)
    assert report["rows"] + sum(report["rejected"].values()) == \
        landing.read_msg_events(spark, sf001).count()
    assert sum(report["rejected"].values()) == rejected.count()
    back = spark.read.parquet(os.path.join(scratch_dir, "time_sorted"))
    per_key = back.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"))
    assert per_key.filter(F.col("n") != F.col("m") + 1).count() == 0


def test_every_job_is_callable():
    assert all(callable(f) for f in jobs.JOBS.values())


def test_validate_job_splits_the_table(spark, sf001, scratch_dir):
    report = jobs.run(spark, "validate_events", sf001, scratch_dir)
    assert report["rows"] + report["clean"] == landing.read_msg_events(spark, sf001).count()
