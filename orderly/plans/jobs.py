"""Run a job end to end: compute it, write its result table, write the rejected input
rows to a quarantine table, and report row counts.

``JOBS`` names every job of the library; each is a function of (spark, base_dir).
Results go to ``<out_dir>/<job>``, rejects to ``<out_dir>/<job>_quarantine``
(``validate_events`` writes its quarantine as the result and the valid rows,
unchanged, to ``<out_dir>/validate_events_clean``). The
``time_sorted`` and ``unified_history`` results are range-partitioned and sorted by
(msg_key, seq), so each key's rows read back in order, and a hot key is split over several
files.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.plans import batches, histories, landing, msg_sessions, purchases, raw, repairs, series, upserts, visits
from orderly.sources.tables import read_msg_events, read_raw_messages

def _jobs_of(*modules: ModuleType) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The modules' own functions that a session and a folder suffice for, by name."""
    def is_job(name: str, value: object, module: ModuleType) -> bool:
        if not isfunction(value) or value.__module__ != module.__name__ or name.startswith("_"):
            return False
        first, second, *others = [*signature(value).parameters.values(), None, None]
        return (first is not None and second is not None and (first.name, second.name) == ("spark", "base_dir")
                and all(p is None or p.default is not p.empty for p in others)
                and value.__annotations__.get("return") == "DataFrame")

    return {name: job for module in modules for name, job in vars(module).items()
            if is_job(name, job, module)}


JOBS = _jobs_of(visits, purchases, msg_sessions, landing, batches, raw, histories, series, repairs, upserts)

# Jobs whose input is the raw message topic; the others validate landed events.
RAW_INPUT = {"ingest_raw_messages", "raw_message_sessions"}
# Jobs that keep every landed row, so they have no quarantine.
NO_QUARANTINE = {"assign_event_time", "key_by", "validate_events", "drop_redeliveries",
                 "redelivery_report", "key_variants", "disorder_events", "quarantine_reasons",
                 "duplicate_deliveries", "flatten_event_batches", "is_sorted", "sort_events",
                 "batch_order_report", "duplicate_uploads", "visit_sessions",
                 "purchase_sessions", "user_event_sequence", "visit_transitions",
                 "purchase_features", "frequent_paths"}


def quarantine_of(spark: SparkSession, job: str, base_dir: str) -> DataFrame | None:
    if job in NO_QUARANTINE:
        return None
    if job == "unified_history":
        return histories.rejected_copies(spark, base_dir)
    if job in RAW_INPUT:
        return raw.split_messages(read_raw_messages(spark, base_dir))[1]
    return landing.split_valid(read_msg_events(spark, base_dir))[1]


def run(spark: SparkSession, job: str, base_dir: str, out_dir: str,
        mode: str = "errorifexists") -> dict:
    """Compute ``job``, write result and quarantine tables, return their counts."""
    out = f"{out_dir.rstrip('/')}/{job}"
    df = JOBS[job](spark, base_dir)
    if job in ("time_sorted", "unified_history"):
        df = df.repartitionByRange("msg_key", "seq").sortWithinPartitions("msg_key", "seq")
    df.write.mode(mode).parquet(out)
    report = {"job": job, "rows": spark.read.parquet(out).count()}
    if job == "validate_events":
        clean, _ = landing.split_valid(read_msg_events(spark, base_dir))
        clean.write.mode(mode).parquet(f"{out}_clean")
        report["clean"] = spark.read.parquet(f"{out}_clean").count()
    rejected = quarantine_of(spark, job, base_dir)
    if rejected is not None:
        rejected.write.mode(mode).parquet(f"{out}_quarantine")
        counts = (spark.read.parquet(f"{out}_quarantine").groupBy("reason")
                  .agg(F.count(F.lit(1)).alias("n")).collect())
        report["rejected"] = {r["reason"]: r["n"] for r in counts}
    return report
