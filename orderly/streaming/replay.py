"""Replay stored events as a stream in landing order, then drain.

A backfill lands a table's rows as files, one arrival batch at a time, and runs the
streaming jobs over them with ``availableNow`` triggers on one checkpoint, so every
batch is a restart from the checkpoint. After the last batch a drain row, later
than every event time plus the session gap plus the watermark delay, moves the
watermark past everything so that all due sessions close.

All folders live below the shared ``spark.checkpoint.dir``; nothing is written to a
machine-local folder, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderly.session import checkpoint_root, prepare_streaming

ARRIVAL_BATCH = "arrival_batch"
# The drain row's arrival batch: it never appears among real batches.
DRAIN_BATCH = -1
# Key of the drain row; real keys never start with a NUL character.
DRAIN_KEY = "\u0000drain"
# Default arrival-batch span: one day of landing time, in microseconds.
DAY_US = 24 * 3600 * 1_000_000


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a streaming job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/orderly-runs/{name}-{uuid.uuid4().hex[:12]}"


def with_arrival_batches(df: DataFrame, arrival: str, first: int, span_us: int = DAY_US) -> DataFrame:
    """Number arrival batches by consecutive ``span_us`` ranges of ``arrival`` from ``first`` on
    (epoch microseconds)."""
    return df.withColumn(ARRIVAL_BATCH, F.floor(
        (F.unix_micros(arrival) - F.lit(first)) / F.lit(span_us)).cast("long"))


@dataclass
class ReplayReport:
    """What a replay did: folders, batches run and rows dropped behind the watermark."""
    run_dir: str
    batches: list[int] = field(default_factory=list)
    dropped_late: int = 0


QueryBuilder = Callable[[DataFrame, str], DataStreamWriter]


class Replay:
    """Land a stored table batch by batch and run streaming queries over it.

    Each batch is read from the table by its range of ``arrival`` and written once.

    ``queries`` maps a name to a builder taking the streaming input and a checkpoint
    folder and returning a configured ``DataStreamWriter``; the replay adds the
    ``availableNow`` trigger, starts it and waits for it after each landed batch.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, schema: str, arrival: str,
                 name: str, span_us: int = DAY_US):
        prepare_streaming(spark)
        self.spark = spark
        self.schema = f"{schema}, {ARRIVAL_BATCH} bigint"
        self.report = ReplayReport(new_run_dir(spark, name))
        self.landing = f"{self.report.run_dir}/landing"
        self.source, self.arrival, self.span_us = source, arrival, span_us
        self.first = source.agg(F.min(F.unix_micros(arrival))).first()[0] or 0
        ids = (with_arrival_batches(source, arrival, self.first, span_us).select(ARRIVAL_BATCH).distinct()
               .orderBy(ARRIVAL_BATCH).collect())
        self.batch_ids = [int(r[0]) for r in ids]

    def path(self, name: str) -> str:
        return f"{self.report.run_dir}/{name}"

    def stream(self) -> DataFrame:
        """The landed files as a stream with the declared schema."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.landing}/*")

    def land(self, batch: int) -> None:
        start = self.first + batch * self.span_us
        # A plain range of times, which the scan uses to skip what landed before and after.
        rows = self.source.filter((F.col(self.arrival) >= F.timestamp_micros(F.lit(start)))
                                  & (F.col(self.arrival) < F.timestamp_micros(F.lit(start + self.span_us))))
        rows.withColumn(ARRIVAL_BATCH, F.lit(batch).cast("long")).write.parquet(f"{self.landing}/{batch:09d}")

    def land_rows(self, rows: DataFrame, label: str) -> None:
        rows.select(*[c.split()[0] for c in self.schema.split(", ")]).write.parquet(
            f"{self.landing}/{label}")

    def run(self, queries: dict[str, QueryBuilder]) -> None:
        for name, build in queries.items():
            writer = build(self.stream(), self.path(f"checkpoints/{name}"))
            q = writer.trigger(availableNow=True).start()
            q.awaitTermination()

    def replay(self, queries: dict[str, QueryBuilder], drain: DataFrame | None = None,
               once: dict[str, QueryBuilder] | None = None) -> ReplayReport:
        """Land every batch in order, running ``queries`` after each; then land the
        ``drain`` rows and run them twice more (the second run lets the watermark
        move past the drain row). ``once`` queries (stateless ones, such as a
        quarantine) run a single time at the end over everything landed."""
        for b in self.batch_ids:
            self.land(b)
            self.run(queries)
            self.report.batches.append(b)
        if drain is not None:
            self.land_rows(drain.withColumn(ARRIVAL_BATCH, F.lit(DRAIN_BATCH).cast("long")),
                           "drain")
            self.run(queries)
            self.run(queries)
        if once:
            self.run(once)
        return self.report

    def record_late(self, dropped: int) -> None:
        """Write the number of batches and of events dropped behind the watermark to the
        run's ``report`` table. The caller counts events, read minus emitted."""
        self.report.dropped_late = dropped
        self.spark.createDataFrame([(len(self.report.batches), dropped)],
                                   "batches long, dropped_late long").write.parquet(self.path("report"))


def drain_rows(spark: SparkSession, columns: Sequence[tuple[str, str]], rows: Sequence[dict]) -> DataFrame:
    """Rows of the given (name, type) columns; missing values are null."""
    schema = ", ".join(f"{n} {t}" for n, t in columns)
    return spark.createDataFrame([tuple(row.get(n) for n, _ in columns) for row in rows], schema)
