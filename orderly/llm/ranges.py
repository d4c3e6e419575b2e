"""Deal rows into ranges of ids and files onto tasks, so that jobs write and read in parallel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids per range that its borders are taken from.
SAMPLED_IDS = 50
# Tasks that files are dealt onto, at most.
READING_TASKS = 10_000


def id_borders(ids: DataFrame, column: str, count: int, ranges: int) -> np.ndarray:
    """Ids that cut the ``count`` rows into about equal ranges. They come from a sample by hash,
    which is the same however the rows are partitioned."""
    every = max(1, count // (SAMPLED_IDS * max(1, ranges)))
    sample = ids.filter(F.pmod(F.xxhash64(column), F.lit(every)) == 0).select(column)
    sample = np.sort(sample.toPandas()[column].to_numpy(np.int64))
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample


def range_of(borders: np.ndarray):
    """Number of the range that an id belongs to, from 0."""
    @F.arrow_udf("bigint")
    def find(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.fill_null(0).to_numpy(zero_copy_only=False), side="right"), pa.int64())
    return find


def file_per_task(files: DataFrame, column: str = "file") -> DataFrame:
    """The rows of a list of files, each in a task of its own while there are enough tasks.
    Tasks are numbered outright: with few and short rows, Spark would put all into one."""
    tasks = max(1, min(files.count(), READING_TASKS))
    number = F.row_number().over(Window.orderBy(column)) - 1
    return files.withColumn("_task", number).repartitionById(tasks, F.col("_task") % tasks).drop("_task")
