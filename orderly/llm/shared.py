"""What the operations need from the cluster: its shared folder and its Python workers."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.session import checkpoint_root, ship_package

# Ids that are sent to every executor rather than shuffled: some tens of MB there.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the folder ``spark.checkpoint.dir`` names,
    so that several readers share them and a lost executor costs nothing but a reread.
    Shuffle files of earlier steps that nothing refers to any more are given up first."""
    release_shuffles(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps. It does so once the driver has
    collected the DataFrames they belong to, which may otherwise take half an hour."""
    gc.collect()  # Python's references keep the JVM's objects alive
    spark.sparkContext._jvm.System.gc()


def for_python(df: DataFrame) -> DataFrame:
    """``df``, once the executors can run this package's Python functions on it."""
    ship_package(df.sparkSession)
    return df


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for tables and files of this run, which every node of the cluster can reach."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def id_list(ids: DataFrame) -> DataFrame:
    """A stored table of single ids to join long texts with. When its rows, which are
    counted, are few enough, it is broadcast and the texts stay where they are; otherwise
    both sides are shuffled."""
    ids = stored(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
