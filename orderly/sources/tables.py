"""Declared schemas of the landing tables and readers that apply them.

Reading with a declared schema (rather than inferring one) keeps jobs stable when a
landing file is missing a column or carries an extra one, and lets the Parquet scan
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEADER_TYPE = "array<struct<name:string,value:string>>"

# Typed events landed from a message bus.
MSG_EVENTS_SCHEMA = (
    "msg_id bigint, msg_key string, value int, event_timestamp bigint, "
    f"is_last_msg boolean, ingest_ts timestamp, headers {HEADER_TYPE}"
)

# JSON bodies from a second topic, before parsing.
RAW_MESSAGES_SCHEMA = "delivery_id bigint, received_ts timestamp, topic string, body string"

# Events uploaded in batches by devices that were offline.
BATCH_EVENT_TYPE = "struct<value:int,event_timestamp:bigint,is_last_msg:boolean>"
EVENT_BATCHES_SCHEMA = (
    f"batch_id bigint, msg_key string, uploaded_ts timestamp, events array<{BATCH_EVENT_TYPE}>"
)

# Product-analytics events (users, typed events, JSON properties).
USER_EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string"
)

SCHEMAS = {
    "msg_events": MSG_EVENTS_SCHEMA,
    "raw_messages": RAW_MESSAGES_SCHEMA,
    "event_batches": EVENT_BATCHES_SCHEMA,
    "events": USER_EVENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_msg_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "msg_events")


def read_raw_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_messages")


def read_event_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_batches")


def read_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")
