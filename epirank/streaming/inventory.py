"""An inventory of stored objects, kept from the store's own notices.

Jobs that need to know what is stored read this table instead of listing the store.
It holds each object's latest notice, removals included: a late notice then can't
bring back an object that was removed since, nor remove one created again since.

A micro-batch is reduced to one notice for each object and merged with the table,
which is replaced in one step.  Taking the latest is the same in any order and any
number of times, so late, repeated and replayed notices change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.session import new_work_dir
from epirank.sinks.tables import read_written_table, write_table
from epirank.sources.tables import Tables
from epirank.streaming.notices import read_notice_stream

STATE_SCHEMA = "object_key string, event_time timestamp, msg_id string, stored boolean, object_size bigint, etag string"


def latest_notices(notices: DataFrame) -> DataFrame:
    """Each object's latest notice, by time, then id."""
    latest = F.max_by(F.struct("event_time", "msg_id", "stored", "object_size", "etag"), F.struct("event_time", "msg_id"))
    return notices.groupBy("object_key").agg(latest.alias("latest")).select("object_key", "latest.*")


def keep_inventory(notices: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps the table at ``table_path``; returns the query."""
    created, removed = (F.col("event_name").startswith(f"Object{what}:") for what in ("Created", "Removed"))
    changes = notices.where(F.col("object_key").isNotNull() & (created | removed)).select(
        "object_key", "event_time", "msg_id", created.alias("stored"), "object_size", "etag"
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = read_written_table(batch.sparkSession, table_path, STATE_SCHEMA)
        write_table(latest_notices(known.unionByName(latest_notices(batch))), table_path)

    writer = changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_inventory(spark: SparkSession, table_path: str) -> DataFrame:
    """The objects stored now: object_key, object_size, etag, modified."""
    return read_written_table(spark, table_path, STATE_SCHEMA).where("stored").select(
        "object_key", "object_size", "etag", F.col("event_time").alias("modified")
    )


def run_stream_store_inventory(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Job: stream the arrival notices into the inventory and return it."""
    tables = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "inventory")
    notices = read_notice_stream(spark, tables.path("arrival_notices"), tables.schema("arrival_notices"))
    keep_inventory(notices, f"{work}/inventory", f"{work}/checkpoint").awaitTermination()
    return read_inventory(spark, f"{work}/inventory")
