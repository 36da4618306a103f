"""Storage arrival notices as a stream: de-duplication and refresh triggers.

Notices are read with Structured Streaming's file source.  A queue
redelivers a message as an exact copy of the whole row (same ``msg_id``),
possibly hours later, so de-duplication keys on ``msg_id``.  There is no
watermark: it would drop a first notice that arrives late.  The state is one id
for each message; for long-lived streams keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.text import basename, strip_suffix
from epirank.session import new_work_dir
from epirank.sources.tables import Tables

RECORDS_PREFIX = "landing/records/"

NOTICE_COLUMNS = ("msg_id", "event_time", "received_at", "event_name", "object_key", "object_size", "etag")


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``.

    The file source watches folders; a path naming a single file is watched
    through its folder with a name filter, so later files of the same name
    pattern are not mixed in.
    """
    import posixpath

    from epirank.sources.objects import _filesystem

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" not in path:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(path)
        if filesystem.get_file_info(base).type == pafs.FileType.File:
            folder, name = posixpath.split(path.rstrip("/"))
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_notice_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet notice files under ``path`` (a folder or a file)."""
    return stream_parquet(spark, path, schema, max_files_per_trigger)


def dedup_notices(notices: DataFrame) -> DataFrame:
    """One row per ``msg_id``, however late its first notice arrives."""
    return notices.dropDuplicates(["msg_id"])


def is_record_arrival(prefix: str = RECORDS_PREFIX, suffix: str = ".json"):
    """Notices that must refresh the report: a created object under the
    record prefix with a '.json' name (case-sensitive)."""
    key = F.col("object_key")
    return (
        F.col("event_name").startswith("ObjectCreated:")
        & key.startswith(prefix)
        & key.endswith(suffix)
    )


def refresh_triggers(notices: DataFrame, prefix: str = RECORDS_PREFIX) -> DataFrame:
    """Triggering notices: msg_id, event_time, object_key, cca3 (the basename
    without '.json')."""
    return notices.where(is_record_arrival(prefix)).select(
        "msg_id", "event_time", "object_key", strip_suffix(basename("object_key"), ".json").alias("cca3")
    )


def run_to_table(stream: DataFrame, out_dir: str) -> DataFrame:
    """Run a stream once over what is available into a Parquet table with a
    checkpoint, and return the table."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/table")


def run_dedup_arrival_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: stream the notices and keep one row per message."""
    tables = Tables(spark, tables_dir)
    path = tables.path("arrival_notices")
    stream = read_notice_stream(spark, path, tables.schema("arrival_notices"))
    out = out_dir or new_work_dir(spark, "dedup-notices")
    return run_to_table(dedup_notices(stream).select(*NOTICE_COLUMNS), out)


def run_arrival_refresh_triggers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: stream the notices and keep each triggering message once."""
    tables = Tables(spark, tables_dir)
    stream = read_notice_stream(spark, tables.path("arrival_notices"), tables.schema("arrival_notices"))
    out = out_dir or new_work_dir(spark, "refresh-triggers")
    # Filtering first keeps only triggering ids in the de-duplication state.
    return run_to_table(refresh_triggers(dedup_notices(stream.where(is_record_arrival()))), out)
