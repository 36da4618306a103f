"""Recompute the raw rate report whenever a new country record file arrives.

The stream carries only the *signal*: each micro-batch that contains at
least one triggering notice (a created ``landing/records/*.json`` object)
recomputes the whole report from the full series file and the full landed
record set, then overwrites the report table.  CSV arrivals, removals, test
events and other names never refresh.  Because every refresh is a full
recompute followed by an overwrite, replays after a failure, redelivered
notices and late notices only repeat an identical refresh; the checkpoint
makes a restart resume after the last processed notice file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.plans.records import ingest_country_records, scan_json_records
from epirank.plans.reports import RAW_COLUMNS, raw_rate_report
from epirank.session import new_work_dir
from epirank.sinks.tables import read_written_table, write_table
from epirank.sources.objects import ObjectStore
from epirank.sources.series import DEFAULT_SERIES_FILE
from epirank.sources.tables import Tables
from epirank.streaming.notices import is_record_arrival, read_notice_stream

REPORT_SCHEMA = "rank int, country string, region string, population bigint, total_cases bigint, infection_rate_pct double"


def write_ranked_report(report: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the ordered report as one file with a rank.

    ``report`` is a top-k result: one partition already in rank order, so
    numbering rows in arrival order inside that partition gives the rank.
    """
    from pyspark.sql import Window

    order = Window.orderBy(F.monotonically_increasing_id())
    ranked = report.coalesce(1).withColumn("rank", F.row_number().over(order).cast("int"))
    write_table(ranked.select("rank", *RAW_COLUMNS).coalesce(1), path)


def read_ranked_report(spark: SparkSession, path: str) -> DataFrame:
    """The last written report in rank order, or no rows if none was written."""
    return read_written_table(spark, path, REPORT_SCHEMA).orderBy("rank").select(*RAW_COLUMNS)


def refresh_on_arrival(
    notices: DataFrame,
    recompute: Callable[[], DataFrame],
    report_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the refresh stream; returns the ``StreamingQuery``.

    ``recompute`` builds the full report from the current inputs.
    """
    triggers = notices.where(is_record_arrival()).select("msg_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_ranked_report(recompute(), report_path)

    writer = triggers.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_report_recompute(spark: SparkSession, tables: Tables, store: ObjectStore, file_name: str, k: int):
    """A recompute function that rereads the whole series file and every
    landed record file."""

    def recompute() -> DataFrame:
        records = scan_json_records(spark, store)
        return raw_rate_report(tables.series_rows, tables.series_files, records, file_name, k)

    return recompute


def run_refresh_report_on_arrival(
    spark: SparkSession,
    tables_dir: str,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
    work_dir: str | None = None,
    notices_path: str | None = None,
) -> DataFrame:
    """Job: land the country records, then stream the arrival notices and
    refresh the raw report on every record arrival; returns the final report."""
    tables = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "refresh")
    store = ObjectStore(f"{work}/store")
    ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)
    source = notices_path or tables.path("arrival_notices")
    notices = read_notice_stream(spark, source, tables.schema("arrival_notices"))
    query = refresh_on_arrival(
        notices, raw_report_recompute(spark, tables, store, file_name, k), f"{work}/report", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return read_ranked_report(spark, f"{work}/report")
