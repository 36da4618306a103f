"""The daily entry points: ingest, then rebuild the dimension and report.

``scheduled_ingest`` runs the file sync and then the record landing; a sync
failure raises before any record is written, so record arrivals always see
the synced files.  ``daily_batch_run`` adds the dimension rebuild and the
curated report, each started only after the previous step succeeded.  Each
step materialises its result before replacing a table, so a failure while
computing leaves the previous dimension and report in place.

``ingest_from_sources`` needs only the addresses of the sources, and
``landed_file_rate_report`` ranks the series file as it was landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.json import is_json_array
from epirank.functions.numbers import cast_long
from epirank.operators.aggregates import group_sum
from epirank.plans.dimension import build_dimension_table, curate_country_dimension
from epirank.plans.records import ingest_country_records
from epirank.plans.reports import curated_rate_report, rank_curated
from epirank.plans.store import discover_dataset
from epirank.plans.sync import SERIES_PREFIX, Fetcher, sync_series_files
from epirank.sinks.tables import read_partitioned_parquet, write_partitioned_parquet, write_single_csv
from epirank.sources.http import fetch_uris
from epirank.sources.objects import ObjectStore
from epirank.sources.series import DEFAULT_SERIES_FILE, read_latest_column


def scheduled_ingest(
    spark: SparkSession,
    listing: DataFrame,
    fetches: DataFrame,
    inventory: DataFrame,
    store: ObjectStore,
    fetch: Fetcher | None = None,
) -> DataFrame:
    """Sync series files, then land records; returns the objects this run
    added: key, kind ('series' or 'record')."""
    synced = sync_series_files(spark, listing, inventory, store, fetch)
    landed = ingest_country_records(spark, fetches, inventory, store)
    return synced.select("key", F.lit("series").alias("kind")).unionByName(
        landed.select("key", F.lit("record").alias("kind"))
    )


def daily_batch_run(
    spark: SparkSession,
    listing: DataFrame,
    fetches: DataFrame,
    inventory: DataFrame,
    series_rows: DataFrame,
    series_files: DataFrame,
    store: ObjectStore,
    dimension_path: str,
    report_path: str,
    fetch: Fetcher | None = None,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
) -> DataFrame:
    """Ingest, rebuild the dimension, write the curated report; returns the
    report rows in rank order."""
    scheduled_ingest(spark, listing, fetches, inventory, store, fetch)
    dimension_rows = curate_country_dimension(fetches).checkpoint(eager=True)
    write_partitioned_parquet(dimension_rows, dimension_path, "region")
    dimension = read_partitioned_parquet(spark, dimension_path, dimension_rows.schema, ["country", "country_code", "population", "region"])
    report = curated_rate_report(series_rows, series_files, dimension, file_name, k).checkpoint(eager=True)
    write_single_csv(report, report_path)
    return report


def download_array(spark: SparkSession, uri: str) -> DataFrame:
    """The JSON array behind an address, as one row with its ``body``, downloaded
    once; anything else there fails the job."""
    fetched = fetch_uris(spark.createDataFrame([(uri,)], "uri string"))
    body = F.col("body").cast("string")
    checked = F.when(is_json_array(body), body).otherwise(F.raise_error(F.lit(f"no JSON array at {uri}")))
    return fetched.select(checked.alias("body")).checkpoint(eager=True)


def ingest_from_sources(
    spark: SparkSession,
    listing_uri: str,
    files_uri: str,
    countries_uri: str,
    inventory: DataFrame,
    store: ObjectStore,
) -> DataFrame:
    """Download the folder listing and the country array, and land the files and
    records that are new; returns the objects written: key, kind.

    A listed file's address is ``files_uri`` followed by its percent-encoded
    name.  The country array is downloaded after all files are stored, so a
    failure there leaves the files in place and lands no record.
    """
    entries = download_array(spark, listing_uri).select(
        F.explode(F.from_json("body", "array<struct<name: string, type: string>>")).alias("entry")
    )
    listing = entries.select(
        F.lit(1).cast("bigint").alias("snapshot_id"),
        F.current_timestamp().alias("listed_at"),
        "entry.name",
        "entry.type",
        F.lit("").alias("sha"),
        F.concat(F.lit(files_uri), F.replace(F.url_encode("entry.name"), F.lit("+"), F.lit("%20"))).alias("download_url"),
    )
    synced = sync_series_files(spark, listing, inventory, store)
    fetches = download_array(spark, countries_uri).select(
        F.lit(1).cast("bigint").alias("fetch_id"), F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("http_status"), "body",
    )
    landed = ingest_country_records(spark, fetches, inventory, store)
    return synced.select("key", F.lit("series").alias("kind")).unionByName(
        landed.select("key", F.lit("record").alias("kind"))
    )


def landed_file_rate_report(
    spark: SparkSession,
    listing: DataFrame,
    fetches: DataFrame,
    store: ObjectStore,
    dimension_path: str,
    report_path: str,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
) -> DataFrame:
    """Sync the listed files, then rank the countries of the landed CSV file
    whose key contains ``file_name`` and write the report as one CSV file.

    Files that are in the store already are not downloaded again, so the
    report follows the landed file and not later changes at its source.
    """
    nothing_else = spark.createDataFrame([], "key string")
    sync_series_files(spark, listing, nothing_else, store)
    key = discover_dataset(store.keys(spark, [SERIES_PREFIX]), SERIES_PREFIX, file_name).first()["key"]
    lines = read_latest_column(spark, store.path_of(key))
    totals = group_sum(lines, "country", cast_long("latest"), "total_cases", "lines")
    dimension = build_dimension_table(spark, fetches, dimension_path)
    report = rank_curated(totals, dimension, k).checkpoint(eager=True)
    write_single_csv(report, report_path)
    return report
