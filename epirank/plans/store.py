"""Jobs over the folder listing and the stored-object inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.text import basename, build_key
from epirank.operators.aggregates import distinct_names, sync_counts
from epirank.operators.filters import filter_manifest, filter_suffix
from epirank.operators.joins import anti_join_new
from epirank.sources.listing import entries_of_latest_run
from epirank.sources.objects import list_objects, stored_names
from epirank.sources.tables import Tables

SERIES_PREFIX = "landing/series/"
SERIES_FILE_TEXT = "timeseries_confirmed_global.csv"


def run_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: every stored key with the text after its last slash."""
    inventory = Tables(spark, tables_dir).object_inventory
    return inventory.select("key", basename("key").alias("name"))


def run_build_key(spark: SparkSession, tables_dir: str, prefix: str = SERIES_PREFIX, suffix: str = "") -> DataFrame:
    """Job: the target key of every distinct listed name."""
    listing = Tables(spark, tables_dir).dir_listing
    return distinct_names(listing, "name").select("name", build_key(prefix, "name", suffix).alias("key"))


def run_distinct_names(spark: SparkSession, tables_dir: str, prefix: str = SERIES_PREFIX) -> DataFrame:
    """Job: the set of stored series file names (basenames at any depth)."""
    return stored_names(Tables(spark, tables_dir).object_inventory, prefix)


def run_filter_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: listing entries that are files with a '.csv' name."""
    return filter_manifest(Tables(spark, tables_dir).dir_listing).select("snapshot_id", "name")


def run_filter_suffix(spark: SparkSession, tables_dir: str, suffix: str = ".json") -> DataFrame:
    """Job: stored keys ending in '.json'."""
    return filter_suffix(Tables(spark, tables_dir).object_inventory, suffix).select("key")


def run_list_objects(spark: SparkSession, tables_dir: str, prefixes=(SERIES_PREFIX,)) -> DataFrame:
    """Job: stored keys under the prefixes, at any depth."""
    return list_objects(Tables(spark, tables_dir).object_inventory, list(prefixes))


def discover_dataset(inventory: DataFrame, prefix: str, text: str) -> DataFrame:
    """The first key (byte-wise) under ``prefix`` containing ``text``; the job
    fails, naming both, when none does.  A global ``min`` gives exactly one
    row even when nothing matches, so the check always runs."""
    found = inventory.where(F.col("key").startswith(prefix) & F.col("key").contains(text)).agg(
        F.min("key").alias("key")
    )
    return found.select(
        F.when(F.col("key").isNotNull(), F.col("key"))
        .otherwise(F.raise_error(F.lit(f"no stored key under {prefix!r} contains {text!r}")))
        .alias("key")
    )


def run_discover_dataset(
    spark: SparkSession, tables_dir: str, prefix: str = SERIES_PREFIX, text: str = SERIES_FILE_TEXT
) -> DataFrame:
    """Job: find the stored key of the series file."""
    return discover_dataset(Tables(spark, tables_dir).object_inventory, prefix, text)


def new_offered_files(listing: DataFrame, inventory: DataFrame, prefix: str = SERIES_PREFIX) -> DataFrame:
    """CSV entries of the latest listing call whose name is not stored."""
    offered = filter_manifest(entries_of_latest_run(listing))
    return anti_join_new(offered, stored_names(inventory, prefix), "name")


def run_anti_join_new(spark: SparkSession, tables_dir: str, prefix: str = SERIES_PREFIX) -> DataFrame:
    """Job: offered CSV files of the latest listing whose name is new."""
    tables = Tables(spark, tables_dir)
    return new_offered_files(tables.dir_listing, tables.object_inventory, prefix).select("name", "sha")


def run_sync_counts(spark: SparkSession, tables_dir: str, prefix: str = SERIES_PREFIX) -> DataFrame:
    """Job: how many CSV files the latest listing offers and how many are new."""
    tables = Tables(spark, tables_dir)
    offered = filter_manifest(entries_of_latest_run(tables.dir_listing))
    return sync_counts(offered, stored_names(tables.object_inventory, prefix), "name")


def orphan_stored_files(listing: DataFrame, inventory: DataFrame, prefix: str = SERIES_PREFIX) -> DataFrame:
    """Stored series CSV objects whose basename no listing call ever offers
    as a file; the sync never deletes these."""
    listed = listing.where(F.col("type") == "file").select("name").distinct()
    stored = list_objects(inventory, [prefix]).withColumn("name", basename("key")).where(F.col("name").endswith(".csv"))
    return anti_join_new(stored, listed, "name").select("key", "size", "last_modified")


def run_orphan_stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: stored series CSV files the source never offers."""
    tables = Tables(spark, tables_dir)
    return orphan_stored_files(tables.dir_listing, tables.object_inventory)
