"""Keep every version of the listed series files.

The sync never fetches a stored file again, so what a source changed later is lost.
The archive downloads a file whenever its content hash changed and stores each
version under a key of its own.

Versions follow from the listing alone: per name, in the order of listing calls,
each hash that differs from the one before starts a version.  So a rerun finds the
same keys, and downloads only what the store doesn't have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.plans.sync import missing_files, offered_per_run, store_fetched
from epirank.sources.objects import ObjectStore

ARCHIVE_PREFIX = "archive/series/"


def plan_file_versions(listing: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Every version of every listed CSV file: name, version (from 1), sha,
    first_snapshot_id, valid_from, valid_to, key, download_url.

    A window holds one name's listing calls, of which there are as many as runs.
    """
    in_order = Window.partitionBy("name").orderBy("run_start", "snapshot_id")
    changed = offered_per_run(listing).withColumn("before", F.lag("sha").over(in_order)).where("before is null or sha != before")
    version = F.row_number().over(in_order)
    return changed.select(
        "name", version.alias("version"), "sha", F.col("snapshot_id").alias("first_snapshot_id"),
        F.col("run_start").alias("valid_from"), F.lead("run_start").over(in_order).alias("valid_to"),
        F.concat(F.lit(prefix), F.col("name"), F.format_string("/%06d", version)).alias("key"), "download_url",
    )


def archive_file_versions(listing: DataFrame, store: ObjectStore) -> DataFrame:
    """Download and store the versions that ``store`` doesn't have; returns all
    versions, with when each was current, and whether it is ``new``."""
    versions = plan_file_versions(listing).checkpoint(eager=True)
    plan = missing_files(versions, store).checkpoint(eager=True)
    store_fetched(plan, None, store)
    new = plan.select("key", F.lit(True).alias("new"))
    return versions.join(new, "key", "left").select(
        "name", "version", "sha", "first_snapshot_id", "valid_from", "valid_to", F.coalesce("new", F.lit(False)).alias("new")
    )
