"""Read the job's input tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under the given root.
Reading is lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "series_files",
    "series_rows",
    "payload_fetches",
    "dir_listing",
    "object_inventory",
    "arrival_notices",
    "record_listings",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def schema(self, name: str):
        return read_table(self.spark, self.tables_dir, name).schema
