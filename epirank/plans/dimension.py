"""The curated country dimension.

Rebuilt from the newest valid API response: one flat row per country object
with a population (0 kept), written as Parquet partitioned by region and
replacing the previous table.  Objects with repeated codes or names all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.operators.filters import filter_not_null, require_key
from epirank.session import new_work_dir
from epirank.sinks.tables import read_partitioned_parquet, read_written_table, write_partitioned_parquet, write_table
from epirank.sources.payloads import explode_json_array, flatten_fields, latest_records, valid_fetches
from epirank.sources.tables import Tables

DIMENSION_COLUMNS = ("country", "country_code", "population", "region")


def curate_country_dimension(fetches: DataFrame) -> DataFrame:
    """Dimension rows from the newest valid response: country, country_code,
    population, region.  Text is kept exactly; absent fields are null."""
    records = latest_records(fetches)
    return filter_not_null(records, "population").select(
        "country", F.col("cca3").alias("country_code"), "population", "region"
    )


def build_dimension_table(spark: SparkSession, fetches: DataFrame, path: str) -> DataFrame:
    """Write the dimension to ``path`` (overwriting it) and return it as read
    back, with '' regions read as null."""
    rows = curate_country_dimension(fetches)
    write_partitioned_parquet(rows, path, "region")
    return read_partitioned_parquet(spark, path, rows.schema, DIMENSION_COLUMNS)


def run_curate_country_dimension(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Job: rebuild the dimension table from the API responses under
    ``tables_dir`` and return its rows as read back."""
    tables = Tables(spark, tables_dir)
    path = table_path or f"{new_work_dir(spark, 'dimension')}/countries"
    return build_dimension_table(spark, tables.payload_fetches, path)


def run_write_partitioned_parquet(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Job: write the dimension partitioned by region and count the rows read
    back per region value (null included)."""
    dim = run_curate_country_dimension(spark, tables_dir, table_path)
    return dim.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def run_scan_dimension_parquet(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Job: stage the dimension, then scan only country, population and region,
    recovering region from the partition folders."""
    dim = run_curate_country_dimension(spark, tables_dir, table_path)
    return dim.select("country", "population", "region")


def country_dimension_history(fetches: DataFrame) -> DataFrame:
    """What every valid response stated of each code, and for how long: country_code,
    country, population, region, valid_from, valid_to.

    A row is an unbroken run of responses with the same values; it ends with the
    first response that states others or none, and is still valid (valid_to
    null) if there is no such response.  Of responses at the same time the one
    with the greatest id counts.

    Only the table of responses, one row for each call, is ordered as a whole; a
    code's rows are one for each response at most.
    """
    newest = F.max_by(F.struct("fetch_id", "fetched_at", "elements"), "fetch_id").alias("newest")
    responses = valid_fetches(fetches).groupBy("fetched_at").agg(newest).select("newest.*").checkpoint(eager=True)
    times = responses.select("fetched_at", F.lead("fetched_at").over(Window.orderBy("fetched_at")).alias("next_at"))
    records = require_key(filter_not_null(flatten_fields(explode_json_array(responses)), "population"))
    stated = records.groupBy("cca3", "fetched_at").agg(
        F.max_by(F.struct("country", "population", F.nullif("region", F.lit("")).alias("region")), "pos").alias("values")
    ).join(times, "fetched_at")
    in_time = Window.partitionBy("cca3").orderBy("fetched_at")
    goes_on = (F.lag("next_at").over(in_time) == F.col("fetched_at")) & F.lag("values").over(in_time).eqNullSafe(F.col("values"))
    runs = stated.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy(F.col("cca3").alias("country_code"), "run", "values").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "fetched_at").alias("valid_to")
    ).select("country_code", "values.country", "values.population", "values.region", "valid_from", "valid_to")


def run_country_dimension_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Job: write the dimension's history and return it as read back."""
    path = table_path or f"{new_work_dir(spark, 'dimension-history')}/countries"
    rows = country_dimension_history(Tables(spark, tables_dir).payload_fetches)
    write_table(rows, path)
    return read_written_table(spark, path, rows.schema)
