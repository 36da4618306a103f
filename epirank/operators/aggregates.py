"""Aggregations.  All use Spark's partial + final hash aggregation, so a key
holding a large share of rows is combined map-side to one row per partition
before the shuffle: skew in the grouping key costs nothing extra."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys, value: Column | str, alias: str = "total_cases", count_alias: str | None = "lines") -> DataFrame:
    """Sum ``value`` per key (nulls skipped, null when all are null) and
    optionally count the rows of each group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.sum(v).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def distinct_names(df: DataFrame, column: str = "name") -> DataFrame:
    """The set of values of one column."""
    return df.select(column).distinct()


def sync_counts(offered: DataFrame, existing: DataFrame, on: str = "name") -> DataFrame:
    """One row: source_files (offered rows, repeats counted) and new_files
    (offered rows whose key is not in ``existing``, repeats counted); 0 and 0
    when nothing qualifies.  ``existing`` holds distinct keys.

    One left join marks the stored rows and one global aggregate counts both
    columns in a single pass.
    """
    marked = offered.select(on).join(
        existing.select(on).withColumn("_stored", F.lit(True)), on, "left"
    )
    return marked.agg(
        F.count(F.lit(1)).alias("source_files"),
        F.count_if(F.col("_stored").isNull()).alias("new_files"),
    )


def last_per_key(records: DataFrame, key: str, order: str, value_cols) -> DataFrame:
    """One row per key: the columns of its row with the greatest ``order``.

    ``max_by`` is a partial aggregate, so a key repeated in every partition
    costs one candidate per partition.
    """
    value_cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    picked = F.max_by(F.struct(*[F.col(c) for c in [order, *value_cols]]), F.col(order)).alias("_last")
    return records.groupBy(key).agg(picked).select(key, *[F.col(f"_last.{c}").alias(c) for c in [order, *value_cols]])
