"""Row filters.  Each is one predicate, so Catalyst pushes it as far down as
it can (into the Parquet scan where the column comes straight from it)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_manifest(listing: DataFrame, entry_type: str = "file", suffix: str = ".csv") -> DataFrame:
    """Entries whose type equals ``entry_type`` and whose name ends with
    ``suffix``, exactly: case-sensitive and untrimmed, so 'a.CSV', 'a.csv '
    and 'a.csv.gz' are out.  Repeats are kept."""
    return listing.where((F.col("type") == entry_type) & F.col("name").endswith(suffix))


def filter_suffix(keys: DataFrame, suffix: str = ".json", column: str = "key") -> DataFrame:
    """Keys ending with ``suffix`` exactly (case-sensitive, untrimmed)."""
    return keys.where(F.col(column).endswith(suffix))


def require_key(records: DataFrame, key: str = "cca3") -> DataFrame:
    """Drop records whose key is missing, null or ''.  A key of spaces stays."""
    return records.where(F.col(key) != "")


def filter_not_null(records: DataFrame, column: str = "population") -> DataFrame:
    """Drop rows with a null value; 0 stays."""
    return records.where(F.col(column).isNotNull())


def filter_positive_total(totals: DataFrame, column: str = "total_cases") -> DataFrame:
    """Keep groups whose total is above 0; 0, negative and null totals go."""
    return totals.where(F.col(column) > 0)


def filter_denominator(records: DataFrame, column: str = "population") -> DataFrame:
    """Drop null or zero denominators; negatives stay."""
    return records.where(F.col(column) != 0)


def project_report(df: DataFrame, columns=("country", "region", "population", "total_cases"), renames=None) -> DataFrame:
    """Rename, select and order the report columns; values are unchanged."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return df.select(*columns)
