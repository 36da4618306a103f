"""Joins.

Equi-joins here are between country-grained tables (totals per country,
dimension rows per country) or between names.  No side is hinted for
broadcast unless its size is proven by construction (one-row aggregates).
The planner broadcasts a side only after measuring it against
``spark.sql.autoBroadcastJoinThreshold`` (statically from file sizes, and
again at runtime under adaptive execution); beyond that it shuffles both
sides on the key and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def equi_join(facts: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join on exact equality of ``on``: case, spaces and accents count.

    Unmatched rows vanish for an inner join and a key repeated in the
    dimension multiplies rows.
    """
    return facts.join(dim, on, how)


def join_totals_to_dimension(totals: DataFrame, dim: DataFrame, on: str = "country") -> DataFrame:
    """Attach dimension columns to each total by exact key."""
    return equi_join(totals, dim, on, "inner")


def anti_join_new(offered: DataFrame, existing: DataFrame, on: str = "name") -> DataFrame:
    """Offered rows whose key is not in ``existing``; offered repeats stay.

    ``existing`` must not hold null keys to behave as a set difference of
    names (a left anti join never matches a null key, so a null offered name
    is always kept).
    """
    return offered.join(existing.select(on), on, "left_anti")
