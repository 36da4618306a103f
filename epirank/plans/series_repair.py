"""Cumulative counts with their gaps filled, made never to fall.

Sources revise their counts, skip days and mistype cells, so new cases per day
taken from the counts as they are can be negative.  The repaired counts of a line
are the closest ones (by the sum of squared differences) that never fall; they
have the same sum, and a line without faults stays as it is.

Each line is repaired by itself, in Arrow batches where it lies: nothing is
shuffled, and only lines that fall somewhere take more than array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.numbers import cast_long
from epirank.session import ship_package
from epirank.sources.series import series_headers
from epirank.sources.tables import Tables


def never_falling(counts: list[int]) -> list[float]:
    """The sequence closest to ``counts`` that never falls.

    Neighbours that fall are pooled into their mean until no mean is below the
    one before.  Sums stay integers, so the only rounding is each mean's.
    """
    pools: list[tuple[int, int]] = []
    for total in counts:
        size = 1
        while pools and pools[-1][0] * size > total * pools[-1][1]:
            before, n = pools.pop()
            total, size = total + before, size + n
        pools.append((total, size))
    return [total / size for total, size in pools for _ in range(size)]


def repair_lines(counts: pa.Array) -> pa.Array:
    """Repair each list of counts; null and negative ones take the repaired value
    before them, or null where there is none."""
    lengths = counts.value_lengths().to_numpy(zero_copy_only=False)
    values = counts.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    usable = values >= 0
    line = np.repeat(np.arange(len(lengths)), lengths)
    known, of_line = values[usable], line[usable]
    fitted = known.astype(np.float64)
    falls = (known[1:] < known[:-1]) & (of_line[1:] == of_line[:-1])
    for n in np.unique(of_line[1:][falls]):
        start, end = np.searchsorted(of_line, [n, n + 1])
        fitted[start:end] = never_falling(known[start:end].tolist())
    latest = np.cumsum(usable) - 1
    missing = latest < np.repeat(np.searchsorted(of_line, np.arange(len(lengths))), lengths)
    filled = np.append(fitted, 0.0)[latest]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(filled, mask=missing))


def repaired_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per day of each line: row_id, position, count, repaired."""
    for batch in batches:
        row_id, counts = batch.columns
        lengths = counts.value_lengths().to_numpy(zero_copy_only=False)
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        position = pa.array(np.arange(len(first)) - first + 1, pa.int32())
        ids = row_id.take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
        yield pa.record_batch(
            [ids, position, counts.flatten(), repair_lines(counts).flatten()], ["row_id", "position", "count", "repaired"]
        )


def repaired_series(series_rows: DataFrame, series_files: DataFrame) -> DataFrame:
    """One row per line and day label of its file: row_id, position (1 for the
    first label), count (as in the long table) and repaired."""
    ship_package(series_rows.sparkSession)
    days = series_headers(series_files).select("file_name", F.size("labels").alias("days")).where("days > 0")
    count_on = lambda day: cast_long(F.try_element_at("cells", day))
    lines = series_rows.where("cells is not null").join(days, "file_name").select(
        "row_id", F.transform(F.sequence(F.lit(1), "days"), count_on).alias("count")
    )
    return lines.mapInArrow(repaired_days, "row_id bigint, position int, count bigint, repaired double")


def run_repair_series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the counts of all series files, repaired."""
    tables = Tables(spark, tables_dir)
    return repaired_series(tables.series_rows, tables.series_files)
