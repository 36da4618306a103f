"""Wide time-series files, stored as one row per CSV line.

``series_files`` holds each file's header; ``series_rows`` holds each data
line with its first four cells as columns and the day cells as an array.  A
header starts with four entity labels (province, country, lat, long) and then
one day label per column, so the cell under header label ``i`` (1-based) is
``cells[i - 4]``.

``file_name`` is unique in ``series_files``, so filtering it to one file
leaves at most one row: that side is broadcast with a proven bound and the
line table is never shuffled to find its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTITY_LABELS = 4
DEFAULT_SERIES_FILE = "timeseries_confirmed_global.csv"


def file_header(series_files: DataFrame, file_name: str) -> DataFrame:
    """The one header row of a file: ``file_name, labels`` (day labels only)."""
    return series_files.where(F.col("file_name") == file_name).select(
        "file_name",
        F.slice("header", ENTITY_LABELS + 1, F.greatest(F.size("header") - ENTITY_LABELS, F.lit(0))).alias("labels"),
    )


def series_lines(series_rows: DataFrame, series_files: DataFrame, file_name: str) -> DataFrame:
    """Lines of one file with their header's day labels attached.

    Columns: row_id, file_name, province, country (blank as null), cells,
    labels.  The header side holds at most one row (unique file names), so it
    is broadcast.
    """
    lines = series_rows.where(F.col("file_name") == file_name).select(
        "row_id",
        "file_name",
        "province",
        F.when(F.col("country") != "", F.col("country")).alias("country"),
        "cells",
    )
    return lines.join(F.broadcast(file_header(series_files, file_name)), "file_name", "inner")


def series_headers(series_files: DataFrame) -> DataFrame:
    """Day labels of every file: file_name, labels."""
    return series_files.select(
        "file_name",
        F.slice("header", ENTITY_LABELS + 1, F.greatest(F.size("header") - ENTITY_LABELS, F.lit(0))).alias("labels"),
    )


def all_series_lines(series_rows: DataFrame, series_files: DataFrame) -> DataFrame:
    """Lines of every file with their own header's day labels.

    The header table has one row per file; it is tiny but not bounded by a
    promise, so the join is left to the planner, which broadcasts it after
    measuring it.
    """
    headers = series_headers(series_files)
    lines = series_rows.select(
        "row_id",
        "file_name",
        "province",
        F.when(F.col("country") != "", F.col("country")).alias("country"),
        "cells",
    )
    return lines.join(headers, "file_name", "inner")


def day_cells(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line and cell under a day label: the columns, pos, cell.

    Cells beyond the header are cut off before exploding, so that no label
    array travels with the exploded cells.
    """
    within = lines.select(*columns, F.slice("cells", 1, F.size("labels")).alias("cells"))
    return within.select(*columns, F.posexplode("cells").alias("pos", "cell"))


def cell_at_label(labels_col: str = "labels", cells_col: str = "cells", label=None):
    """Cell under a day label, by position; null when the line is shorter.

    With ``label=None`` the last label is used (the positionally last column,
    never the greatest date or value).
    """
    labels = F.col(labels_col)
    if label is None:
        position = F.size(labels)
    else:
        position = F.array_position(labels, F.lit(label) if isinstance(label, str) else label).cast("int")
    return F.when(position > 0, F.try_element_at(F.col(cells_col), position))


def latest_column(lines: DataFrame) -> DataFrame:
    """Entity columns plus only the positionally last column of the series.

    Columns: row_id, country, latest_label, latest (raw text).
    """
    return lines.select(
        "row_id",
        "country",
        F.try_element_at("labels", F.lit(-1)).alias("latest_label"),
        cell_at_label().alias("latest"),
    )


def require_label(series_files: DataFrame, file_name: str, label: str) -> DataFrame:
    """One-row check that fails the job when ``label`` is not a day label of
    the file; yields the label's 1-based day position."""
    header = file_header(series_files, file_name)
    found = header.select(F.array_position("labels", F.lit(label)).cast("int").alias("position"))
    checked = found.agg(F.max("position").alias("position")).select(
        F.when(
            F.coalesce(F.col("position"), F.lit(0)) > 0, F.col("position")
        ).otherwise(
            F.raise_error(F.lit(f"label {label!r} is not a day label of {file_name!r}"))
        ).alias("position")
    )
    return checked


# ------------------------------------------------------------ CSV files

# A comma and the field after it, in double quotes or not.
_NEXT_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _continued_lines(lines: DataFrame) -> DataFrame:
    """Lines of records that span several: file_name, row_id, record (its first
    line's row_id).

    A record goes on where a quote stays open, so it begins and ends with the
    lines whose quotes are odd in number.  Only those lines are numbered: within
    their split of the file first, then by how many the splits before hold.
    """
    odd = lines.where((F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1)
    split = Window.partitionBy("file_name", "split")
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = odd.groupBy("file_name", "split").agg(F.count("*").alias("n")).select(
        "file_name", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    numbered = odd.select("file_name", "split", "row_id", F.row_number().over(split.orderBy("row_id")).alias("i")).join(
        before, ["file_name", "split"]
    )
    # The first opens a record, the second closes it, and so on.
    spans = numbered.groupBy("file_name", F.shiftright(F.col("before") + F.col("i") - 1, 1).alias("pair")).agg(
        F.min(F.struct("row_id", "split")).alias("opens"), F.max(F.struct("row_id", "split")).alias("closes"), F.count("*").alias("n")
    ).select("file_name", "opens", F.when(F.col("n") == 2, F.col("closes")).alias("closes"))
    here = spans.where("opens.split = closes.split").select(
        "file_name", F.col("opens.row_id").alias("record"), F.expr("explode(sequence(opens.row_id, closes.row_id))").alias("row_id")
    )
    # Few records cross into another split: at most one for each.
    bounds = lines.groupBy("file_name", "split").agg(F.min("row_id").alias("first"), F.max("row_id").alias("last"))
    across = (
        spans.where("closes is null or opens.split != closes.split").join(bounds, "file_name")
        .where("split >= opens.split and (closes is null or split <= closes.split)")
        .select("file_name", F.col("opens.row_id").alias("record"), F.explode(F.sequence(
            F.greatest("first", "opens.row_id"), F.least("last", "closes.row_id")
        )).alias("row_id"))
    )
    return here.unionByName(across)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of one or more CSV files, read in parallel splits: file_name,
    row_id (ascending in file order), line.

    Line breaks in double quotes belong to their field; a quote doesn't occur in a
    field without quotes.  Files whose quotes all close on their own line are
    not shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    continued = _continued_lines(lines).checkpoint(eager=True)
    if not continued.isEmpty():
        marked = lines.join(continued, ["file_name", "row_id"], "left")
        text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_id", "line"))), lambda part: part["line"]), "\n")
        spanning = marked.where("record is not null").groupBy("file_name", F.col("record").alias("row_id")).agg(text.alias("line"))
        lines = marked.where("record is null").select("file_name", "row_id", "line").unionByName(spanning)
    return lines.select("file_name", "row_id", F.regexp_replace("line", r"\r\z", "").alias("line")).where("line != ''")


def read_series_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read wide time-series CSV files into the line form.

    Returns ``(series_rows, series_files)``: one row per data line (row_id
    ascending in line order, province, country, lat, lon and the remaining
    cells, each cell exactly as written, extra or missing cells kept as they
    are) and one header row per file.  Fields may be double-quoted with
    doubled quotes and line breaks inside.

    A pattern takes one field after the other; the header of each file is
    its first record (smallest row id), found with a per-file ``min_by``.  Its
    row id, one per file, is broadcast, so that no file's lines meet in one task.
    """
    raw = csv_records(spark, path)
    fields = raw.select(
        "file_name", "row_id", F.transform(
            F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_NEXT_FIELD), 1), _unquote
        ).alias("fields")
    )
    firsts = fields.groupBy("file_name").agg(
        F.min("row_id").alias("header_row"), F.min_by("fields", "row_id").alias("header")
    )
    series_files = firsts.select("file_name", "header")
    data = fields.join(F.broadcast(firsts.select("file_name", "header_row")), "file_name", "inner").where(
        F.col("row_id") != F.col("header_row")
    )
    series_rows = data.select(
        "row_id",
        "file_name",
        F.coalesce(F.try_element_at("fields", F.lit(1)), F.lit("")).alias("province"),
        F.coalesce(F.try_element_at("fields", F.lit(2)), F.lit("")).alias("country"),
        F.coalesce(F.try_element_at("fields", F.lit(3)), F.lit("")).alias("lat"),
        F.coalesce(F.try_element_at("fields", F.lit(4)), F.lit("")).alias("lon"),
        F.slice("fields", ENTITY_LABELS + 1, F.greatest(F.size("fields") - ENTITY_LABELS, F.lit(0))).alias("cells"),
    )
    return series_rows, series_files


def read_latest_column(spark: SparkSession, path: str) -> DataFrame:
    """Country and last day's cell of every line of one wide CSV file:
    country, latest.

    The header gives the file's width: a short line has no last cell and cells
    beyond the header are ignored.  Fields may hold commas, quotes and line
    breaks; empty ones are null.
    """
    rows, files = read_series_csv(spark, path)
    header = files.first()["header"]  # one file, one row
    cell = F.get("cells", F.lit(len(header) - ENTITY_LABELS - 1)) if len(header) > ENTITY_LABELS else F.lit(None).cast("string")
    return rows.select(F.nullif("country", F.lit("")).alias("country"), F.nullif(cell, F.lit("")).alias("latest"))
