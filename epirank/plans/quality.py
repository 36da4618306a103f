"""Data-quality, reconciliation and sketch jobs over the raw inputs.

They make the silent rules of the reports visible: which lines would be
skipped or break a report, which countries never join, why the two reports
disagree, and where the data is skewed before a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.numbers import (
    cast_long,
    parses_as_number,
    percentage,
    round_binary,
    round_half_up,
    truncate_number,
)
from epirank.functions.text import fold_case
from epirank.operators.filters import filter_positive_total
from epirank.plans.dimension import build_dimension_table
from epirank.plans.reports import lenient_totals, record_fields
from epirank.session import new_work_dir
from epirank.sinks.tables import read_written_table, write_table
from epirank.sources.series import (
    DEFAULT_SERIES_FILE,
    all_series_lines,
    cell_at_label,
    day_cells,
    series_headers,
    series_lines,
)
from epirank.sources.tables import Tables

# ------------------------------------------------------------ cell parsing


def distinct_cells(series_rows: DataFrame) -> DataFrame:
    """Every distinct cell text over all files and lines: ``raw``."""
    return series_rows.select(F.explode("cells").alias("raw")).where(F.col("raw").isNotNull()).distinct()


def run_cast_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the lenient integer value of every distinct cell text."""
    cells = distinct_cells(Tables(spark, tables_dir).series_rows)
    return cells.select("raw", cast_long("raw").alias("value"))


def run_truncate_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the strict float-style value of every distinct cell text and
    whether it parses."""
    cells = distinct_cells(Tables(spark, tables_dir).series_rows)
    value = truncate_number("raw")
    return cells.select("raw", value.alias("value"), parses_as_number("raw").alias("parses"))


# ------------------------------------------------------------ line checks


def problem_list(country=None):
    """Array of the problems of a line with ``cells`` and ``labels``; a
    blank country is null in ``country`` (default: the ``country`` column)."""
    n_cells = F.size("cells")
    n_labels = F.size("labels")
    country = F.col("country") if country is None else country
    latest = cell_at_label()
    return F.array_compact(
        F.array(
            F.when(n_cells < n_labels, F.lit("short")),
            F.when(n_cells > n_labels, F.lit("long")),
            F.when(country.isNull(), F.lit("blank_country")),
            F.when(cast_long(latest).isNull(), F.lit("bad_latest")),
            F.when(~parses_as_number(latest), F.lit("not_number")),
        )
    )


def quarantined_lines(series_rows: DataFrame, series_files: DataFrame) -> DataFrame:
    """Whole lines that have at least one problem, with ``problems`` (array)
    and ``labels`` (the header's day-label count)."""
    with_header = series_rows.join(series_headers(series_files), "file_name", "inner")
    blank_as_null = F.when(F.col("country") != "", F.col("country"))
    tagged = with_header.withColumn("problems", problem_list(blank_as_null))
    return tagged.where(F.size("problems") > 0).select(
        *series_rows.columns, "problems", F.size("labels").cast("int").alias("labels")
    )


def run_validate_series_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: check every line of every series file against its header, write
    the lines with problems to a quarantine table (partitioned by file) and
    return one row per (line, problem) as written.

    Clean lines stay where they are for the reports.  The check is one
    narrow pass over the lines (the header side is a broadcast of one row
    per file); only the problem lines are written.
    """
    tables = Tables(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "series-validation")
    path = f"{out}/quarantined_lines"
    lines = quarantined_lines(tables.series_rows, tables.series_files)
    write_table(lines, path, "file_name")
    written = read_written_table(spark, path, lines.schema)
    return written.select(
        "row_id",
        "file_name",
        F.explode("problems").alias("problem"),
        F.size("cells").cast("int").alias("cells"),
        "labels",
    )


def cell_profile(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per file and day label: how many cells are present, blank, unreadable
    leniently, not numbers strictly, fractional or negative.

    Cells are exploded with their position only (the header's labels are
    attached after aggregating, per file and position; a label without cells
    counts 0), each cell is parsed once in a projection, and the counts are partial/final aggregates keyed
    by (file, position).  ``labels`` maps (file_name, pos) to the label.
    """
    cells = day_cells(lines, "file_name")
    lenient = cast_long("cell")
    parsed = cells.select(
        "file_name",
        "pos",
        (F.trim("cell") == "").alias("blank"),
        lenient.alias("lenient"),
        parses_as_number("cell").alias("strict_ok"),
        F.col("cell").contains(".").alias("has_dot"),
    )
    profile = parsed.groupBy("file_name", "pos").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(~F.col("blank") & F.col("lenient").isNull()).alias("lenient_null"),
        F.count_if(~F.col("strict_ok")).alias("not_number"),
        # Lenient texts have no exponent, so a '.' is what makes one fractional.
        F.count_if(F.col("lenient").isNotNull() & F.col("strict_ok") & F.col("has_dot")).alias("fractional"),
        F.count_if(F.col("lenient") < 0).alias("negative"),
    )
    counts = [c for c in profile.columns if c not in ("file_name", "pos")]
    return labels.join(profile, ["file_name", "pos"], "left").select(
        "file_name", "label", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def header_labels(series_files: DataFrame) -> DataFrame:
    """One row per (file, day label): file_name, pos (0-based), label."""
    from epirank.sources.series import ENTITY_LABELS

    return series_files.select(
        "file_name",
        F.posexplode(F.slice("header", ENTITY_LABELS + 1, F.greatest(F.size("header") - ENTITY_LABELS, F.lit(0)))).alias(
            "pos", "label"
        ),
    )


def run_series_cell_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: column-by-column profile of the count cells of every file."""
    tables = Tables(spark, tables_dir)
    return cell_profile(all_series_lines(tables.series_rows, tables.series_files), header_labels(tables.series_files))


# ------------------------------------------------------------ join losses


def _fold(c):
    return fold_case(F.trim(c))


def unmatched_countries(positive: DataFrame, dimension: DataFrame) -> DataFrame:
    """Positive-total countries with no dimension row of exactly the same
    text (a blank country included), with the smallest dimension name that
    matches after trimming spaces and case-folding."""
    exact = dimension.where(F.col("country").isNotNull()).select("country").distinct()
    missing = positive.join(exact, "country", "left_anti")
    near = dimension.where(F.col("country").isNotNull()).groupBy(_fold("country").alias("folded")).agg(
        F.min("country").alias("near_match")
    )
    return missing.withColumn("folded", _fold("country")).join(near, "folded", "left").select(
        "country", "total_cases", "near_match"
    )


def run_unmatched_series_countries(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: series countries with cases that no dimension row matches."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'unmatched')}/countries")
    positive = filter_positive_total(
        lenient_totals(series_lines(tables.series_rows, tables.series_files, file_name))
    ).select("country", "total_cases")
    return unmatched_countries(positive, dimension)


def report_disagreement(
    series_rows: DataFrame,
    series_files: DataFrame,
    dimension: DataFrame,
    records: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
) -> DataFrame:
    """Both reports' values side by side for every country with series lines
    that the dimension or a landed record knows, and the first reason why
    they differ.  Nothing here fails on the values that make the raw report
    fail: those are among the reasons.

    Reasons, in order: 'bad_cell' (a last cell is no number, so the raw report
    fails), 'not_landed' / 'not_in_dimension' (only one side has the country
    under this code), 'no_cases' (only the raw report keeps totals of 0 or
    less), 'no_population' (only the curated report keeps a population of 0),
    'population', 'total', 'rounding', else 'same'.
    """
    cell = cell_at_label()
    strict = truncate_number(cell)
    totals = series_lines(series_rows, series_files, file_name).groupBy("country").agg(
        F.sum(cast_long(cell)).alias("curated_total_cases"),
        F.sum(strict).alias("raw_total_cases"),
        F.count_if(strict.isNull()).alias("bad_cells"),
    )
    curated = dimension.select(
        "country", F.col("country_code").alias("cca3"), F.col("population").alias("curated_population"),
        F.col("region").alias("curated_region"), F.lit(True).alias("in_dimension"),
    )
    landed = record_fields(records).select(
        "country", "cca3", F.col("population").alias("raw_population"),
        F.col("region").alias("raw_region"), F.lit(True).alias("is_landed"),
    )
    sides = curated.join(landed, ["country", "cca3"], "full").join(totals, "country", "inner")
    rated = sides.withColumn(
        "curated_rate", round_half_up(percentage("curated_total_cases", "curated_population"))
    ).withColumn("raw_rate", round_binary(percentage("raw_total_cases", "raw_population")))

    def differs(what: str):
        return ~F.col(f"curated_{what}").eqNullSafe(F.col(f"raw_{what}"))

    reason = (
        F.when(F.col("bad_cells") > 0, F.lit("bad_cell"))
        .when(F.col("is_landed").isNull(), F.lit("not_landed"))
        .when(F.col("in_dimension").isNull(), F.lit("not_in_dimension"))
        .when(F.coalesce("curated_total_cases", F.lit(0)) <= 0, F.lit("no_cases"))
        .when(F.coalesce("raw_population", F.lit(0)) == 0, F.lit("no_population"))
        .when(differs("population"), F.lit("population"))
        .when(differs("total_cases"), F.lit("total"))
        .when(differs("rate"), F.lit("rounding"))
        .otherwise(F.lit("same"))
    )
    return rated.select(
        "country",
        "cca3",
        F.coalesce("curated_region", "raw_region").alias("region"),
        "curated_population",
        "raw_population",
        "curated_total_cases",
        "raw_total_cases",
        "curated_rate",
        "raw_rate",
        reason.alias("reason"),
    )


def run_report_disagreement(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: rebuild the dimension, land the records and explain, per country,
    why the two reports differ."""
    from epirank.plans.records import ingest_country_records, scan_json_records
    from epirank.sources.objects import ObjectStore

    tables = Tables(spark, tables_dir)
    work = new_work_dir(spark, "disagreement")
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{work}/countries")
    store = ObjectStore(f"{work}/store")
    ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)
    records = scan_json_records(spark, store)
    return report_disagreement(tables.series_rows, tables.series_files, dimension, records, file_name)


# ------------------------------------------------------------ sketches


def approx_distinct_names(listing: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct names per listing call plus the whole listing
    (snapshot_id null).

    A rollup builds one HyperLogLog sketch per call and one for the whole
    table in a single scan with partial aggregation.  At ``lg_config_k=12``
    the relative standard error is about 1.6%; small cardinalities stay in
    the sketch's exact list mode.  Sketches pass over empty text, so a letter
    stands before every name.
    """
    sketches = listing.rollup("snapshot_id").agg(
        F.hll_sketch_agg(F.concat(F.lit("n"), "name"), lg_config_k).alias("sketch")
    )
    return sketches.select("snapshot_id", F.hll_sketch_estimate("sketch").alias("names"))


def run_approx_distinct_listed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: estimated distinct file names per listing call and overall."""
    return approx_distinct_names(Tables(spark, tables_dir).dir_listing)


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of a column from a mergeable summary, without a full sort:
    one row per q with an actual value whose rank is within count/accuracy
    of the exact rank."""
    qs = list(quantiles)
    summary = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("values")
    )
    zipped = summary.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.values").cast("bigint").alias("value"))


def run_approx_case_total_quantiles(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: quantiles of per-country case totals."""
    tables = Tables(spark, tables_dir)
    totals = lenient_totals(series_lines(tables.series_rows, tables.series_files, file_name))
    return approx_quantiles(totals, "total_cases")


def heavy_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts come from a partial/final aggregate (one row per key per map
    partition crosses the shuffle); the total is a scalar subquery over the
    same input.  The counts are exact, so the threshold is exact too.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines") >= F.lit(share) * total).select(key, "lines")


def run_approx_heavy_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: countries holding at least 1% of all series lines."""
    rows = Tables(spark, tables_dir).series_rows
    return heavy_keys(rows.select(F.when(F.col("country") != "", F.col("country")).alias("country")), "country")
