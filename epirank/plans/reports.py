"""Case-rate reports: the top countries by cases as a share of population.

Two presets over the same operators:

* **curated** -- totals from the lenient cell conversion (``cast_long``),
  only positive totals, joined to the curated Parquet dimension, rate
  rounded half-up on its decimal text, nulls (population 0) last, ties by
  country, region and population.
* **raw** -- totals from the strict float conversion (``truncate_number``),
  which fails the job on a bad cell; joined to the landed per-code records,
  zero/null populations dropped, rate rounded on its exact binary value, ties
  by record key.

Plan shape (curated): a pruned scan of one series file -> per-country
partial/final hash aggregate -> equi-join to the dimension (broadcast only
after the planner measures it) -> ``TakeOrderedAndProject`` for the top k.
The aggregate runs before the join, so the join sees one row per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.functions.json import decode_json_strict
from epirank.functions.numbers import cast_long, percentage, round_binary, round_half_up, truncate_number
from epirank.operators.aggregates import group_sum
from epirank.operators.filters import filter_denominator, filter_positive_total
from epirank.operators.joins import join_totals_to_dimension
from epirank.operators.ranking import top_k
from epirank.plans.dimension import build_dimension_table
from epirank.session import new_work_dir
from epirank.sinks.tables import write_single_csv
from epirank.sources.series import DEFAULT_SERIES_FILE, cell_at_label, day_cells, file_header, latest_column, series_lines
from epirank.sources.tables import Tables

CURATED_COLUMNS = ("country", "region", "population", "total_cases", "infection_rate_percentage")
RAW_COLUMNS = ("country", "region", "population", "total_cases", "infection_rate_pct")
CURATED_TIEBREAK = ("country", "region", "population")


# ------------------------------------------------------------------ totals


def lenient_totals(lines: DataFrame, label: str | None = None) -> DataFrame:
    """Per country: total_cases (``cast_long`` of the cell under ``label`` or
    the last label, nulls skipped) and lines (every line counted)."""
    value = cast_long(cell_at_label(label=label))
    return group_sum(lines, "country", value, "total_cases", "lines")


def strict_totals(lines: DataFrame, file_name: str, label: str | None = None) -> DataFrame:
    """Per country: total_cases from ``truncate_number``; a missing, blank or
    non-numeric cell fails the job, naming the file, line and cell."""
    cell = cell_at_label(label=label)
    value = truncate_number(cell)
    checked = F.when(value.isNotNull(), value).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"series file {file_name}: line "),
                F.col("row_id").cast("string"),
                F.lit(" has a last cell that is not a number: "),
                F.coalesce(F.concat(F.lit("'"), cell, F.lit("'")), F.lit("<missing>")),
            )
        )
    ).cast("bigint")
    return group_sum(lines, "country", checked, "total_cases", "lines")


# ------------------------------------------------------------------ curated


def curated_rate_rows(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Positive totals joined to the dimension by exact country, with the
    rounded rate; one row per matching dimension row."""
    positive = filter_positive_total(totals.select("country", "total_cases"))
    joined = join_totals_to_dimension(positive, dimension.select("country", "population", "region"))
    return joined.select(
        "country",
        "region",
        "population",
        "total_cases",
        round_half_up(percentage("total_cases", "population")).alias("infection_rate_percentage"),
    )


def rank_curated(totals: DataFrame, dimension: DataFrame, k: int = 20) -> DataFrame:
    """The k highest curated rates, nulls last, ties by country, region, population."""
    rows = curated_rate_rows(totals, dimension)
    return top_k(rows, "infection_rate_percentage", k, CURATED_TIEBREAK).select(*CURATED_COLUMNS)


def curated_rate_report(
    series_rows: DataFrame,
    series_files: DataFrame,
    dimension: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
    label: str | None = None,
) -> DataFrame:
    """The k highest rates, nulls last, ties by country, region, population."""
    lines = series_lines(series_rows, series_files, file_name)
    return rank_curated(lenient_totals(lines, label), dimension, k)


def curated_rate_history(
    series_rows: DataFrame, series_files: DataFrame, dimension: DataFrame, file_name: str = DEFAULT_SERIES_FILE
) -> DataFrame:
    """Every country's curated rate for every day of the series: position (1
    for the first day label), label and the report's columns.

    Each line's cells are exploded with their positions only, parsed once,
    summed per (position, country) with map-side combining and joined once to
    the dimension.  Labels are attached at the end from the file's single
    header row.
    """
    cells = day_cells(series_lines(series_rows, series_files, file_name), "country")
    totals = cells.select("pos", "country", cast_long("cell").alias("value")).groupBy("pos", "country").agg(
        F.sum("value").alias("total_cases")
    )
    joined = filter_positive_total(totals).join(dimension.select("country", "population", "region"), "country", "inner")
    labels = file_header(series_files, file_name).select(F.posexplode("labels").alias("pos", "label"))
    return joined.join(F.broadcast(labels), "pos", "inner").select(
        (F.col("pos") + 1).cast("int").alias("position"),
        "label",
        "country",
        "region",
        "population",
        "total_cases",
        round_half_up(percentage("total_cases", "population")).alias("infection_rate_percentage"),
    )


def curated_rate_report_per_day(
    series_rows: DataFrame,
    series_files: DataFrame,
    dimension: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
) -> DataFrame:
    """The curated report for every day label of the file, ranked 1..k.

    The ranking window is partitioned by day and holds at most one row per
    (country, dimension row), never a whole table.
    """
    history = curated_rate_history(series_rows, series_files, dimension, file_name)
    order = [F.col("infection_rate_percentage").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in CURATED_TIEBREAK]
    ranked = history.withColumn("rank", F.row_number().over(Window.partitionBy("position").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("label", F.col("rank").cast("int"), *CURATED_COLUMNS)


# ------------------------------------------------------------------ raw


def record_fields(records: DataFrame) -> DataFrame:
    """Typed columns of landed records (``key``, ``record`` JSON text): key,
    country, cca3, population, region.  A record that is not a JSON object
    fails the job."""
    parsed = records.select("key", decode_json_strict("record", "landed record").alias("r"))
    return parsed.select(
        "key",
        F.col("r.name.common").alias("country"),
        F.col("r.cca3").alias("cca3"),
        F.col("r.population").alias("population"),
        F.col("r.region").alias("region"),
    )


def raw_rate_report(
    series_rows: DataFrame,
    series_files: DataFrame,
    records: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
) -> DataFrame:
    """The k highest rates from landed records (``key, record``).

    Fails on a bad last cell or on a record without ``name.common``; keeps
    totals of 0 or less; drops null or zero populations; ties by key.

    Filters and the join would drop bad rows that match nothing before anyone
    notices.  So the totals and the records' fields, both small, are
    materialised first: every line and every record is read once, and checked.
    """
    lines = series_lines(series_rows, series_files, file_name)
    totals = strict_totals(lines, file_name).select("country", "total_cases").checkpoint(eager=True)
    named = record_fields(records).withColumn(
        "country",
        F.coalesce("country", F.raise_error(F.concat(F.lit("landed record without name.common: "), F.col("key")))),
    ).checkpoint(eager=True)
    usable = filter_denominator(named, "population")
    joined = usable.join(totals, "country", "inner")
    rated = joined.withColumn("infection_rate_pct", round_binary(percentage("total_cases", "population")))
    return top_k(rated, "infection_rate_pct", k, ("key",)).select(*RAW_COLUMNS)


# ------------------------------------------------------------------ jobs


def run_curated_rate_report(
    spark: SparkSession,
    tables_dir: str,
    file_name: str = DEFAULT_SERIES_FILE,
    k: int = 20,
    work_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Job: rebuild the dimension, rank the top k rates and write the report
    as one CSV file (overwriting the previous one).  Returns the report rows
    in rank order, materialised once so that the write and the caller read
    the same result."""
    tables = Tables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "curated-report")
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{work}/countries")
    report = curated_rate_report(tables.series_rows, tables.series_files, dimension, file_name, k, label)
    report = report.checkpoint(eager=True)
    write_single_csv(report, f"{work}/infection_rate_report")
    return report


def run_write_single_csv(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20) -> DataFrame:
    """Job: write the curated report as one CSV file with a header (replacing
    the folder) and return the file as numbered text lines, header first."""
    from epirank.sinks.tables import read_text_lines

    work = new_work_dir(spark, "report-csv")
    run_curated_rate_report(spark, tables_dir, file_name, k, work_dir=work)
    return read_text_lines(spark, f"{work}/infection_rate_report")


def run_rate_report_as_of_day(spark: SparkSession, tables_dir: str, label: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20) -> DataFrame:
    """Job: the curated report computed from the column under ``label``; a
    label absent from the header fails the job."""
    from epirank.sources.series import require_label

    tables = Tables(spark, tables_dir)
    require_label(tables.series_files, file_name, label).collect()
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'as-of-day')}/countries")
    return curated_rate_report(tables.series_rows, tables.series_files, dimension, file_name, k, label)


def run_rate_report_per_day(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20) -> DataFrame:
    """Job: the curated report for every day of the series, ranked per day."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'per-day')}/countries")
    return curated_rate_report_per_day(tables.series_rows, tables.series_files, dimension, file_name, k)


def run_country_rate_history(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: every country's curated rate for every day, as one long table for charts."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'history')}/countries")
    return curated_rate_history(tables.series_rows, tables.series_files, dimension, file_name)


def run_top_k(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20) -> DataFrame:
    """Job: the curated report's ranking step with rank numbers 1..k."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'top-k')}/countries")
    lines = series_lines(tables.series_rows, tables.series_files, file_name)
    rows = curated_rate_rows(lenient_totals(lines), dimension)
    return top_k(rows, "infection_rate_percentage", k, CURATED_TIEBREAK, rank_col="rank").select(
        F.col("rank").cast("int"), *CURATED_COLUMNS
    )


def run_latest_column(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: entity columns plus the positionally last cell of each line."""
    tables = Tables(spark, tables_dir)
    return latest_column(series_lines(tables.series_rows, tables.series_files, file_name))


def run_group_sum(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: lenient totals and line counts per country of one series file."""
    tables = Tables(spark, tables_dir)
    return lenient_totals(series_lines(tables.series_rows, tables.series_files, file_name))


def run_filter_positive_total(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: countries whose lenient total is above zero."""
    return filter_positive_total(run_group_sum(spark, tables_dir, file_name)).select("country", "total_cases")


def run_join_totals_to_dimension(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: positive totals with population and region by exact country."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'join')}/countries")
    positive = run_filter_positive_total(spark, tables_dir, file_name)
    return join_totals_to_dimension(positive, dimension.select("country", "population", "region")).select(
        "country", "total_cases", "population", "region"
    )


def run_percentage(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: unrounded rate of every joined (total, dimension) pair."""
    joined = run_join_totals_to_dimension(spark, tables_dir, file_name)
    return joined.select("country", "total_cases", "population", percentage("total_cases", "population").alias("pct"))


def run_round_half_up(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: each joined rate next to its half-up rounding on decimal text."""
    return run_percentage(spark, tables_dir, file_name).select("pct", round_half_up("pct").alias("rounded"))


def run_round_binary(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: each non-null joined rate next to its rounding on the exact binary
    value, ties to even."""
    pct = run_percentage(spark, tables_dir, file_name).where(F.col("pct").isNotNull())
    return pct.select("pct", round_binary("pct").alias("rounded"))


def run_project_report(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: the joined rows as the report's first four columns."""
    from epirank.operators.filters import project_report

    return project_report(run_join_totals_to_dimension(spark, tables_dir, file_name))


# ------------------------------------------------------------------ rollups and trends


def region_rate_report(series_rows: DataFrame, series_files: DataFrame, dimension: DataFrame, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Curated rates rolled up per region and for all regions together.

    Uses the same joined rows as the curated report (positive totals joined
    by exact country).  Per region: countries (joined rows), population and
    total_cases summed, and the rate of the sums rounded half-up.  The
    dimension's null region is its own row; ``is_total`` marks the grand
    total, told apart from it by ``grouping``.
    """
    lines = series_lines(series_rows, series_files, file_name)
    positive = filter_positive_total(lenient_totals(lines).select("country", "total_cases"))
    joined = join_totals_to_dimension(positive, dimension.select("country", "population", "region"))
    rolled = joined.rollup("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population"),
        F.sum("total_cases").alias("total_cases"),
        (F.grouping("region") == 1).alias("is_total"),
    )
    return rolled.select(
        "region",
        "is_total",
        "countries",
        "population",
        "total_cases",
        round_half_up(percentage("total_cases", "population")).alias("infection_rate_percentage"),
    )


def run_region_rate_report(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: curated rates per region and overall."""
    tables = Tables(spark, tables_dir)
    dimension = build_dimension_table(spark, tables.payload_fetches, f"{new_work_dir(spark, 'regions')}/countries")
    return region_rate_report(tables.series_rows, tables.series_files, dimension, file_name)


def daily_new_cases(series_rows: DataFrame, series_files: DataFrame, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """New cases per country and day from cumulative counts.

    Per (country, day): total_cases is the lenient sum of the lines' cells
    under that day; new_cases is the change from the previous day's total
    (the first day's total for the first day; null when either total is
    null); revised is true when the cumulative total fell, which marks an
    upstream revision instead of reporting negative new cases silently.

    Cells are exploded with positions and summed per (position, country) with
    map-side combining; the day-over-day difference is a window partitioned
    by country whose partitions hold one row per day label.
    """
    lines = series_lines(series_rows, series_files, file_name)
    cells = day_cells(lines, "country")
    totals = cells.select("pos", "country", cast_long("cell").alias("value")).groupBy("country", "pos").agg(
        F.sum("value").alias("total_cases")
    )
    previous = F.lag("total_cases").over(Window.partitionBy("country").orderBy("pos"))
    first_day = F.row_number().over(Window.partitionBy("country").orderBy("pos")) == 1
    changes = totals.select(
        "country",
        "pos",
        "total_cases",
        F.when(first_day, F.col("total_cases")).otherwise(F.col("total_cases") - previous).alias("new_cases"),
    )
    labels = file_header(series_files, file_name).select(F.posexplode("labels").alias("pos", "label"))
    return changes.join(F.broadcast(labels), "pos", "inner").select(
        "country",
        "label",
        (F.col("pos") + 1).cast("int").alias("position"),
        "total_cases",
        "new_cases",
        (F.col("new_cases") < 0).alias("revised"),
    )


def run_daily_new_cases(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: new cases per country and day, with revisions flagged."""
    tables = Tables(spark, tables_dir)
    return daily_new_cases(tables.series_rows, tables.series_files, file_name)
