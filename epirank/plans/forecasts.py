"""Forecasts of each country's case total.

An outbreak slows down as it grows: the daily growth rate of the total falls
in proportion to the total, until it ends at some final size.  A line fitted
through the growth rates of the last two weeks gives that size and the speed, and
with them the logistic curve that starts at the last known total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.numbers import cast_long
from epirank.sources.series import DEFAULT_SERIES_FILE, series_lines
from epirank.sources.tables import Tables

#: Days of growth that a curve is fitted to.
FITTED_DAYS = 14


def forecast_totals(
    series_rows: DataFrame,
    series_files: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
    days: int = 14,
    held_back: int = 0,
) -> DataFrame:
    """Totals of the ``days`` days after the last known one: country, position
    (1 for the first day label, going on past the header's end), forecast, actual.

    The last ``held_back`` day labels count as unknown and only fill ``actual``, to
    compare forecasts with what came.  Countries without a positive total on the
    last known day have no rows.  Forecasts never fall; a country whose totals
    give no growth to fit stays at its last total.

    The lines are summed once, to one row per country with the totals around the
    last known day; everything after works on these.
    """
    known = F.size("labels") - held_back

    def total_on(offset: int):
        day = known + offset
        cell = F.when((day > 0) & (day <= F.size("labels")), F.try_element_at("cells", F.when(day > 0, day)))
        return F.sum(cast_long(cell))

    lines = series_lines(series_rows, series_files, file_name).where(F.col("country").rlike(r"\S") & (known > 0))
    totals = lines.groupBy("country").agg(
        F.max(known).alias("known"),
        F.array(*[total_on(n) for n in range(-FITTED_DAYS, 1)]).alias("past"),
        F.array(*[total_on(n) for n in range(1, days + 1)]).alias("actual"),
    ).withColumn("last", F.element_at("past", -1).cast("double")).where("last > 0")

    steps = F.arrays_zip(
        F.slice("past", 1, FITTED_DAYS).alias("before"), F.slice("past", 2, FITTED_DAYS).alias("after")
    )
    growth, size = F.log(F.col("after") / F.col("before")), (F.col("after") + F.col("before")) / 2
    fitted = totals.select("country", F.inline(steps)).where("before > 0 and after > 0").groupBy("country").agg(
        F.regr_slope(growth, size).alias("slope"), F.avg(growth).alias("mean_growth"), F.avg(size).alias("mean_size")
    )

    slope = F.coalesce("slope", F.lit(0.0))
    curves = totals.join(fitted, "country", "left").select(
        "country", "known", "last", "actual", slope.alias("slope"),
        (F.col("mean_growth") - slope * F.col("mean_size")).alias("first_growth"),
    ).withColumn("growth", F.coalesce(F.col("first_growth") + F.col("slope") * F.col("last"), F.lit(0.0)))
    ahead = F.col("pos") + 1
    final = F.greatest(F.try_divide(-F.col("first_growth"), F.col("slope")), "last")
    logistic = final / (1 + (final / F.col("last") - 1) * F.exp(-F.col("first_growth") * ahead))
    forecast = (
        F.when(F.col("growth") <= 0, F.col("last"))
        .when(F.col("slope") < 0, logistic)
        .otherwise(F.col("last") * (1 + F.col("growth") * ahead))
    )
    return curves.select("*", F.posexplode("actual").alias("pos", "total")).select(
        "country", (F.col("known") + ahead).alias("position"), forecast.alias("forecast"), F.col("total").alias("actual")
    )


def run_forecast_country_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: forecasts for the last 14 days of the confirmed cases, beside what came."""
    tables = Tables(spark, tables_dir)
    return forecast_totals(tables.series_rows, tables.series_files, held_back=14)
