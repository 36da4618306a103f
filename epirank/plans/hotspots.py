"""Hotspots: the places with the most new cases around them.

Places are points on the sphere, and two are near each other if the straight line
between them is short enough.  To sum the cases around every point without comparing
all pairs, space is cut into cubes as wide as that line, so only neighbouring cubes
matter.  Two cubes whose points are all near each other need their totals only;
those with none are dropped; other pairs with few points are compared point by point,
and those with many are cut into smaller cubes, level by level.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.numbers import cast_long, parses_as_number
from epirank.session import new_work_dir
from epirank.sources.series import DEFAULT_SERIES_FILE, cell_at_label, file_header
from epirank.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: Two cubes are compared point by point up to this many pairs.
MOST_PAIRS = 100_000
#: Cubes are halved at most this often: then they are a few centimetres wide.
DEEPEST = 20
#: Places looked at together when ranking.
PAGE = 1000


def chord_km(radius_km: float) -> float:
    """The straight line between points ``radius_km`` apart on the ground."""
    return 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))


def on_sphere(lat: Column, lon: Column) -> list[Column]:
    """x, y and z in kilometres from the centre of the Earth."""
    up, around = F.radians(lat), F.radians(lon)
    xyz = (F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up))
    return [(F.lit(EARTH_RADIUS_KM) * c).alias(axis) for c, axis in zip(xyz, AXES)]


def places(series_rows: DataFrame, series_files: DataFrame, file_name: str, days: int) -> DataFrame:
    """Lines at a valid position with their new cases of the last ``days`` days:
    row_id, province, country, lat, lon, own_cases (0 where unknown or negative)."""
    header = F.broadcast(file_header(series_files, file_name))  # one row
    lat, lon = (F.when(parses_as_number(c), F.trim(c).try_cast("double")) for c in ("lat", "lon"))
    before = F.size("labels") - days
    earlier = F.when(before > 0, F.try_element_at("cells", F.when(before > 0, before)))
    new = cast_long(cell_at_label()) - cast_long(earlier)
    return series_rows.where(F.col("file_name") == file_name).join(header, "file_name").select(
        "row_id", "province", "country", lat.alias("lat"), lon.alias("lon"),
        F.greatest(F.coalesce(new, F.lit(0)), F.lit(0)).alias("own_cases"),
    ).where("lat between -90 and 90 and lon between -180 and 180")


def cases_around(points: DataFrame, radius_km: float, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """For every point the cases of all points within the radius, its own included.

    ``points`` has a unique ``row_id``, ``x``, ``y``, ``z`` and ``own_cases``, and is
    read several times, so it should be a written table.  Returns row_id, new_cases.
    """
    chord = chord_km(radius_km)

    def cube(level: int) -> Column:
        return F.struct(*[F.floor(F.col(a) * (2**level / chord)).alias(a) for a in AXES])

    def cubes(level: int, name: str) -> DataFrame:
        """Cubes with points, their number and cases, and the cube around each."""
        return points.groupBy(cube(level).alias(name)).agg(
            F.count("*").alias(f"{name}_points"), F.sum("own_cases").alias(f"{name}_cases")
        ).withColumn(f"{name}_outer", F.struct(*[F.floor(F.col(f"{name}.{a}") / 2).alias(a) for a in AXES]))

    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = cubes(0, "here")
    for a in AXES:
        around = around.withColumn(f"d{a}", F.explode(steps))
    there = F.struct(*[(F.col(f"here.{a}") + F.col(f"d{a}")).alias(a) for a in AXES])
    pairs = around.withColumn("there", there).join(cubes(0, "there"), "there")

    found = []
    for level in range(DEEPEST + 1):
        # Least and greatest distance of points in the two cubes, in widths of a cube.
        apart = [F.abs(F.col(f"here.{a}") - F.col(f"there.{a}")) for a in AXES]
        least = sum(F.pow(F.greatest(d - 1, F.lit(0)), F.lit(2)) for d in apart)
        most = sum(F.pow(d + 1, F.lit(2)) for d in apart)
        few = F.lit(True) if level == DEEPEST else F.col("here_points") * F.col("there_points") <= most_pairs
        kind = F.when(most <= 4**level, "near").when(few, "compare").otherwise("split")
        path = new_work_dir(points.sparkSession, "cubes")
        pairs.where(least <= 4**level).select("here", "there", "there_cases", kind.alias("kind")).write.parquet(path)
        pairs = points.sparkSession.read.parquet(path)

        located = points.withColumn("here", cube(level))
        totals = pairs.where("kind = 'near'").groupBy("here").agg(F.sum("there_cases").alias("cases"))
        found.append(located.join(totals, "here").select("row_id", "cases"))
        other = points.select(cube(level).alias("there"), *[F.col(a).alias(f"to_{a}") for a in AXES], F.col("own_cases").alias("cases"))
        squares = sum(F.pow(F.col(a) - F.col(f"to_{a}"), F.lit(2)) for a in AXES)
        compared = located.join(pairs.where("kind = 'compare'").select("here", "there"), "here").join(other, "there")
        found.append(compared.where(squares <= chord**2).select("row_id", "cases"))

        split = pairs.where("kind = 'split'").select(F.col("here").alias("here_outer"), F.col("there").alias("there_outer"))
        if split.isEmpty():
            break
        pairs = split.join(cubes(level + 1, "here"), "here_outer").join(cubes(level + 1, "there"), "there_outer")
    return reduce(DataFrame.union, found).groupBy("row_id").agg(F.sum("cases").alias("new_cases"))


def ranked_apart(scored: DataFrame, radius_km: float, k: int) -> list[tuple]:
    """The ``k`` points with the most new cases, each farther than the radius from
    those before it, as (rank, row_id, new_cases).

    Points are read in pages from the top, leaving out those near ranked ones, so the
    driver holds one page at a time however many points lie around a hotspot.
    """
    limit = chord_km(radius_km) ** 2
    ranked = []
    while len(ranked) < k:
        rest = scored.where("new_cases > 0")
        for r in ranked:
            rest = rest.where(sum(F.pow(F.col(a) - F.lit(r[a]), F.lit(2)) for a in AXES) > limit)
        page = rest.orderBy(F.desc("new_cases"), "row_id").limit(PAGE).collect()
        for p in page:
            if len(ranked) < k and all(sum((p[a] - r[a]) ** 2 for a in AXES) > limit for r in ranked):
                ranked.append(p)
        if len(page) < PAGE:
            break
    return [(n, r["row_id"], r["new_cases"]) for n, r in enumerate(ranked, 1)]


def case_hotspots(
    series_rows: DataFrame,
    series_files: DataFrame,
    file_name: str = DEFAULT_SERIES_FILE,
    radius_km: float = 100.0,
    days: int = 7,
    k: int = 20,
) -> DataFrame:
    """The ``k`` places with the most new cases within the radius in the last
    ``days`` days: rank, row_id, province, country, lat, lon, new_cases.

    A place near a higher-ranked one is passed over, though its cases count in all
    sums.  Ties go to the smallest row_id; places without cases around have no rank.
    Lines at the same position are one point, named by its smallest row_id.
    """
    spark = series_rows.sparkSession
    work = new_work_dir(spark, "hotspots")
    at = places(series_rows, series_files, file_name, days)
    at.groupBy("lat", "lon").agg(F.min("row_id").alias("row_id"), F.sum("own_cases").alias("own_cases")).select(
        "row_id", "own_cases", *on_sphere(F.col("lat"), F.col("lon"))
    ).write.parquet(f"{work}/points")
    points = spark.read.parquet(f"{work}/points")
    points.join(cases_around(points, radius_km), "row_id").write.parquet(f"{work}/scored")
    ranked = ranked_apart(spark.read.parquet(f"{work}/scored"), radius_km, k)
    top = spark.createDataFrame(ranked, "rank int, row_id bigint, new_cases bigint")
    return at.join(F.broadcast(top), "row_id").select(
        "rank", "row_id", "province", "country", "lat", "lon", "new_cases"
    ).orderBy("rank")


def run_case_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the 20 hotspots of confirmed cases in the last week."""
    tables = Tables(spark, tables_dir)
    return case_hotspots(tables.series_rows, tables.series_files)
