"""Sketch accuracy, physical plan shape and partition-count independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from epirank.operators.aggregates import last_per_key
from epirank.operators.ranking import top_k
from epirank.plans import quality, reports, responses
from epirank.plans.dimension import build_dimension_table
from epirank.plans.quality import approx_distinct_names, approx_quantiles, heavy_keys
from epirank.sources.tables import Tables


def test_distinct_estimates_exact_when_small_and_close_when_large(spark):
    small = spark.range(0, 99).select(F.lit(1).cast("bigint").alias("snapshot_id"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    large = spark.range(0, 50_000).select(F.lit(2).cast("bigint").alias("snapshot_id"), F.concat(F.lit("m"), (F.col("id") % 20_000).cast("string")).alias("name"))
    got = {r.snapshot_id: r.names for r in approx_distinct_names(small.unionByName(large)).collect()}
    assert got[1] == 99
    assert abs(got[2] - 20_000) <= 0.05 * 20_000
    assert abs(got[None] - 20_099) <= 0.05 * 20_099


def test_quantiles_are_actual_values_within_rank_bound(spark):
    values = [(i * 7 % 1001,) for i in range(1, 3001)]
    df = spark.createDataFrame(values, "total_cases bigint")
    ordered = sorted(v for (v,) in values)
    n = len(ordered)
    for row in approx_quantiles(df, "total_cases").collect():
        assert row.value in set(ordered)
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row.value]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_keys_threshold(spark):
    rows = [("hot",)] * 340 + [("warm",)] * 10 + [("cold",)] * 5 + [(None,)] * 20 + [(f"k{i}",) for i in range(625)]
    df = spark.createDataFrame(rows, "country string")
    got = {r.country: r.lines for r in heavy_keys(df, "country").collect()}
    assert got == {"hot": 340, "warm": 10, None: 20}


def test_curated_plan_is_pruned_jvm_only_and_top_k(spark, sf001):
    tables = Tables(spark, sf001)
    import tempfile

    dim = build_dimension_table(spark, tables.payload_fetches, tempfile.mkdtemp(prefix="plan-dim-") + "/d")
    report = reports.curated_rate_report(tables.series_rows, tables.series_files, dim)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,timeseries_confirmed_global.csv)]" in plan
    series_scan = [line for line in plan.splitlines() if "series_rows" in line and "ReadSchema" in line]
    assert series_scan and all("province" not in line and "lat" not in line for line in series_scan)
    assert "HashAggregate" in plan and "partial_sum" in plan


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_results_do_not_depend_on_partition_count(spark, sf001, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        tables = Tables(spark, sf001)
        records = responses.latest_records(tables.payload_fetches).repartition(int(partitions))
        last = sorted(tuple(r) for r in last_per_key(records.where(F.col("cca3") != ""), "cca3", "pos", ["element"]).collect())
        ranked = [tuple(r) for r in reports.run_top_k(spark, sf001).collect()]
        cells = sorted(tuple(r) for r in quality.run_series_cell_quality(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    key = (len(last), ranked, cells)
    cache = test_results_do_not_depend_on_partition_count.__dict__.setdefault("seen", [])
    cache.append(key)
    assert all(k == cache[0] for k in cache)


def test_top_k_tie_order_is_defined(spark):
    rows = [("b", "R", 1, 5.0), ("a", "R", 2, 5.0), ("a", None, 1, 5.0), ("c", "R", 1, None), ("d", "R", 1, 7.0)]
    df = spark.createDataFrame(rows, "country string, region string, population bigint, rate double")
    got = [(r.country, r.region, r.rank) for r in top_k(df, "rate", 4, ("country", "region", "population"), rank_col="rank").collect()]
    assert got == [("d", "R", 1), ("a", "R", 2), ("a", None, 3), ("b", "R", 4)]


def test_raw_plan_is_jvm_only_and_top_k(spark, sf001, scratch):
    from epirank.plans.records import ingest_country_records, scan_json_records
    from epirank.plans.reports import raw_rate_report, strict_totals
    from epirank.sources.objects import ObjectStore
    from epirank.sources.series import series_lines

    tables = Tables(spark, sf001)
    store = ObjectStore(f"{scratch}/store")
    ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)
    report = raw_rate_report(tables.series_rows, tables.series_files, scan_json_records(spark, store))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The report's totals are materialised before its join.
    file_name = "timeseries_confirmed_global.csv"
    totals = strict_totals(series_lines(tables.series_rows, tables.series_files, file_name), file_name)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,timeseries_confirmed_global.csv)]" in plan


def test_an_empty_name_is_a_name(spark):
    names = spark.createDataFrame([(1, ""), (1, "a"), (2, "")], "snapshot_id long, name string")
    assert {r.snapshot_id: r.names for r in approx_distinct_names(names).collect()} == {1: 2, 2: 1, None: 2}
