"""Jobs over the country API's responses: parsing, validation and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.functions.json import is_json_object
from epirank.operators.filters import filter_denominator, filter_not_null, require_key
from epirank.session import keep_last_of_repeated_keys, new_work_dir
from epirank.sinks.tables import read_written_table, write_table
from epirank.sources.payloads import (
    classify_fetches,
    explode_json_array,
    fetch_records,
    latest_records,
    valid_fetches,
)
from epirank.sources.tables import Tables


def run_explode_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: one row per element of every valid response, in array order."""
    return explode_json_array(valid_fetches(Tables(spark, tables_dir).payload_fetches)).select(
        "fetch_id", "pos", "element"
    )


def run_flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: flat fields of every object of the newest valid response."""
    return latest_records(Tables(spark, tables_dir).payload_fetches).select(
        "pos", "country", F.col("cca3").alias("country_code"), "population", "region"
    )


def run_decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the newest response's objects parsed into the record schema; an
    element that is not an object fails the job."""
    return latest_records(Tables(spark, tables_dir).payload_fetches, strict=True).select(
        "pos", "country", "cca3", "population", "region", "subregion"
    )


def run_encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: each object of the newest response as JSON text with every field
    it had, explicit nulls and nested values included."""
    return latest_records(Tables(spark, tables_dir).payload_fetches).select("pos", F.col("element").alias("json"))


def run_require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: objects of the newest response that carry a non-empty code."""
    return require_key(latest_records(Tables(spark, tables_dir).payload_fetches)).select("pos", "cca3")


def run_filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: objects of the newest response with a population (0 kept)."""
    return filter_not_null(latest_records(Tables(spark, tables_dir).payload_fetches)).select("pos", "population")


def run_filter_denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: objects of the newest response usable as a rate denominator."""
    return filter_denominator(latest_records(Tables(spark, tables_dir).payload_fetches)).select("pos", "population")


def run_duplicate_record_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: codes present in two or more objects of one response, with how
    many distinct populations the copies carry."""
    records = require_key(fetch_records(Tables(spark, tables_dir).payload_fetches))
    grouped = records.groupBy("fetch_id", "cca3").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.count_distinct("population").cast("int").alias("populations"),
    )
    return grouped.where(F.col("copies") >= 2)


def population_history(fetches: DataFrame) -> DataFrame:
    """Per valid response and code: the population of the code's last object
    and whether it changed since the code's previous response.

    Records are hash-partitioned by code once; that partitioning serves both
    the per-(response, code) aggregate and the per-code window, so there is a
    single shuffle.  Each window partition holds one row per response that
    mentions the code -- bounded by the number of API calls, not by the data
    volume.
    """
    records = require_key(fetch_records(fetches)).repartition("cca3")
    last = records.groupBy("fetch_id", "fetched_at", "cca3").agg(
        F.max_by("population", "pos").alias("population")
    )
    order = Window.partitionBy("cca3").orderBy("fetched_at", "fetch_id")
    prev_pop = F.lag("population").over(order)
    prev_fetch = F.lag("fetch_id").over(order)
    return last.select(
        "fetch_id",
        "fetched_at",
        "cca3",
        "population",
        F.when(prev_fetch.isNull(), F.lit(None).cast("boolean"))
        .otherwise(~F.col("population").eqNullSafe(prev_pop))
        .alias("changed"),
    )


def run_population_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: each country's reported population across responses."""
    return population_history(Tables(spark, tables_dir).payload_fetches)


def quarantine_bad_fetches(fetches: DataFrame) -> DataFrame:
    """Responses a run cannot use, with the reason: fetch_id, fetched_at,
    http_status, reason."""
    return classify_fetches(fetches).where(F.col("reason").isNotNull()).select(
        "fetch_id", "fetched_at", "http_status", "reason"
    )


def run_quarantine_bad_fetches(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Job: write rejected responses (whole rows plus reason) to a quarantine
    table and return the rejected ids with their reason."""
    tables = Tables(spark, tables_dir)
    path = quarantine_path or f"{new_work_dir(spark, 'quarantine')}/rejected_fetches"
    rejected = classify_fetches(tables.payload_fetches).where(F.col("reason").isNotNull())
    write_table(rejected, path)
    return read_written_table(spark, path, rejected.schema).select("fetch_id", "fetched_at", "http_status", "reason")


# ------------------------------------------------------------ schema walk

_NODES = "array<struct<path: string, value: variant>>"


def _kind(value: Column) -> Column:
    """The JSON kind of a variant.  Integers too long for 64 bits are decimals
    without a fraction; shorter ones had a fraction or an exponent in the text."""
    name = F.schema_of_variant(value)
    digits = F.regexp_extract(name, r"^DECIMAL\((\d+),0\)$", 1).try_cast("int")
    return (
        F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
        .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
        .when((name == "BIGINT") | (digits > 18), "integer").otherwise("number")
    )


def _children(node: Column) -> Column:
    """The fields of an object or the elements of an array, with their paths."""
    path, value = node["path"], node["value"]
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    fields = F.transform(F.map_entries(value.try_cast("map<string, variant>")), lambda field: F.struct(
        F.concat(prefix, field["key"]).alias("path"), field["value"].alias("value")
    ))
    items = F.transform(value.try_cast("array<variant>"), lambda item: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), item.alias("value")
    ))
    return F.coalesce(fields, items, F.array().cast(_NODES))


def _paths_and_kinds(text: Column) -> Column:
    """Every path of a JSON object with each kind found there, as ``path newline kind``.

    One step for each level of nesting, of which a text has no more than opening brackets.
    """
    root = F.array(F.struct(F.lit("").alias("path"), F.try_parse_json(text).alias("value"))).cast(_NODES)
    levels = F.sequence(F.lit(1), F.length(text) - F.length(F.translate(text, "{[", "")))

    def descend(state: Column, _: Column) -> Column:
        nodes = F.flatten(F.transform(state["nodes"], _children))
        named = F.transform(nodes, lambda node: F.concat_ws("\n", node["path"], _kind(node["value"])))
        return F.struct(F.array_union(state["found"], named).alias("found"), nodes.alias("nodes"))

    start = F.struct(F.array().cast("array<string>").alias("found"), root.alias("nodes"))
    return F.aggregate(levels, start, descend, lambda state: state["found"])


def infer_record_schema(fetches: DataFrame) -> DataFrame:
    """Field paths seen in any object of any valid response, with the kind of
    their non-null values and how many objects carry them.

    Each object's paths are found where it is parsed; what is shuffled is one
    partial count for each path and task.
    """
    keep_last_of_repeated_keys(fetches.sparkSession)
    elements = explode_json_array(valid_fetches(fetches)).select("element").where(is_json_object("element"))
    found = elements.select(_paths_and_kinds(F.col("element")).alias("found"))
    path = lambda name: F.regexp_replace(name, r"\n[a-z]+\z", "")
    # An object counts once for each path, whatever kinds it has there.
    marks = F.concat("found", F.array_distinct(F.transform("found", lambda name: F.concat(path(name), F.lit("\npresent")))))
    merged = found.select(F.explode(marks).alias("mark")).groupBy(path(F.col("mark")).alias("path")).agg(
        F.count_if(F.col("mark").endswith("\npresent")).alias("present"),
        F.array_remove(F.collect_set(F.substring_index("mark", "\n", -1)), "present").alias("kinds"),
    )
    non_null = F.array_remove("kinds", "null")
    numeric = F.array_except(non_null, F.array(F.lit("integer"), F.lit("number")))
    json_type = (
        F.when(F.size(non_null) == 0, F.lit("null"))
        .when(F.size(non_null) == 1, F.element_at(non_null, 1))
        .when((F.size(numeric) == 0), F.lit("number"))
        .otherwise(F.lit("mixed"))
    )
    return merged.select(F.col("path").alias("field_path"), json_type.alias("json_type"), "present")


def run_infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: one nested schema across all objects of the valid responses."""
    return infer_record_schema(Tables(spark, tables_dir).payload_fetches)
