"""Responses of the country API, one row per call.

A *valid fetch* is a call with HTTP status 200 whose body is one complete
JSON array.  Its elements are the country objects, kept as JSON text so that
unknown fields and explicit nulls survive until a record is landed.

Every body is parsed once: "the latest valid fetch" is a global aggregate that
keeps one parsed response for each task and yields exactly one row.
No window over the whole table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epirank.functions.json import (
    decode_json,
    decode_json_strict,
    is_json_array,
    is_json_object,
    is_json_value,
    json_array_elements,
)


def valid_fetches(fetches: DataFrame) -> DataFrame:
    """Calls with status 200 whose body parses as a JSON array.

    Columns: fetch_id, fetched_at, elements.
    """
    return (
        fetches.where(F.col("http_status") == 200)
        .select("fetch_id", "fetched_at", json_array_elements("body").alias("elements"))
        .where(F.col("elements").isNotNull())
    )


def latest_valid_fetch(fetches: DataFrame) -> DataFrame:
    """The valid fetch with the greatest fetched_at, ties by greatest fetch_id.

    Columns: fetch_id, fetched_at, elements (zero or one row).
    """
    newest = F.max_by(F.struct("fetch_id", "fetched_at", "elements"), F.struct("fetched_at", "fetch_id"))
    return valid_fetches(fetches).agg(newest.alias("newest")).where("newest is not null").select("newest.*")


def explode_json_array(valid: DataFrame) -> DataFrame:
    """One row per array element, in array order.

    Columns: fetch_id, fetched_at, pos (0-based int), element (JSON text).
    Repeated elements each give a row.
    """
    return valid.select(
        "fetch_id", "fetched_at", F.posexplode("elements").alias("pos", "element")
    ).withColumn("pos", F.col("pos").cast("int"))


def flatten_fields(elements: DataFrame, strict: bool = False) -> DataFrame:
    """Pull the nested record fields out under flat names.

    Adds country (name.common), cca3, population, region, subregion; keeps
    the other columns.  Absent fields are null.  An element that is not a JSON
    object has no row; with ``strict`` it fails the job.
    """
    if not strict:
        elements = elements.where(is_json_object("element"))
    parse = decode_json_strict("element", "API element") if strict else decode_json("element")
    return elements.withColumn("_rec", parse).select(
        *[c for c in elements.columns],
        F.col("_rec.name.common").alias("country"),
        F.col("_rec.cca3").alias("cca3"),
        F.col("_rec.population").alias("population"),
        F.col("_rec.region").alias("region"),
        F.col("_rec.subregion").alias("subregion"),
    )


def latest_records(fetches: DataFrame, strict: bool = False) -> DataFrame:
    """Flattened objects of the latest valid fetch, with ``pos`` and ``element``."""
    return flatten_fields(explode_json_array(latest_valid_fetch(fetches)), strict=strict)


def fetch_records(fetches: DataFrame) -> DataFrame:
    """Flattened objects of every valid fetch, with ``fetch_id``, ``fetched_at``,
    ``pos`` and ``element``."""
    return flatten_fields(explode_json_array(valid_fetches(fetches)))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Why each call can or cannot be used.

    Adds ``reason``: 'http_error' when the status is not 200 or missing, else
    'empty_body' for a null or blank body, else 'invalid_json' when the body
    is not one complete JSON value, else 'not_array'; null for a valid fetch.
    """
    body = F.col("body")
    blank = ~body.rlike(r"[^ \t\r\n]")
    any_value = is_json_value(body)
    return fetches.withColumn(
        "reason",
        F.when(~F.col("http_status").eqNullSafe(F.lit(200)), F.lit("http_error"))
        .when(body.isNull() | blank, F.lit("empty_body"))
        .when(is_json_array(body), F.lit(None).cast("string"))
        .when(~any_value, F.lit("invalid_json"))
        .otherwise(F.lit("not_array")),
    )


def infer_json(elements: DataFrame, column: str, staging_path: str) -> DataFrame:
    """Parse JSON texts with a schema inferred across all of them.

    The texts are staged as a text table and read back with Spark's JSON
    reader, whose schema inference is a distributed pass over every text
    (conflicting types widen, e.g. integer with number to double, anything
    with a string to string).  Fields absent from a text are null.  Jobs
    with a known record shape use ``decode_json`` instead and skip the
    inference pass.
    """
    elements.select(F.col(column).alias("value")).write.mode("overwrite").text(staging_path)
    return elements.sparkSession.read.json(staging_path)
