"""Landing country records, one JSON object per code, first run wins.

Runs are the valid API responses in ``(fetched_at, fetch_id)`` order.  A code
is landed by the first run in which it appears and ``<code>.json`` is not
stored yet; its content is the **last** object with that code in that run's
array, kept whole.  Later runs never change it.

Rather than replaying runs one by one, the landing plan is one aggregate:
per code, the object with the smallest ``(fetched_at, fetch_id, -pos)``.
That is exactly "first run, last object in it", and because the stored set
only grows with codes this job lands itself, removing the codes stored
before the first run gives the same result as the sequential replay.  The
aggregate is partial/final, so a code repeated in every response costs one
candidate per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.functions.json import json_value_key
from epirank.functions.text import basename
from epirank.operators.aggregates import last_per_key
from epirank.operators.filters import require_key
from epirank.operators.joins import anti_join_new
from epirank.operators.ranking import stable_top_k
from epirank.plans.reports import lenient_totals, raw_rate_report, record_fields
from epirank.session import keep_last_of_repeated_keys, new_work_dir
from epirank.sinks.objects import write_keyed_json
from epirank.sources.objects import ObjectStore, stored_names
from epirank.sources.payloads import fetch_records, latest_records
from epirank.sources.series import DEFAULT_SERIES_FILE, series_lines
from epirank.sources.tables import Tables
from epirank.functions.numbers import percentage, round_binary

RECORDS_PREFIX = "landing/records/"


def plan_record_landing(fetches: DataFrame, stored_keys: DataFrame, prefix: str = RECORDS_PREFIX) -> DataFrame:
    """Codes to land: cca3, key, fetch_id and fetched_at (landing run), record
    (JSON text)."""
    records = require_key(fetch_records(fetches))
    first = records.groupBy("cca3").agg(
        F.min_by(
            F.struct("fetch_id", "fetched_at", F.col("element").alias("record")),
            F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("neg_pos")),
        ).alias("first")
    )
    candidates = first.select(
        "cca3",
        F.concat(F.lit(prefix), F.col("cca3"), F.lit(".json")).alias("key"),
        F.col("first.fetch_id").alias("fetch_id"),
        F.col("first.fetched_at").alias("fetched_at"),
        F.col("first.record").alias("record"),
    ).withColumn("name", F.concat(F.col("cca3"), F.lit(".json")))
    return anti_join_new(candidates, stored_names(stored_keys, prefix), "name").drop("name")


def ingest_country_records(
    spark: SparkSession,
    fetches: DataFrame,
    inventory: DataFrame,
    store: ObjectStore,
    prefix: str = RECORDS_PREFIX,
) -> DataFrame:
    """Land new codes in ``store`` and return what this run landed.

    The stored set is the inventory plus the keys that the store has by now, so a
    rerun lands nothing.  The plan is checkpointed before the write: the
    write job and the returned rows then come from one computation and the
    write cannot change the plan that produced it.
    """
    planned = plan_record_landing(fetches, inventory, prefix).drop("fetched_at")
    plan = planned.where(~store.has(spark, "key")).checkpoint(eager=True)
    write_keyed_json(plan, "cca3", "record", store.root, prefix)
    return plan


def run_ingest_country_records(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Job: land every new country record from all valid responses."""
    tables = Tables(spark, tables_dir)
    store = ObjectStore(store_root or new_work_dir(spark, "store"))
    return ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)


def scan_json_records(spark: SparkSession, store: ObjectStore, prefix: str = RECORDS_PREFIX) -> DataFrame:
    """Landed record files as rows: key, record (JSON text).  Only names ending
    in '.json' are read; hidden and empty files are skipped."""
    return store.read_text_objects(spark, prefix, "*.json").select("key", F.col("body").alias("record"))


def run_scan_json_records(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Job: land the records, then read every landed file back into typed
    columns: key, country, cca3, population, region."""
    tables = Tables(spark, tables_dir)
    store = ObjectStore(store_root or new_work_dir(spark, "store"))
    ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)
    return record_fields(scan_json_records(spark, store))


def run_raw_rate_report(
    spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20, store_root: str | None = None
) -> DataFrame:
    """Job: land the records, read them back from the store and rank the
    raw rates (fails on a bad last cell or a record without a name)."""
    tables = Tables(spark, tables_dir)
    store = ObjectStore(store_root or new_work_dir(spark, "store"))
    ingest_country_records(spark, tables.payload_fetches, tables.object_inventory, store)
    records = scan_json_records(spark, store)
    return raw_rate_report(tables.series_rows, tables.series_files, records, file_name, k)


def run_last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: for each code in the newest response, its last object."""
    records = require_key(latest_records(Tables(spark, tables_dir).payload_fetches))
    return last_per_key(records, "cca3", "pos", ["element"]).select(
        "cca3", "pos", F.col("element").alias("record")
    )


def run_write_keyed_json(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Job: write the newest response's last object per code as
    '<code>.json' and return each written file's key and content."""
    store = ObjectStore(store_root or new_work_dir(spark, "store"))
    latest = run_last_per_key(spark, tables_dir)
    write_keyed_json(latest, "cca3", "record", store.root, RECORDS_PREFIX)
    return scan_json_records(spark, store)


def join_records_to_totals(records: DataFrame, totals: DataFrame) -> DataFrame:
    """Records whose country equals a non-null total's country exactly."""
    named_totals = totals.where(F.col("country").isNotNull()).select("country", "total_cases")
    return records.join(named_totals, "country", "inner")


def run_join_records_to_totals(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE) -> DataFrame:
    """Job: objects of the newest response that find their country's total."""
    tables = Tables(spark, tables_dir)
    totals = lenient_totals(series_lines(tables.series_rows, tables.series_files, file_name))
    records = latest_records(tables.payload_fetches)
    return join_records_to_totals(records, totals).select(
        "pos", "cca3", "country", "population", "region", "total_cases"
    )


def run_stable_top_k(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_SERIES_FILE, k: int = 20) -> DataFrame:
    """Job: the k highest binary-rounded rates over the newest response's last
    object per code, ties by code."""
    joined = run_join_records_to_totals(spark, tables_dir, file_name)
    last_pos = run_last_per_key(spark, tables_dir).select("pos")
    rows = (
        joined.join(last_pos, "pos", "left_semi")
        .where(F.col("total_cases").isNotNull() & (F.col("population") != 0))
        .withColumn("rate", round_binary(percentage("total_cases", "population")))
    )
    return stable_top_k(rows, "rate", "cca3", k, rank_col="rank").select(
        F.col("rank").cast("int"), "cca3", "country", "total_cases", "population", "rate"
    )


def stale_landed_records(landed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Landed codes whose record differs, as a JSON value, from the code's
    last object in the newest valid response."""
    keep_last_of_repeated_keys(fetches.sparkSession)
    latest = last_per_key(require_key(latest_records(fetches)), "cca3", "pos", ["element", "population"])
    landed_fields = landed.select(
        "cca3", F.col("fetch_id").alias("landed_fetch_id"), "record",
        F.from_json("record", "struct<population: bigint>").population.alias("landed_population"),
    )
    joined = landed_fields.join(latest.select("cca3", "element", F.col("population").alias("latest_population")), "cca3")
    return joined.where(json_value_key("record") != json_value_key("element")).select(
        "cca3", "landed_fetch_id", "landed_population", "latest_population"
    )


def run_stale_landed_records(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Job: land the records, then list those the newest response changed."""
    tables = Tables(spark, tables_dir)
    landed = run_ingest_country_records(spark, tables_dir, store_root)
    return stale_landed_records(landed, tables.payload_fetches)


def landed_record_coverage(record_listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Objects of the newest response without a landed record, for each listing
    of the records prefix: listing_id, pos, cca3, reason.

    Reasons: 'missing_code' (the object has none), 'stored_before_any_run' (its
    file is older than the first response with the code), 'not_yet_fetched' (no
    file, and no response had the code when the listing was made), 'not_stored'
    (no file, though there was one).  A repeated code counts at its last position.

    The result is defined for each pair of listing and object, so the listings'
    ids and times (one row per listing) are joined to all objects.
    """
    newest = latest_records(fetches).select("pos", "cca3")
    coded = last_per_key(require_key(newest), "cca3", "pos", [])
    first = require_key(fetch_records(fetches)).groupBy("cca3").agg(F.min("fetched_at").alias("first_fetch"))
    without_code = newest.where(F.coalesce("cca3", F.lit("")) == "").select(
        F.lit(None).cast("string").alias("cca3"), "pos", F.lit(None).cast("timestamp").alias("first_fetch")
    )
    objects = coded.join(first, "cca3").select("cca3", "pos", "first_fetch").unionByName(without_code)
    listings = record_listings.groupBy("listing_id").agg(F.min("listed_at").alias("listed_at"))
    files = record_listings.groupBy("listing_id", basename("key").alias("name")).agg(
        F.min("last_modified").alias("stored_at")
    )
    pairs = objects.withColumn("name", F.concat("cca3", F.lit(".json"))).crossJoin(listings)
    reason = (
        F.when(F.col("cca3").isNull(), F.lit("missing_code"))
        .when(F.col("stored_at") < F.col("first_fetch"), F.lit("stored_before_any_run"))
        .when(F.col("stored_at").isNotNull(), F.lit(None))
        .when(F.col("first_fetch") > F.col("listed_at"), F.lit("not_yet_fetched"))
        .otherwise(F.lit("not_stored"))
    )
    found = pairs.join(files, ["listing_id", "name"], "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select("listing_id", "pos", "cca3", "reason")


def run_landed_record_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: records of the newest response that no listing entry holds, and why."""
    tables = Tables(spark, tables_dir)
    return landed_record_coverage(tables.record_listings, tables.payload_fetches)
