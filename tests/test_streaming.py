"""Streaming jobs: refresh on arrival, de-duplication, restarts.

Notices, codes and counts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest

from epirank.plans.records import ingest_country_records, scan_json_records
from epirank.plans.reports import raw_rate_report
from epirank.sinks.objects import write_objects
from epirank.sources.objects import ObjectStore
from epirank.streaming.notices import dedup_notices, read_notice_stream, refresh_triggers
from epirank.streaming.refresh import read_ranked_report, refresh_on_arrival

NOTICE_SCHEMA = (
    "msg_id string, event_time timestamp, received_at timestamp, event_name string, object_key string, "
    "object_size bigint, etag string"
)
FILE = "timeseries_confirmed_global.csv"


def notice(msg_id, minute, event, key):
    t = dt.datetime(2024, 1, 1, 0, minute)
    return (msg_id, t, t + dt.timedelta(seconds=30), event, key, 10, "e")


def drop_notices(spark, folder, name, rows):
    spark.createDataFrame(rows, NOTICE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def series(spark):
    files = spark.createDataFrame(
        [(FILE, ["Province/State", "Country/Region", "Lat", "Long", "1/1/24", "1/2/24"])], "file_name string, header array<string>"
    )
    rows = spark.createDataFrame(
        [(1, FILE, "", "Arda", "0", "0", ["1", "50"]), (2, FILE, "", "Faro", "0", "0", ["1", "10"])],
        "row_id bigint, file_name string, province string, country string, lat string, lon string, cells array<string>",
    )
    return rows, files


def test_refresh_follows_record_arrivals_only(spark, scratch):
    store = ObjectStore(f"{scratch}/store")
    rows, files = series(spark)
    calls = []

    def recompute():
        calls.append(1)
        return raw_rate_report(rows, files, scan_json_records(spark, store), FILE, 20)

    source = f"{scratch}/notices"

    def step(name, notices):
        if notices:
            drop_notices(spark, source, name, notices)
        stream = read_notice_stream(spark, f"{source}/*", NOTICE_SCHEMA)
        refresh_on_arrival(stream, recompute, f"{scratch}/report", f"{scratch}/checkpoint").awaitTermination()
        return [tuple(r) for r in read_ranked_report(spark, f"{scratch}/report").collect()]

    write_objects(spark.createDataFrame(
        [("landing/records/ZAR.json", json.dumps({"name": {"common": "Arda"}, "cca3": "ZAR", "population": 200, "region": "West"}))],
        "key string, body string"), store.root)
    got = step("s1", [notice("m1", 1, "ObjectCreated:Put", f"landing/series/{FILE}"),
                      notice("m2", 2, "ObjectCreated:Put", "landing/records/ZAR.json")])
    assert got == [("Arda", "West", 200, 50, 25.0)] and len(calls) == 1

    write_objects(spark.createDataFrame(
        [("landing/records/FAR.json", json.dumps({"name": {"common": "Faro"}, "cca3": "FAR", "population": 40, "region": "West"}))],
        "key string, body string"), store.root)
    got = step("s2", [notice("m3", 3, "ObjectCreated:Copy", "landing/records/FAR.json")])
    assert got == [("Faro", "West", 40, 10, 25.0), ("Arda", "West", 200, 50, 25.0)] and len(calls) == 2

    got = step("s3", [notice("m4", 4, "ObjectCreated:Put", "landing/records/notes.txt"),
                      notice("m5", 5, "ObjectCreated:Put", f"landing/series/{FILE}"),
                      notice("m6", 6, "ObjectCreated:Put", "landing/records/ABC.JSON"),
                      notice("m7", 7, "ObjectRemoved:Delete", "landing/records/FAR.json"),
                      notice("m8", 8, "TestEvent", None)])
    assert len(calls) == 2 and len(got) == 2
    step("s4", [])
    assert len(calls) == 2


def test_dedup_and_triggers_across_files(spark, scratch):
    source = f"{scratch}/notices"
    copy = notice("m2", 2, "ObjectCreated:Put", "landing/records/ZAR.json")
    drop_notices(spark, source, "a", [notice("m1", 1, "ObjectCreated:Put", "landing/series/x.csv"), copy, copy])
    drop_notices(spark, source, "b", [copy, notice("m3", 0, "ObjectCreated:Put", "landing/records/sub/Q.json"),
                                      notice("m4", 5, "TestEvent", None)])
    stream = read_notice_stream(spark, f"{source}/*", NOTICE_SCHEMA, max_files_per_trigger=1)
    out = f"{scratch}/dedup"
    q = (dedup_notices(stream).writeStream.format("parquet").option("path", f"{out}/t")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.msg_id for r in spark.read.parquet(f"{out}/t").collect())
    assert got == ["m1", "m2", "m3", "m4"]
    triggers = sorted((r.msg_id, r.cca3) for r in refresh_triggers(spark.read.parquet(f"{out}/t")).collect())
    assert triggers == [("m2", "ZAR"), ("m3", "Q")]


def fetch_rows(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, source_uri string, http_status int, body string")


def test_refresh_restart_resumes_without_replay(spark, scratch):
    store = ObjectStore(f"{scratch}/store")
    rows, files = series(spark)
    fetches = fetch_rows(spark, [(1, dt.datetime(2024, 1, 1), "u", 200, json.dumps([
        {"name": {"common": "Arda"}, "cca3": "ZAR", "population": 200, "region": "West"},
        {"name": {"common": "Faro"}, "cca3": "FAR", "population": 40, "region": "West"}]))])
    inventory = spark.createDataFrame([], "key string, size bigint, last_modified timestamp, etag string, storage_class string")
    ingest_country_records(spark, fetches, inventory, store)
    calls = []

    def recompute():
        calls.append(1)
        return raw_rate_report(rows, files, scan_json_records(spark, store), FILE, 20)

    source = f"{scratch}/notices"
    drop_notices(spark, source, "1", [notice("m1", 1, "ObjectCreated:Put", "landing/records/ZAR.json")])

    def run():
        stream = read_notice_stream(spark, f"{source}/*", NOTICE_SCHEMA)
        refresh_on_arrival(stream, recompute, f"{scratch}/report", f"{scratch}/ckpt").awaitTermination()

    run()
    drop_notices(spark, source, "2", [notice("m2", 2, "ObjectCreated:Put", "landing/records/FAR.json")])
    run()
    run()
    assert len(calls) == 2
    final = [tuple(r) for r in read_ranked_report(spark, f"{scratch}/report").collect()]
    assert final == [tuple(r) for r in recompute().collect()]
