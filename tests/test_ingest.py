"""File sync, record landing and the object writer, against a local store.

All file names, codes and bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from epirank.plans.daily import scheduled_ingest
from epirank.plans.records import ingest_country_records, plan_record_landing, scan_json_records
from epirank.sources.http import fetch_uris
from epirank.sinks.objects import write_objects
from epirank.sources.objects import ObjectStore

LISTING_SCHEMA = (
    "snapshot_id bigint, listed_at timestamp, name string, path string, type string, size bigint, sha string, download_url string"
)
INVENTORY_SCHEMA = "key string, size bigint, last_modified timestamp, etag string, storage_class string"
FETCH_SCHEMA = "fetch_id bigint, fetched_at timestamp, source_uri string, http_status int, body string"


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def read_file(path):
    with open(path, encoding="utf-8") as f:
        return f.read()


def listing_rows(spark, source_dir, entries, snapshot_id=1, day=1):
    rows = []
    for i, (name, kind) in enumerate(entries):
        url = f"file://{source_dir}/{name}" if kind == "file" else None
        rows.append((snapshot_id, dt.datetime(2024, 1, day, 0, 0, i), name, f"data/{name}", kind, 10, f"sha-{name}-{day}", url))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def inventory_of(spark, keys):
    return spark.createDataFrame([(k, 1, dt.datetime(2024, 1, 1), None, "STANDARD") for k in keys], INVENTORY_SCHEMA)


@pytest.fixture()
def sync_setup(spark, scratch):
    source = f"{scratch}/source"
    for name in ["a.csv", "b.csv", "c.csv", "D.CSV", "notes.md"]:
        write_file(f"{source}/{name}", f"new content of {name}\n")
    store_root = f"{scratch}/store"
    for key in ["landing/series/a.csv", "landing/series/old/b.csv", "landing/series/gone.csv"]:
        write_file(f"{store_root}/{key}", f"old content of {key}\n")
    entries = [("a.csv", "file"), ("b.csv", "file"), ("c.csv", "file"), ("D.CSV", "file"), ("notes.md", "file"), ("archive.csv", "dir")]
    listing = listing_rows(spark, source, entries)
    inventory = inventory_of(spark, ["landing/series/a.csv", "landing/series/old/b.csv", "landing/series/gone.csv"])
    return listing, inventory, ObjectStore(store_root), store_root


def fetches_of(spark, *bodies, statuses=None):
    rows = [
        (i + 1, dt.datetime(2024, 2, 1 + i), "https://countries.example/all", (statuses or {}).get(i, 200), body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_record_landing_first_run_wins_last_record_in_run(spark, scratch):
    store_root = f"{scratch}/store"
    write_file(f"{store_root}/landing/records/AAA.json", json.dumps({"cca3": "AAA", "population": 1}))
    inventory = inventory_of(spark, ["landing/records/AAA.json"])
    payload = [
        {"cca3": "AAA", "population": 2, "name": {"common": "A"}},
        {"cca3": "BBB", "population": 3, "name": {"common": "B"}},
        {"cca3": "BBB", "population": 4, "name": {"common": "B"}, "extra": None},
        {"population": 5, "name": {"common": "N1"}},
        {"cca3": None, "population": 6, "name": {"common": "N2"}},
        {"cca3": "", "population": 7, "name": {"common": "N3"}},
    ]
    later = [{"cca3": "BBB", "population": 99}, {"cca3": "CCC", "population": 8}]
    fetches = fetches_of(spark, json.dumps(payload), "[truncated", json.dumps(later), statuses={1: 200})
    store = ObjectStore(store_root)
    landed = ingest_country_records(spark, fetches, inventory, store)
    got = {r.cca3: (r.key, r.fetch_id, json.loads(r.record)) for r in landed.collect()}
    assert got == {
        "BBB": ("landing/records/BBB.json", 1, payload[2]),
        "CCC": ("landing/records/CCC.json", 3, later[1]),
    }
    assert json.loads(read_file(f"{store_root}/landing/records/AAA.json"))["population"] == 1
    assert json.loads(read_file(f"{store_root}/landing/records/BBB.json")) == payload[2]
    assert ingest_country_records(spark, fetches, inventory, store).count() == 0
    scanned = {r.key: r.record for r in scan_json_records(spark, store).collect()}
    assert set(scanned) == {"landing/records/AAA.json", "landing/records/BBB.json", "landing/records/CCC.json"}


def test_landing_order_uses_fetch_time_not_id(spark):
    import datetime as dt2

    rows = [
        (1, dt2.datetime(2024, 3, 5), "u", 200, json.dumps([{"cca3": "X", "population": 1}])),
        (2, dt2.datetime(2024, 3, 1), "u", 200, json.dumps([{"cca3": "X", "population": 2}])),
    ]
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    plan = plan_record_landing(fetches, inventory_of(spark, [])).first()
    assert plan.fetch_id == 2 and json.loads(plan.record)["population"] == 2


def test_writer_rejects_unsafe_and_duplicate_keys(spark, scratch):
    root = f"{scratch}/store"
    for bad in ["../escape.csv", "/abs.csv", "a/../../b.csv", ""]:
        df = spark.createDataFrame([(bad, "x")], "key string, body string")
        with pytest.raises(Exception, match="refusing to write"):
            write_objects(df, root)
    dup = spark.createDataFrame([("k.csv", "1"), ("k.csv", "2")], "key string, body string")
    with pytest.raises(Exception, match="duplicate object key"):
        write_objects(dup, root)


def test_writer_never_overwrites_and_keeps_exact_names(spark, scratch):
    root = f"{scratch}/store"
    names = ["landing/series/a b.csv", "landing/series/é-ü.csv", "landing/series/.hidden.csv", "x/y/z.json"]
    first = spark.createDataFrame([(n, f"first {n}") for n in names], "key string, body string")
    write_objects(first, root)
    second = spark.createDataFrame([(n, "second") for n in names], "key string, body string")
    write_objects(second, root)
    for n in names:
        assert read_file(f"{root}/{n}") == f"first {n}"
    listed = {r.key: r.size for r in ObjectStore(root).keys(spark, ["landing/", "x/"]).collect()}
    assert listed == {n: len(f"first {n}".encode()) for n in names}


def test_list_objects_prefix_rules(spark, scratch):
    root = f"{scratch}/store"
    write_objects(spark.createDataFrame([("p/a", "1"), ("p/q/b", "2"), ("pz/c", "3"), ("other/d", "4")], "key string, body string"), root)
    store = ObjectStore(root)
    assert sorted(r.key for r in store.keys(spark, ["p/"]).collect()) == ["p/a", "p/q/b"]
    assert sorted(r.key for r in store.keys(spark, ["p", "p/"]).collect()) == ["p/a", "p/q/b", "pz/c"]
    assert store.keys(spark, []).count() == 0
    assert store.keys(spark, ["missing/"]).count() == 0


def test_scheduled_ingest_syncs_before_landing(spark, sync_setup):
    listing, inventory, store, root = sync_setup
    fetches = fetches_of(spark, json.dumps([{"cca3": "QQQ", "population": 1, "name": {"common": "Q"}}]))
    added = {(r.key, r.kind) for r in scheduled_ingest(spark, listing, fetches, inventory, store).collect()}
    assert added == {("landing/series/c.csv", "series"), ("landing/records/QQQ.json", "record")}
    assert scheduled_ingest(spark, listing, fetches, inventory, store).count() == 0


def test_failed_sync_lands_no_records(spark, scratch):
    listing = listing_rows(spark, f"{scratch}/missing-source", [("nowhere.csv", "file")])
    fetches = fetches_of(spark, json.dumps([{"cca3": "QQQ", "population": 1}]))
    store = ObjectStore(f"{scratch}/store")

    def broken(plan):
        return plan.select("key", F.raise_error(F.lit("source unavailable")).cast("string").alias("body"))

    with pytest.raises(Exception, match="source unavailable"):
        scheduled_ingest(spark, listing, fetches, inventory_of(spark, []), store, broken)
    assert store.keys(spark, ["landing/"]).count() == 0


def test_fetch_returns_bytes_unchanged_and_aborts_on_failure(spark, scratch):

    payload = "line one\nÍsla, \"quoted\"\r\n".encode("utf-8")
    with open(f"{scratch}/ok.csv", "wb") as f:
        f.write(payload)
    ok = spark.createDataFrame([(f"file://{scratch}/ok.csv",)], "uri string")
    assert fetch_uris(ok, attempts=1).first().body == payload
    missing = spark.createDataFrame([(f"file://{scratch}/ok.csv",), (f"file://{scratch}/missing.csv",)], "uri string")
    with pytest.raises(Exception, match="could not fetch"):
        fetch_uris(missing, attempts=1).collect()


def test_daily_run_rerun_and_failure_keep_tables(spark, sync_setup, scratch):
    from epirank.plans.daily import daily_batch_run
    from epirank.sinks.tables import read_text_lines, read_written_table

    listing, inventory, store, root = sync_setup
    files = spark.createDataFrame(
        [("timeseries_confirmed_global.csv", ["Province/State", "Country/Region", "Lat", "Long", "1/1/24"])],
        "file_name string, header array<string>",
    )
    rows = spark.createDataFrame(
        [(1, "timeseries_confirmed_global.csv", "", "Qland", "0", "0", ["12"])],
        "row_id bigint, file_name string, province string, country string, lat string, lon string, cells array<string>",
    )
    fetches = fetches_of(spark, json.dumps([{"cca3": "QQQ", "population": 48, "name": {"common": "Qland"}, "region": "R"}]))
    dim_path, report_path = f"{scratch}/countries", f"{scratch}/report"

    def run(fetch):
        return daily_batch_run(spark, listing, fetches, inventory, rows, files, store, dim_path, report_path, fetch)

    first = [tuple(r) for r in run(None).collect()]
    assert first == [("Qland", "R", 48, 12, 25.0)]
    keys_after_first = {r.key for r in store.keys(spark, ["landing/"]).collect()}
    report_text = [tuple(r) for r in read_text_lines(spark, report_path).collect()]

    assert [tuple(r) for r in run(None).collect()] == first
    assert {r.key for r in store.keys(spark, ["landing/"]).collect()} == keys_after_first

    broken_listing = listing_rows(spark, f"{scratch}/nowhere", [("new.csv", "file")], snapshot_id=2, day=2)

    def broken(plan):
        return plan.select("key", F.raise_error(F.lit("source unavailable")).cast("string").alias("body"))

    with pytest.raises(Exception, match="source unavailable"):
        daily_batch_run(spark, listing.unionByName(broken_listing), fetches, inventory, rows, files, store,
                        dim_path, report_path, broken)
    assert [tuple(r) for r in read_text_lines(spark, report_path).collect()] == report_text
    assert read_written_table(spark, dim_path, "country string, region string").count() == 1


def test_interrupted_write_is_invisible_and_retry_completes(spark, scratch):
    from epirank.sources.objects import IN_PROGRESS_MARK

    root = f"{scratch}/store"
    # A partial body left behind by a task that died mid-write.
    write_file(f"{root}/landing/series/{IN_PROGRESS_MARK}deadbeef", "partial bo")
    store = ObjectStore(root)
    assert store.keys(spark, ["landing/series/"]).count() == 0
    rows = spark.createDataFrame([("landing/series/a.csv", "full body")], "key string, body string")
    write_objects(rows, root)
    assert [(r.key, r.size) for r in store.keys(spark, ["landing/series/"]).collect()] == [("landing/series/a.csv", 9)]
    assert read_file(f"{root}/landing/series/a.csv") == "full body"
