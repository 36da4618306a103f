"""Jobs over whole series files, landed files and listings, on rows made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest

from epirank.plans import quality, reports
from epirank.plans.daily import ingest_from_sources, landed_file_rate_report
from epirank.plans.records import landed_record_coverage
from epirank.sources.objects import ObjectStore, arrow_uri

ENTITIES = ["Province/State", "Country/Region", "Lat", "Long"]


def files_of(spark, labels):
    return spark.createDataFrame([(n, ENTITIES + ls) for n, ls in labels.items()], "file_name string, header array<string>")


def lines_of(spark, lines):
    rows = [(i, f, p, c, "1", "2", cells) for i, (f, p, c, cells) in enumerate(lines)]
    return spark.createDataFrame(
        rows, "row_id long, file_name string, province string, country string, lat string, lon string, cells array<string>"
    )


def fetches_of(spark, *responses):
    rows = [(i, dt.datetime(2024, 1, day), "u", 200, json.dumps(objects)) for i, (day, objects) in enumerate(responses)]
    return spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, source_uri string, http_status int, body string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_labels_without_cells_are_profiled(spark):
    files, lines = files_of(spark, {"a": ["d1", "d2"]}), lines_of(spark, [("a", "", "A", ["1", "2", "3"][:1])])
    profile = quality.cell_profile(
        lines.join(quality.series_headers(files), "file_name"), quality.header_labels(files)
    )
    assert rows(profile) == [("a", "d1", 1, 1, 0, 0, 0, 0, 0), ("a", "d2", 2, 0, 0, 0, 0, 0, 0)]


def test_history_cut_per_day_is_the_daily_report(spark, sf001):
    history = [r for r in reports.run_country_rate_history(spark, sf001).collect()]
    last = max(r.position for r in history)
    key = lambda r: (r.infection_rate_percentage is None, -(r.infection_rate_percentage or 0), r.country, r.region or "~", r.population)
    top = [tuple(r)[2:] for r in sorted((r for r in history if r.position == last), key=key)[:20]]
    assert top == [tuple(r) for r in reports.run_curated_rate_report(spark, sf001).collect()]


def test_landed_record_coverage(spark):
    fetches = fetches_of(spark, (5, [{"cca3": "OLD"}, {"cca3": "HAS"}, {"cca3": "GONE"}]),
                         (9, [{"cca3": c} for c in ("OLD", "HAS", "GONE", "GONE", "NEW", "")] + [{}, 3]))
    day = lambda d: dt.datetime(2024, 1, d)
    listings = spark.createDataFrame(
        [(1, day(7), "landing/records/OLD.json", day(1)), (1, day(8), "landing/records/x/HAS.json", day(6))],
        "listing_id long, listed_at timestamp, key string, last_modified timestamp",
    )
    assert rows(landed_record_coverage(listings, fetches)) == sorted([
        (1, 0, "OLD", "stored_before_any_run"), (1, 3, "GONE", "not_stored"), (1, 4, "NEW", "not_yet_fetched"),
        (1, 5, None, "missing_code"), (1, 6, None, "missing_code"),
    ], key=str)


def test_ingest_from_sources(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for name in ("a b.csv", "é.csv", "old.csv"):
        (tmp_path / "files" / name).write_text(name)
    entries = [{"name": n, "type": t} for n, t in
               [("a b.csv", "file"), ("a b.csv", "file"), ("é.csv", "file"), ("old.csv", "file"), ("d.csv", "dir"), ("x.md", "file")]]
    (tmp_path / "listing").write_text(json.dumps(entries))
    (tmp_path / "countries").write_text('{"status": "down"}')
    inventory = spark.createDataFrame([("landing/series/old.csv",)], "key string")
    store = ObjectStore(str(tmp_path / "store"))
    uri = tmp_path.as_uri()

    def run():
        return rows(ingest_from_sources(spark, f"{uri}/listing", f"{uri}/files/", f"{uri}/countries", inventory, store))

    with pytest.raises(Exception, match="no JSON array"):
        run()
    keys = {r.key for r in store.keys(spark, [""]).collect()}
    assert keys == {"landing/series/a b.csv", "landing/series/é.csv"}
    (tmp_path / "countries").write_text(json.dumps([{"cca3": "É 1", "more": None}]))
    assert run() == [("landing/records/É 1.json", "record")]
    assert json.loads((tmp_path / "store/landing/records/É 1.json").read_text()) == {"cca3": "É 1", "more": None}
    assert run() == []


def test_spark_s3_roots_are_known_to_arrow():
    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert arrow_uri("hdfs://host/a") == "hdfs://host/a"
