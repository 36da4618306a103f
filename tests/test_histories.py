"""Histories and the streamed inventory against step-by-step replays of made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from epirank.plans.archive import archive_file_versions
from epirank.plans.dimension import country_dimension_history
from epirank.sources.objects import ObjectStore
from epirank.streaming.inventory import keep_inventory, read_inventory

DAY = dt.datetime(2024, 1, 1)


def test_dimension_history_matches_a_replay(spark):
    rng = random.Random(1)
    rows, stated = [], {}
    for i in range(40):
        at = DAY + dt.timedelta(days=rng.randrange(30))
        objects = [
            {"cca3": rng.choice(["AAA", "BBB", "", None]), "population": rng.choice([1, 1, 2, None]), "region": rng.choice(["", None, "R"]), "name": {"common": "N"}}
            for _ in range(rng.randrange(4))
        ]
        broken = rng.random() < 0.2
        rows.append((i, at, 200, json.dumps(objects)[: -1 if broken else None]))
        if not broken:  # ids ascend, so the last at a time counts
            stated[at] = {o["cca3"]: ("N", o["population"], o["region"] or None) for o in objects if o["cca3"] and o["population"] is not None}
    fetches = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, http_status int, body string")
    want, current = [], {}
    for at in sorted(stated):
        for code in list(current):
            if stated[at].get(code) != current[code][0]:
                values, since = current.pop(code)
                want.append((code, *values, since, at))
        for code, values in stated[at].items():
            current.setdefault(code, (values, at))
    want += [(code, *values, since, None) for code, (values, since) in current.items()]
    got = [tuple(r) for r in country_dimension_history(fetches).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) > 10


def test_archive_keeps_every_version_once(spark, scratch):
    contents = {1: "aab", 2: "ab", 3: "ba", 4: "b"}  # per run: what one.csv and two.csv hold
    os.makedirs(f"{scratch}/source")
    for sha in "ab":
        with open(f"{scratch}/source/{sha}", "w") as f:
            f.write(f"content {sha}")
    rows = [(run, DAY + dt.timedelta(days=run), "one.csv", "file", shas[0]) for run, shas in contents.items()]
    rows += [(run, DAY + dt.timedelta(days=run), "two.csv", "file", sha) for run, shas in contents.items() for sha in shas[1:]]
    rows += [(1, DAY, "three.txt", "file", "a"), (1, DAY, "dir.csv", "dir", "a")]
    listing = spark.createDataFrame(
        [(*r, f"file://{scratch}/source/{r[-1]}") for r in rows],
        "snapshot_id long, listed_at timestamp, name string, type string, sha string, download_url string",
    )
    store = ObjectStore(f"{scratch}/store")
    until = lambda run: archive_file_versions(listing.where(f"snapshot_id <= {run}"), store).collect()
    assert sum(r.new for r in until(2)) == 2 and sum(r.new for r in until(4)) == 2 and not any(r.new for r in until(4))
    got = sorted((r.name, r.version, r.sha, r.first_snapshot_id, r.valid_to and (r.valid_to - DAY).days) for r in until(4))
    assert got == [("one.csv", 1, "a", 1, 3), ("one.csv", 2, "b", 3, None), ("two.csv", 1, "b", 1, 3), ("two.csv", 2, "a", 3, None)]
    assert open(f"{scratch}/store/archive/series/one.csv/000002").read() == "content b"


def test_inventory_does_not_depend_on_arrival(spark, scratch):
    rng = random.Random(3)
    schema = "msg_id string, event_time timestamp, received_at timestamp, event_name string, object_key string, object_size long, etag string"
    names = ["ObjectCreated:Put", "ObjectCreated:Copy", "ObjectRemoved:Delete", "TestEvent", "objectCreated:Put"]
    rows = [
        (f"m{i:03}", DAY + dt.timedelta(hours=rng.randrange(20)), DAY, rng.choice(names), rng.choice(["a", "b", "é", "c", None]), rng.choice([None, i]), f"e{i}")
        for i in range(120)
    ]
    latest = {}
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        if row[4] is not None and row[3].startswith(("ObjectCreated:", "ObjectRemoved:")):
            latest[row[4]] = row
    want = sorted((r[4], r[5], r[6], r[1]) for r in latest.values() if r[3].startswith("ObjectCreated:"))
    for order in range(2):
        work = f"{scratch}/{order}"
        rng.shuffle(rows)
        for part in range(3):  # each part is a restart; some messages come again
            spark.createDataFrame(rows[part * 40 : part * 40 + 50], schema).write.parquet(f"{work}/in/part={part}")
            stream = spark.readStream.schema(schema).parquet(f"{work}/in/*")
            keep_inventory(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
        assert sorted(map(tuple, read_inventory(spark, f"{work}/table").collect())) == want
