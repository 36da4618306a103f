"""Jobs without a plain-SQL statement, against brute-force Python replays."""

from __future__ import annotations

import json

import duckdb
import pytest

from epirank.plans import quality, records, responses


def responses_in_order(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT fetch_id, fetched_at, http_status, body FROM read_parquet('{tables_dir}/payload_fetches.parquet') "
        "ORDER BY fetched_at, fetch_id"
    ).fetchall()
    valid = []
    for fetch_id, fetched_at, status, body in rows:
        if status != 200 or body is None:
            continue
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if isinstance(parsed, list):
            valid.append((fetch_id, parsed))
    return valid


def stored_record_names(tables_dir):
    con = duckdb.connect()
    keys = [k for (k,) in con.execute(f"SELECT key FROM read_parquet('{tables_dir}/object_inventory.parquet')").fetchall()]
    return {k.rsplit("/", 1)[-1] for k in keys if k.startswith("landing/records/")}


def replay_landing(tables_dir):
    """Run by run, in time order, exactly as the sequential job would."""
    stored = stored_record_names(tables_dir)
    landed = {}
    for fetch_id, objects in responses_in_order(tables_dir):
        last = {}
        for obj in objects:
            code = obj.get("cca3") if isinstance(obj, dict) else None
            if code:
                last[code] = obj
        for code, obj in last.items():
            if f"{code}.json" not in stored:
                landed[code] = (fetch_id, obj)
                stored.add(f"{code}.json")
    return landed


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_landing_equals_sequential_replay(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = {r.cca3: (r.fetch_id, json.loads(r.record)) for r in records.run_ingest_country_records(spark, tables_dir).collect()}
    assert got == replay_landing(tables_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stale_landed_records(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    landed = replay_landing(tables_dir)
    ordered = responses_in_order(tables_dir)
    latest = {}
    for obj in ordered[-1][1]:
        if isinstance(obj, dict) and obj.get("cca3"):
            latest[obj["cca3"]] = obj
    want = {
        code: (fetch_id, obj.get("population"), latest[code].get("population"))
        for code, (fetch_id, obj) in landed.items()
        if code in latest and obj != latest[code]
    }
    got = {
        r.cca3: (r.landed_fetch_id, r.landed_population, r.latest_population)
        for r in records.run_stale_landed_records(spark, tables_dir).collect()
    }
    assert got == want


def kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def test_infer_record_schema_matches_walk(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    kinds, present = {}, {}

    def visit(value, path, seen):
        children = value.items() if isinstance(value, dict) else (((None, v) for v in value) if isinstance(value, list) else ())
        for key, child in children:
            child_path = f"{path}.{key}" if key is not None and path else (key if key is not None else f"{path}[]")
            kinds.setdefault(child_path, set()).add(kind(child))
            seen.add(child_path)
            visit(child, child_path, seen)

    for _, objects in responses_in_order(tables_dir):
        for obj in objects:
            seen = set()
            visit(obj, "", seen)
            for p in seen:
                present[p] = present.get(p, 0) + 1

    def merged(ks):
        ks = ks - {"null"}
        if not ks:
            return "null"
        if ks <= {"integer", "number"}:
            return "number" if "number" in ks else "integer"
        return ks.pop() if len(ks) == 1 else "mixed"

    want = {p: (merged(k), present[p]) for p, k in kinds.items()}
    got = {r.field_path: (r.json_type, r.present) for r in responses.run_infer_record_schema(spark, tables_dir).collect()}
    assert got == want
    assert got["population"][0] == "integer" and got["name"][0] == "object"


def test_report_disagreement_names_the_reason_of_every_country(spark):
    files = spark.createDataFrame([("f.csv", ["p", "c", "lat", "lon", "1/1/24"])], "file_name string, header array<string>")
    counts = {"Same": "10", "Word": "x", "Fraction": "1e2", "Moved": "10", "Old": "10", "New": "10", "None": "0", "Empty": "5", "Tie": "25"}
    lines = spark.createDataFrame(
        [(i, "f.csv", "", c, "", "", [v]) for i, (c, v) in enumerate(counts.items())],
        "row_id long, file_name string, province string, country string, lat string, lon string, cells array<string>",
    )
    populations = {c: 1000 for c in counts} | {"Empty": 0, "Tie": 800}
    dimension = spark.createDataFrame(
        [(c, c[:3], p, "R") for c, p in populations.items() if c != "Old"],
        "country string, country_code string, population long, region string",
    )
    landed = {c: p + (c == "Moved") for c, p in populations.items() if c != "New"}
    records = spark.createDataFrame(
        [(c, json.dumps({"cca3": c[:3], "name": {"common": c}, "population": p})) for c, p in landed.items()],
        "key string, record string",
    )
    got = {r.country: r.reason for r in quality.report_disagreement(lines, files, dimension, records, "f.csv").collect()}
    assert got == {
        "Same": "same", "Word": "bad_cell", "Fraction": "no_cases", "Moved": "population", "Old": "not_in_dimension",
        "New": "not_landed", "None": "no_cases", "Empty": "no_population", "Tie": "rounding",
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_listed_name_estimates_on_tables(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT snapshot_id, COUNT(DISTINCT name) FROM read_parquet('{tables_dir}/dir_listing.parquet') GROUP BY ROLLUP (snapshot_id)"
    ).fetchall())
    got = {r.snapshot_id: r.names for r in quality.run_approx_distinct_listed_names(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for snapshot, n in exact.items():
        if n < 100:
            assert got[snapshot] == n
        else:
            assert abs(got[snapshot] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_case_total_quantiles_on_tables(spark, data_root, scale):
    import math

    from epirank.plans.sql_equivalents import GROUP_SUM_SQL

    tables_dir = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in ("series_files", "series_rows", "payload_fetches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    totals = sorted(v for (_, v, _) in con.execute(GROUP_SUM_SQL).fetchall() if v is not None)
    n = len(totals)
    rows = quality.run_approx_case_total_quantiles(spark, tables_dir).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_profile_and_latest_column_on_edge_lines(spark):
    from epirank.plans.quality import cell_profile, header_labels
    from epirank.sources.series import all_series_lines, latest_column

    # Made-up lines: extreme values, blanks, a short line and a file with no day columns.
    files = spark.createDataFrame(
        [("f.csv", ["P", "C", "Lat", "Long", "d1", "d2"]), ("empty.csv", ["P", "C", "Lat", "Long"])],
        "file_name string, header array<string>",
    )
    rows = spark.createDataFrame(
        [
            (1, "f.csv", "", "A", "", "", ["-9223372036854775808", "9223372036854775807"]),
            (2, "f.csv", "", "B", "", "", [" ", "1.5e3"]),
            (3, "f.csv", "", "", "", "", ["-2.5"]),
            (4, "empty.csv", "", "D", "", "", ["7"]),
        ],
        "row_id bigint, file_name string, province string, country string, lat string, lon string, cells array<string>",
    )
    lines = all_series_lines(rows, files)
    got = {(r.file_name, r.position): tuple(r)[3:] for r in cell_profile(lines, header_labels(files)).collect()}
    # present, blank, lenient_null, not_number, fractional, negative
    assert got == {("f.csv", 1): (3, 1, 0, 1, 1, 2), ("f.csv", 2): (2, 0, 1, 0, 0, 0)}
    latest = {r.row_id: (r.latest_label, r.latest) for r in latest_column(lines).collect()}
    assert latest == {1: ("d2", "9223372036854775807"), 2: ("d2", "1.5e3"), 3: ("d2", None), 4: (None, None)}
