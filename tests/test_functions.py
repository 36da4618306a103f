"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F


from epirank.session import keep_last_of_repeated_keys
from epirank.functions.json import decode_json_strict, is_json_array, json_array_elements, json_value_key
from epirank.functions.numbers import cast_long, parses_as_number, percentage, round_binary, round_half_up, truncate_number
from epirank.functions.text import basename, build_key

# Made-up cell texts covering every branch of both conversions.
CELLS = [
    "12", "12.7", "-3.9", ".5", "5.", "-.5", "+7", " 42 ", "  ", "", "n/a", "1e3", "1.5e3", "-0.5",
    "nan", "inf", "Infinity", "-", "+", ".", "007", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "12,5", "1_000", "0x10", "\t5", "5\t", "١٢", "1e400", "3.", "-0", "2E-1",
]


def lenient_rule(text):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = t.lstrip("+-").split(".")[0] or "0"
    v = sign * int(digits)
    return v if -(2**63) <= v < 2**63 else None


def strict_rule(text):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = int(Decimal(t))
    return v if -(2**63) <= v < 2**63 else None


def test_cast_long_matches_rule(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "raw string")
    got = {r.raw: r.v for r in df.select("raw", cast_long("raw").alias("v")).collect()}
    assert got == {c: lenient_rule(c) for c in CELLS}


def test_truncate_number_matches_rule(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "raw string")
    got = {r.raw: r.v for r in df.select("raw", truncate_number("raw").alias("v")).collect()}
    assert got == {c: strict_rule(c) for c in CELLS}
    assert got["1e3"] == 1000 and got["1.5e3"] == 1500 and got["-0.5"] == 0 and got["nan"] is None


def tie_rich_ratios():
    """Ratios n/d*100 that often land on or next to a rounding tie."""
    out = []
    for d in (32, 160, 800, 4000):
        for n in range(0, 2 * d + 1, 7):
            out.append((n, d))
    return out


def test_roundings_match_python(spark):
    pairs = tie_rich_ratios()
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", percentage("n", "d").alias("p")
    ).select("n", "d", "p", round_half_up("p").alias("up"), round_binary("p").alias("bin"))
    for r in df.collect():
        p = (r.n / r.d) * 100
        assert r.p == p
        assert r.bin == round(p, 2)
        assert r.up == float(Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_rounding_examples(spark):
    df = spark.createDataFrame([(3.125,), (2.675,), (0.125,), (None,)], "x double")
    rows = df.select(round_half_up("x").alias("up"), round_binary("x").alias("bin")).collect()
    assert [(r.up, r.bin) for r in rows] == [(3.13, 3.12), (2.68, 2.67), (0.13, 0.12), (None, None)]


def test_percentage_divides_first_and_nulls_zero(spark):
    df = spark.createDataFrame([(12, 8), (5, 0), (1, None), (3, -4)], "n long, d long")
    got = [r.p for r in df.select(percentage("n", "d").alias("p")).collect()]
    assert got == [150.0, None, None, -75.0]


def test_basename_and_build_key(spark):
    keys = ["a/b/c.csv", "plain", "folder/", "x/ é y.json", ""]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r.n for r in df.select(basename("key").alias("n")).collect()]
    assert got == ["c.csv", "plain", "", " é y.json", ""]
    built = df.select(build_key("landing/series/", "key", ".bak").alias("k")).first().k
    assert built == "landing/series/a/b/c.csv.bak"


def test_json_array_elements_validity(spark):
    bodies = [
        '[{"a": null, "b": [1, 2]}, 3, "x", null]',
        '{"a": 1}',
        "[1, 2",
        "[1, 2] trailing",
        "",
        None,
        "  [ ]  ",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.e for r in df.select(json_array_elements("body").alias("e")).collect()]
    assert got[1:6] == [None, None, None, None, None]
    assert got[6] == []
    first = got[0]
    assert json.loads(first[0]) == {"a": None, "b": [1, 2]}
    assert first[1:] == ["3", '"x"', "null"]


def test_json_arrays_end_where_the_body_does(spark):
    bodies = {"[1]\n": ["1"], "\r\n\t[1]": ["1"], "[1] [2]": None, "[1],[2]": None, "[1]]": None, '["{}"]': ['"{}"']}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", json_array_elements("body").alias("e"), is_json_array("body").alias("ok")).collect()
    assert {r.body: r.e for r in got} == bodies
    assert all(r.ok == (r.e is not None) for r in got)


def test_arrays_keep_objects_that_repeat_a_key(spark):
    bodies = {
        '[{"a":1,"a":2},{"b":1}]': ['{"a":1,"a":2}', '{"b":1}'], "[1],0]": None, '[1],"x"': None, "['a']": None, "[NaN]": None, "null": None,
        r'[{"a":1}, "{\"b\":\"[\"}", "\\", "1", "", null, [1,"x"]]': ['{"a":1}', r'"{\"b\":\"[\"}"', r'"\\"', '"1"', '""', "null", '[1,"x"]'],
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", json_array_elements("body").alias("e"), is_json_array("body").alias("ok")).collect()
    assert {r.body: r.e for r in got} == bodies
    assert all(r.ok == (r.e is not None) for r in got)


def test_numbers_keep_every_digit(spark):
    cells = {"9007199254740993": 9007199254740993, "9223372036854775807": 2**63 - 1, "1.5e3": 1500, "1e30": None, "5\n": None}
    cells |= {"12.99999999999999999999e0": 12, "-12345678.9e-7": -1, "0.00001234e7": 123, "000e999999999999": 0, "1e-99999999999": 0}
    cells |= {"-9223372036854775808e0": -(2**63), "92233720368547758.08e2": None, "92233720368547758.07e2": 2**63 - 1, "1e99999999999": None}
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    got = df.select("raw", truncate_number("raw").alias("v"), parses_as_number("raw").alias("ok"), cast_long("raw").alias("c")).collect()
    assert {r.raw: r.v for r in got} == cells
    assert {r.raw for r in got if not r.ok} == {"5\n"} and all(r.c is None for r in got if r.raw == "5\n")


def test_strict_decode_fails_on_non_object(spark):
    df = spark.createDataFrame([("[1]",)], "t string")
    try:
        df.select(decode_json_strict("t")).collect()
    except Exception as err:
        assert "not a JSON object" in str(err)
    else:
        raise AssertionError("a non-object record must fail")


def test_the_last_of_repeated_keys_counts(spark):
    keep_last_of_repeated_keys(spark)
    df = spark.createDataFrame([('{"b": 1, "a": 1, "b": {"x": 1, "x": 2}}', '{"a":1,"b":{"x":2}}')], "l string, r string")
    row = df.select(json_value_key("l").alias("l"), json_value_key("r").alias("r")).first()
    assert row.l == row.r is not None


def test_json_value_key_ignores_order_and_spacing(spark):
    df = spark.createDataFrame([('{"b": 1, "a": [1, {"y": 2, "x": null}]}', '{"a":[1,{"x":null,"y":2}],"b":1}')], "l string, r string")
    row = df.select(json_value_key("l").alias("l"), json_value_key("r").alias("r")).first()
    assert row.l == row.r


CELL_TEXT = st.text(alphabet=" +-.0123456789eE\tnaxi,_", max_size=9)


@settings(max_examples=8, deadline=None)
@given(st.lists(CELL_TEXT, min_size=50, max_size=200))
def test_parsers_agree_with_python_rules_on_random_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select("raw", cast_long("raw").alias("lenient"), truncate_number("raw").alias("strict")).collect()
    for r in rows:
        assert r.lenient == lenient_rule(r.raw), r.raw
        assert r.strict == strict_rule(r.raw), r.raw


def test_response_reasons(spark):
    import datetime as dt

    from epirank.plans.responses import quarantine_bad_fetches

    # Made-up API responses, some deliberately broken.
    bodies = [
        (1, 200, '[{"cca3": "A"}]', None),
        (2, 200, '[{"cca3": "A"}', "invalid_json"),
        (3, 200, '{"cca3": "A"}', "not_array"),
        (4, 200, "   ", "empty_body"),
        (5, 200, None, "empty_body"),
        (6, 503, "Service Unavailable", "http_error"),
        (7, 404, None, "http_error"),
        (8, 200, "[1, 2] trailing", "invalid_json"),
        (9, 200, "  [ ]  ", None),
        (10, 200, '"just text"', "not_array"),
        (11, 200, '[{"cca3": "A", "cca3": "B"}]', None),
        (12, 200, '{"cca3": "A", "cca3": "B"}', "not_array"),
        (13, None, '[{"cca3": "A"}]', "http_error"),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), "u", status, body) for i, status, body, _ in bodies],
        "fetch_id bigint, fetched_at timestamp, source_uri string, http_status int, body string",
    )
    got = {r.fetch_id: r.reason for r in quarantine_bad_fetches(df).collect()}
    assert got == {i: reason for i, _, _, reason in bodies if reason is not None}


def test_schema_of_nested_and_mixed_objects(spark):
    from epirank.plans.responses import infer_record_schema

    texts = [
        '{"a":1,"b":{"c":[1,2.5,null],"c":[{"d":"x"},{"d":null},[]]},"e":null,"f":12345678901234567890123}',
        '{"a":1.0,"b":[],"e":null,"g.h":true,"f":7,"i\\nj":{}}', '"not an object"',
    ]
    rows = [(1, 200, f"[{','.join(texts)}]"), (2, 200, "[]"), (3, 500, '[{"z":1}]')]
    fetches = spark.createDataFrame(rows, "fetch_id long, http_status int, body string").withColumn("fetched_at", F.current_timestamp())
    got = {r.field_path: (r.json_type, r.present) for r in infer_record_schema(fetches).collect()}
    assert got == {
        "a": ("number", 2), "b": ("mixed", 2), "b.c": ("array", 1), "b.c[]": ("mixed", 1), "b.c[].d": ("string", 1),
        "e": ("null", 2), "f": ("integer", 2), "g.h": ("boolean", 1), "i\nj": ("object", 1),
    }
