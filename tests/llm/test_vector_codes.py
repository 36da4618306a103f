"""Vector codes against plain Lloyd rounds over all rows, on small rows made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from epirank.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, n_parts, n_entries, n_rounds):
    """Codes, errors and codebooks of usable rows, one part position after the other."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in sorted(rows, key=lambda r: r[0])]
    width = len(kept[0][1]) // n_parts
    codes, errors, books = {i: [] for i, _ in kept}, dict.fromkeys((i for i, _ in kept), 0), []
    for at in range(n_parts):
        parts = [(i, v[at * width : (at + 1) * width]) for i, v in kept]
        book = [part for _, part in parts[:n_entries]]
        apart = lambda part, entry: sum((a - b) ** 2 for a, b in zip(part, entry))
        pick = lambda part: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
        for _ in range(n_rounds):
            members = {}
            for _, part in parts:
                members.setdefault(pick(part), []).append(part)
            book = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else entry for e, entry in enumerate(book)]
        for i, part in parts:
            codes[i].append(pick(part))
            errors[i] += apart(part, book[codes[i][-1]])
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("n_rounds", [0, 1, 3])
def test_codes_match_plain_rounds(spark, monkeypatch, n_rounds):
    monkeypatch.setattr(vector_codes, "RESIDENTS", 50)  # several salts
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(np.float32(x)) for x in rng.standard_normal(12) * (1 + i % 3)], int(i % 4)) for i in rng.permutation(400)]
    rows += [(1000 + i, rows[0][1], None) for i in range(150)]  # a large group of copies
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 8]
    frame = spark.createDataFrame(rows + [(2000 + i, v, 1) for i, v in enumerate(odd)], SCHEMA)
    got, books = vector_codes.compress_vectors(frame, n_parts=4, n_entries=10, n_rounds=n_rounds)
    codes, errors, want_books = by_hand(rows, 4, 10, n_rounds)
    assert {r.vec_id: (r.entries, r.error) for r in got.collect()} == {i: (codes[i], errors[i]) for i in codes}
    assert books.tolist() == want_books


def test_lengths_that_parts_do_not_divide_and_extreme_components(spark):
    rows = [(1, [0.5, -3e38, 1.0], 0), (1, [0.5, 3e38, 1.0], 0), (2, [0.5, 0.0, 1.0], 0)]
    got, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), n_parts=2, n_entries=2)
    assert books.shape == (2, 2, 2) and got.count() == 3
    assert {r.vec_id: r.error for r in got.collect()}[2] > 0


def test_query_columns_and_empty_tables(spark, scratch):
    rows = [(i, [i / 7] * 16, None if i % 2 else 3) for i in range(70)]
    for name, some in (("full", rows), ("none", [])):
        spark.createDataFrame(some, SCHEMA).write.parquet(f"{scratch}/{name}/embeddings.parquet")
    found = vector_codes.run_compress_vectors(spark, f"{scratch}/full").collect()
    codes, errors, books = by_hand(rows, 16, 64, 2)
    flat = ",".join(str(c) for book in books for entry in book for c in entry)
    for r in found:
        assert r.code == "".join(f"{e:02x}" for e in codes[r.vec_id]) and r.error == errors[r.vec_id]
        assert r.label_error == sum(e for i, e in errors.items() if i % 2 == r.vec_id % 2)
        assert r.codebooks_sha256 == hashlib.sha256(flat.encode()).hexdigest()
    assert len(found) == 70 and vector_codes.run_compress_vectors(spark, f"{scratch}/none").count() == 0
