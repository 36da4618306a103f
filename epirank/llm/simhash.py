"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits: bit ``b`` is set if it is set in more than half the
hashes of the text's word shingles.  Two fingerprints that differ in at most
``d`` bits, cut into ``d + 2`` blocks, agree in at least two of them.  So
fingerprints that share any two blocks meet as candidates, and their Hamming
distance decides.

Equal fingerprints are collapsed first.  Where thousands of fingerprints share
their blocks they are spread over cells of bounded size, and a cell returns
one link per fingerprint (enough to keep everything connected), never all of
its pairs.

Odd input: a null, empty or blank text has fingerprint zero and is linked like
any other.  A text with fewer words than a shingle is one shingle.  Repeated
rows get the same fingerprint and component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import connected_components, into_cells, python_ready, saved
from epirank.sources.tables import read_table

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text, words split at ASCII white space, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(starts) - k + 1].tolist(), ends[k - 1 :].tolist())]
    )
    n = len(words) - k + 1
    set_in = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):  # long texts in parts, to bound memory
        part = np.frombuffer(hashes[at * 8 : (at + 4096) * 8], dtype=np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > n).tobytes(), "big", signed=True)


def fingerprints(texts: pd.Series, shingle_words: int) -> pd.Series:
    return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")


def links_in_cells(cells: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """One link per fingerprint that is close to another one with the same blocks.

    Holds either many small keys or one cell of a key with many rows, where
    only fingerprints of different chunks meet unless the cell is one chunk's.
    """
    cells = cells.sort_values("blocks", kind="stable")
    prints, blocks, chunk = (cells[c].to_numpy() for c in ("fingerprint", "blocks", "chunk"))
    bits = prints.view(np.uint64)
    across = cells["cell_a"].iat[0] != cells["cell_b"].iat[0]
    links = []
    for lag in range(1, len(bits)):
        same = blocks[lag:] == blocks[:-lag]
        if not same.any():
            break
        if across:
            same &= chunk[lag:] != chunk[:-lag]
        i = np.nonzero(same & (np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_bits))[0]
        links.append((i, i + lag))
    smallest = np.arange(len(bits))
    while True:  # spread the first position along the links
        spread = smallest.copy()
        for i, j in links:
            np.minimum.at(spread, i, smallest[j])
            np.minimum.at(spread, j, smallest[i])
        if (spread == smallest).all():
            break
        smallest = spread
    moved = smallest != np.arange(len(bits))
    return pd.DataFrame({"a": prints[moved], "b": prints[smallest[moved]]})


def near_duplicate_documents(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, cell_rows: int = 4000
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable by such links.
    """
    python_ready(documents.sparkSession)
    of_text = F.pandas_udf(lambda texts: fingerprints(texts, shingle_words), "long")
    prints = saved(documents.select("doc_id", of_text("text").alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    # Blocks as (shift, width) from the lowest bit; any two of them make one key.
    n_blocks = max_bits + 2
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    block = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        for a, b in zip(edges, edges[1:])
    ]
    widths = [b - a for a, b in zip(edges, edges[1:])]
    keys = [
        (F.lit(k) + F.lit(64) * (F.shiftleft(block[i], widths[j]) + block[j])).cast("long")
        for k, (i, j) in enumerate(combinations(range(n_blocks), 2))
    ]
    candidates = classes.select("fingerprint", F.explode(F.array(*keys)).alias("blocks"))
    cells = into_cells(candidates, ["blocks"], F.col("fingerprint"), cell_rows)
    # Most keys have few rows: a task call takes many of them together.
    n_bins = 1 + classes.count() * len(keys) // cell_rows
    links = cells.groupBy(
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("blocks"), F.lit(n_bins))).otherwise(F.col("blocks")),
        "chunks", "cell_a", "cell_b",
    ).applyInPandas(lambda cell: links_in_cells(cell, max_bits), "a long, b long")
    components = connected_components(links, "a", "b")
    rooted = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
