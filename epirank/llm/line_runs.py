"""Delete later copies of line runs that repeat within or across documents.

A suffix is a document from one of its lines on.  Prefix doubling ranks the
suffixes by their first 1, 2, 4 ... lines: in each round a distributed sort
ranks pairs of neighbouring ranks, and suffixes whose prefix occurs once drop
out, so that only repeated text goes on.  Suffixes that share their first ``n``
lines are an interval of the suffix array with that longest common prefix; two
overlapping ranks of the largest power of two below ``n`` name the interval.

A repeated run counts from ``min_words`` words on.  It is exactly covered by the
shortest such runs that start, or end, at each of its lines, so each line asks
for those lengths only, and the suffix array's intervals at these lengths give
every line of every maximal repeated run.  The first copy (by ``doc_id``, then
line) stays, and so does a copy that overlaps it.

Odd input: lines are compared without regard to white space.  Documents without
an id or text stay as they are.  Rows that repeat both id and text are one
document.  A document of which nothing is left has an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready, saved
from epirank.sources.tables import read_table

PLACE = ["doc_id", "version", "line"]


def needed_runs(words: np.ndarray, n_lines: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the shortest runs of ``min_words`` from each line and up to each line.

    ``words`` are those of each line of several documents, ``n_lines`` the
    documents' lengths; no run reaches from one into another.
    """
    until = np.concatenate([[0], np.cumsum(words)])
    last = np.cumsum(n_lines)
    lines = np.nonzero(words)[0]
    document = np.searchsorted(last, lines, side="right")
    end = np.searchsorted(until, until[lines] + min_words)
    start = np.searchsorted(until, until[lines + 1] - min_words, side="right") - 1
    onward, back = end <= last[document], start >= (last - n_lines)[document]
    both = np.unique(np.concatenate([
        lines[onward] << 32 | (end - lines)[onward], start[back] << 32 | (lines + 1 - start)[back]
    ]))
    return both >> 32, both & 0xFFFFFFFF


def lines_of(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Every line as a 128-bit hash, with the lengths of the runs it starts."""
    for batch in batches:
        n_lines, words, digests = [], [], []
        for text in batch["text"].to_pylist():
            lines = [line.split() for line in text.split("\n")]
            n_lines.append(len(lines))
            words.extend(map(len, lines))
            digests.extend([xxhash.xxh3_128_digest(" ".join(line)) for line in lines])
        if not digests:
            continue
        n_lines = np.array(n_lines)
        start, length = needed_runs(np.array(words), n_lines, min_words)
        hashes = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        of = np.repeat(np.arange(len(n_lines)), n_lines)
        offsets = np.searchsorted(start, np.arange(len(of) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(of)), batch["version"].take(pa.array(of)),
            pa.array((np.arange(len(of)) - (np.cumsum(n_lines) - n_lines)[of]).astype(np.int32)),
            pa.array(hashes[:, 0]), pa.array(hashes[:, 1]),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(length.astype(np.int32))),
        ], names=["doc_id", "version", "line", "a", "b", "runs"])


def ranked(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Rank the pairs that occur more than once: equal pairs alike, others in their order."""
    pairs = rows.groupBy(a, b).agg(F.count("*").alias("n")).where("n > 1").select(a, b)
    return saved(
        pairs.repartitionByRange(a, b).sortWithinPartitions(a, b)
        .withColumn("rank", F.monotonically_increasing_id()),
        "ranks",
    )


def with_next(rows: DataFrame, suffixes: DataFrame, later: Column) -> DataFrame:
    """Add the rank ``next`` of the suffix at line ``later``; rows go where that isn't repeated."""
    ranks = suffixes.select("doc_id", "version", F.col("line").alias("later"), F.col("rank").alias("next"))
    return rows.withColumn("later", later).join(ranks, ["doc_id", "version", "later"])


def repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``version`` and the ``lines`` (from 0) to delete, for documents with any."""
    python_ready(documents.sparkSession)
    lines = saved(
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), "text")
        .mapInArrow(
            lambda batches: lines_of(batches, min_words),
            "doc_id long, version long, line int, a long, b long, runs array<int>",
        ),
        "lines",
    )
    suffixes = saved(
        lines.join(ranked(lines, "a", "b"), ["a", "b"]).select(*PLACE, "rank", "runs").distinct(), "suffixes"
    )
    copies, size = None, 1  # size: lines that the ranks cover
    while True:
        runs = suffixes.withColumn("length", F.explode("runs"))
        here = runs.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        if size == 1:
            here = here.withColumn("next", F.col("rank"))
        else:
            here = with_next(here, suffixes, F.col("line") + F.col("length") - size)
        interval = ["length", "rank", "next"]
        first = here.groupBy(*interval).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
        later = here.join(first.where("n > 1"), interval).where(
            "doc_id != first.doc_id or version != first.version or line >= first.line + length"
        ).select(*PLACE, "length")
        copies = later if copies is None else copies.union(later)
        if runs.where(F.col("length") >= 2 * size).isEmpty():
            break
        pairs = saved(
            with_next(suffixes, suffixes, F.col("line") + size).select(
                *PLACE, F.col("rank").alias("a"), F.col("next").alias("b"), "runs"
            ),
            "pairs",
        )
        suffixes = saved(pairs.join(ranked(pairs, "a", "b"), ["a", "b"]).select(*PLACE, "rank", "runs"), "suffixes")
        size *= 2
    return copies.groupBy("doc_id", "version").agg(
        F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(line, line + length - 1)")))).alias("lines")
    )


def without_repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents, all columns kept, with later copies of repeated line runs cut from ``text``."""
    # Own names for the joined columns, so that no column of the documents clashes.
    dead = repeated_lines(documents.select("doc_id", "text"), min_words).toDF("_dead_id", "_dead_version", "_dead_lines")
    # The lambda names the split text, which is then split once.
    left = F.expr(
        "transform(array(split(text, '\\n')), lines -> array_join(transform("
        "array_except(sequence(0, size(lines) - 1), _dead_lines), i -> lines[i]), '\\n'))[0]"
    )
    joined = documents.join(
        dead, (F.col("doc_id") == F.col("_dead_id")) & (F.xxhash64("text") == F.col("_dead_version")), "left"
    )
    return joined.select(*(
        F.when(F.col("_dead_id").isNull(), F.col("text")).otherwise(left).alias(name)
        if name == "text" else F.col(f"`{name}`") for name in documents.columns
    ))


def run_delete_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    return without_repeated_runs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
