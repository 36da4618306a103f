"""Compress vectors to short codes by product quantisation.

A vector's components become integers and are cut into equal parts.  Each part
position has a small codebook, refined by Lloyd's rounds; a vector's code lists
the nearest entry of each of its parts.

The parts are members that reside with the entry they belong to: partitioned by
part position, entry and a salt that splits large entries.  In a round each
member looks for its nearest entry where it is; only members whose entry changes
go through a shuffle, and every entry is updated from sums over its residents.
Only the codebooks, whose size is fixed by the parameters, pass through the
driver.  All sums are of integers, so results don't depend on partitioning.

Odd input: vectors that are null, empty, or hold null or non-finite components
are dropped, and so are those of another length than the first vector kept.  A
length that the parts don't divide is filled up with zeros.  Components beyond
``LARGEST`` count as that.  Repeated rows are vectors of their own.  With fewer
vectors than entries, the codebooks have an entry for each vector.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready, saved
from epirank.sources.tables import read_table

#: Integer components are held within this bound, so that sums of squares fit 64 bits.
LARGEST = 2**26
#: Members of one entry that reside together, at most about this many.
RESIDENTS = 200_000
#: Rows sent to a Python task at once: vectors are short.
BATCH_ROWS = 4096


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and its squared distance."""
    apart = np.zeros((len(parts), len(codebook)), dtype=np.int64)
    for component in range(parts.shape[1]):
        apart += (parts[:, component, None] - codebook[None, :, component]) ** 2
    entry = apart.argmin(axis=1)
    return entry, apart[np.arange(len(parts)), entry]


def encode(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``(vector, position)`` and the squared distances summed over positions."""
    n_parts, _, width = codebooks.shape
    found = [nearest(vectors[:, at * width : (at + 1) * width], codebooks[at]) for at in range(n_parts)]
    return np.stack([entry for entry, _ in found], axis=1), sum(error for _, error in found)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def entries_of(codebooks: np.ndarray) -> Column:
    """The nearest entry of every part of the column ``vector``."""
    @F.arrow_udf("array<int>")
    def entries(vector: pa.Array) -> pa.Array:
        found, _ = encode(_matrix(vector, codebooks.shape[0] * codebooks.shape[2]), codebooks)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().astype(np.int32)))

    return entries("vector")


def entry_of(codebooks: np.ndarray) -> Column:
    """The nearest entry of the part in the columns ``position`` and ``part``."""
    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        at, parts = position.to_numpy(), _matrix(part, codebooks.shape[2])
        found = np.zeros(len(parts), dtype=np.int32)
        for one in np.unique(at):
            found[at == one] = nearest(parts[at == one], codebooks[one])[0]
        return pa.array(found)

    return entry("position", "part")


def updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry moved to the mean of its members, rounded down."""
    sums = members.groupBy("position", "entry").agg(
        F.count("*").alias("n"), *(F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(codebooks.shape[2]))
    )
    moved = codebooks.copy()
    for position, entry, n, *totals in sums.collect():  # a row for each entry of a codebook, at most
        moved[position, entry] = [total // n for total in totals]
    return moved


def integer_vectors(vectors: DataFrame, id_column: str, n_parts: int) -> DataFrame:
    """Usable rows with their integer components as ``vector``, all of one length."""
    usable = F.expr(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    kept = vectors.where(usable)
    first = kept.select(id_column, F.size("embedding").alias("n")).orderBy(id_column, "n").first()
    length = first.n if first else n_parts
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.least(F.lit(1e9), F.greatest(F.lit(-1e9), x.cast("double"))) * 256)
    )).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), -length % n_parts))
    return kept.where(F.size("embedding") == length).withColumn("vector", filled)


def compress_vectors(
    vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, n_rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` and the codebooks that decode them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are kept but for
    ``vector``, ``entries`` and ``error``.  Codebooks start as the parts of the
    ``n_entries`` smallest ``vec_id`` and take ``n_rounds`` rounds.  Returns the
    usable rows with ``entries``, the nearest entry of each part, and ``error``,
    their squared distances summed; and the codebooks as an array
    ``(position, entry, component)``.
    """
    spark = vectors.sparkSession
    python_ready(spark, BATCH_ROWS)
    rows = saved(
        integer_vectors(vectors.drop("vector", "entries", "error"), "vec_id", n_parts).drop("embedding"), "integers"
    )
    seeds = [r.vector for r in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(n_entries).collect()]
    if not seeds:
        nothing = rows.drop("vector").withColumn("entries", F.lit(None).cast("array<int>"))
        return nothing.withColumn("error", F.lit(None).cast("long")), np.zeros((n_parts, 0, 0), dtype=np.int64)
    codebooks = np.array(seeds, dtype=np.int64).reshape(len(seeds), n_parts, -1).transpose(1, 0, 2)
    width = codebooks.shape[2]

    salts = 1 + rows.count() // RESIDENTS
    home = ["position", "entry", "salt"]
    parts = F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), lambda at: F.slice("vector", at * width + 1, width))
    members = saved(
        rows.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(salts)).alias("salt"), entries_of(codebooks).alias("entries"), parts.alias("parts"))
        .select("salt", F.posexplode(F.arrays_zip("entries", "parts")).alias("position", "member"))
        .select("position", F.col("member.entries").alias("entry"), "salt", F.col("member.parts").alias("part"))
        .repartition(*home),
        "members",
    )
    for later in range(2, n_rounds + 1):
        codebooks = updated(members, codebooks)
        judged = saved(members.withColumn("nearest", entry_of(codebooks)), f"members-{later}")
        stayed = judged.where("nearest = entry").drop("nearest")
        moved = judged.where("nearest != entry").withColumn("entry", F.col("nearest")).drop("nearest")
        members = stayed.union(moved.repartition(*home))
    if n_rounds:
        codebooks = updated(members, codebooks)

    @F.arrow_udf("struct<entries: array<int>, error: bigint>")
    def code(vector: pa.Array) -> pa.Array:
        found, error = encode(_matrix(vector, n_parts * width), codebooks)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * n_parts
        entries = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().astype(np.int32)))
        return pa.StructArray.from_arrays([entries, pa.array(error)], names=["entries", "error"])

    codes = rows.withColumn("vector", code("vector"))
    return codes.select(*(c for c in rows.columns if c != "vector"), "vector.entries", "vector.error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by position, entry and place in the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def run_compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the whole embeddings table, with the error of each vector and of its label."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = saved(codes, "codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )
