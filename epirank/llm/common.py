"""Helpers shared by the corpus operators.

* ``saved`` cuts lineage with a written table in the shared work folder.
* ``python_ready`` prepares a session for operators with Python tasks.
* ``connected_components`` labels the parts of a graph of links.
* ``running_starts`` places the parts of a text from their lengths.
* ``into_cells`` deals the rows of each key into cells of bounded size, such
  that any two rows of a key meet in exactly one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.session import new_work_dir, ship_package

#: Elements whose running sums are taken together.
BLOCK = 256
#: Rows sent to a Python task at once.  Documents can be long, so few at a time.
ARROW_ROWS = 256


def python_ready(spark: SparkSession, arrow_rows: int = ARROW_ROWS) -> None:
    """Ship the package to the executors and keep Arrow batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_rows)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a reader of it.

    The files are shared by all executors, so later steps survive the loss of
    any of them and never repeat the work behind ``df``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs of comparable values; order, repeats and self-links
    don't matter.  Returns ``node`` and ``component`` for every node that has a
    link to another one and isn't the smallest of its component.

    Alternating star contraction: each round connects every node's larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number
    of links never grows, a node with very many neighbours is only ever joined
    and pre-aggregated (never collected), and the number of rounds grows with
    the logarithm of the size of a component.
    """
    edges = saved(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
        ).first()
        if state.n == 0 or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u")
        edges = saved(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", "m")).distinct(),
            "links",
        )


def running_starts(lengths: Column) -> Column:
    """For each element of an array the sum of those before it.

    Appending to an array copies it, so sums are taken in blocks first and the
    blocks placed after: time stays nearly in proportion to the array's size.
    """
    def sums(parts: Column, length) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("starts"))
        return F.aggregate(parts, start, lambda so_far, part: F.struct(
            (so_far["at"] + length(part)).alias("at"), F.concat(so_far["starts"], F.array(so_far["at"])).alias("starts")
        ))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda block: sums(F.slice(lengths, block * BLOCK + 1, BLOCK), lambda n: n),
    )
    # The lambda names the blocks, which are then summed once.
    placed = F.transform(F.array(blocks), lambda known: F.flatten(F.zip_with(
        known, sums(known, lambda block: block["at"])["starts"],
        lambda block, before: F.transform(block["starts"], lambda start: start + before),
    )))
    return F.when(F.size(lengths) > 0, placed[0]).otherwise(F.array().cast("array<long>"))


def into_cells(rows: DataFrame, keys: list[str], spread_by: Column, cell_rows: int) -> DataFrame:
    """Deal rows that share ``keys`` into cells of about ``cell_rows`` rows.

    A key with more rows than that is cut into ``n`` chunks by ``spread_by``,
    and every row goes to the ``n`` cells that pair its chunk with each chunk.
    Adds ``chunks`` (``n``, 1 for most keys), ``chunk`` (the row's own),
    ``cell_a`` and ``cell_b`` (the two chunks that meet).  Keys with a single
    row are left out: nothing to compare.
    """
    sizes = (
        rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
        .select(*keys, F.ceil(F.col("_n") / F.lit(cell_rows / 2)).cast("int").alias("chunks"))
        .withColumn("chunks", F.when(F.col("chunks") <= 2, 1).otherwise(F.col("chunks")))
    )
    dealt = rows.join(sizes, keys).withColumn("chunk", F.pmod(F.xxhash64(spread_by), "chunks").cast("int"))
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("cell_a", F.least("chunk", "_other"))
        .withColumn("cell_b", F.greatest("chunk", "_other"))
        .drop("_other")
    )
