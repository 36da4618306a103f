"""Mix sources to target weights along a training run, as a time-varying curriculum.

Every source has a word target.  Over the run, from time 0 to 1, a source's
weight moves in a straight line between two values, so the words demanded of it
by time ``t`` are the integral of that line, scaled to reach the target at 1.
The source's documents stand in a fixed random order, repeated as needed; a
document's training position is the time at which the demand reaches its first
word, which is the integral inverted.  Sorting by position gives the run.

The order's running sums are taken in two steps, over slices of a source and
within them, so that a source with a third of all rows is no task's burden.

Odd input: a null text has no words, and a source of such texts has target 0.
A null source is a source of its own.  Repeated rows are documents of their
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.llm.common import saved
from epirank.sources.tables import read_table

#: Weight of the first, second, third source, and so on in turn.
WEIGHTS = (5.0, 2.0, 1.0)
#: How the weights of those sources move over the run: factor at its start and at its end.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Documents whose running sum one task takes at a time, about.
SLICE_ROWS = 5000


def n_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """One row for each source: size in words, place in code point order, weight and target.

    Targets share all words by weight.  None exceeds ``max_repeats`` times its
    source's size; what is above goes to the others by weight, again and again.
    """
    in_turn = lambda values: F.element_at(F.array(*map(F.lit, values)), ((F.col("place") - 1) % len(values) + 1).cast("int"))
    sources = saved(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", in_turn(weights))
        .withColumn("most", F.col("source_size") * F.lit(max_repeats)),
        "sources",
    )
    level = 0.0
    while True:  # words for each unit of weight, raised until no source has to pass any on
        full = F.col("weight") * F.lit(level) > F.col("most")
        rest = sources.agg(
            (F.sum("source_size") - F.sum(F.when(full, F.col("most")).otherwise(0))).alias("words"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not rest.weight or rest.words / rest.weight <= level:
            break
        level = rest.words / rest.weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("most").cast("double")))


def time_of_demand(share: Column, start: Column, end: Column) -> Column:
    """When the integral of a line from ``start`` to ``end`` reaches ``share`` of its whole."""
    root = F.sqrt(start * start + share * (end * end - start * start))
    return F.when(start == end, share).otherwise(F.abs((root - start) / (end - start)))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    ramps: tuple[tuple[float, float], ...] = RAMPS,
    max_repeats: int = 3,
) -> DataFrame:
    """Plan how often and when each document is trained on.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``uses``, an array of
    ``position`` (0 to 1) and ``words``.  A source's last use ends where its
    target is reached, so it may take only part of a document's words.
    """
    sized = saved(
        documents.select("doc_id", "source", n_words(F.col("text")).alias("size")), "sizes"
    )
    sources = source_targets(sized, weights, max_repeats)
    n_slices = 1 + sized.count() // SLICE_ROWS
    # A fixed random order, and slices that follow it.
    shuffled = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    placed = saved(
        sized.join(sources, sized.source.eqNullSafe(sources.source))
        .select("doc_id", "size", "place", shuffled.alias("at"))
        .withColumn("slice", F.shiftright(F.shiftright("at", 32) * n_slices, 31)),
        "placed",
    )
    before = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("place", "slice").agg(F.sum("size").alias("words"))
        .select("place", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    )
    within = (
        Window.partitionBy("place", "slice").orderBy("at", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    started = (
        placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(slices, ["place", "slice"])
        .join(sources.select("place", "source_size", "target"), "place")
        .withColumn("first", F.col("before") + F.col("inside"))
    )
    def ramp(end: int) -> Column:
        return F.element_at(F.array(*(F.lit(r[end]) for r in ramps)), ((F.col("place") - 1) % len(ramps) + 1).cast("int"))

    def use(time: int) -> Column:
        """The document's use in the source's first, second ... run-through, if it is reached."""
        first = F.col("first") + F.col("source_size") * time
        words = F.least(F.col("size"), F.round("target").cast("long") - first)
        position = time_of_demand(F.least(F.lit(1.0), first / F.col("target")), ramp(0), ramp(1))
        return F.when(words > 0, F.struct(position.alias("position"), words.alias("words")))

    return started.select(
        "doc_id", "size", "source_size", "target",
        F.array_compact(F.array(*(use(time) for time in range(max_repeats)))).alias("uses"),
    )


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole documents table, in order of first use; unused documents come last."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        F.expr("aggregate(uses, 0L, (n, use) -> n + use.words)").alias("taken"),
        F.expr("get(uses, 0).position").alias("first_position"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
