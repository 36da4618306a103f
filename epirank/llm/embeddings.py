"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits space again and again along random directions, at the median
of a bounded sample, down to leaves.  A vector close to a split goes to both
sides (spill overlap), so close vectors rarely part in one tree and practically
never in all.  A split that would pass through a dense group is moved beside it
or left out, so a large group of near-copies stays together in one leaf.
The first levels are fitted on the driver from a bounded sample; leaves that hold
too many vectors are then split on, level by level, at quantiles taken where the
vectors are, so leaves don't grow with the table.
Vectors are compared only within leaves; every pair found is
verified by its cosine, counted once, and united with the others it reaches.

Equal vectors are compared once and counted as often as they occur.  A leaf's
task returns one row per vector, not its pairs, and a leaf that holds many
vectors is spread over several tasks.

Odd input: a vector that is null, empty, zero, or holds null or non-finite
components links with nothing, and so does one without a label.  Vectors of
different length never link.  Repeated rows count as vectors of their own, and so
do different vectors that share an id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import connected_components, into_cells, python_ready, saved
from epirank.sources.tables import read_table

#: Where a node may be split, as shares of its sample, the best first.
SPLITS = (1 / 2, 1 / 4, 3 / 4)
#: Share of a node's sample that a split may send to both sides.  Evenly spread
#: vectors stay near 0.08; a split through a group of near-copies is far above.
MOST_SPILLED = 0.2
#: Steps in which a large leaf's spread is known.
QUANTILES = 100


def threshold_of(at: np.ndarray, spill: float) -> float:
    """Where to split a node whose sample lies ``at`` these places, ascending; infinity for nowhere."""
    for share in SPLITS:
        threshold = at[int(len(at) * share)]
        first, end = np.searchsorted(at, [threshold - spill, threshold + spill])
        if end - first <= max(1, MOST_SPILLED * len(at)):
            return threshold
    return math.inf


def direction(seed: int, tree: int, level: int, width: int) -> np.ndarray:
    """The random direction in which all nodes of a tree's level are split."""
    drawn = np.random.default_rng([seed, tree, level]).standard_normal(width)
    return drawn / np.linalg.norm(drawn)


def fit_forest(
    sample: np.ndarray, n_trees: int, depth: int, seed: int, spill: float
) -> tuple[np.ndarray, np.ndarray]:
    """Directions ``(tree, level, dimension)`` and thresholds ``(tree, node)``.

    Node 1 is a tree's root; node ``n`` has the children ``2n`` and ``2n + 1``.
    A node that isn't split hands all its vectors to the first of them.
    """
    directions = np.array([
        [direction(seed, tree, level, sample.shape[1]) for level in range(depth)] for tree in range(n_trees)
    ]).reshape(n_trees, depth, sample.shape[1])
    thresholds = np.full((n_trees, 2**depth), math.inf)
    for tree in range(n_trees):
        node = np.ones(len(sample), dtype=np.int64)
        for level in range(depth):
            at = sample @ directions[tree, level]
            order = np.lexsort((at, node))
            nodes, start = np.unique(node[order], return_index=True)
            thresholds[tree, nodes] = [threshold_of(part, spill) for part in np.split(at[order], start[1:])]
            node = 2 * node + (at >= thresholds[tree, node])
    return directions, thresholds


def leaves_of(unit: np.ndarray, forest: tuple[np.ndarray, np.ndarray], spill: float) -> list[np.ndarray]:
    """The leaves that each vector falls into, numbered across trees, ascending."""
    directions, thresholds = forest
    rows, leaves = [], []
    for tree, levels in enumerate(directions):
        row, node = np.arange(len(unit)), np.ones(len(unit), dtype=np.int64)
        for direction in levels:
            away = (unit @ direction)[row] - thresholds[tree, node]
            left, right = away < spill, away >= -spill
            row = np.concatenate([row[left], row[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        rows.append(row)
        leaves.append(node + tree * 2 ** (len(levels) + 1))
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return np.split(leaf[order], np.searchsorted(row[order], np.arange(1, len(unit))))


def place_along(directions: np.ndarray):
    """A column function from a vector and its tree to its place along the tree's direction."""
    def place(embedding: pd.Series, tree: pd.Series) -> pd.Series:
        return pd.Series((_unit(embedding, directions.shape[1]) * directions[tree]).sum(axis=1))

    return F.pandas_udf(place, "double")


def split_large_leaves(
    vectors: DataFrame, n_trees: int, depth: int, width: int, leaf_rows: int, seed: int, spill: float
) -> DataFrame:
    """Split leaves on until none has more than ``leaf_rows`` vectors that a split can part.

    ``vectors`` has ``rep``, ``embedding`` and ``leaves``; so has the result.  Each
    round splits every large leaf once, at one of the places in ``SPLITS``, as
    quantiles of all its vectors show them.  Leaves are numbered across rounds.
    """
    @F.pandas_udf("double")
    def threshold(places: pd.Series) -> pd.Series:
        return pd.Series([threshold_of(np.asarray(at), spill) for at in places])

    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    open_leaves = vectors.select("rep", "embedding", F.explode("leaves").alias("leaf"))
    open_leaves = open_leaves.withColumn("tree", F.shiftright("leaf", depth + 1)).withColumn("node", F.col("leaf").cast("string")).drop("leaf")
    closed, level = None, depth
    while True:
        sizes = open_leaves.groupBy("node").agg(F.count("*").alias("n"))
        small = open_leaves.join(sizes.where(F.col("n") <= leaf_rows), "node", "left_semi").select("rep", "node")
        closed = small if closed is None else closed.union(small)
        large = open_leaves.join(sizes.where(F.col("n") > leaf_rows), "node", "left_semi")

        directions = np.array([direction(seed, tree, level, width) for tree in range(n_trees)])
        placed = saved(large.withColumn("at", place_along(directions)("embedding", "tree")), "large-leaves")
        cuts = saved(
            placed.groupBy("node").agg(F.percentile_approx("at", shares, 1000).alias("places"))
            .select("node", threshold("places").alias("cut")),
            "cuts",
        )
        # A node that no split can part is compared whole.
        whole = cuts.where("cut = double('Infinity')")
        closed = closed.union(placed.join(whole, "node", "left_semi").select("rep", "node"))
        if cuts.where("cut < double('Infinity')").isEmpty():
            break
        left, right = F.col("at") - F.col("cut") < spill, F.col("at") - F.col("cut") >= -spill
        open_leaves = placed.join(cuts.where("cut < double('Infinity')"), "node").select(
            "rep", "embedding", "tree",
            F.explode(F.array_compact(F.array(
                F.when(left, F.concat("node", F.lit("0"))), F.when(right, F.concat("node", F.lit("1")))
            ))).alias("node"),
        )
        level += 1
    leaves = closed.groupBy("rep").agg(F.array_sort(F.collect_set(F.shiftrightunsigned(F.xxhash64("node"), 1))).alias("leaves"))
    return vectors.drop("leaves").join(leaves, "rep")


def _unit(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Rows of length one in double precision, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width or len(vectors.iloc[0])))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # no overflow or underflow in the norm
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of leaf lists (ascending, padded with negatives) the first leaf in both."""
    same = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return a[np.arange(len(a)), same.argmax(axis=1)]


def links_in_cell(cell: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among a cell's vectors: per vector, how many it has and whom it reaches.

    A pair that meets in several leaves counts in the first of them only.
    """
    unit, chunk = _unit(cell["embedding"]), cell["chunk"].to_numpy()
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if cell["cell_a"].iat[0] != cell["cell_b"].iat[0]:
        linked &= chunk[:, None] != chunk[None, :]
    i, j = np.nonzero(np.triu(linked))
    if not len(i):
        return pd.DataFrame({"first_id": [], "rep": [], "n": [], "to_id": [], "to_rep": []}).astype("int64")
    longest = cell["leaves"].map(len).max()
    padded = np.full((len(cell), longest), -1, dtype=np.int64)
    for row, leaves in enumerate(cell["leaves"]):
        padded[row, : len(leaves)] = leaves
    copies, n = cell["copies"].to_numpy(), np.zeros(len(cell), dtype=np.int64)
    for at in range(0, len(i), 20_000):
        a, b = i[at : at + 20_000], j[at : at + 20_000]
        first = _first_shared(padded[a], np.where(padded[b] < 0, -2, padded[b]))
        a, b = a[first == cell["leaf"].iat[0]], b[first == cell["leaf"].iat[0]]
        np.add.at(n, a, copies[b])
        np.add.at(n, b, copies[a])
    rep, first_id = cell["rep"].to_numpy(), cell["first_id"].to_numpy()
    order = np.lexsort((rep, first_id))
    smallest = np.empty(len(cell), dtype=np.int64)
    smallest[order] = np.arange(len(cell))
    while True:  # spread the place of the smallest id along the links
        spread = smallest.copy()
        np.minimum.at(spread, i, smallest[j])
        np.minimum.at(spread, j, smallest[i])
        if (spread == smallest).all():
            break
        smallest = spread
    has = linked.any(axis=1)
    to = order[smallest[has]]
    return pd.DataFrame({"first_id": first_id[has], "rep": rep[has], "n": n[has], "to_id": first_id[to], "to_rep": rep[to]})


def alone(vectors: DataFrame) -> DataFrame:
    """The result for vectors without links."""
    return vectors.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"),
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    n_trees: int = 8,
    leaf_rows: int = 2000,
    sample_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Splits are fitted on at most ``sample_rows`` vectors, and every
    vector is indexed and compared.  Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id``
    reachable by links) and ``kept`` (whether it is that one).
    """
    spark = vectors.sparkSession
    python_ready(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    classes = saved(
        vectors.where(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding")).withColumn("rep", F.monotonically_increasing_id()),
        "vectors",
    )
    size = classes.agg(F.count("*").alias("n"), F.max("width").alias("width")).first()
    if not size.n:
        return alone(vectors)
    sample = classes.orderBy(F.xxhash64("embedding"), "first_id").limit(sample_rows).select("embedding").toPandas()
    wanted = max(0, round(math.log2(size.n / leaf_rows)))
    # The sample allows this many levels with enough vectors in each node.
    depth = min(wanted, int(math.log2(max(1, len(sample) / 16))))
    # Close vectors lie this far apart along a random direction, at one standard deviation.
    apart = math.sqrt(max(0.0, 2 - 2 * min_cosine) / size.width)
    forest = fit_forest(_unit(sample["embedding"], size.width), n_trees, depth, seed, apart / 2)

    @F.pandas_udf("array<long>")
    def route(embedding: pd.Series) -> pd.Series:
        return pd.Series(leaves_of(_unit(embedding, size.width), forest, apart / 2))

    routed = classes.withColumn("leaves", route("embedding"))
    if wanted > depth:
        routed = split_large_leaves(routed, n_trees, depth, size.width, leaf_rows, seed, apart / 2)
    cells = into_cells(
        routed.withColumn("leaf", F.explode("leaves")), ["label", "width", "leaf"], F.col("rep"), leaf_rows
    )
    found = saved(
        cells.groupBy("label", "width", "leaf", "cell_a", "cell_b")
        .applyInPandas(lambda cell: links_in_cell(cell, min_cosine), "first_id long, rep long, n long, to_id long, to_rep long"),
        "vector-links",
    )
    # Nodes sort by id first, so a component is named by its smallest.
    components = connected_components(
        found.select(F.struct("first_id", "rep").alias("a"), F.struct(F.col("to_id").alias("first_id"), F.col("to_rep").alias("rep")).alias("b")),
        "a", "b",
    ).select(F.col("node.rep").alias("node"), F.col("component.first_id").alias("component"))
    counts = found.groupBy("rep").agg(F.sum("n").alias("others"))
    grouped = (
        classes.drop("width").join(counts, "rep", "left")
        .join(components, F.col("rep") == F.col("node"), "left")
    )
    linked = vectors.where(usable).join(grouped, ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(
        alone(vectors.where(~F.coalesce(usable, F.lit(False))))
    )


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
