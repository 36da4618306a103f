"""Benchmark passages in documents, found with a budget of character edits.

An item that occurs with at most ``e`` edits, cut into ``e + 1`` pieces, leaves
at least one piece intact (pigeonhole).  An Aho-Corasick automaton finds every
exact hit of every piece in a whole text; around each hit, Myers' bit-parallel
distance decides whether the item occurs there within its budget.

Both sides are compared in lower case with white space runs as one space.

Odd input: a null or blank text holds nothing.  A null or blank item is not
searched for.  Items below ``EXACT_BELOW`` characters would match by chance with
edits, so they must occur unchanged and as whole words.  Equal items are each
reported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready
from epirank.sources.tables import read_table

#: Characters of benchmark text that one automaton holds; a larger benchmark is searched in parts.
PART_CHARS = 4_000_000
#: Shorter items have no budget of edits.
EXACT_BELOW = 40
MATCHES = "array<struct<item_id:long,start:long,end:long,edits:int>>"


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_end(pattern: str, text: str, budget: int) -> tuple[int, int]:
    """The fewest edits with which ``pattern`` occurs inside ``text``, and where that ends.

    Myers' algorithm: a column of the edit table is two bit vectors (where the
    value rises and where it falls), advanced by a few whole-word operations.
    """
    n = len(pattern)
    full, top = (1 << n) - 1, 1 << (n - 1)
    at: dict[str, int] = {}
    for i, char in enumerate(pattern):
        at[char] = at.get(char, 0) | 1 << i
    rises, falls, edits = full, 0, n
    best, end = n, 0
    for position, char in enumerate(text, 1):
        equal = at.get(char, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = full & up << 1, full & down << 1
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        if edits < best:
            best, end = edits, position
            if best == 0:
                break
    return best, end


def is_part_of_word(text: str, start: int, end: int) -> bool:
    """Whether a letter or digit at either end of the place has another one beside it."""
    return text[max(0, start - 1) : start + 1].isalnum() * (start > 0) or text[end - 1 : end + 1].isalnum() * (end < len(text))


class PassageFinder:
    """Finds benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = items
        self.budgets = [int(len(text) * error_rate) * (len(text) >= EXACT_BELOW) for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            n = self.budgets[k] + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Per item that occurs, its best place in the normalised text."""
        text, found, searched = normalised(text), {}, {}
        for last, (length, where) in self.automaton.iter(text):
            for k, offset in where:
                item_id, item = self.items[k]
                budget = self.budgets[k]
                if k in found and found[k]["edits"] == 0:
                    continue
                start = last + 1 - length - offset
                if len(item) < EXACT_BELOW and is_part_of_word(text, start, start + length):
                    continue
                # Hits of several pieces point to about the same place: search it once.
                if start in searched.get(k, ()):
                    continue
                searched.setdefault(k, set()).update(range(start - budget // 2, start + budget // 2 + 1))
                if text.startswith(item, start) and start >= 0:
                    found[k] = {"item_id": item_id, "start": start, "end": start + len(item), "edits": 0}
                    continue
                left = max(0, start - 2 * budget)
                edits, end = best_end(item, text[left : max(0, start) + len(item) + 3 * budget], budget)
                if edits <= budget and (k not in found or edits < found[k]["edits"]):
                    end += left
                    found[k] = {"item_id": item_id, "start": max(0, end - len(item)), "end": end, "edits": edits}
        return [found[k] for k in sorted(found)]


_FINDERS: dict[str, PassageFinder] = {}


def finder_of_worker(name: str, items: Broadcast, error_rate: float) -> PassageFinder:
    """The finder of that name, built once in each Python worker, which keeps one at a time."""
    if name not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[name] = PassageFinder(items.value, error_rate)
    return _FINDERS[name]


def passage_matchers(benchmark: DataFrame, error_rate: float) -> list[Callable[[Column], Column]]:
    """Column functions from a text to its matches, one for each part of the benchmark.

    A part holds at most ``PART_CHARS`` characters, so that what a task gets is
    bounded; nearly every benchmark is one part.
    """
    python_ready(benchmark.sparkSession)
    parts: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        text = normalised(text)
        if not text:
            continue
        if size + len(text) > PART_CHARS and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((item_id, text))
        size += len(text)

    def matcher(items: list[tuple[int, str]]) -> Callable[[Column], Column]:
        shared = benchmark.sparkSession.sparkContext.broadcast(items)
        name = uuid.uuid4().hex

        def find(texts: pd.Series) -> pd.Series:
            finder = finder_of_worker(name, shared, error_rate)
            return pd.Series([finder.find(text) for text in texts], dtype=object)

        return F.pandas_udf(find, MATCHES)

    return [matcher(items) for items in parts if items]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """Documents that hold a benchmark item with at most ``error_rate`` edits a character.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns one row for each document and item found in it:
    ``doc_id``, ``item_id``, ``edits``, and ``start`` and ``end`` in the
    normalised text.  Clean documents have no row.
    """
    found = [
        documents.select("doc_id", F.inline(matches(F.col("text"))))
        for matches in passage_matchers(benchmark, error_rate)
    ]
    if not found:
        return documents.where("false").select("doc_id", F.inline(F.lit(None).cast(MATCHES)))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark item."""
    for matches in passage_matchers(benchmark, error_rate):
        documents = documents.where(F.size(matches(F.col("text"))) == 0)
    return documents


def run_find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item in every whole document."""
    return find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
