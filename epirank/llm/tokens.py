"""Token counts of documents under a unigram vocabulary, without tokenising.

An Aho-Corasick automaton enumerates every vocabulary piece that ends at each
character of a word; dynamic programming carries only the best score and its
piece count, never the pieces.  Counts equal those of a unigram tokenizer that
puts a ``▁`` for every space and before a text that doesn't start with one.
Texts are cut before each run of spaces, which stays with the word after it, so
pieces for several spaces count; no piece may have a ``▁`` after another
character:

* of equally good ways to reach a character, the one whose last piece is
  longest wins;
* a character that is no piece itself may be read as unknown, at ten below the
  lowest score; neighbouring unknown characters form one token, or one token
  per UTF-8 byte where the vocabulary has all byte pieces.

Control and byte pieces stand for no text, so their names in a text are ordinary
characters.  A file whose scores are the ranks of merges holds no probabilities;
its pieces are then taken to be as frequent as their rank in a Zipf distribution.

Words repeat, so each Python worker remembers the counts of recent short words.

Odd input: a null or empty text has no tokens.  Repeated rows and other columns
change nothing.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready
from epirank.sources.tables import read_table

#: How far below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words a worker remembers before it starts anew, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 40
#: Control, unknown and byte pieces.
NO_TEXT = re.compile("<(unk|s|/s|pad|0x[0-9A-F]{2})>")
#: A word with the spaces before it.
WORD = re.compile("▁+[^▁]*")


def read_vocabulary(model_file: str) -> tuple[list[tuple[str, float]], int]:
    """Pieces with their log-probabilities and the unknown piece's id, from a SentencePiece file.

    Scores that are all whole numbers are merge ranks, counted down from 0.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    if all(score == int(score) for _, score in pieces):
        total = sum(1 / (2 - score) for _, score in pieces)
        pieces = [(piece, -math.log((2 - score) * total)) for piece, score in pieces]
    return pieces, model.unk_id()


class UnigramCounter:
    """Counts the tokens of words under one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]], unknown_id: int):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and not NO_TEXT.fullmatch(piece):
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        known = {piece for piece, _ in pieces}
        self.single = {piece for piece in known if len(piece) == 1}
        self.has_bytes = all(f"<0x{b:02X}>" in known for b in range(256))
        self.unknown = pieces[unknown_id][0]
        self.unknown_score = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word and the spaces before it, the best way to cut them."""
        n = len(word)
        # For each position: best score so far, tokens so far, and whether the last piece is unknown.
        score, tokens, in_unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        for end, matches in enumerate(ends, 1):
            best = None
            for length, value in matches:  # the longest first: it wins ties
                total = score[end - length] + value
                if best is None or total > best:
                    best, start, unknown = total, end - length, False
            if word[end - 1] not in self.single:
                total = score[end - 1] + self.unknown_score
                if best is None or total > best:
                    best, start, unknown = total, end - 1, True
            score[end], in_unknown[end] = best, unknown
            if not unknown:
                tokens[end] = tokens[start] + 1
            elif self.has_bytes:
                tokens[end] = tokens[start] + len(word[end - 1].encode())
            else:
                tokens[end] = tokens[start] + (not in_unknown[start])
        return tokens[n]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        seen, total = self.seen, 0
        text = text.replace(" ", "▁")
        for word in WORD.findall(text if text[0] == "▁" else "▁" + text):
            n = seen.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= REMEMBERED_CHARS:
                    if len(seen) >= REMEMBERED_WORDS:
                        seen.clear()
                    seen[word] = n
            total += n
        return total


_COUNTERS: dict[str, UnigramCounter] = {}


def counter_of_worker(model_file: str, vocabulary: Broadcast) -> UnigramCounter:
    """The counter for that file, kept by each Python worker across its tasks."""
    if model_file not in _COUNTERS:
        _COUNTERS[model_file] = UnigramCounter(*vocabulary.value)
    return _COUNTERS[model_file]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Add up the tokens of every document's whole text.

    ``model_file`` is read on the driver; its pieces (bounded by the
    vocabulary's size) travel with the tasks.  Returns ``doc_id``,
    ``n_tokens`` and ``n_chars`` (code points).
    """
    spark = documents.sparkSession
    python_ready(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(model_file))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of_worker(model_file, vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return documents.select(
        "doc_id",
        n_tokens("text").alias("n_tokens"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
    )


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary in ``TOKENIZER_DIR``.

    Its pieces and scores are read as a unigram model; a tokenizer that merges
    pairs over the same pieces may cut some words differently.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), model_file)
