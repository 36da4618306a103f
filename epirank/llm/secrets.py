"""Secrets in documents: fixed rules, and character Markov models.

The rules find assignments to names such as ``token``, cloud access keys and
long hexadecimal strings.  Other long strings without spaces are judged by two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers: where the log-likelihood ratio is high enough, the string
is one more span, of kind ``random``.

Both models are trained from labelled samples.  Random strings are digests of
numbers in Base64 and hexadecimal; identifiers are the words of a bounded
number of documents, outside the rules' spans.  Everything is column
expressions, evaluated where the text is.

Positions count code points; ends are exclusive.  A model span that overlaps a
rule's span is dropped: spans of the first rule are masked in the text before
strings are judged, and the others lie within one string.  Time stays nearly in
proportion to the text, however many secrets it holds.

Odd input: a null or empty text has no spans.  Repeated rows and other columns
change nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import running_starts
from epirank.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and the least length.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 1, 12),
    ("access", r"(AKIA[A-Z0-9]++)", 1, 18),
    ("hex", r"([0-9a-f]{16,}+)", 1, 16),
)
RANDOM = "random"
KINDS = (*(kind for kind, *_ in RULES), RANDOM)
#: Characters from "+" to "z" are told apart; any other counts as the next one.
FIRST, N_CHARS = ord("+"), ord("z") - ord("+") + 2
#: For how many observations the overall frequency of a character counts.
LEAN = 10.0
#: Stands for each character of a masked span.
MASK = "\uffff"
CANDIDATE = rf"([A-Za-z0-9+/_=\-{MASK}]{{20,}}+)"
#: A string with a masked character or a match of the later rules holds a rule's span.
RULED = rf"{MASK}|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}"
#: Identifiers to learn from are shorter than candidates, so that no secret teaches what is ordinary.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{2,19}+)(?![A-Za-z0-9+/_=-])"


def matches(text: Column, pattern: str, group: int) -> Column:
    """All matches as an array of ``start``, ``end`` and the group's ``value``.

    Splitting at the pattern gives what lies between the matches; adding up
    both lengths gives their places.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.split(text, pattern), match, lambda between, m: F.struct(
        F.length(between).alias("between"), F.coalesce(F.length(m), F.lit(0)).alias("match")
    ))
    # The lambda names the lengths, which are then found once.
    spans = F.transform(F.array(lengths), lambda parts: F.zip_with(
        parts, running_starts(F.transform(parts, lambda p: p["between"] + p["match"])),
        lambda p, before: F.struct((before + p["between"]).cast("int").alias("start"), (before + p["between"] + p["match"]).cast("int").alias("end")),
    ))[0]
    found = F.zip_with(
        F.filter(spans, lambda s: s["end"] > s["start"]), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda span, value: F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def masked(text: Column, pattern: str, group: int, least: int) -> Column:
    """The text with every character of the rule's spans replaced by ``MASK``."""
    parts = F.arrays_zip(
        F.split(text, pattern).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    hidden = F.transform(parts, lambda p: F.concat(p["between"], F.coalesce(
        F.when(F.length(p["value"]) >= least, F.repeat(F.lit(MASK), F.length(p["match"]))), p["match"], F.lit("")
    )))
    return F.when(text.rlike(pattern), F.array_join(hidden, "")).otherwise(text)


def as_spans(found: Column, kind: str) -> Column:
    """Spans that sort by start, then kind as listed."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
    ))


def character(char: Column) -> Column:
    place = F.ascii(char) - FIRST
    return F.when(place.between(0, N_CHARS - 2), place).otherwise(N_CHARS - 1)


def pairs_of(value: Column) -> Column:
    """Each character with the one after it, as one number."""
    return F.element_at(F.transform(F.array(F.transform(F.split(value, ""), character)), lambda chars: F.zip_with(
        F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars) - 1), lambda a, b: a * N_CHARS + b
    )), 1)


def likelihood_ratios(documents: DataFrame, sample_rows: int) -> list[float]:
    """Per pair of characters, how much likelier it is in random strings than in identifiers (log)."""
    every = max(1, documents.count() // sample_rows)
    text = F.col("text")
    for _, pattern, _, _ in RULES:
        text = F.regexp_replace(text, pattern, " ")
    words = (
        documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
        .select(F.lit(0).alias("random"), F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER))).alias("value"))
    )
    digest = F.sha2(F.col("id").cast("string"), 512)
    strings = (
        documents.sparkSession.range(5000)
        .select(F.lit(1).alias("random"), F.explode(F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(digest)))).alias("value"))
    )
    counts = (
        words.union(strings).select("random", F.explode(pairs_of(F.col("value"))).alias("pair"))
        .groupBy("random", "pair").count().collect()  # at most two tables of character pairs
    )
    models = []
    for random in (0, 1):
        seen = [0.0] * (N_CHARS * N_CHARS)
        for row in counts:
            if row.random == random:
                seen[row.pair] = row["count"]
        after = [sum(seen[a * N_CHARS : (a + 1) * N_CHARS]) for a in range(N_CHARS)]
        overall = [(sum(seen[b::N_CHARS]) + 1) / (sum(seen) + N_CHARS) for b in range(N_CHARS)]
        # Little-known pairs lean on how common their second character is.
        models.append([
            math.log((n + LEAN * overall[pair % N_CHARS]) / (after[pair // N_CHARS] + LEAN)) for pair, n in enumerate(seen)
        ])
    return [random - ordinary for ordinary, random in zip(*models)]


def find_secrets(documents: DataFrame, min_ratio: float = 20.0, sample_rows: int = 2000) -> DataFrame:
    """``doc_id`` and ``spans`` of secrets in every whole text.

    A span has ``start``, ``rank`` (its kind's place in ``KINDS``), ``kind`` and
    ``end``.  A string is ``random`` if its log-likelihood ratio is at least
    ``min_ratio``.  Identifiers are learned from about ``sample_rows`` documents.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    rules = F.concat(*(
        as_spans(F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least), kind)
        for kind, pattern, group, least in RULES
    ))
    table = ",".join(f"{ratio:.3f}" for ratio in likelihood_ratios(documents, sample_rows))
    ratios = F.split(F.lit(table), ",").cast("array<double>")  # a constant, folded when planned

    def is_random(m: Column) -> Column:
        score = F.aggregate(pairs_of(m["value"]), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
        return ~m["value"].rlike(RULED) & (score >= min_ratio)

    hidden = documents.select("doc_id", rules.alias("ruled"), masked(text, *RULES[0][1:]).alias("hidden"))
    judged = F.filter(matches(F.col("hidden"), CANDIDATE, 1), is_random)
    return hidden.select("doc_id", F.array_sort(F.concat("ruled", as_spans(judged, RANDOM))).alias("spans"))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how often each rule matched, a digest of the rules' spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(
            F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
            for kind in KINDS[:-1]
        ),
        F.sha2(F.expr(listed.format(f"filter(spans, s -> s.kind != '{RANDOM}')")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
