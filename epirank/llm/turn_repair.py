"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation has an optional system message, then user and
assistant in turn, and ends with the assistant.  Messages can be kept (free),
given another role, deleted, or inserted without text.  Blank and repeated
messages must be deleted; keeping a message that breaks off costs extra.

Only a message's role and fault matter to the edits, so each conversation is a
string of few symbols.  Re-Pair finds pairs of symbols that are frequent over
all conversations and replaces them by a new symbol, again and again.  For every
rule of that grammar, one min-plus matrix holds the cheapest cost between any two
states of the role pattern, and where its two halves meet: a rope, from which the
edits themselves are read when needed.  Rules are evaluated once, from the bottom
up, and shared by all conversations.

Among equally cheap edits the string of their initials (``D``, ``I``, ``K``,
``R``) that sorts first wins.  Edit strings for the same messages are never
prefixes of each other, so it is enough to keep, for each state, the order of the
strings that start there.

Messages are dealt to tasks by conversation and turn, so a very long conversation
is spread; what one task holds of it whole is a few bytes a message, not the texts.

Odd input: messages without a turn come first; those of one turn are ordered by
role and text.  A null text is blank.  A role is known by its initial (``s``,
``u`` or ``a``); any other, or none, can't be kept.  Repeated rows are repeated
messages.  Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epirank.llm.common import python_ready, saved

RETYPE, DELETE, INSERT, BREAKS_OFF = 2, 3, 2, 1
FAR = 1 << 60
#: States of the role pattern: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: State after an added user or assistant message, whichever is due.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {USER: "u", ASSISTANT: "a"}
#: Messages missing at the end, by state.
MISSING = {START: "", SYSTEM: "UA", USER: "A", ASSISTANT: ""}
#: Symbols: the role's initial, in upper case for a message that breaks off; "d" must be deleted.
MUST_DELETE, UNKNOWN = "d", "x"
#: New symbols are characters from here on.
FIRST_RULE = 0xE000
#: Most frequent pairs replaced in each round, and rounds.  They bound the grammar, not what it is applied to.
PAIRS, ROUNDS = 24, 6
TEXT = r"[^\x20\x09-\x0D]"


class Span:
    """Cheapest edits for a run of messages between any two states.

    ``cost[a][b]`` leads from state ``a`` to ``b``; ``order[a][b]`` ranks the edit
    strings that start at ``a``; ``how[a][b]`` is one message's edits and what
    they leave, or the state where the halves of a pair meet.
    """

    def __init__(self, cost, order, how, halves=None):
        self.cost, self.order, self.how, self.halves = cost, order, how, halves

    def edits(self, a: int, b: int) -> list[tuple[str, str]]:
        """For each message its edits, after those inserted before it, and what they leave."""
        found, todo = [], [(self, a, b)]
        while todo:
            span, a, b = todo.pop()
            if span.halves:
                middle = span.how[a][b]
                todo += [(span.halves[1], middle, b), (span.halves[0], a, middle)]
            else:
                found.append(span.how[a][b])
        return found


def ranked(keys: list) -> list[int]:
    order = sorted(set(keys))
    return [order.index(key) for key in keys]


def message_span(symbol: str) -> Span:
    """Edits of one message, with up to two messages inserted before it.

    What they leave is written as ``U`` or ``A`` for an inserted message, ``k``
    for the message kept, and ``u`` or ``a`` for its new role.
    """
    role, extra = symbol.lower(), BREAKS_OFF * symbol.isupper()
    rows = []
    for start in STATES:
        best = {b: (FAR, "", "") for b in STATES}
        state, inserted = start, ""
        for _ in range(3):
            due = NEXT[state]
            options = [("D", DELETE, state, "")]
            if symbol != MUST_DELETE:
                options.append(("R", RETYPE + extra, due, INITIAL[due]))
                if role == INITIAL[due]:
                    options.append(("K", extra, due, "k"))
                if role == "s" and state == START:
                    options.append(("K", extra, SYSTEM, "k"))
            for letter, cost, end, left in options:
                best[end] = min(best[end], (cost + INSERT * len(inserted), "I" * len(inserted) + letter, inserted + left))
            state, inserted = due, inserted + INITIAL[due].upper()
        rows.append([best[b] for b in STATES])
    return Span(
        [[cost for cost, *_ in row] for row in rows],
        [ranked([letters for _, letters, _ in row]) for row in rows],
        [[tuple(how) for _, *how in row] for row in rows],
    )


def joined(left: Span, right: Span) -> Span:
    """The min-plus product of two neighbouring spans."""
    cost, order, how = [], [], []
    for a in STATES:
        best = [
            min((left.cost[a][m] + right.cost[m][b], left.order[a][m], right.order[m][b], m) for m in STATES)
            for b in STATES
        ]
        cost.append([min(FAR, c) for c, *_ in best])
        order.append(ranked([(first, second) for _, first, second, _ in best]))
        how.append([m for *_, m in best])
    return Span(cost, order, how, (left, right))


@functools.lru_cache(maxsize=4)
def grammar_spans(rules: tuple[str, ...]) -> dict[str, Span]:
    """The span of every symbol; rule ``i`` is the pair that symbol ``FIRST_RULE + i`` stands for."""
    spans = {symbol: message_span(symbol) for symbol in "suaxSUAX" + MUST_DELETE}
    for i, (left, right) in enumerate(rules):
        spans[chr(FIRST_RULE + i)] = joined(spans[left], spans[right])
    return spans


def cheapest_edits(symbols: str, rules: tuple[str, ...]) -> tuple[int, str, list[str]]:
    """Cost, edits, and what they leave of each message; those added at the end stay with the last."""
    if not symbols:
        return 0, "", []
    spans = grammar_spans(rules)
    parts = [spans[symbol] for symbol in symbols]
    while len(parts) > 1:
        parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    whole = parts[0]
    cost, _, end = min((whole.cost[START][b] + INSERT * len(MISSING[b]), whole.order[START][b], b) for b in STATES)
    letters, left = map(list, zip(*whole.edits(START, end)))
    left[-1] += MISSING[end]
    return cost, "".join(letters) + "I" * len(MISSING[end]), left


def compressed(symbols: Column, rules: tuple[str, ...]) -> Column:
    """``symbols`` with the rules applied in their order."""
    for i, pair in enumerate(rules):
        symbols = F.replace(symbols, F.lit(pair), F.lit(chr(FIRST_RULE + i)))
    return symbols


def frequent_pairs(sequences: DataFrame) -> tuple[str, ...]:
    """Re-Pair rules for ``sequences`` (``symbols`` and how many conversations have them, ``n``)."""
    rules: tuple[str, ...] = ()
    for _ in range(ROUNDS):
        pairs = (
            sequences.withColumn("symbols", compressed(F.col("symbols"), rules)).where("length(symbols) > 1")
            .select("n", F.explode(F.expr("transform(sequence(1, length(symbols) - 1), i -> substring(symbols, i, 2))")).alias("pair"))
            .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "pair").limit(PAIRS).collect()
        )
        if not pairs:
            break
        rules += tuple(r.pair for r in pairs)
    return rules


def placed_messages(messages: DataFrame) -> DataFrame:
    """Messages in order, numbered by ``place``: consecutive in a conversation as far as one task holds it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    same = F.unhex(F.sha2(F.concat_ws("\0", role, text), 256))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return saved(
        messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same"))
        .repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "same").sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("place"),
                (~F.col("text").rlike(TEXT)).alias("blank"),
                (~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*+\z")).alias("breaks_off"),
                F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise(UNKNOWN).alias("initial")),
        "messages",
    )


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and its cheapest repair.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns two
    DataFrames.  One has a row for each conversation: ``gaps`` in its turns,
    counts of ``blank``, ``duplicate`` and ``truncated`` messages (the first
    fault of each counts) and of ``illegal`` neighbours, the repair's ``cost``,
    and ``audit``, the edits' initials.  The other has the repaired messages:
    ``conv_id``, their order (``place``, then ``step``), ``role`` and ``text``.
    """
    python_ready(messages.sparkSession)
    placed = placed_messages(messages)
    # Only texts that occur again are joined, without the texts themselves.
    again = (
        placed.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(F.col("breaks_off"), "truncated")
    )
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_DELETE)
        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    )
    # First what one task holds of a conversation, then the whole.
    in_order = lambda column: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", column))), lambda x: x[column]), "")
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    stretches = (
        placed.select("conv_id", "place", "same", "blank", "breaks_off", "initial")
        .join(again, ["conv_id", "same"], "left").withColumn("fault", fault).withColumn("symbol", symbol)
        .groupBy("conv_id", F.shiftright("place", 33).alias("task"))
        .agg(F.min("place").alias("first"), F.count("*").alias("n"), in_order("symbol").alias("symbols"),
             in_order("initial").alias("initials"), count("blank"), count("duplicate"), count("truncated"))
    )
    wholes = saved(
        stretches.groupBy("conv_id").agg(
            F.array_sort(F.collect_list(F.struct("first", "n", "symbols", "initials"))).alias("stretches"),
            *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")),
        ).select(
            "conv_id", "blank", "duplicate", "truncated",
            F.array_join("stretches.symbols", "").alias("symbols"), F.array_join("stretches.initials", "").alias("initials"),
            F.transform("stretches", lambda s: F.struct(s["first"], s["n"])).alias("stretches"),
        ),
        "conversations",
    )
    rules = frequent_pairs(saved(wholes.groupBy("symbols").agg(F.count("*").alias("n")), "sequences"))

    @F.pandas_udf("struct<cost: bigint, audit: string, left: array<string>>")
    def repair(symbols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(s, rules) for s in symbols], columns=["cost", "audit", "left"])

    repaired = saved(wholes.withColumn("repair", repair(compressed(F.col("symbols"), rules))), "repairs")
    turns = (
        placed.where("turn is not null").select("conv_id", "turn").distinct()
        .groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    )
    report = repaired.join(turns, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        (F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long").alias("illegal"),
        "repair.cost", "repair.audit",
    )
    return report, repaired_messages(placed, repaired)


def repaired_messages(placed: DataFrame, repaired: DataFrame) -> DataFrame:
    """What the edits leave of each message, joined to the messages by their own places."""
    places = F.flatten(F.transform("stretches", lambda s: F.sequence(s["first"], s["first"] + s["n"] - 1)))
    left = (
        repaired.select(F.inline(F.arrays_zip(places.alias("place"), F.col("repair.left").alias("left"))))
        .where("left != ''").select("place", F.posexplode(F.split("left", "")).alias("step", "how"))
    )
    return left.join(placed.select("conv_id", "place", "role", "text"), "place").select(
        "conv_id", "place", "step",
        F.when(F.lower("how") == "u", "user").when(F.lower("how") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("how").isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
    )


def conversation_hashes(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, fed message by message and never held whole."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation = digest = None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "sha256"])

    return (
        messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
        .select("conv_id", "role", "text").mapInPandas(hashes, "conv_id long, sha256 string")
    )


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for every ``conv_id`` of ``conversations``.

    A conversation without messages has nothing to repair.
    """
    report, repaired = repair_conversations(messages)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conversations.select("conv_id").distinct().join(report, "conv_id", "left")
        .join(conversation_hashes(repaired), "conv_id", "left")
        .select(
            "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
