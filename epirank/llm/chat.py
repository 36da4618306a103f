"""Format reply trees as training conversations.

Messages form trees: each may name the message it replies to.  Iterated
self-joins, each doubling the distance they bridge, add up every message's
score along its path from the root; the leaves with the highest sums are
chosen, and the same jumps, taken back from the longest, list every message on
their paths.  Each chosen path becomes one text.  The number of joins grows
with the logarithm of a tree's depth, and no tree is ever collected.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings inside
roles and texts are escaped with a backslash, and read back unchanged.  The
loss mask covers the texts of the assistant's turns, and nothing else.

Odd input: rows without a tree or message id are left out.  Of rows with the
same ids one stays, the least by parent, score, role and text.  A message whose
parent is missing is a root.  Messages that reply in a circle have no root and
are left out.  Null roles and texts are empty; a null score is 0.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epirank.llm.common import running_starts, saved

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that a chat tokenizer may read as control tokens; none may occur inside a turn.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Double every backslash, then put one after the first character of each control string."""
    rest = "|".join(rf"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), rest, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def turns_of(formatted: Column) -> Column:
    """Read the turns back: an array of ``role`` and ``text``."""
    return F.transform(
        F.filter(F.split(formatted, re.escape(END)), lambda turn: turn != ""),
        lambda turn: F.struct(
            unescaped(F.replace(F.substring_index(turn, SEPARATOR, 1), F.lit(START))).alias("role"),
            unescaped(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
        ),
    )


def paths(messages: DataFrame, per_tree: int) -> DataFrame:
    """The messages on each tree's ``per_tree`` best paths, with their ``leaf`` and ``depth``."""
    parents = messages.select("tree_id", F.col("message_id").alias("up"))
    rooted = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score")
    step = saved(
        rooted.join(parents.withColumn("there", F.lit(True)), ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.when(F.col("there"), F.col("up")).alias("up"), "score", F.lit(1).alias("depth")
        ),
        "replies",
    )
    leaves = step.join(step.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    # In step k a message knows the one 2^k above, and the sum of scores up to there.
    steps, open_before = [step], None
    while True:
        still_open = step.where("up is not null").count()
        if still_open in (0, open_before):  # what no step shortens goes in a circle
            break
        open_before = still_open
        above = step.select(
            "tree_id", F.col("message_id").alias("up"),
            F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"),
        )
        # Messages whose sums reach the root are done; only the others jump on.
        jumped = step.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth"),
        )
        step = saved(step.where("up is null").union(jumped), "replies")
        steps.append(step)
    summed = step.where("up is null")
    best = Window.partitionBy("tree_id").orderBy(F.col("score").desc(), F.col("depth").desc(), "message_id")
    path = (
        summed.join(leaves.select("tree_id", "message_id"), ["tree_id", "message_id"])
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= per_tree)
        .select("tree_id", F.col("message_id").alias("leaf"), "message_id")
    )
    for jump in reversed(steps[:-1]):
        above = path.join(jump.where("up is not null"), ["tree_id", "message_id"])
        path = saved(path.union(above.select("tree_id", "leaf", F.col("up").alias("message_id"))), "paths")
    return path.join(summed.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"])


def format_reply_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One text for each of the ``per_tree`` best-scored root-to-leaf paths of every tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``.  Returns ``tree_id``, ``leaf``, ``formatted`` and
    ``loss``, an array of ``start`` and ``end`` in code points.
    """
    messages = saved(
        messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id")
        .agg(F.min(F.struct(
            "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), "role", "text"
        )).alias("m")).select("tree_id", "message_id", "m.*"),
        "messages",
    )
    turn = F.struct(
        "depth", (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
        F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR)).alias("head"), escaped(F.col("text")).alias("body"),
    )
    turns = (
        paths(messages, per_tree).join(messages, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )

    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END))
    spans = F.zip_with("turns", running_starts(lengths), lambda t, before: F.when(t["learned"], F.struct(
        (before + F.length(t["head"])).cast("int").alias("start"),
        (before + F.length(t["head"]) + F.length(t["body"])).cast("int").alias("end"),
    )))
    return turns.select(
        "tree_id", "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.array_compact(spans).alias("loss"),
    )


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees without branches: each turn replies to the one before.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns with
    the same number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, then read turns and loss mask back from the texts.

    Returns ``conv_id``, ``n_turns``, a digest of all turns, the length and a
    digest of the text under the loss mask, and the formatted length.
    """
    # Written first: the reading below names the text several times.
    done = saved(format_reply_trees(as_reply_trees(conversations)), "conversations")
    learned = F.array_join(F.transform("loss", lambda span: unescaped(
        F.substring(F.col("formatted"), span["start"] + 1, span["end"] - span["start"])
    )), "")
    read = done.select("tree_id", turns_of(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").alias("n"))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"),
    )
