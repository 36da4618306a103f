"""Judge page addresses by host and path rules, and by path templates learned from them.

Rules decide the addresses they fit; the longest wins.  What they decide labels
the rest of each host: its paths form a tree of templates, in which segments that
few pages share become wildcards (``/en/4711.html`` is one of ``/en/*``).  Sibling
branches whose labels are statistically alike are merged, so that small ones
share their evidence, and a template is rejected where nearly all labelled pages
were blocked.  Smoothing keeps templates allowed that have few labels for their size.

Everything is column expressions and joins.  A host's literal segments and
rejected templates are few by construction, each holding a share of its pages;
pages themselves are only counted, after being added up where they are read.

Odd input: an address that is null or has no ``://`` has an empty host and path
and is allowed unless a rule fits.  Repeated rows count as pages of their own.
Other columns are ignored.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epirank.llm.common import saved
from epirank.sources.tables import read_table

#: Host and path prefix, and what happens to the pages they fit.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
ADDRESS = r"://([^/?#]*)([^?#]*)"
WILDCARD = "*"
#: Labelled pages a branch needs to be merged, and the test's chance of keeping like branches apart.
ENOUGH, CHANCE = 5, 0.05


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda group: F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def literal_segments(pages: DataFrame, min_share: float, min_pages: int) -> DataFrame:
    """Per ``host`` the segments, with their levels, that enough of its pages have in common."""
    counts = (
        pages.select("host", F.posexplode("segments").alias("level", "segment"))
        .groupBy("host", "level", "segment").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("host", "level").agg(F.sum("n").alias("total"))
    return (
        counts.where(F.col("n") >= min_pages).join(totals, ["host", "level"]).where(F.col("n") >= F.col("total") * min_share)
        .groupBy("host").agg(F.collect_list(F.struct("level", "segment")).alias("literals"))
    )


def merged_branches(templates: DataFrame) -> DataFrame:
    """Add ``branch``, which siblings with like shares of blocked pages have in common.

    Siblings are templates of a host that differ only in their last literal
    segment.  In order of their shares, each is compared with the one before by
    the Hoeffding bound; ``blocked`` and ``allowed`` are their labelled pages.
    """
    labelled = F.col("blocked") + F.col("allowed")
    siblings = Window.partitionBy("host", "siblings").orderBy("share", "template")
    bound = math.sqrt(0.5 * math.log(2 / CHANCE)) * (1 / F.sqrt("labelled") + 1 / F.sqrt(F.lag("labelled").over(siblings)))
    alike = (F.least("labelled", F.lag("labelled").over(siblings)) >= ENOUGH) & (F.col("share") - F.lag("share").over(siblings) < bound)
    return (
        templates.where(labelled > 0).withColumn("labelled", labelled).withColumn("share", F.col("blocked") / labelled)
        .withColumn("starts", (~F.coalesce(alike, F.lit(False))).cast("int"))
        .withColumn("branch", F.sum("starts").over(siblings))
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    min_share: float = 0.02,
    min_pages: int = 10,
    min_purity: float = 0.8,
) -> DataFrame:
    """Allow or block every page of ``pages`` (``page_id`` and ``url``).

    ``rules`` is a short list of ``host/path`` prefixes, each with ``allow`` or
    ``block``.  A segment stays literal if ``min_pages`` pages and ``min_share``
    of the host's pages have it at its level.  A branch is rejected if at least
    ``min_purity`` of its labelled pages are blocked, counting as many more as
    allowed as the root of all its pages.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none
    fits), ``template`` (null on hosts without blocked pages) and ``verdict``.
    """
    host, path = host_and_path(F.col("url"))
    parts = saved(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules)),
        "addresses",
    ).withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    # Only hosts with blocked pages can have a template to reject.
    suspects = parts.where("ruled.verdict = 'block'").select("host").distinct()
    literals = literal_segments(parts.join(suspects, "host", "left_semi"), min_share, min_pages)
    known = suspects.join(literals, "host", "left").withColumn("literals", F.coalesce("literals", F.array().cast("array<struct<level: int, segment: string>>")))
    named = F.transform("segments", lambda s, level: F.when(
        F.array_contains("literals", F.struct(level.alias("level"), s.alias("segment"))), s
    ).otherwise(WILDCARD))
    placed = saved(
        parts.join(known, "host", "left").withColumn("named", F.when(F.col("literals").isNotNull(), named))
        .select("page_id", "host", "path", "ruled", "named", F.concat(F.lit("/"), F.array_join("named", "/")).alias("template")),
        "templates",
    )
    last = F.size("named") - F.array_position(F.transform(F.reverse("named"), lambda s: s != WILDCARD), True)
    templates = (
        placed.where("template is not null")
        .withColumn("siblings", F.array_join(F.transform("named", lambda s, level: F.when(level == last, "?").otherwise(s)), "/"))
        .groupBy("host", "siblings", "template")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("ruled.verdict") == "block").alias("blocked"), F.count_if(F.col("ruled.verdict") == "allow").alias("allowed"),
        )
    )
    branch = Window.partitionBy("host", "siblings", "branch")
    purity = F.sum("blocked").over(branch) / (F.sum("labelled").over(branch) + F.sqrt(F.sum("pages").over(branch)))
    rejected = (
        merged_branches(templates).withColumn("purity", purity).where(F.col("purity") >= min_purity)
        .select("host", "template", F.lit("block").alias("rejected"))
    )
    return placed.join(rejected, ["host", "template"], "left").select(
        "page_id", "host", "path", "ruled.rule", "template", F.coalesce("ruled.verdict", "rejected", F.lit("allow")).alias("verdict")
    )


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address of the pages table with the rule that fits it and its verdict."""
    judged = judge_urls(read_table(spark, tables_dir, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")
