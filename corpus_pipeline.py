"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept, and its decisions take
effect: all but the last return documents with the same columns, the last
returns the training mix.  A stage's result is written as Parquet and read again
by the next one, so a stage that fails is repeated from its input.

Odd input: documents without an id, and different documents that share one, are
documents of their own in every stage.  A null or empty text has no language, so
the first stage drops it.  An empty table gives an empty mix.  Other columns pass
through unchanged whatever their names, but for ``mix_position`` and ``mix_words``,
which the last stage sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm import decontaminate, language, line_runs, mixing, simhash
from epirank.session import new_work_dir
from epirank.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it where documents have such a column."""
    while name in docs.columns:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that only rows equal in every column share, and return its name.

    Keys sort by ``doc_id``, those without one last, then by a hash of the row.
    """
    name = free_name(docs, "row_key")
    # Hashes pass over nulls, so which columns are null is hashed as well.
    row_hash = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    return docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_hash.alias("row_hash"))), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents whose language can't be told.

    The classifier learns from the documents that have a ``lang``.  A text in
    several languages scores low in each of them, so a low score alone is no
    reason to drop it.
    """
    model = language.fit_language_model(docs)
    if not model.languages:  # nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predict = language.predictor(spark, model)
    predicted = free_name(docs, "lang_pred")
    known = docs.withColumn(predicted, predict("text")["lang_pred"]).where(F.col(predicted) != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", predicted)).drop(predicted)


def delete_repeated_runs(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of line runs of 50 words or more; documents left without a word go."""
    return line_runs.without_repeated_runs(docs).where(F.col("text").rlike(r"\S"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any has one."""
    keyed, key = with_row_key(docs)
    groups = simhash.near_duplicate_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return decontaminate.without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: one row for each use of a document, in order of ``mix_position``.

    ``mix_words`` says how many of its words the use takes.
    """
    keyed, key = with_row_key(docs.drop("mix_position", "mix_words"))
    mixed = mixing.mix_sources(keyed.select(F.col(key).alias("doc_id"), "source", "text"))
    uses = mixed.select(F.col("doc_id").alias(key), F.inline("uses").alias("mix_position", "mix_words"))
    # Equal rows have a use each, so one of them is enough to join.
    return keyed.dropDuplicates([key]).join(uses, key).orderBy("mix_position", key).drop(key)


STAGES = [
    ("language", keep_known_languages),
    ("line runs", delete_repeated_runs),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
