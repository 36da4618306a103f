"""The object store the jobs land files in.

Two views of it exist:

* an **inventory table** (``key, size, last_modified, ...``), as an object
  store's scheduled inventory report provides it.  At scale this is how the
  stored set is read: a Parquet scan, not millions of LIST calls;
* the **live store**, which also has what the current run has written.  Jobs
  that write objects ask it for the keys they are about to write
  (``ObjectStore.has``), in as many tasks as hold those keys.  Whole prefixes are
  listed folder by folder, each level of folders spread over tasks.

Keys are ``/``-separated and compared byte-wise.  The store root is any URI
``pyarrow.fs`` understands (a local folder, ``file://``, ``s3://``, ``hdfs://``,
``gs://``) or Spark's ``s3a://``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from epirank.functions.text import basename, starts_with_any
from epirank.session import checkpoint_root, ship_package

#: Objects or folders that one task works through, about, once every core has some.
OBJECTS_PER_TASK = 100
LISTING_SCHEMA = "key string, size bigint, last_modified timestamp"


# ---------------------------------------------------------------- inventory


def list_objects(inventory: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keys that start with any of the prefixes, at any depth, including
    folder markers, empty and hidden objects: key, size, last_modified.

    A key under two prefixes appears once because the test is one predicate
    over each key; an empty prefix list gives no rows.
    """
    return inventory.where(starts_with_any("key", list(prefixes))).select("key", "size", "last_modified")


def stored_names(keys: DataFrame, prefix: str) -> DataFrame:
    """Distinct basenames of keys under ``prefix`` (any depth): ``name``.

    Folder markers give ''.  Case and spaces count.
    """
    return keys.where(F.col("key").startswith(prefix)).select(basename("key").alias("name")).distinct()


# ---------------------------------------------------------------- live store


def local_path(root: str) -> str | None:
    """The local path of a plain path or a ``file:`` URI; None for other
    schemes."""
    if root.startswith("file:"):
        return "/" + root[len("file:") :].lstrip("/")
    if "://" in root:
        return None
    return root


def arrow_uri(root: str) -> str:
    """The URI under which ``pyarrow.fs`` knows a store: Spark reads S3 as
    ``s3a://``, Arrow as ``s3://``."""
    return "s3://" + root[len("s3a://"):] if root.startswith("s3a://") else root


def _filesystem(root: str):
    from pyarrow import fs as pafs

    path = local_path(root)
    if path is not None:
        return pafs.LocalFileSystem(), path.rstrip("/")
    filesystem, base = pafs.FileSystem.from_uri(arrow_uri(root))
    return filesystem, base.rstrip("/")


IN_PROGRESS_MARK = ".epirank-inprogress-"


def folder_entries(folders: DataFrame, root: str) -> DataFrame:
    """What lies directly in each ``folder``: key, size, last_modified, is_folder."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(root)
        for batch in batches:
            for folder in batch["folder"]:
                selector = pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True)
                rows = [
                    (info.path[len(base) + 1 :], info.size, info.mtime, info.type == pafs.FileType.Directory)
                    for info in filesystem.get_file_info(selector)
                ]
                yield pd.DataFrame(rows, columns=["key", "size", "last_modified", "is_folder"])

    return folders.mapInPandas(entries, f"{LISTING_SCHEMA}, is_folder boolean")


class ObjectStoreSource(DataSource):
    """``df.write.format('epirank_objects')``: store rows as objects.

    Option: ``root`` (store URI).  Each ``(key, body)`` row becomes one object,
    and so does the file behind each ``(key, uri)`` row; see
    ``epirank.sinks.objects``.
    """

    @classmethod
    def name(cls):
        return "epirank_objects"

    def writer(self, schema, overwrite):
        from epirank.sinks.objects import ObjectWriter

        return ObjectWriter(self.options, schema.fieldNames())


def n_tasks(spark: SparkSession, n: int) -> int:
    """Tasks for ``n`` objects or folders: every core, and more tasks for more objects."""
    return max(1, min(n, max(spark.sparkContext.defaultParallelism, -(-n // OBJECTS_PER_TASK))))


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(ObjectStoreSource)


class ObjectStore:
    """A store root plus the operations the jobs need on it."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def keys(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        """Live listing of keys under the prefixes: key, size, last_modified.

        Every level of folders is one job, so a large prefix is listed by as many
        tasks as it has folders.
        """
        ship_package(spark)
        checkpoint_root(spark)
        found = spark.createDataFrame([], LISTING_SCHEMA)
        # A prefix may end within a name; nested ones would list keys twice.
        starts = {posixpath.dirname(prefix) for prefix in prefixes}
        outermost = [(s,) for s in starts if not any(s != other and s.startswith(f"{other}/" if other else "") for other in starts)]
        level = spark.createDataFrame(outermost, "folder string")
        while n := level.count():
            entries = folder_entries(level.repartition(n_tasks(spark, n)), self.root).checkpoint(eager=True)
            files = entries.where(~F.col("is_folder") & starts_with_any("key", list(prefixes)))
            found = found.union(files.where(~F.contains(basename("key"), F.lit(IN_PROGRESS_MARK))).drop("is_folder"))
            inside = F.concat("key", F.lit("/"))
            leads = F.exists(F.array(*map(F.lit, prefixes)), lambda prefix: inside.startswith(prefix) | prefix.startswith(inside))
            level = entries.where("is_folder").where(leads).select(F.col("key").alias("folder"))
        return found

    def has(self, spark: SparkSession, key: str) -> Column:
        """Whether an object is stored under the key in column ``key``.  Only these
        keys are looked up, where their rows are; a null key has no object."""
        ship_package(spark)
        root = self.root

        def stored(keys: pd.Series) -> pd.Series:
            from pyarrow import fs as pafs

            filesystem, base = _filesystem(root)
            known = keys.dropna()
            found = filesystem.get_file_info([f"{base}/{key}" for key in known])
            there = pd.Series([info.type == pafs.FileType.File for info in found], index=known.index, dtype=bool)
            return there.reindex(keys.index, fill_value=False)

        # The store changes between runs of a plan; it also keeps the lookup where it is written.
        return F.pandas_udf(stored, "boolean").asNondeterministic()(key)

    def write(self, objects: DataFrame, overwrite: bool = False, keys_unique: bool = False) -> None:
        """Store each ``(key, body)`` row as one object (see sinks.objects)."""
        from epirank.sinks.objects import write_objects

        write_objects(objects, self.root, overwrite=overwrite, keys_unique=keys_unique)

    def copy(self, sources: DataFrame, keys_unique: bool = False) -> None:
        """Store the file behind each ``(key, uri)`` row (see sinks.objects)."""
        from epirank.sinks.objects import copy_objects

        copy_objects(sources, self.root, keys_unique=keys_unique)

    def path_of(self, key: str) -> str:
        return f"{self.root}/{key}"

    def read_text_objects(self, spark: SparkSession, prefix: str, glob: str = "*") -> DataFrame:
        """Whole objects under a prefix as text, one row per non-empty object:
        key, body.  Hidden names (leading '.' or '_') are skipped, as Spark's
        file sources do."""
        folder = self.path_of(prefix.rstrip("/"))
        reader = (
            spark.read.option("wholetext", "true")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
        )
        try:
            files = reader.text(folder)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "key string, body string")  # nothing was stored yet
        texts = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
        # File paths come back as percent-encoded URIs; the key is what
        # follows the root's path in the decoded URI.
        root_path = local_path(self.root) or self.root.split("://", 1)[1].split("/", 1)[-1]
        root_path = "/" + root_path.strip("/") + "/"
        decoded = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
        start = F.instr(decoded, root_path) + F.lit(len(root_path))
        return texts.select(
            F.substring(decoded, start, F.lit(1 << 30)).alias("key"),
            "body",
        ).where(F.col("body") != "")
