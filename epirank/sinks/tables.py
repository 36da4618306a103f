"""Table writers: versioned Parquet tables and a one-file CSV report.

A table is a folder with one sub-folder for each version and a small file that
names the current one.  A write makes a new version beside the others and
replaces that file last, in one step, so a write that fails or is killed leaves
the earlier table readable, and so does one that is read at that time.  Versions
no longer needed stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from epirank.session import new_work_dir
from epirank.sinks.objects import put_object
from epirank.sources.objects import _filesystem

#: Names the folder of a table's current version, and any with later changes to it.
CURRENT = "_current"


def new_folder(path: str, kind: str) -> str:
    """A folder of its own under ``path`` for one write."""
    return f"{path}/{kind}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def set_current(path: str, folders: list[str]) -> None:
    """Make ``folders``, all under ``path``, what the table consists of, in one step."""
    filesystem, base = _filesystem(path)
    names = "\n".join(folder.removeprefix(f"{path}/") for folder in folders)
    put_object(filesystem, f"{base}/{CURRENT}", [names.encode()])


def write_table(df: DataFrame, path: str, by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, with one folder per ``by`` value if given."""
    version = new_folder(path, "version")
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(version)
    set_current(path, [version])


def current_folders(path: str) -> list[str]:
    """The folders the table consists of; none before the first write."""
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(path)
    if filesystem.get_file_info(f"{base}/{CURRENT}").type == pafs.FileType.NotFound:
        return []
    with filesystem.open_input_stream(f"{base}/{CURRENT}") as stream:
        return [f"{path}/{name}" for name in stream.read().decode().split("\n")]


def current_version(path: str) -> str | None:
    """The folder of the table's current version; None before the first write."""
    folders = current_folders(path)
    if len(folders) > 1:
        raise ValueError(f"{path} has changes beside its last full version; read it with the job that keeps it")
    return folders[0] if folders else None


def read_written_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current version of a table, or no rows before the first write.

    The schema is given, not inferred: folder names such as ``region=007``
    stay text, and a table without rows is read as such.
    """
    version = current_version(path)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)


def write_partitioned_parquet(df: DataFrame, path: str, by: str) -> None:
    """Replace the table at ``path`` with ``df``, one folder per ``by`` value.

    ``rebalance`` on the partition column lets adaptive execution split a
    value that holds a large share of rows over several tasks (several files
    in its folder) instead of sending it all to one task; null and '' both
    land in the null partition.
    """
    write_table(df.hint("rebalance", by), path, by)


def read_partitioned_parquet(spark: SparkSession, path: str, schema, columns=None) -> DataFrame:
    """Read a partitioned table, recovering the partition column; only the
    requested columns are scanned."""
    df = read_written_table(spark, path, schema)
    return df.select(*columns) if columns else df


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with one CSV part file with a header.

    Meant for bounded results such as a top-k report: ``coalesce(1)`` keeps
    the single sorted partition's row order and avoids a shuffle.  Fields
    with commas or quotes are quoted (quotes doubled), nulls are empty fields
    and empty strings are ``""``.  Spaces around values are kept: the CSV
    writer would otherwise trim them and change names such as 'X '.

    The file is written elsewhere and put in place in one step, so the earlier
    report stays until the new one is complete.
    """
    staged = new_work_dir(df.sparkSession, "csv")
    (
        df.coalesce(1)
        .write.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(staged)
    )
    lines = [r.line for r in read_text_lines(df.sparkSession, staged).orderBy("line_no").collect()]
    filesystem, base = _filesystem(path)
    put_object(filesystem, f"{base}/part-00000.csv", ["".join(f"{line}\n" for line in lines).encode()])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a written folder as numbered text lines: line_no
    (0 for the first line of the first file), line.  For small outputs such
    as a one-file report; files are taken in name order."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("i"), F.col("value").alias("line")
    )
    numbered = lines.withColumn("line_no", (F.row_number().over(Window.orderBy("file", "i")) - 1).cast("int"))
    return numbered.select("line_no", "line")
