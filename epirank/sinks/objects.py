"""Store each ``(key, body)`` row as one object under its exact key.

Spark's file sinks name their own part files, so exact-name objects go
through a Python data source writer that runs on the executors:

* a key that is absolute, a URI, empty or contains '..' is rejected before
  anything is written, so no object escapes the store root;
* by default an existing object is never replaced (insert-if-absent), which
  makes reruns and task retries write nothing new;
* on a filesystem the body goes to an in-progress name in the same folder and
  is renamed into place, so a killed task never leaves a partial object;
  on an object store a single PUT is already all-or-nothing.

Two rows with one key fail the job (see ``write_objects``), so two tasks
never race on one key.

``copy_objects`` takes addresses instead of bodies: a task passes each download on
to the store in chunks, so files may be larger than its memory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSourceWriter, WriterCommitMessage

from epirank.sources.objects import IN_PROGRESS_MARK, _filesystem, n_tasks, register


@dataclass
class WrittenObjects(WriterCommitMessage):
    written: int = 0
    skipped: int = 0


def check_key(key: str) -> None:
    if (
        not key
        or key.startswith("/")
        or "://" in key
        or ".." in key
    ):
        raise ValueError(f"refusing to write object key {key!r}: absolute, empty or escapes the store root")


def put_object(filesystem, target: str, chunks: Iterable[bytes], streamed: bool = False) -> None:
    """Write ``chunks`` as one object that appears complete or not at all.

    A ``streamed`` object may break off, so it is renamed into place on object
    stores as well.
    """
    from pyarrow import fs as pafs

    local = isinstance(filesystem, pafs.LocalFileSystem)
    folder = posixpath.dirname(target)
    if local:
        filesystem.create_dir(folder, recursive=True)
    written = f"{folder}/{IN_PROGRESS_MARK}{uuid.uuid4().hex}" if local or streamed else target
    with filesystem.open_output_stream(written) as out:
        for chunk in chunks:
            out.write(chunk)
    if written != target:
        filesystem.move(written, target)


def join_objects(paths: Iterable[str], target: str) -> str:
    """Put the contents of several objects together as one, a chunk at a time; returns
    its name.  Those with a name such as ``.gz`` are decompressed."""
    def chunks():
        for path in paths:
            filesystem, part = _filesystem(path)
            with filesystem.open_input_stream(part) as stream:
                while chunk := stream.read(1 << 20):
                    yield chunk

    filesystem, joined = _filesystem(target)
    put_object(filesystem, joined, chunks(), streamed=True)
    return posixpath.basename(joined)


class ObjectWriter(DataSourceWriter):
    def __init__(self, options, columns):
        self.root = options["root"]
        self.overwrite = options.get("overwrite", "false").lower() == "true"
        self.copies = "uri" in columns

    def put(self, filesystem, target: str, row) -> None:
        if self.copies:
            from epirank.sources.http import download

            download(row["uri"], lambda chunks: put_object(filesystem, target, chunks, streamed=True))
        else:
            body = row["body"]
            data = body if isinstance(body, (bytes, bytearray)) else ("" if body is None else body).encode("utf-8")
            put_object(filesystem, target, [data])

    def write(self, iterator):
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(self.root)
        written = skipped = 0
        seen = set()
        for row in iterator:
            key = row["key"]
            check_key(key)
            if key in seen:
                raise ValueError(f"duplicate object key in one write: {key!r}")
            seen.add(key)
            target = f"{base}/{key}"
            if not self.overwrite and filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                skipped += 1
                continue
            self.put(filesystem, target, row)
            written += 1
        return WrittenObjects(written=written, skipped=skipped)

    def commit(self, messages):
        pass

    def abort(self, messages):
        pass


def spread_objects(rows: DataFrame, n: int | None = None) -> DataFrame:
    """Deal rows over tasks by ``key``, in more tasks for more rows.  ``n`` is their
    number, counted if it isn't given."""
    n = rows.select("key").count() if n is None else n
    return rows.repartition(n_tasks(rows.sparkSession, n), "key")


def _store(rows: DataFrame, root: str, overwrite: bool) -> None:
    register(rows.sparkSession)
    (
        rows.write.format("epirank_objects")
        .option("root", root)
        .option("overwrite", "true" if overwrite else "false")
        .mode("append")
        .save()
    )


def write_objects(objects: DataFrame, root: str, overwrite: bool = False, keys_unique: bool = False) -> None:
    """Write ``(key, body)`` rows as objects under ``root``.

    Unsafe keys fail the job.  Duplicate keys fail it too, since two rows for
    one key would make the result depend on task timing: unless the caller
    already produced one row per key and spread the rows (``keys_unique``, e.g.
    before downloading large bodies), rows are hash-partitioned by key, so that
    every copy of a key meets in one task, which raises on the second copy.
    """
    rows = objects.select("key", "body")
    _store(rows if keys_unique else spread_objects(rows), root, overwrite)


def copy_objects(sources: DataFrame, root: str, keys_unique: bool = False) -> None:
    """Download each row's ``uri`` and store it unchanged under ``key``, in chunks;
    existing objects stay.  Keys are checked as in ``write_objects``."""
    rows = sources.select("key", "uri")
    _store(rows if keys_unique else spread_objects(rows), root, overwrite=False)


def write_keyed_json(records: DataFrame, key_col: str, json_col: str, root: str, prefix: str) -> None:
    """Write each record as ``<prefix><key>.json`` holding its JSON text
    whole (unknown fields and nulls included), insert-if-absent."""
    from pyspark.sql import functions as F

    objects = records.select(
        F.concat(F.lit(prefix), F.col(key_col), F.lit(".json")).alias("key"), F.col(json_col).alias("body")
    )
    write_objects(objects, root)
