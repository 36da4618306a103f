"""Downloads on the executors.

Each task fetches its rows one at a time with a timeout and a few retries on
connection errors; an HTTP error status (4xx or 5xx) fails the task and with
it the whole run, so a run never lands an error page.  Bytes are unchanged.

``download`` passes a file on in chunks, for files of any size (see
``sinks.objects.copy_objects``).  ``fetch_uris`` returns whole bodies as a column,
each of which must fit in one task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_TIMEOUT_S = 60
DEFAULT_ATTEMPTS = 3
CHUNK_BYTES = 8 << 20


class FetchError(RuntimeError):
    pass


def open_uri(uri: str, timeout: float):
    """A stream of the bytes behind one URI; raise on an HTTP error status.

    Other schemes than http, https and file are read as stored objects, their
    paths percent-decoded.
    """
    import urllib.parse
    import urllib.request

    if urllib.parse.urlsplit(uri).scheme not in ("http", "https", "file"):
        from epirank.sources.objects import _filesystem

        filesystem, path = _filesystem(urllib.parse.unquote(uri))
        return filesystem.open_input_stream(path)
    response = urllib.request.urlopen(uri, timeout=timeout)
    status = getattr(response, "status", None)
    if status is not None and status >= 400:
        raise FetchError(f"HTTP {status} for {uri}")
    return response


def download(uri: str | None, take: Callable, timeout: float = DEFAULT_TIMEOUT_S, attempts: int = DEFAULT_ATTEMPTS):
    """Call ``take`` with the chunks of one URI; from the start again if the connection breaks."""
    import http.client
    import time
    import urllib.error

    if uri is None:
        raise FetchError("a row to fetch has no URI")

    def chunks(stream) -> Iterator[bytes]:
        announced, got = getattr(stream, "length", None), 0
        while chunk := stream.read(CHUNK_BYTES):
            got += len(chunk)
            yield chunk
        if announced is not None and got < announced:
            raise ConnectionError(f"{uri} broke off after {got} of {announced} bytes")

    last: Exception | None = None
    for attempt in range(attempts):
        try:
            with open_uri(uri, timeout) as stream:
                return take(chunks(stream))
        except urllib.error.HTTPError as err:
            raise FetchError(f"HTTP {err.code} for {uri}") from err
        except (urllib.error.URLError, TimeoutError, ConnectionError, http.client.HTTPException) as err:
            last = err
            time.sleep(min(2**attempt, 10))
    raise FetchError(f"could not fetch {uri}: {last}")


def fetch_one(uri: str, timeout: float = DEFAULT_TIMEOUT_S, attempts: int = DEFAULT_ATTEMPTS) -> bytes:
    """The bytes behind one URI."""
    return download(uri, b"".join, timeout, attempts)


def fetch_uris(
    df: DataFrame,
    uri_col: str = "uri",
    body_col: str = "body",
    concurrency: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_S,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Add ``body`` (bytes) fetched from each row's URI; other columns pass
    through.  ``concurrency`` repartitions the rows first; connection errors
    are retried ``attempts`` times, HTTP error statuses never."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(body_col, T.BinaryType())])

    def fetch_batches(batches):
        for batch in batches:
            # One row per output frame keeps at most one body in memory.
            for i in range(len(batch)):
                row = batch.iloc[i : i + 1].copy()
                row[body_col] = [fetch_one(row[uri_col].iloc[0], timeout, attempts)]
                yield row

    from epirank.session import ship_package

    ship_package(df.sparkSession)
    rows = df.repartition(concurrency) if concurrency else df
    return rows.mapInPandas(fetch_batches, schema)
