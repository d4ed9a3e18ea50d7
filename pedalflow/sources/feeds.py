"""Checking and downloading feed URLs on the executors.

Each distinct URL is first checked with a HEAD request (no redirects) and then
downloaded, with a timeout on both. Every URL yields one row with its outcome
(``ok``, HTTP ``status``, ``error``) and the body, so one missing month is
reported instead of failing all others. The requests run inside
``mapInPandas`` tasks, spread over ``partitions`` tasks, so downloads happen in
parallel on the executors rather than on the driver.

``land_feeds`` stores what it downloads in shared storage, so that later actions
do not download again. It reads a file line by line and never holds it whole;
files whose names end in ``.gz`` are unpacked on the way.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.schemas import STATION_FEED_SCHEMA, TRIP_FEED_SCHEMA

FETCH_SCHEMA = "url string, ok boolean, status int, error string, bytes long, body binary"


def fetch_feeds(urls: DataFrame, *, url_col: str = "url", timeout: float = 5.0, partitions: int | None = None) -> DataFrame:
    """Outcome and body of every distinct URL: ``url, ok, status, error, bytes, body``.

    The task function carries everything it needs, so executors only need
    the standard library and pandas.
    """
    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request

        class NoRedirect(urllib.request.HTTPRedirectHandler):
            def redirect_request(self, req, fp, code, msg, headers, newurl):
                return None

        opener = urllib.request.build_opener(NoRedirect)

        def one(url: str) -> dict:
            failed = {"url": url, "ok": False, "status": None, "error": None, "bytes": None, "body": None}
            try:
                if url.lower().startswith(("http://", "https://")):
                    with opener.open(urllib.request.Request(url, method="HEAD"), timeout=timeout) as r:
                        if r.status != 200:
                            return {**failed, "status": r.status, "error": f"HEAD {r.status}"}
                with opener.open(url, timeout=timeout) as r:
                    body = r.read()
                    status = getattr(r, "status", None) or 200
                return {"url": url, "ok": True, "status": status, "error": None, "bytes": len(body), "body": body}
            except urllib.error.HTTPError as e:
                return {**failed, "status": e.code, "error": f"HTTP {e.code}"}
            except Exception as e:  # every other failure is reported, not raised
                return {**failed, "error": f"{type(e).__name__}: {e}"}

        for batch in batches:
            rows = [one(u) for u in batch["url"]]
            yield pd.DataFrame(rows, columns=["url", "ok", "status", "error", "bytes", "body"])

    return distinct.mapInPandas(fetch, FETCH_SCHEMA)


class FetchFailed(RuntimeError):
    """Some files could not be fetched; ``problems`` lists them with the reason."""

    def __init__(self, problems: DataFrame) -> None:
        super().__init__("not every published file could be fetched; nothing was loaded")
        self.problems = problems


class _NoRedirect(HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


LANDED = ["url", "kind", "month", "line", "lines", "error"]
#: Characters of text handed on at once.
_CHUNK = 4 << 20


def _file_rows(url: str, kind: str, month: str | None, timeout: float) -> Iterator[tuple]:
    """A row for each line of a file, or for a whole document, then one with the number of lines or the error."""
    n = 0
    try:
        opener = build_opener(_NoRedirect)
        if url.lower().startswith(("http://", "https://")):
            opener.open(Request(url, method="HEAD"), timeout=timeout).close()
        with opener.open(url, timeout=timeout) as sent:
            body = gzip.GzipFile(fileobj=sent) if urlsplit(url).path.endswith(".gz") else sent
            for line in [body.read()] if kind == "stations" else body:
                yield url, kind, month, line.decode("utf-8", "replace"), None, None
                n += 1
        yield url, kind, month, None, n, None
    except Exception as e:  # reported for every file, so that one run shows all that are missing
        yield url, kind, month, None, None, f"{type(e).__name__}: {e}"


def land_feeds(files: DataFrame, path: str, *, timeout: float = 5.0) -> DataFrame:
    """Download ``files`` (``url, kind, month``) into a new table at ``path``, and read it back.

    ``kind`` is ``stations`` for a station document, kept as one text, or
    ``trips`` for a monthly file of one JSON record a line. The table has a row
    for each ``line``, and one for each file with its number of ``lines``, the
    manifest of what has landed. If any file fails, FetchFailed is raised.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for file in batch.itertuples(index=False):
                for row in _file_rows(file.url, file.kind, file.month, timeout):
                    rows.append(row)
                    size += len(row[3] or "")
                    if size > _CHUNK:
                        yield pd.DataFrame(rows, columns=LANDED)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=LANDED)

    # Spark would join partitions as small as these lists of URLs, and one task would download everything, but for a given number of even ones.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("url", "kind", "month").distinct().repartition(tasks)
    spread.mapInPandas(fetch, "url string, kind string, month string, line string, lines long, error string").write.option("compression", "zstd").parquet(path)
    landed = files.sparkSession.read.parquet(path)
    problems = landed.where("error is not null").select("url", "error")
    if not problems.isEmpty():
        raise FetchFailed(problems)
    return landed


def landed_trips(landed: DataFrame) -> DataFrame:
    """The trip records of landed files with the declared schema, and their ``feed_month``; a broken line is a row of nulls."""
    record = F.from_json("line", TRIP_FEED_SCHEMA)
    return landed.where("kind = 'trips' and line is not null").select(record.alias("r"), F.col("month").alias("feed_month")).select("r.*", "feed_month")


def landed_stations(landed: DataFrame) -> DataFrame:
    """The landed station documents in the feed's nested shape."""
    return landed.where("kind = 'stations' and line is not null").select(F.from_json("line", STATION_FEED_SCHEMA).alias("d")).select("d.*")
