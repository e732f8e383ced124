"""Fetching time windows from a remote event feed, on the executors.

Each pending window becomes one row of a DataFrame; ``mapInPandas`` hands
batches of windows to Python workers, which request every window with
bounded retries and a linear back-off (``base_wait_seconds`` times the
attempt number), the way the feed asks clients to retry. Every attempt comes
back as a row, with the body of a successful answer; Spark then writes the
attempt log and the landed documents as tables. Parallelism comes from the
number of windows: ``repartition`` spreads them over the cluster.

``fetch`` is injectable: a callable ``fetch(window, attempt)`` returning
``(status, body, error)``, where ``window`` is a dict of the window row and a
timed-out request returns status ``None``. ``http_fetch`` is the default.
``replay_answers`` takes the place of the feed where its answers are on record.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms
from eventlake.operators.commits import CommittedTables
from eventlake.operators.keys import assign_dense_keys

OK = 200
FEED_URL = "https://feed.example.invalid/query"
RETRY_WAIT_SECONDS = 30
ATTEMPTS = "attempts"

Fetch = Callable[[dict, int], tuple]

ATTEMPT_SCHEMA = (
    "doc_id long, window_start timestamp_ntz, window_end timestamp_ntz, attempt int, "
    "requested_at timestamp_ntz, status int, error string, response_bytes long, "
    "request_url string, body string"
)


def request_url(start: str = "window_start", end: str = "window_end") -> Column:
    """The query that asks the feed for a window, from its UTC bounds."""
    return F.format_string(f"{FEED_URL}?format=geojson&starttime=%d&endtime=%d", epoch_ms(start), epoch_ms(end))


def http_fetch(window: dict, attempt: int, timeout_seconds: float = 60.0) -> tuple:
    """GET the window's ``request_url``: (status, body, error)."""
    try:
        with urllib.request.urlopen(window["request_url"], timeout=timeout_seconds) as r:
            return r.status, r.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, None, str(e.reason)
    except TimeoutError:
        return None, None, "timeout"
    except (OSError, http.client.HTTPException) as e:  # no connection, or one that broke off
        return None, None, str(getattr(e, "reason", e)) or type(e).__name__


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fetcher(fetch: Fetch, max_attempts: int, base_wait_seconds: float, sleep, now=utc_now):
    names = [c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")]

    def attempts(w: dict) -> Iterator[dict]:
        first = int(w.get("attempt") or 1)
        not_before = w.get("not_before")
        if not pd.isna(not_before) and not_before > now():
            sleep((not_before - now()).total_seconds())
        for attempt in range(first, first + max_attempts):
            requested = now()
            status, body, error = fetch(w, attempt)
            ok = status == OK
            yield {
                "doc_id": w["doc_id"],
                "window_start": w["window_start"],
                "window_end": w["window_end"],
                "attempt": attempt,
                "requested_at": requested,
                "status": status,
                "error": None if ok else error,
                "response_bytes": len(body.encode("utf-8")) if body else None,
                "request_url": w["request_url"],
                "body": body if ok else None,
            }
            if ok:
                return
            if attempt < first + max_attempts - 1:
                sleep(base_wait_seconds * attempt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for windows in batches:
            for w in windows.to_dict("records"):
                # One window at a time, so that one answer is in memory.
                yield pd.DataFrame(list(attempts(w)), columns=names).astype({"attempt": "int32"})

    return run


def fetch_windows(
    windows: DataFrame,
    fetch: Fetch = http_fetch,
    max_attempts: int = 5,
    base_wait_seconds: float = RETRY_WAIT_SECONDS,
    sleep=time.sleep,
    now=utc_now,
    partitions: int | None = None,
) -> DataFrame:
    """One row per request attempt for every window of ``windows``.

    ``windows`` has ``doc_id, window_start, window_end, request_url`` and may
    carry more columns for ``fetch``. A window is retried until it answers
    200 or was tried ``max_attempts`` times; a column ``attempt`` gives the number
    of its first try, so planned retries go on counting, and a column ``not_before``
    the UTC time until which the first try waits.
    """
    n = partitions or windows.sparkSession.sparkContext.defaultParallelism
    spread = windows.repartition(n, "doc_id")
    return spread.mapInPandas(_fetcher(fetch, max_attempts, base_wait_seconds, sleep, now), ATTEMPT_SCHEMA)


def replay_answers(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """The attempts that requesting ``windows`` makes if the feed answers by ``responses``.

    ``responses`` has ``doc_id, response_no, response_id, status, body``. Each request for
    a window gets its next answer, until one has status 200 or none is left; a window
    without answers gives no row. Nobody waits: ``requested_at`` tells when each
    request would have gone out.
    """
    place = F.struct("response_no", "response_id")
    answers = responses.select("doc_id", "response_no", "response_id", "status", "body")
    ends = answers.where(F.col("status") == OK).groupBy("doc_id").agg(F.min(place).alias("end"))
    asked = windows.select(
        "doc_id", "window_start", "window_end", "request_url",
        (F.col("attempt") if "attempt" in windows.columns else F.lit(1)).alias("first"),
    ).join(ends, "doc_id", "left")
    sent = answers.join(asked, "doc_id").where(F.col("end").isNull() | (place <= F.col("end"))).drop("end")
    # Numbering all requests at once keeps a window with very many of them spread.
    sent = assign_dense_keys(sent, [F.asc("doc_id"), F.asc("response_no"), F.asc("response_id")], "n")
    retry = F.col("n") - F.col("n_first")
    waited = F.lit(RETRY_WAIT_SECONDS) * retry * (retry + 1) / 2
    return sent.join(sent.groupBy("doc_id").agg(F.min("n").alias("n_first")), "doc_id").select(
        "doc_id",
        "window_start",
        "window_end",
        (F.col("first") + retry).cast("int").alias("attempt"),
        F.timestamp_add("SECOND", waited.cast("long"), F.lit(utc_now()).cast("timestamp_ntz")).alias("requested_at"),
        "status",
        F.when(F.col("status").isNull(), "timeout").when(F.col("status") != OK, F.col("body")).alias("error"),
        F.octet_length("body").cast("long").alias("response_bytes"),
        "request_url",
        F.when(F.col("status") == OK, F.col("body")).alias("body"),
    )


def landed_documents(attempts: DataFrame) -> DataFrame:
    """``doc_id, landed_at, path, body`` of every successful answer among the attempts."""
    return attempts.where(F.col("status") == OK).select(
        "doc_id",
        F.col("requested_at").alias("landed_at"),
        F.concat(
            F.lit("landing/"),
            F.date_format("window_start", "yyyy-MM-dd"),
            F.lit("/"),
            F.col("doc_id").cast("string"),
            F.lit(".geojson"),
        ).alias("path"),
        "body",
    )


def request_log(windows: DataFrame, root: str) -> CommittedTables:
    """All requests made so far, with their answers; one commit per run."""
    return CommittedTables(windows.sparkSession, root, {ATTEMPTS: ATTEMPT_SCHEMA})


def request_pending(windows: DataFrame, root: str, request: Callable[[DataFrame], DataFrame]) -> int:
    """Request the windows that have not been answered with 200 yet; the number of this run.

    ``request`` turns windows into attempts. They are stored at once, answers included, so
    no window is requested twice when a later step stops. Windows that were tried
    before go on counting their attempts.
    """
    log = request_log(windows, root)
    tried = log.read(ATTEMPTS).groupBy("doc_id").agg(
        F.max("attempt").alias("tries"), F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("answered")
    )
    first = F.col("attempt") if "attempt" in windows.columns else F.lit(1)
    pending = windows.join(tried, "doc_id", "left").where("answered is null or not answered")
    pending = pending.withColumn("attempt", F.coalesce(F.col("tries") + 1, first).cast("int"))
    run = max(log.committed_loads(), default=0) + 1
    log.append({ATTEMPTS: request(pending.drop("tries", "answered"))}, run)
    return run


def fetch_and_land(windows: DataFrame, root: str, fetch: Fetch = http_fetch, **options) -> DataFrame:
    """Fetch every window that has not landed yet; all documents landed under ``root``."""
    request_pending(windows, root, lambda pending: fetch_windows(pending, fetch, **options))
    return landed_documents(request_log(windows, root).read(ATTEMPTS))
