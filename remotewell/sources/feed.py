"""Fetching indicator pages from the feed, on the executors.

The input is a DataFrame of requests, one row per (code, page).  Requests
are spread over the executors and each task issues its requests with a
timeout, keeping every outcome: status (null after a timeout or a network
error) and raw body.  The result has the shape of the stored payload table,
so it is written once and parsed by ``remotewell.plans.extract``; later
reports never refetch.

The per-request work is a small helper around the standard library's HTTP
client; ``fetch`` may be replaced (for another client, retries, or tests).
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


Fetch = Callable[[str, float], tuple[int | None, str | None]]

RESULT_SCHEMA = "code string, page int, requested_at timestamp, status int, body string"

# Records per page requested from the feed.
PAGE_SIZE = 1000


def odata_page_url(base_url: str, code: str, page: int, page_size: int = PAGE_SIZE) -> str:
    """URL of one page of one indicator on an OData feed."""
    return f"{base_url.rstrip('/')}/{code}?$skip={page * page_size}&$top={page_size}"


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url``: (status, body), or (None, None) when no answer arrives in time."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, OSError):
        return None, None


def fetch_pages(requests: DataFrame, base_url: str, fetch: Fetch | None = None,
                timeout: float = 30.0, url_for: Callable[[str, str, int], str] = odata_page_url,
                partitions: int = 16) -> DataFrame:
    """One payload row per (code, page) request: fetch_id, code, page, requested_at, status, body.

    ``partitions`` is the number of requests under way at once.  The fetch_id comes from the request and
    its time, so ids of different runs don't meet.
    """
    get = fetch or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, page in zip(batch["code"], batch["page"]):
                requested_at = pd.Timestamp.now(tz="UTC")
                status, body = get(url_for(base_url, code, int(page)), timeout)
                rows.append((code, int(page), requested_at, status, body))
            out = pd.DataFrame(rows, columns=["code", "page", "requested_at", "status", "body"])
            out["status"] = out["status"].astype("Int32")
            yield out

    fetched = requests.select("code", F.col("page").cast("int")).repartition(partitions).mapInPandas(run, RESULT_SCHEMA)
    return fetched.select(F.xxhash64("code", "page", "requested_at").alias("fetch_id"), "*")
