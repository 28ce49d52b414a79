"""Reads every page of paged JSON APIs.

Catalogues come as rows with a url that holds ``{page}``.  Tasks read page 1 of
their catalogues to learn ``total_pages``; all pages are then dealt over a fixed
number of tasks, which bounds the requests in flight.  Each request has a timeout
and a bounded number of attempts with growing waits.  One row per page: the final
status, the attempts used, the body (null if every attempt failed) and the last
error.  A catalogue whose page 1 tells no number of pages gives page 1 alone.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "catalog STRING, page INT, http_status INT, attempts INT, body STRING, error STRING"
)
# Waits before the second and third attempt of a page fetch, in seconds.
RETRY_WAITS = (0.5, 1.0)


@dataclass
class Fetched:
    status: int | None
    attempts: int
    body: str | None
    error: str | None


def fetch_page(url: str, timeout_s: float, waits=RETRY_WAITS, sleep=time.sleep) -> Fetched:
    """GET ``url`` until it returns 200 with a JSON object, at most
    ``len(waits) + 1`` times."""
    status, error = None, None
    for attempt in range(len(waits) + 1):
        if attempt:
            sleep(waits[attempt - 1])
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                status = getattr(resp, "status", None) or 200
                text = resp.read().decode("utf-8")
            if isinstance(json.loads(text), dict):
                return Fetched(status, attempt + 1, text, None)
            error = "not_an_object"
        except urllib.error.HTTPError as exc:
            status, error = exc.code, f"http_{exc.code}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            error = type(exc).__name__
        except ValueError:
            error = "invalid_json"
    return Fetched(status, len(waits) + 1, None, error)


def _total_pages(url: str, timeout_s: float) -> int:
    first = fetch_page(url.format(page=1), timeout_s).body
    total = json.loads(first).get("total_pages") if first is not None else None
    return total if type(total) is int and total >= 1 else 1


def read_paged_api(catalogs: DataFrame, requests_in_flight: int = 16, timeout_s: float = 10.0) -> DataFrame:
    """Every page of every row of ``catalogs`` (catalog, url with {page})."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(pages=[_total_pages(u, timeout_s) for u in b["url"]])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for catalog, url, page in b.itertuples(index=False):
                got = fetch_page(url.format(page=page), timeout_s)
                row = (catalog, page, got.status, got.attempts, got.body, got.error)
                yield pd.DataFrame([row], columns=["catalog", "page", "http_status", "attempts", "body", "error"])

    spread = catalogs.select("catalog", "url").repartition(requests_in_flight, "catalog")
    sized = spread.mapInPandas(count, "catalog STRING, url STRING, pages INT")
    pages = sized.select("catalog", "url", F.explode(F.sequence(F.lit(1), "pages")).alias("page"))
    return pages.repartition(requests_in_flight, "catalog", "page").mapInPandas(fetch, PAGE_SCHEMA)
