"""Fetch pages on the executors from a JSON API paginated by ``$limit`` and ``$offset``."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators.cleaning import union_all
from acequia.runtime import materialize
from acequia.sources.pulls import MAX_ATTEMPTS, RESPONSE_SCHEMA

# Takes a URL, headers and a timeout in seconds; returns (HTTP status, body), or (None, None) on a network error.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a single HTTP GET request. This is the default transport."""
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, HTTPException):
        return None, None


def _count_records(body: str | None) -> int | None:
    """Count the records in a response body. Return None if it is not a valid page and should be retried."""
    try:
        payload = json.loads(body or "")
    except ValueError:
        return None
    match payload:
        case {"data": list(records)} | list(records) if all(
            isinstance(item, dict) for item in records
        ):
            return len(records)
    return None


@dataclass(frozen=True)
class PagedService:
    """Endpoint and request settings for a paginated API. Set ``order`` if the API has no stable default order."""

    url: str
    page_size: int = 5000
    select: str | None = None
    where: str | None = None
    order: str | None = None
    token: str | None = field(default=None, repr=False)
    parallel_requests: int = 8
    timeout_seconds: float = 60
    backoff_seconds: float = 3
    transport: Transport = field(default=http_get, repr=False)

    def request(self, offset: int) -> tuple[int | None, str | None]:
        """Request the page at ``offset`` without retrying."""
        optional_params = {
            "$select": self.select,
            "$where": self.where,
            "$order": self.order,
        }
        params = {"$limit": self.page_size, "$offset": offset} | {
            k: v for k, v in optional_params.items() if v
        }
        headers = {"Accept": "application/json"} | (
            {"X-App-Token": self.token} if self.token else {}
        )
        separator = "&" if "?" in self.url else "?"
        return self.transport(
            self.url + separator + urlencode(params), headers, self.timeout_seconds
        )

    def fetch(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fetch ascending offsets with retries, stopping at the first page that is not full or fails every attempt."""
        for batch in batches:
            for pull_id, offset in batch.itertuples(index=False):
                for attempt in range(1, MAX_ATTEMPTS + 1):
                    time.sleep(self.backoff_seconds * (attempt - 1))
                    status, body = self.request(offset)
                    record_count = _count_records(body) if status == 200 else None
                    is_last = (
                        attempt == MAX_ATTEMPTS
                        if record_count is None
                        else record_count < self.page_size
                    )
                    yield pd.DataFrame(
                        [
                            (
                                pull_id,
                                offset,
                                attempt,
                                self.page_size,
                                status,
                                body,
                                is_last,
                            )
                        ]
                    )
                    if is_last:
                        return
                    if record_count is not None:
                        break


def fetch_all_pages(
    spark: SparkSession, service: PagedService, pull_id: int = 1
) -> DataFrame:
    """Fetch all pages and return every response in the schema that ``acequia.sources.pulls`` expects.

    The page count is unknown, so the batch size doubles until a batch contains the last page. Each batch is
    materialized to shared storage, so downstream steps and executor failures never call the API again.
    """
    dfs, next_page = [], 0
    while not dfs or dfs[-1].where(F.col("last")).isEmpty():
        batch_size = service.parallel_requests * 2 ** len(dfs)
        offsets_df = spark.range(
            next_page, next_page + batch_size, numPartitions=service.parallel_requests
        ).select(
            F.lit(pull_id).alias("pull_id"),
            (F.col("id") * service.page_size).alias("page_offset"),
        )
        dfs.append(
            materialize(
                offsets_df.mapInPandas(
                    service.fetch, f"{RESPONSE_SCHEMA}, last boolean"
                ),
                "responses",
            )
        )
        next_page += batch_size
    return union_all(dfs).drop("last")
