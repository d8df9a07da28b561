"""Fetch JSON API responses on the executors and write them idempotently to a landing path."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rowkeeper.functions.literals import literal_rows
from rowkeeper.schema import Dataset
from rowkeeper.sources.filesystem import FileSystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOME_SQL = """CASE WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END"""


@dataclass(frozen=True)
class Request:
    """A GET request. `address` holds the full source row for transports that need other columns."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    timeout_seconds: float
    address: Mapping[str, Any] = field(repr=False)


class UndecodableBody(Exception):
    """The response body cannot be decoded with its declared charset. Carries the HTTP status."""

    def __init__(self, status: int):
        super().__init__(status)
        self.status = status


# A transport returns (status, body), and raises if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_transport(request: Request) -> tuple[int, str]:
    """Send an HTTP or HTTPS request. The Authorization header is not forwarded on redirects."""
    if not request.url.lower().startswith(("http://", "https://")):
        raise http.client.InvalidURL("not an HTTP address")
    req = urllib.request.Request(request.url)
    for name, value in request.headers.items():
        add_header = (
            req.add_unredirected_header if name == "Authorization" else req.add_header
        )
        add_header(name, value)
    try:
        resp = urllib.request.urlopen(req, timeout=request.timeout_seconds)
    except urllib.error.HTTPError as http_error:
        resp = http_error
    with resp:
        try:
            return resp.status, resp.read().decode(
                resp.headers.get_content_charset("utf-8")
            )
        except (UnicodeError, LookupError) as error:
            raise UndecodableBody(resp.status) from error


@dataclass(frozen=True)
class ApiClient:
    """An API client limited to `tasks` * `requests_per_task` concurrent requests."""

    transport: Transport = http_transport
    token: str | None = field(default=None, repr=False)
    user_agent: str = "rowkeeper/1.0"
    timeout_seconds: float = 30
    requests_per_task: int = 4
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.timeout_seconds <= 0:
            raise ValueError("timeout_seconds must be positive")

    def get(
        self, request_row: Mapping[str, Any]
    ) -> tuple[int | None, str | None, str | None]:
        """Fetch the row's URL and return (status, body, error), without retrying or raising.

        Only the exception type is reported, because the message could leak the token.
        """
        headers = {"Accept": "application/json", "User-Agent": self.user_agent}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        try:
            request = Request(
                request_row["url"], headers, self.timeout_seconds, request_row
            )
            status, body = self.transport(request)
            return (
                pa.scalar(status, pa.int32()).as_py(),
                pa.scalar(body, pa.string()).as_py(),
                None,
            )
        except Exception as error:
            status = error.status if isinstance(error, UndecodableBody) else None
            reason = getattr(error, "reason", None)
            return (
                status,
                None,
                type(reason if isinstance(reason, Exception) else error).__name__,
            )


def _request_batches(
    client: ApiClient, kept: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Response bodies can be large, so yield them in small chunks to limit memory use.
    chunk_size = 16 * client.requests_per_task
    with ThreadPoolExecutor(client.requests_per_task) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                now_us = time.time_ns() // 1000
                statuses, bodies, errors = zip(*pool.map(client.get, chunk.to_pylist()))
                yield (
                    chunk.select(kept)
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column(
                        "fetched_us", pa.array([now_us] * len(bodies), pa.int64())
                    )
                    .append_column("body", pa.array(bodies, pa.string()))
                    .append_column("error", pa.array(errors, pa.string()))
                )


def build_dataset_requests(
    spark: SparkSession,
    base_url: str,
    datasets: Sequence[Dataset],
    run_id: str,
    first_id: int,
) -> DataFrame:
    """Build one request row per dataset under `base_url`, with the metadata a load requires."""
    rows = [
        {
            "response_id": first_id + i,
            "run_id": run_id,
            "dataset": dataset.name,
            "url": f"{base_url.rstrip('/')}/{dataset.name}",
        }
        for i, dataset in enumerate(datasets)
    ]
    ddl = "response_id bigint, run_id string, dataset string, url string"
    return literal_rows(spark, rows, ddl)


def fetch_payloads(
    requests_df: DataFrame,
    landing_path: str,
    client: ApiClient,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Fetch each distinct `url`, append the responses to `landing_path` and return its contents.

    `extra_columns` are passed through from `requests_df`. URLs that have already landed are
    skipped, so a rerun fetches only the missing ones. However, if a task fails before writing its
    responses, Spark retries it and its requests are sent again.
    """
    spark = requests_df.sparkSession
    if FileSystem(spark, landing_path).exists(landing_path):
        fetched_urls_df = spark.read.schema("url string").parquet(landing_path)
        requests_df = requests_df.join(fetched_urls_df, "url", "left_anti")
    request_columns = [*extra_columns, "url"]
    request_ddl = requests_df.select(*request_columns).schema.toDDL()
    schema = (
        f"{request_ddl}, http_status int, fetched_us bigint, body string, error string"
    )
    responses_df = (
        requests_df.dropDuplicates(["url"])
        .repartition(client.tasks or spark.sparkContext.defaultParallelism, "url")
        .mapInArrow(partial(_request_batches, client, request_columns), schema)
    )
    landing_df = responses_df.selectExpr(
        *request_columns,
        "http_status",
        "timestamp_micros(fetched_us) AS fetched_at",
        "body",
        f"{_OUTCOME_SQL} AS outcome",
        "error",
    )
    landing_df.write.mode("append").parquet(landing_path)
    return spark.read.schema(landing_df.schema).parquet(landing_path)
