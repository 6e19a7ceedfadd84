"""Providers that call web services from the executors, within a rate limit."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from quotemill.functions.text import parse_iso_date
from quotemill.schemas import to_ddl
from quotemill.session import checkpoint
from quotemill.sources.payloads import PRICE_PAYLOAD, PayloadSpec
from quotemill.sources.providers import FAILURE_REASON, FetchPolicy, PriceAnswers, fetch

# Sends one request, given its columns and a timeout in seconds. Returns the status and the body,
# or (None, None) if there was no response.
Transport = Callable[[Mapping[str, object], float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class UrlTransport:
    """Fetches a URL template, filling placeholders such as `{ticker}` from the request columns."""

    template: str = field(repr=False)

    def __call__(
        self, request: Mapping[str, object], timeout: float
    ) -> tuple[int | None, str | None]:
        url = self.template.format_map(
            {k: quote(str(v), safe="") for k, v in request.items()}
        )
        try:
            with urlopen(url, timeout=timeout) as response:
                return response.status or 200, response.read().decode(
                    "utf-8", "replace"
                )
        except HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException):
            return None, None


def price_library_transport(
    request: Mapping[str, object], timeout: float
) -> tuple[int | None, str | None]:
    """Fetch adjusted daily bars using the optional `yfinance` package on the executors."""
    try:
        import yfinance
    except ImportError as exc:
        raise RuntimeError(
            "install yfinance on the executors, or give a price URL"
        ) from exc
    try:
        bars = yfinance.Ticker(request["ticker"]).history(
            start=request["window_start"],
            end=request["window_end"],
            auto_adjust=True,
            timeout=timeout,
        )
    except (OSError, yfinance.exceptions.YFException):
        return None, None
    return 200, json.dumps(bars.reset_index().to_dict("records"), default=str)


@dataclass(frozen=True)
class LiveProvider:
    """Sends all requests, then resends those with retryable failures after a backoff.

    Each attempt's responses are checkpointed, so later actions and executor loss do not resend
    requests. Only a task that fails while sending is rerun, which is safe for read-only requests.
    """

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def attempts(self, requests_df: DataFrame, payload: PayloadSpec) -> DataFrame:
        attempt_dfs, pending_df = [], requests_df
        for attempt in range(1, self.policy.max_attempts + 1):
            responses_df = checkpoint(
                payload.assess(self._send(pending_df)).drop("body")
            )
            attempt_dfs.append(responses_df.withColumn("attempt", lit(attempt)))
            pending_df = responses_df.filter("outcome IS NULL").select(
                *requests_df.columns
            )
            if attempt == self.policy.max_attempts or pending_df.isEmpty():
                break
            time.sleep(self.policy.wait_after(attempt))
        return reduce(DataFrame.unionByName, attempt_dfs)

    def _send(self, df: DataFrame) -> DataFrame:
        transport, policy = self.transport, self.policy

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                statuses, bodies = [], []
                for request in batch.to_pylist():
                    status, body = transport(request, policy.timeout_seconds)
                    statuses.append(status)
                    bodies.append(body)
                    time.sleep(policy.pause_seconds)
                response_batch = batch.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield response_batch.append_column(
                    "body", pa.array(bodies, pa.string())
                )

        columns = {**dict(df.dtypes), "http_status": "int", "body": "string"}
        # Use one partition per connection to enforce the rate limit.
        return df.repartition(policy.connections, "ticker").mapInArrow(
            send, to_ddl(columns)
        )


def _with_lower_case_fields(transport: Transport) -> Transport:
    def send(
        request: Mapping[str, object], timeout: float
    ) -> tuple[int | None, str | None]:
        status, body = transport(request, timeout)
        try:
            bars = json.loads(
                body or "", object_hook=lambda obj: {k.lower(): obj[k] for k in obj}
            )
        except ValueError:
            return status, body
        return status, json.dumps(bars)

    return send


@dataclass(frozen=True)
class LivePriceFeed:
    """Fetches price bars from a service that returns them as a JSON array."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Return each request's outcome and bars, in the output schema of `fetch`."""
        provider = LiveProvider(_with_lower_case_fields(self.transport), self.policy)
        dated_requests_df = requests_df.withColumn("run_date", col("window_end"))
        return fetch(provider, dated_requests_df, PRICE_PAYLOAD)

    def ask(self, requests_df: DataFrame) -> PriceAnswers:
        responses_df = self.answers(requests_df)
        # Parse the date from the string prefix, as a time zone conversion could shift the day.
        bars_df = (
            responses_df.select(*requests_df.columns, inline("records"))
            .withColumn("date", expr(parse_iso_date("left(`date`, 10)")))
            .filter("`date` >= window_start AND `date` < window_end")
        )
        failure_expr = f"if(outcome = 'failed', {FAILURE_REASON}, NULL) AS failure"
        return PriceAnswers(
            bars_df, responses_df.selectExpr(*requests_df.columns, failure_expr)
        )
