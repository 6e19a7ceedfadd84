"""Provider interfaces used by the loads, and implementations backed by recorded tables."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lit, row_number

from quotemill.operators.joins import lookup_join
from quotemill.sources.payloads import PayloadSpec

REQUEST_KEY = ["ticker", "run_date"]
PRICE_REQUEST_KEY = ["ticker", "window_start", "window_end"]

# SQL expression for the failure reason of a request that `fetch` reports as failed.
FAILURE_REASON = "coalesce('http_' || last_status, 'no_answer')"


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and rate limit settings for a provider.

    Up to `connections` requests run concurrently, each followed by a `pause_seconds` delay, so the
    cluster-wide rate stays below `connections / pause_seconds` requests per second.
    """

    max_attempts: int = 3
    timeout_seconds: float = 30
    min_wait_seconds: float = 4
    max_wait_seconds: float = 10
    pause_seconds: float = 10
    connections: int = 1

    def wait_after(self, attempt: int) -> float:
        """Return the exponential backoff in seconds, clamped to the minimum and maximum wait."""
        return min(
            max(2.0 ** (attempt - 1), self.min_wait_seconds), self.max_wait_seconds
        )


NO_WAIT_POLICY = FetchPolicy(min_wait_seconds=0, max_wait_seconds=0, pause_seconds=0)


class JsonProvider(Protocol):
    """Provider that returns an HTTP status and JSON body per (`ticker`, `run_date`) request."""

    def attempts(self, requests: DataFrame, payload_spec: PayloadSpec) -> DataFrame:
        """Return each request's responses, numbered by `attempt` and classified by the spec."""


class PriceAnswers(NamedTuple):
    """Results of a batch of price requests. No bars and no failure means an empty response.

    `bars` has the request columns and `BAR_HEADERS` (case-insensitive) for each bar in the window.
    `requests` has every request, with its `failure` reason or null.
    """

    bars: DataFrame
    requests: DataFrame

    @classmethod
    def without_failures(cls, bars: DataFrame, requests: DataFrame) -> "PriceAnswers":
        """Build a result in which every request succeeded."""
        return cls(bars, requests.withColumn("failure", lit(None).cast("string")))


class PriceProvider(Protocol):
    """Provider that returns bars for a `ticker` from `window_start` to `window_end` (exclusive)."""

    def ask(self, requests: DataFrame) -> PriceAnswers:
        """Fetch the requested bars and report any failed requests."""


def fetch(
    provider: JsonProvider, requests: DataFrame, payload_spec: PayloadSpec
) -> DataFrame:
    """Return one row per request with `outcome`, `attempts`, `last_status` and, if 'ok', `records`.

    The first terminal response determines the outcome. Requests without one are marked as failed.
    """
    final_response = expr(
        "max_by(struct(outcome, attempt, http_status, records),"
        " if(outcome IS NULL, attempt, 2147483647 - attempt)) AS answer"
    )
    outcomes = (
        provider.attempts(requests, payload_spec)
        .groupBy(*REQUEST_KEY)
        .agg(final_response)
    )
    return requests.join(outcomes, REQUEST_KEY, "left").selectExpr(
        *requests.columns,
        "coalesce(answer.outcome, 'failed') AS outcome",
        "coalesce(answer.attempt, 0) AS attempts",
        "answer.http_status AS last_status",
        "if(answer.outcome = 'ok', answer.records, NULL) AS records",
    )


@dataclass(frozen=True)
class RecordedProvider:
    """Provider that replays a response log, one row per attempt in `response_id` order.

    No requests are sent, so only the policy's `max_attempts` applies.
    """

    responses: DataFrame
    policy: FetchPolicy = NO_WAIT_POLICY

    def requests(self) -> DataFrame:
        """Return the distinct requests in the response log."""
        return self.responses.select(*REQUEST_KEY).distinct()

    def attempts(self, requests: DataFrame, payload_spec: PayloadSpec) -> DataFrame:
        # Spark also applies the row-number limit before the shuffle, reducing skew from hot keys.
        attempt = row_number().over(
            Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
        )
        # Safe to broadcast: there is only one row per run date.
        run_dates = broadcast(requests.select("run_date").distinct())
        responses = (
            self.responses.join(run_dates, "run_date", "left_semi")
            .select(*REQUEST_KEY, attempt.alias("attempt"), "http_status", "body")
            .filter(col("attempt") <= self.policy.max_attempts)
        )
        return payload_spec.assess(responses)


@dataclass(frozen=True)
class RecordedPriceFeed:
    """Price provider backed by a table of all available bars."""

    feed: DataFrame

    def offered(self) -> DataFrame:
        """Return all bars with the provider's column names."""
        return self.feed.selectExpr(
            "ticker",
            "bar_time AS Date",
            "bar_open AS Open",
            "bar_high AS High",
            "bar_low AS Low",
            "bar_close AS Close",
            "bar_volume AS Volume",
        )

    def ask(self, requests: DataFrame) -> PriceAnswers:
        joined = lookup_join(
            self.offered(), requests, ["ticker"], "inner", spread_by=["Date"]
        )
        bars = joined.filter(
            "date(`Date`) >= window_start AND date(`Date`) < window_end"
        )
        return PriceAnswers.without_failures(bars, requests)
