"""Fetch, normalization and archive queries that run against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from quotemill import schemas
from quotemill.run import Run
from quotemill.sources.archive import Archive
from quotemill.sources.documents import STOCK_PRICES, list_objects
from quotemill.sources.payloads import (
    PROFILE_PAYLOAD,
    STATEMENT_PAYLOAD,
    normalize_bars,
)
from quotemill.sources.providers import (
    REQUEST_KEY,
    RecordedPriceFeed,
    RecordedProvider,
    fetch,
)
from quotemill.sources.snapshot import DEFAULT_RUN, Snapshot
from quotemill.sources.watchlist import get_tickers_with_sector
from quotemill.warehouse.environment import Warehouse


def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the watchlist to one row per ticker."""
    return get_tickers_with_sector(Snapshot(spark, folder).read("watchlist"))


def fetch_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and profile of each recorded profile request after retries."""
    provider = RecordedProvider(Snapshot(spark, folder).read("profile_responses"))
    results = fetch(provider, provider.requests(), PROFILE_PAYLOAD)
    return results.select(*REQUEST_KEY, "outcome", "attempts", inline_outer("records"))


def fetch_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each recorded statement request, retrying only transient errors."""
    provider = RecordedProvider(Snapshot(spark, folder).read("statement_responses"))
    return fetch(provider, provider.requests(), STATEMENT_PAYLOAD).selectExpr(
        *REQUEST_KEY,
        "outcome",
        "attempts",
        "last_status",
        "coalesce(array_size(records), 0) AS n_statements",
    )


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every bar in the price feed, setting a rejection `reason` on invalid bars."""
    return normalize_bars(
        RecordedPriceFeed(Snapshot(spark, folder).read("price_feed")).offered()
    )


def normalize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid recorded profile payload into a typed row."""
    profiles = PROFILE_PAYLOAD.items(Snapshot(spark, folder).read("profile_responses"))
    return profiles.select("response_id", *REQUEST_KEY, *schemas.PROFILE_VALUE_COLUMNS)


def normalize_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid recorded payloads into one typed row per statement."""
    statements = STATEMENT_PAYLOAD.items(
        Snapshot(spark, folder).read("statement_responses")
    )
    return statements.select(
        "response_id", "item_no", *REQUEST_KEY, *schemas.STATEMENT_VALUE_COLUMNS
    )


def archive_round_trip(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Archive bars with a non-empty ticker, simulate a same-day rerun, and read them back."""
    bars = Snapshot(spark, folder).prices.filter("ticker != ''")
    archive = Archive(Warehouse.sandbox(spark), STOCK_PRICES)
    archive.write(bars, run)
    archive.write(bars, run)
    return archive.read(run.run_date)


def list_archive(
    spark: SparkSession, folder: str, prefix: str = "stock_prices/"
) -> DataFrame:
    """List the archived objects under a prefix with their ticker, run date and size."""
    return list_objects(Snapshot(spark, folder).read("archive_objects"), prefix)
