"""Queries that run the streaming jobs by replaying snapshot tables into a sandbox warehouse.

Each table is replayed in several batches. The job runs and stops after each batch, so every run
after the first resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.snapshot import Snapshot
from quotemill.streaming import loads, marts, monitors
from quotemill.streaming.runner import replay
from quotemill.warehouse.environment import Warehouse

NUM_REPLAY_BATCHES = 3

_ARRIVAL_TIME_COLUMNS = {
    "archive_objects": "modified_at",
    "profile_responses": "fetched_at",
    "statement_responses": "fetched_at",
    "raw_stock_prices": "_loaded_at",
}


def _replay_job(
    snapshot: Snapshot, job: Callable[..., DataFrame], *tables: str
) -> DataFrame:
    """Run `job(warehouse, *streams)` after each replayed batch and return the final table."""
    warehouse = Warehouse.sandbox(snapshot.spark)
    replays = (
        replay(
            snapshot.read(name),
            _ARRIVAL_TIME_COLUMNS[name],
            warehouse.folder("landing", name),
            NUM_REPLAY_BATCHES,
        )
        for name in tables
    )
    results = [job(warehouse, *streams) for streams in zip(*replays, strict=True)]
    return results[-1]


def stream_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge archived price documents into one bar per ticker and date."""
    return _replay_job(
        Snapshot(spark, folder), loads.load_price_documents, "archive_objects"
    )


def stream_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current profile for each ticker from provider responses."""
    return _replay_job(
        Snapshot(spark, folder), loads.upsert_profiles, "profile_responses"
    )


def stream_statement_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's current statements; a newer response replaces the whole set."""
    return _replay_job(
        Snapshot(spark, folder), loads.replace_statements, "statement_responses"
    )


def stream_fct_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build a price fact table that includes late-arriving bars and corrections."""
    snapshot = Snapshot(spark, folder)
    job = partial(marts.merge_fact, raw_profiles=snapshot.profiles)
    return _replay_job(snapshot, job, "raw_stock_prices")


def stream_weekly_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's weekly closing price ranges, excluding superseded closes."""
    return _replay_job(
        Snapshot(spark, folder), marts.update_weekly_closes, "raw_stock_prices"
    )


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest close and its percent change from the previous close."""
    return _replay_job(
        Snapshot(spark, folder), marts.update_latest_quotes, "raw_stock_prices"
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in incoming bars per load date."""
    snapshot = Snapshot(spark, folder)
    job = partial(monitors.count_faults, tickers=snapshot.tickers)
    return _replay_job(snapshot, job, "raw_stock_prices")


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report outages, throttling and rejected requests per JSON provider and five-minute window."""

    def run_monitor(
        warehouse: Warehouse, profiles: DataFrame, statements: DataFrame
    ) -> DataFrame:
        return monitors.monitor_providers(
            warehouse, {"profiles": profiles, "statements": statements}
        )

    return _replay_job(
        Snapshot(spark, folder), run_monitor, "profile_responses", "statement_responses"
    )
