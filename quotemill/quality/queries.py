"""Data quality tests and audits that run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.current import get_current_bars, get_current_closes
from quotemill.models.marts import (
    build_company_dimension,
    fact_from_raw,
    build_price_fact,
)
from quotemill.models.staging import STG_COMPANY_PROFILES, STG_STOCK_PRICES
from quotemill.quality import audits, suite
from quotemill.run import Run
from quotemill.sources.documents import STOCK_PRICES, explode_documents, parse_documents
from quotemill.sources.snapshot import DEFAULT_RUN, Snapshot
from quotemill.warehouse.layout import RAW_TABLES


def _build_models_and_suite(
    spark: SparkSession, snapshot_dir: str, with_fact: bool = True
) -> tuple[suite.Models, suite.Suite]:
    """Build the full models without persisting them; return them by name with their test suite."""
    snapshot = Snapshot(spark, snapshot_dir)
    prices = STG_STOCK_PRICES.apply(snapshot.prices)
    profiles = STG_COMPANY_PROFILES.apply(snapshot.profiles)
    models = {
        "stg_stock_prices": prices,
        "stg_company_profiles": profiles,
        "dim_company": build_company_dimension(profiles),
    }
    if with_fact:
        models["fct_stock_prices"] = build_price_fact(prices, profiles)
    return models, suite.standard_suite(snapshot.tickers)


def dq_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the failure count for each of the 26 data tests."""
    return suite.build_test_report(*_build_models_and_suite(spark, snapshot_dir))


def dq_not_null(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the rows that fail any of the 18 not-null tests."""
    return suite.find_null_violations(*_build_models_and_suite(spark, snapshot_dir))


def dq_unique(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return duplicate tickers in the company models, which fan out the fact table join."""
    duplicates = suite.find_value_violations(
        *_build_models_and_suite(spark, snapshot_dir, with_fact=False), "unique"
    )
    return duplicates.selectExpr("model", "bad_value AS ticker", "n_records")


def dq_accepted_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return staged tickers that are not on the watchlist, and unknown market cap tiers."""
    return suite.find_value_violations(
        *_build_models_and_suite(spark, snapshot_dir, with_fact=False),
        "accepted_values"
    )


def dq_fact_rules(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return fact rows with a non-positive close or volume, or an out-of-bounds daily return."""
    snapshot = Snapshot(spark, snapshot_dir)
    fact = fact_from_raw(snapshot.prices, snapshot.profiles).select(
        "ticker", "trade_date", "close_price", "volume", "daily_return_pct"
    )
    return suite.find_rule_violations(fact, suite.FACT_RULES, "rule_name")


def dq_repeated_bars(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return duplicated bars, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_bars(Snapshot(spark, snapshot_dir).prices)


def dq_bar_consistency(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return raw bars with invalid or inconsistent OHLC prices."""
    return audits.find_inconsistent_bars(Snapshot(spark, snapshot_dir).prices)


def universe_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the watchlist with all three raw tables."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audits.audit_coverage(
        snapshot.tickers, snapshot.prices, snapshot.profiles, snapshot.statements
    )


def source_freshness(
    spark: SparkSession, snapshot_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report the high watermark and days since the last load per raw table and source."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audits.audit_freshness(
        {name: snapshot.read(name) for name in RAW_TABLES}, run
    )


def unadjusted_splits(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect unadjusted stock splits in the stored price history."""
    return audits.find_unadjusted_splits(
        get_current_bars(Snapshot(spark, snapshot_dir).prices, through="open_price")
    )


def load_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize each past price load, including late-arriving and reloaded rows."""
    return audits.summarize_load_history(Snapshot(spark, snapshot_dir).prices)


def missing_bar_ranges(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the gaps in each ticker's price history as date ranges to backfill."""
    return audits.find_gaps(Snapshot(spark, snapshot_dir).prices)


def fct_drift_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the late bars and corrections per ticker that daily incremental fact builds miss."""
    return audits.audit_incremental_drift(Snapshot(spark, snapshot_dir).prices)


def reconcile_archive(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return closes that differ between the archive and the raw table, or exist in only one."""
    snapshot = Snapshot(spark, snapshot_dir)
    archived = explode_documents(
        parse_documents(snapshot.read("archive_objects"), STOCK_PRICES)
    )
    return audits.find_archive_mismatches(archived, get_current_closes(snapshot.prices))
