"""Build the models from a snapshot folder. Tables are materialized in a sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import history
from quotemill.models.current import get_current_closes
from quotemill.models.marts import build_company_dimension, fact_from_raw
from quotemill.models.staging import (
    STG_COMPANY_PROFILES,
    STG_STOCK_PRICES,
    StagingModel,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import DIM_COMPANY, FCT_STOCK_PRICES


def _create_session_view(model: StagingModel, raw: DataFrame) -> DataFrame:
    model.apply(raw).createOrReplaceTempView(model.name)
    return raw.sparkSession.table(model.name)


def _load_profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return history.build_profile_snapshots(
        Snapshot(spark, folder).read("profile_responses")
    )


def stg_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Create a temp view of bars with a positive close, with rounded prices and daily returns."""
    return _create_session_view(STG_STOCK_PRICES, Snapshot(spark, folder).prices)


def stg_company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Create a temp view of profiles with a non-null ticker, with rounded market cap and tier."""
    return _create_session_view(STG_COMPANY_PROFILES, Snapshot(spark, folder).profiles)


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the company dimension table."""
    staged = STG_COMPANY_PROFILES.apply(Snapshot(spark, folder).profiles)
    return Warehouse.sandbox(spark).replace(
        DIM_COMPANY, build_company_dimension(staged)
    )


def fct_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the price fact table: every staged bar with return, sector and tier."""
    snapshot = Snapshot(spark, folder)
    fact = fact_from_raw(snapshot.prices, snapshot.profiles)
    return Warehouse.sandbox(spark).replace(FCT_STOCK_PRICES, fact)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 table that tracks name, sector, exchange and tier."""
    versions = history.build_profile_scd2(_load_profile_snapshots(spark, folder))
    return Warehouse.sandbox(spark).replace(history.DIM_COMPANY_HISTORY, versions)


def fct_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each close with the sector and market cap tier known as of its trade date."""
    closes = get_current_closes(Snapshot(spark, folder).prices)
    return history.build_point_in_time_closes(
        closes, _load_profile_snapshots(spark, folder)
    )


def tier_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count market cap tier transitions between consecutive profile fetches."""
    return history.count_tier_migrations(_load_profile_snapshots(spark, folder))


def statement_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual statements whose revenue or net income changed between fetches."""
    return history.find_restatements(
        Snapshot(spark, folder).read("statement_responses")
    )
