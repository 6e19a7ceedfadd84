"""The company dimension and price fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.models.staging import STG_COMPANY_PROFILES, STG_STOCK_PRICES
from quotemill.operators.joins import lookup_join
from quotemill.warehouse.layout import DIM_COMPANY, FCT_STOCK_PRICES


def build_company_dimension(staged_profiles: DataFrame) -> DataFrame:
    """Build the company dimension, with one row per staged profile."""
    return staged_profiles.select(*DIM_COMPANY.columns)


def build_price_fact(staged_prices: DataFrame, staged_profiles: DataFrame) -> DataFrame:
    """Enrich each staged bar with its company's sector and market cap tier.

    Bars without a matching profile get nulls, and duplicate profiles fan out their bars. Both are
    left in place so that the data tests can report them.
    """
    companies = staged_profiles.select("ticker", "sector", "market_cap_tier")
    joined = lookup_join(
        staged_prices, companies, ["ticker"], "left", spread_by=["trade_date", "volume"]
    )
    return joined.select(*FCT_STOCK_PRICES.columns)


def fact_from_raw(raw_prices: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Apply both staging models and build the price fact table in a single query plan."""
    return build_price_fact(
        STG_STOCK_PRICES.apply(raw_prices), STG_COMPANY_PROFILES.apply(raw_profiles)
    )


def with_traded_value(fact: DataFrame) -> DataFrame:
    """Add `traded_value` to the fact table, cast `volume` to double and drop `extracted_at`."""
    volume = col("volume").cast("double")
    return fact.drop("extracted_at").withColumns(
        {"volume": volume, "traded_value": col("close_price") * volume}
    )
