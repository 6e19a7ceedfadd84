"""Quarantine raw rows that would fail a staging test, so they cannot block the marts.

Screening does not modify the raw tables: views filter invalid rows out of staging, and quarantine
tables store a copy of each with its reject reason. `set_aside_failing_rows` removes them from the
raw tables permanently.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quotemill import schemas
from quotemill.models.staging import BAR_METRIC_EXPRS
from quotemill.operators.joins import DEFAULT_SALT_BUCKETS, fits_broadcast, lookup_join
from quotemill.plans.moves import move_rows
from quotemill.quality.suite import FACT_RULES
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    BAR_KEY,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
    TableSpec,
)

SET_ASIDE_LAYER = "set_aside"

WATCHED_TICKERS = TableSpec("staging", "watched_tickers", {"ticker": "string"})
QUARANTINE_PRICES = TableSpec(
    "quarantine", "quarantine_prices", {**schemas.RAW_STOCK_PRICES, "reason": "string"}
)
QUARANTINE_PROFILES = TableSpec(
    "quarantine",
    "quarantine_profiles",
    {**schemas.RAW_COMPANY_PROFILES, "reason": "string"},
)

# Rows that staging already filters out get no reject reason.
_PRICE_REJECT_REASON = """CASE
    WHEN (close_price > 0) IS NOT TRUE THEN NULL
    WHEN raw.ticker IS NULL THEN 'missing_ticker'
    WHEN listed.ticker IS NULL THEN 'unwatched_ticker'
    WHEN trade_date IS NULL THEN 'missing_trade_date'
    WHEN volume IS NULL THEN 'missing_volume'
    WHEN open_price IS NULL OR open_price = 0 THEN 'undefined_return' END"""

_PROFILE_REJECT_REASON = """CASE
    WHEN raw.ticker IS NULL THEN NULL
    WHEN listed.ticker IS NOT NULL THEN 'repeated_ticker'
    WHEN company_name IS NULL THEN 'missing_company_name' END"""


class QuarantineResult(NamedTuple):
    """Names of the valid-rows view and the quarantine table, and the quarantined row count."""

    view: str
    quarantine: str
    n_rows: int


def quarantine_invalid_prices(
    warehouse: Warehouse, tickers: DataFrame
) -> QuarantineResult:
    """Quarantine bars without a watched ticker, a date, a volume or a defined return."""
    watchlist = warehouse.table(WATCHED_TICKERS)
    watchlist.overwrite(tickers)
    lookup_sql = f"SELECT ticker FROM {watchlist.name}"
    return _quarantine_invalid_rows(
        warehouse, RAW_STOCK_PRICES, lookup_sql, _PRICE_REJECT_REASON, QUARANTINE_PRICES
    )


def quarantine_invalid_profiles(warehouse: Warehouse) -> QuarantineResult:
    """Quarantine profiles without a company name, and all rows of a duplicated ticker."""
    raw_table = warehouse.table(RAW_COMPANY_PROFILES).name
    lookup_sql = f"SELECT ticker FROM {raw_table} GROUP BY ticker HAVING count(*) > 1"
    return _quarantine_invalid_rows(
        warehouse,
        RAW_COMPANY_PROFILES,
        lookup_sql,
        _PROFILE_REJECT_REASON,
        QUARANTINE_PROFILES,
    )


def set_aside_failing_rows(warehouse: Warehouse, tickers: DataFrame) -> None:
    """Move raw rows that would fail any staging or mart test to the `set_aside` layer.

    Profiles are processed first, because a bar whose profile was removed would fail the fact tests.
    """

    def with_reject_reason(
        df: DataFrame, lookup: DataFrame, reason_expr: str
    ) -> DataFrame:
        lookup = lookup.select("ticker", struct("ticker").alias("listed"))
        joined = lookup_join(df, lookup, ["ticker"], "left", df.columns)
        joined = joined.withColumn("raw", struct("ticker"))
        return joined.selectExpr(*df.columns, f"{reason_expr} AS reason")

    def flag_invalid_profiles(df: DataFrame) -> DataFrame:
        duplicate_tickers = df.groupBy("ticker").count().filter("count > 1")
        reason_expr = f"coalesce({_PROFILE_REJECT_REASON}, if(sector IS NULL, 'missing_sector', NULL))"
        return with_reject_reason(df, duplicate_tickers, reason_expr)

    def flag_invalid_prices(df: DataFrame) -> DataFrame:
        profiles = warehouse.table(RAW_COMPANY_PROFILES).read()
        profile_reason = (
            "if(close_price > 0 AND listed IS NULL, 'missing_profile', NULL)"
        )
        flagged = with_reject_reason(
            df, tickers, _PRICE_REJECT_REASON
        ).withColumnRenamed("reason", "earlier")
        flagged = with_reject_reason(
            flagged, profiles, f"coalesce(earlier, {profile_reason})"
        )
        rule_cases = " ".join(
            f"WHEN {r.violated} THEN 'not_{name}'" for name, r in FACT_RULES.items()
        )
        flagged = flagged.withColumn("raw", struct(*df.columns))
        staged = flagged.selectExpr("raw", "reason", *BAR_METRIC_EXPRS)
        rule_reason = f"if(raw.close_price > 0, CASE {rule_cases} END, NULL)"
        return staged.selectExpr("raw.*", f"coalesce(reason, {rule_reason}) AS reason")

    move_rows(
        warehouse,
        RAW_COMPANY_PROFILES,
        SET_ASIDE_LAYER,
        flag_invalid_profiles,
        ["ticker"],
    )
    move_rows(
        warehouse, RAW_STOCK_PRICES, SET_ASIDE_LAYER, flag_invalid_prices, BAR_KEY
    )


def _quarantine_invalid_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    lookup_sql: str,
    reason_expr: str,
    quarantine: TableSpec,
) -> QuarantineResult:
    """Split a raw table by `reason_expr`, which may reference the tickers from `lookup_sql`."""
    spark = warehouse.spark
    columns = ", ".join(f"raw.{name}" for name in spec.columns)
    # A persistent view must be defined in SQL, so this reimplements the salted `lookup_join`.
    salt_buckets = 1 if fits_broadcast(spark.sql(lookup_sql)) else DEFAULT_SALT_BUCKETS
    flagged_sql = f"""
        SELECT raw.*, {reason_expr} AS reason
        FROM {warehouse.table(spec).name} AS raw
        LEFT JOIN (SELECT ticker, explode(sequence(0, {salt_buckets - 1})) AS salt FROM ({lookup_sql})) listed
            ON raw.ticker = listed.ticker AND pmod(hash({columns}), {salt_buckets}) = listed.salt"""
    valid_sql = f"SELECT * EXCEPT (reason) FROM ({flagged_sql}) WHERE reason IS NULL"
    view = warehouse.publish_view("staging", f"screened_{spec.name}", valid_sql)
    invalid_df = warehouse.replace(
        quarantine, spark.sql(flagged_sql).filter("reason IS NOT NULL")
    )
    return QuarantineResult(view, quarantine.name, invalid_df.count())
