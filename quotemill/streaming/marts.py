"""Marts updated incrementally from a stream of raw bars, including late data and corrections.

Each row stores the version data needed to resolve later corrections. All state lives in the tables,
so there is no state store that grows with history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    inline,
    row_number,
    sort_array,
    struct,
    trunc,
)

from quotemill.functions.market import change_pct
from quotemill.models.current import (
    BAR_PRECEDENCE,
    CLOSE_PRECEDENCE,
    IS_USABLE_BAR,
    get_current_profiles,
)
from quotemill.models.staging import bar_metric_exprs
from quotemill.operators.joins import lookup_join
from quotemill.operators.versions import deduplicate_by_key
from quotemill.schemas import PRICE_COLUMNS, RAW_STOCK_PRICES
from quotemill.streaming.runner import process_available_batches, upsert_max_by
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    BAR_KEY,
    TICKER_BUCKET_PARTITION,
    TableSpec,
    bucketed_bar_table,
    month_of,
    ticker_table,
)
from quotemill.warehouse.table import Table


def _struct_type(*raw_columns: str) -> str:
    return f"struct<{', '.join(f'{name}: {RAW_STOCK_PRICES[name]}' for name in raw_columns)}>"


LIVE_FACT = bucketed_bar_table(
    "marts",
    "fct_stock_prices_live",
    {
        "ticker": "string",
        "trade_date": "date",
        "sector": "string",
        "market_cap_tier": "string",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "daily_return_pct": "double",
        "loaded_at": "timestamp_ntz",
        "version": _struct_type(*BAR_PRECEDENCE),
    },
    generated={**bar_metric_exprs("version."), "loaded_at": "version._loaded_at"},
)
WEEKLY_CLOSES = TableSpec(
    "marts",
    "weekly_closes",
    {
        "ticker": "string",
        "week_start": "date",
        "n_days": "int",
        **dict.fromkeys(
            ("first_close", "last_close", "high_close", "low_close"), "double"
        ),
        "closes": f"array<{_struct_type('trade_date', *CLOSE_PRECEDENCE)}>",
    },
    partition_by={"week_month": month_of("week_start"), **TICKER_BUCKET_PARTITION},
    sort_by=("ticker", "week_start"),
    generated={
        "n_days": "size(closes)",
        "first_close": "element_at(closes, 1).close_price",
        "last_close": "element_at(closes, -1).close_price",
        "high_close": "array_max(closes.close_price)",
        "low_close": "array_min(closes.close_price)",
    },
)
LATEST_QUOTES = ticker_table(
    "marts",
    "latest_quotes",
    {
        "ticker": "string",
        "trade_date": "date",
        "close_price": "double",
        "prev_date": "date",
        "prev_close": "double",
        "change_pct": "double",
        "closes": WEEKLY_CLOSES.columns["closes"],
    },
)


def merge_fact(
    warehouse: Warehouse, raw_prices: DataFrame, raw_profiles: DataFrame
) -> DataFrame:
    """Upsert bars into the price fact table, keeping only the current bar per ticker and date."""
    version = struct(*BAR_PRECEDENCE).alias("version")
    bars = raw_prices.filter(IS_USABLE_BAR).select(*BAR_KEY, version)
    companies = get_current_profiles(raw_profiles).select(
        "ticker", "sector", "market_cap_tier"
    )
    facts = lookup_join(bars, companies, ["ticker"], "left", spread_by=["version"])
    return process_available_batches(
        warehouse, facts, LIVE_FACT, upsert_max_by(BAR_KEY, ["version"])
    ).drop("version")


def _select_valid_closes(raw_prices: DataFrame) -> DataFrame:
    return raw_prices.filter(IS_USABLE_BAR).select(*BAR_KEY, *CLOSE_PRECEDENCE)


def _merge_closes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Union existing and new closes, deduplicating by ticker and date using `CLOSE_PRECEDENCE`."""
    existing_closes = existing.select("ticker", inline("closes"))
    closes = existing_closes.unionByName(updates.select(*existing_closes.columns))
    return deduplicate_by_key(closes, BAR_KEY, CLOSE_PRECEDENCE).withColumn(
        "close", struct("trade_date", *CLOSE_PRECEDENCE)
    )


def update_weekly_closes(warehouse: Warehouse, raw_prices: DataFrame) -> DataFrame:
    """Update the first, last, highest and lowest close per ticker and Monday-to-Sunday week."""
    week_start = trunc("trade_date", "week").alias("week_start")

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            _merge_closes(existing, updates)
            .groupBy("ticker", week_start)
            .agg(sort_array(collect_list("close")).alias("closes"))
        )

    def process_batch(table: Table, batch: DataFrame) -> None:
        table.merge_keys(
            batch.select("*", week_start), ["ticker", "week_start"], merge_rows
        )

    return process_available_batches(
        warehouse, _select_valid_closes(raw_prices), WEEKLY_CLOSES, process_batch
    ).drop("closes")


def update_latest_quotes(warehouse: Warehouse, raw_prices: DataFrame) -> DataFrame:
    """Update each ticker's latest close and its percent change from the previous close."""
    recency = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("trade_date"))
    )

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            _merge_closes(existing, updates)
            .withColumn("recency", recency)
            .filter("recency <= 2")
            .groupBy("ticker")
            .agg(sort_array(collect_list("close"), asc=False).alias("closes"))
            .selectExpr(
                "*",
                "closes[0].trade_date AS trade_date",
                "closes[0].close_price AS close_price",
                "get(closes, 1).trade_date AS prev_date",
                "get(closes, 1).close_price AS prev_close",
            )
            .withColumn("change_pct", expr(change_pct("close_price", "prev_close")))
        )

    def process_batch(table: Table, batch: DataFrame) -> None:
        table.merge_keys(batch, ["ticker"], merge_rows)

    return process_available_batches(
        warehouse, _select_valid_closes(raw_prices), LATEST_QUOTES, process_batch
    ).drop("closes")
