"""Maintenance jobs: raw table imports, compaction, stock split repair and development sampling."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, struct, xxhash64

from quotemill import schemas
from quotemill.functions.market import HAS_USABLE_CLOSE
from quotemill.functions.numbers import is_finite_positive
from quotemill.models.current import (
    BAR_PRECEDENCE,
    IS_USABLE_BAR,
    get_current_closes,
    get_current_profiles,
)
from quotemill.models.marts import fact_from_raw
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import with_running_totals
from quotemill.plans.facts import update_fact
from quotemill.plans.prices import finish_interrupted_load, store_price_responses
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.payloads import normalize_bars
from quotemill.sources.providers import PriceAnswers
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    BAR_KEY,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
    RAW_TABLES,
    TableSpec,
    bar_table,
)

COMPACTED_PRICES = bar_table(
    "staging",
    "compacted_stock_prices",
    {
        "ticker": "string",
        **schemas.BAR_VALUE_COLUMNS,
        "loaded_at": "timestamp_ntz",
        "n_superseded": "bigint",
    },
)
UNUSABLE_BARS = TableSpec(
    "quarantine", "unusable_bars", {**schemas.RAW_STOCK_PRICES, "reason": "string"}
)

# Dividends shift adjusted closes by a few percent. A ratio outside this range on at least this
# many days indicates a stock split since the bars were loaded.
SAME_ADJUSTMENT_RATIO_RANGE = (0.8, 1.25)
MIN_DIFFERING_DAYS = 5


def import_raw(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named raw tables, preserving source audit columns, and return the copies."""
    write_tasks = (
        partial(warehouse.replace, RAW_TABLES[name], df) for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(warehouse.spark, *write_tasks)))


def compact_prices(warehouse: Warehouse, raw_prices: DataFrame) -> DataFrame:
    """Write prices deduplicated to one current bar per ticker and day; quarantine invalid rows."""
    current_bars = (
        raw_prices.filter(IS_USABLE_BAR)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(struct(*BAR_PRECEDENCE)).alias("bar"),
            expr("count(*) - 1 AS n_superseded"),
        )
        .select(*BAR_KEY, "bar.*", "n_superseded")
        .withColumnRenamed("_loaded_at", "loaded_at")
    )
    reason_sql = f"""CASE WHEN ticker IS NULL THEN 'missing_ticker'
        WHEN trade_date IS NULL THEN 'missing_trade_date'
        WHEN {HAS_USABLE_CLOSE} IS NOT TRUE THEN 'unusable_close' END"""
    unusable_bars = raw_prices.withColumn("reason", expr(reason_sql)).filter(
        "reason IS NOT NULL"
    )
    compacted, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(COMPACTED_PRICES, current_bars),
        lambda: warehouse.replace(UNUSABLE_BARS, unusable_bars),
    )
    return compacted


def find_stale_adjustments(
    raw_prices: DataFrame, provider_bars: DataFrame
) -> DataFrame:
    """Return tickers whose stored closes predate a stock split, with a `days_differing` count."""
    provider_closes = (
        provider_bars.filter(is_finite_positive("close"))
        .groupBy("ticker", col("date").cast("date").alias("trade_date"))
        .agg(F.max("close").alias("provided_close"))
    )
    ratio = col("close_price") / col("provided_close")
    return (
        get_current_closes(raw_prices)
        .join(provider_closes, list(BAR_KEY))
        .filter(~ratio.between(*SAME_ADJUSTMENT_RATIO_RANGE))
        .groupBy("ticker")
        .agg(count("*").alias("days_differing"))
        .filter(col("days_differing") >= MIN_DIFFERING_DAYS)
    )


def repair_splits(
    warehouse: Warehouse, provider_bars: DataFrame, run: Run
) -> DataFrame:
    """Reload tickers with stale adjustments from the provider's bars and rebuild the fact table.

    Returns one row per repaired ticker. Existing bars that predate the provider's history are kept.
    """
    finish_interrupted_load(warehouse)
    table = warehouse.table(RAW_STOCK_PRICES)
    provider_bars = provider_bars.drop("window_start", "window_end")
    bars = normalize_bars(provider_bars).filter(col("trade_date") < run.run_date)
    stale_tickers = find_stale_adjustments(table.read(), provider_bars)
    reload_starts = (
        bars.filter("reason IS NULL")
        .groupBy("ticker")
        .agg(F.min("trade_date").alias("window_start"), count("*").alias("rows_loaded"))
    )
    row_counts = table.read().groupBy("ticker").agg(count("*").alias("rows_before"))
    repairs = checkpoint(
        stale_tickers.join(reload_starts, "ticker").join(row_counts, "ticker")
    )

    requests = repairs.select(
        "ticker", "window_start", lit(run.run_date).alias("window_end")
    )
    reload_bars = lookup_join(
        provider_bars, requests, ["ticker"], "inner", spread_by=["date"]
    )
    reload_bars = reload_bars.filter("date(`date`) < window_end")
    store_price_responses(
        warehouse, PriceAnswers.without_failures(reload_bars, requests), run
    )
    model = partial(
        fact_from_raw, raw_profiles=warehouse.table(RAW_COMPANY_PROFILES).read()
    )
    update_fact(warehouse, table.read(), model, run, full_refresh=True)

    row_counts = table.read().groupBy("ticker").agg(count("*").alias("rows_after"))
    return repairs.join(row_counts, "ticker").selectExpr(
        "ticker",
        "days_differing",
        "window_start AS reload_start",
        "rows_before + rows_loaded - rows_after AS rows_deleted",
        "rows_loaded",
        "rows_after",
    )


def sample_companies(raw_profiles: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample a `share` of each sector's tickers, rounded up. Deterministic for a given seed."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    hashed_tickers = get_current_profiles(raw_profiles).select(
        "ticker", "sector", xxhash64(lit(seed), "ticker").alias("lot")
    )
    # Use Decimal: in floating point, 0.07 * 100 is slightly above 7 and would round up to 8.
    sample_size = ceil(col("group_size") * lit(Decimal(str(share))))
    ranked = with_running_totals(hashed_tickers, ["sector"], ["lot", "ticker"])
    return ranked.filter(col("position") <= sample_size).select("ticker", "sector")


def copy_sample(
    source: Mapping[str, DataFrame],
    target: Warehouse,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Copy all raw rows for a stratified sample of companies into `target`.

    `source` maps the three raw table names to DataFrames. Returns the sampled tickers with their
    row counts in each target table.
    """
    sample = checkpoint(
        sample_companies(source[RAW_COMPANY_PROFILES.name], share, seed)
    )
    copied_tables = import_raw(
        target,
        {
            name: lookup_join(
                df, sample.select("ticker"), ["ticker"], "left_semi", df.columns
            )
            for name, df in source.items()
        },
    )
    count_columns = dict(
        zip(RAW_TABLES, ("price_rows", "profile_rows", "statement_rows"))
    )
    for name, count_column in count_columns.items():
        row_counts = (
            copied_tables[name].groupBy("ticker").agg(count("*").alias(count_column))
        )
        sample = sample.join(row_counts, "ticker", "left")
    return sample.fillna(0, list(count_columns.values()))
