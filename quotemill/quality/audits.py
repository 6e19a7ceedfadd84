"""Audits of the raw tables for data quality issues that the model tests cannot detect.

Each audit aggregates raw rows before any window or join to avoid skew from heavily polled tickers.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    lit,
    log,
    rint,
    signum,
    struct,
    when,
)

from quotemill.functions.market import HAS_KEY
from quotemill.functions.numbers import is_finite, is_finite_positive
from quotemill.models.current import IS_USABLE_BAR
from quotemill.operators.timeseries import (
    global_date_window,
    build_trading_calendar,
    ticker_date_window,
)
from quotemill.operators.versions import deduplicate_by_key
from quotemill.run import Run
from quotemill.schemas import PRICE_COLUMNS
from quotemill.session import repartition_by_size
from quotemill.warehouse.layout import BAR_KEY

# A bar normally arrives on the next weekday, which is four days later after a long weekend.
LATE_AFTER_DAYS = 4

# Prices are stored to six decimal places; values within this tolerance are treated as equal.
CLOSE_TOLERANCE = 0.0000015

# An overnight price ratio counts as a split if it is within this relative tolerance of an integer.
SPLIT_TOLERANCE = 0.1

# A crash can look like a 3-for-2 or 5-for-2 split, so these ratios use a tighter tolerance. Average
# volume over `_VOLUME_DAYS` on either side must also shift against the price by `_MIN_VOLUME_STEP`.
FRACTIONAL_SPLITS = (1.5, 2.5)
FRACTIONAL_TOLERANCE = 0.03
_VOLUME_DAYS, _MIN_VOLUME_STEP = 20, 1.05


def find_duplicate_bars(raw_prices: DataFrame) -> DataFrame:
    """Return duplicated bars. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    versions = (
        raw_prices.filter(HAS_KEY)
        .groupBy(*BAR_KEY, *PRICE_COLUMNS, "volume")
        .agg(
            count("*").alias("copies"),
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_load").alias("first_loaded_at"),
            F.max("last_load").alias("last_loaded_at"),
        )
        .filter("n_rows > 1")
    )


def find_inconsistent_bars(raw_prices: DataFrame) -> DataFrame:
    """Return bars with invalid or inconsistent OHLC prices. `fault` is the first failed check."""
    all_finite = " AND ".join(is_finite(price) for price in PRICE_COLUMNS)
    reason_expr = f"""CASE
        WHEN ({all_finite}) IS NOT TRUE THEN 'missing_price'
        WHEN least({", ".join(PRICE_COLUMNS)}) <= 0 THEN 'not_positive'
        WHEN high_price < low_price THEN 'high_below_low'
        WHEN least(open_price, close_price) < low_price
            OR greatest(open_price, close_price) > high_price THEN 'outside_range' END"""
    return raw_prices.selectExpr(
        *BAR_KEY, f"{reason_expr} AS fault", *PRICE_COLUMNS
    ).filter("fault IS NOT NULL")


def audit_coverage(
    tickers: DataFrame,
    raw_prices: DataFrame,
    raw_profiles: DataFrame,
    raw_statements: DataFrame,
) -> DataFrame:
    """Report watchlist membership, raw row counts and staleness for every known ticker."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            tickers.selectExpr("ticker", "true AS in_watchlist"),
            raw_prices.selectExpr("ticker", "true AS in_prices", "trade_date"),
            raw_profiles.selectExpr("ticker", "true AS in_profiles"),
            raw_statements.selectExpr("ticker", "true AS in_statements", "fiscal_date"),
        ],
    )
    coverage = (
        combined.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            (count("in_watchlist") > 0).alias("watched"),
            count("in_prices").alias("price_rows"),
            count("in_profiles").alias("profile_rows"),
            count("in_statements").alias("statement_rows"),
            F.max("trade_date").alias("last_trade_date"),
            F.max("fiscal_date").alias("last_fiscal_date"),
        )
    )
    last_day_no = F.max("day_no").over(Window.partitionBy())
    staleness = build_trading_calendar(raw_prices).select(
        col("trade_date").alias("last_trade_date"),
        (last_day_no - col("day_no")).cast("bigint").alias("days_behind"),
    )
    return coverage.join(staleness, "last_trade_date", "left").select(
        *coverage.columns, "days_behind"
    )


def audit_freshness(raw_tables: Mapping[str, DataFrame], run: Run) -> DataFrame:
    """Report row count, high watermark, and last load time and age per raw table and source."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        date_column = next(
            (c for c in ("trade_date", "fiscal_date") if c in df.columns), "NULL"
        )
        return df.groupBy(
            lit(name).alias("table_name"), col("_source").alias("source_system")
        ).agg(
            count("*").alias("n_rows"),
            expr(f"max(date({date_column})) AS high_watermark"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )

    days_since_load = datediff(lit(run.run_date), col("last_loaded_at").cast("date"))
    summaries = reduce(
        DataFrame.unionByName, map(summarize_table, raw_tables, raw_tables.values())
    )
    return summaries.withColumn("days_since_load", days_since_load)


def find_unadjusted_splits(bars: DataFrame) -> DataFrame:
    """Return the dates on which a ticker's price has a lasting level shift matching a split ratio.

    Prices are adjusted at fetch time, so a later split leaves a discontinuity. This detects it
    without calling the provider. `shares_per_old` is 1.5 for 3-for-2 and 0.1 for 1-for-10.
    """
    window = ticker_date_window()
    previous_close = lag("close_price").over(window)
    overnight_ratio = previous_close / when(
        expr(is_finite_positive("open_price")), col("open_price")
    )
    # The shift must also show between the surrounding closes, which rules out a single bad bar.
    wide_ratio = lag("close_price", 2).over(window) / lead("close_price").over(window)
    log_volume_before, log_volume_after = (
        avg(log("volume")).over(window.rowsBetween(*frame))
        for frame in ((-_VOLUME_DAYS, -1), (1, _VOLUME_DAYS))
    )
    magnitude, rounded = col("size"), rint("size")
    volume_confirms = signum(log("step")) * col("volume_step") > math.log(
        _MIN_VOLUME_STEP
    )
    split_ratio = coalesce(
        when(
            (rounded >= 2) & (F.abs(magnitude - rounded) <= SPLIT_TOLERANCE * rounded),
            rounded,
        ),
        *(
            when(
                volume_confirms
                & (F.abs(magnitude - ratio) <= FRACTIONAL_TOLERANCE * ratio),
                ratio,
            )
            for ratio in FRACTIONAL_SPLITS
        ),
    )
    return (
        bars.withColumns(
            {
                "previous_close": previous_close,
                "step": overnight_ratio,
                "wider_step": wide_ratio,
            }
        )
        .withColumn("volume_step", log_volume_after - log_volume_before)
        .filter("abs(ln(wider_step) - ln(step)) < abs(ln(step)) / 2")
        .withColumn("size", expr("greatest(step, try_divide(1, step))"))
        .withColumn("ratio", split_ratio)
        .filter("ratio IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "previous_close",
            "open_price",
            "if(step > 1, ratio, 1 / ratio) AS shares_per_old",
        )
    )


def summarize_load_history(raw_prices: DataFrame) -> DataFrame:
    """Count rows, tickers, late-arriving rows and reloaded rows per load date and source."""
    load_key = ["load_date", "source_system"]
    by_load_time = raw_prices.groupBy(
        *BAR_KEY, "_loaded_at", col("_source").alias("source_system")
    )
    bar_loads = (
        repartition_by_size(by_load_time.count(), *BAR_KEY)
        .withColumn("load_date", col("_loaded_at").cast("date"))
        .groupBy(*BAR_KEY, *load_key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.min(struct("_loaded_at", "count")).alias("first"),
        )
    )
    # All of a bar's rows count as reloads, except those with its earliest load timestamp.
    first_loaded_at = F.min("first._loaded_at").over(Window.partitionBy(*BAR_KEY))
    n_initial = when(
        col("first._loaded_at") == first_loaded_at, col("first.count")
    ).otherwise(0)
    has_key_and_load_date = expr(f"{HAS_KEY} AND load_date IS NOT NULL")
    delay = datediff("load_date", "trade_date")
    ticker_loads = (
        repartition_by_size(bar_loads, "ticker")
        .withColumn(
            "reloaded",
            when(has_key_and_load_date, col("n_rows") - n_initial).otherwise(0),
        )
        .groupBy(*load_key, "ticker")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(delay > LATE_AFTER_DAYS, col("n_rows")).otherwise(0)).alias(
                "late_rows"
            ),
            F.max(delay).alias("max_delay_days"),
            F.sum("reloaded").alias("reloaded_rows"),
        )
    )
    return ticker_loads.groupBy(*load_key).agg(
        F.sum("n_rows").alias("n_rows"),
        count("ticker").alias("n_tickers"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_delay_days").alias("max_delay_days"),
        F.sum("reloaded_rows").alias("reloaded_rows"),
    )


def find_gaps(raw_prices: DataFrame) -> DataFrame:
    """Return ranges of consecutive trading days with no usable bar within a ticker's history."""
    bar_keys = raw_prices.filter(IS_USABLE_BAR).select(*BAR_KEY)
    calendar = build_trading_calendar(bar_keys).withColumns(
        {
            "day_before": lag("trade_date").over(global_date_window()),
            "day_after": lead("trade_date").over(global_date_window()),
        }
    )
    window = ticker_date_window()
    missing_days = col("day_no") - lag("day_no").over(window) - 1
    return (
        bar_keys.distinct()
        .join(calendar, "trade_date")
        .select(
            "ticker",
            lag("day_after").over(window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def audit_incremental_drift(raw_prices: DataFrame) -> DataFrame:
    """Count the rows per ticker that an incremental fact build after each load date would miss."""
    staged = raw_prices.filter(
        f"{HAS_KEY} AND _loaded_at IS NOT NULL AND close_price > 0"
    )
    bar_loads = staged.selectExpr(*BAR_KEY, "date(_loaded_at) AS load_date")
    prior_loads_window = global_date_window("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per load date, so this stays small enough to broadcast.
    watermarks = (
        bar_loads.groupBy("load_date")
        .agg(F.max("trade_date").alias("newest"))
        .select(
            "load_date", F.max("newest").over(prior_loads_window).alias("watermark")
        )
    )
    return (
        bar_loads.join(broadcast(watermarks), "load_date")
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("loaded"),
            expr("count_if(trade_date <= watermark) AS missed"),
        )
        .groupBy("ticker")
        .agg(
            F.sum("loaded").alias("n_rows"),
            F.sum("missed").alias("missed_rows"),
            expr("count_if(missed = loaded) AS lost_dates"),
            expr("min(trade_date) FILTER (WHERE missed > 0) AS first_missed_date"),
        )
    )


def find_archive_mismatches(archived_bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Return closes that differ between the archive and the raw table, or are missing from either.

    The archive retains only recent documents, so a stored close is reported as `not_archived` only
    between its ticker's first and last archived dates.
    """
    order_by = ["run_date", "item_no"]
    usable_bars = archived_bars.filter(IS_USABLE_BAR).select(
        *BAR_KEY, *order_by, "close_price"
    )
    archived = deduplicate_by_key(usable_bars, BAR_KEY, order_by).selectExpr(
        *BAR_KEY, "close_price AS archived_close"
    )
    stored = closes.withColumnRenamed("close_price", "stored_close")
    archived_date = "if(archived_close IS NULL, NULL, trade_date)"
    finding_expr = f"""CASE
        WHEN stored_close IS NULL THEN 'not_stored'
        WHEN abs(archived_close - stored_close) > {CLOSE_TOLERANCE} THEN 'differs'
        WHEN archived_close IS NULL
            AND trade_date > min({archived_date}) OVER (PARTITION BY ticker)
            AND trade_date < max({archived_date}) OVER (PARTITION BY ticker) THEN 'not_archived'
        END"""
    return (
        repartition_by_size(
            archived.unionByName(stored, allowMissingColumns=True), "ticker"
        )
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("archived_close", "stored_close")
            )
        )
        .selectExpr(
            *BAR_KEY, f"{finding_expr} AS finding", "archived_close", "stored_close"
        )
        .filter("finding IS NOT NULL")
    )
