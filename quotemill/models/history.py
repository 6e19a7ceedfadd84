"""History lost to overwriting loads, reconstructed from the provider response log.

Responses are first deduplicated per ticker and run date, which bounds every window partition here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from quotemill.functions.market import market_cap_tier
from quotemill.operators.joins import asof_join
from quotemill.operators.timeseries import ticker_date_window
from quotemill.operators.versions import deduplicate_by_key
from quotemill.sources.payloads import PROFILE_PAYLOAD, STATEMENT_PAYLOAD
from quotemill.warehouse.layout import ticker_table

TRACKED_COLUMNS = ("company_name", "sector", "exchange", "market_cap_tier")

DIM_COMPANY_HISTORY = ticker_table(
    "marts",
    "dim_company_history",
    {
        "ticker": "string",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "n_snapshots": "bigint",
    },
)


def build_profile_snapshots(responses: DataFrame) -> DataFrame:
    """Return the latest usable profile per ticker and run date, with its market cap tier."""
    profiles = PROFILE_PAYLOAD.items(responses).select(
        "ticker",
        "run_date",
        "response_id",
        "company_name",
        "sector",
        "exchange",
        "market_cap",
    )
    return deduplicate_by_key(
        profiles, ["ticker", "run_date"], ["response_id"]
    ).withColumn("market_cap_tier", expr(market_cap_tier("market_cap")))


def build_profile_scd2(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table: one version per `TRACKED_COLUMNS` change, valid until the next."""
    run_window = ticker_date_window("run_date")
    tracked = struct(*TRACKED_COLUMNS)
    version_starts = snapshots.withColumns(
        {
            "opens_version": ~lag(tracked).over(run_window).eqNullSafe(tracked),
            "snapshot_no": row_number().over(run_window),
            "past_last_no": count("*").over(Window.partitionBy("ticker")) + 1,
        }
    ).filter("opens_version")
    next_version_start = coalesce(lead("snapshot_no").over(run_window), "past_last_no")
    return version_starts.select(
        "ticker",
        col("run_date").alias("valid_from"),
        lead("run_date").over(run_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (next_version_start - col("snapshot_no")).alias("n_snapshots"),
    )


def build_point_in_time_closes(closes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each close to the sector and tier known as of its date, avoiding look-ahead bias."""
    profiles = snapshots.selectExpr(
        "ticker", "run_date AS profile_date", "sector", "market_cap_tier"
    )
    return asof_join(
        closes, profiles, "ticker", "trade_date", "profile_date", same_day=True
    )


def count_tier_migrations(snapshots: DataFrame) -> DataFrame:
    """Count companies per run date and tier transition, with their share of the source tier."""
    transitions = (
        snapshots.filter("market_cap IS NOT NULL")
        .select(
            "run_date",
            lag("market_cap_tier")
            .over(ticker_date_window("run_date"))
            .alias("from_tier"),
            col("market_cap_tier").alias("to_tier"),
        )
        .filter("from_tier IS NOT NULL")
    )
    from_tier_total = F.sum("n_tickers").over(
        Window.partitionBy("run_date", "from_tier")
    )
    return (
        transitions.groupBy("run_date", "from_tier", "to_tier")
        .agg(count("*").alias("n_tickers"))
        .withColumn("share", col("n_tickers") / from_tier_total)
    )


def find_restatements(responses: DataFrame) -> DataFrame:
    """Find annual statements whose revenue or net income differs from the previous fetch."""
    keys = ["ticker", "fiscal_date", "run_date"]
    order_by = ["response_id", "item_no"]
    annual = STATEMENT_PAYLOAD.items(responses).filter(
        "period = 'FY' AND fiscal_date IS NOT NULL"
    )
    deduped = deduplicate_by_key(
        annual.select(*keys, *order_by, "revenue", "net_income"), keys, order_by
    )
    fetch_window = Window.partitionBy("ticker", "fiscal_date").orderBy("run_date")
    comparison_cols = [
        column
        for name in ("run_date", "revenue", "net_income")
        for column in (col(name), lag(name).over(fetch_window).alias(f"prev_{name}"))
    ]
    return deduped.select("ticker", "fiscal_date", *comparison_cols).filter(
        "revenue != prev_revenue OR net_income != prev_net_income"
    )
