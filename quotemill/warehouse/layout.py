"""Table specifications, partitioning helpers and table definitions shared across jobs.

Time series are partitioned by month, so a daily load touches one partition. Tables keyed by ticker
are partitioned by ticker hash bucket, which avoids a directory per ticker while still allowing
partition pruning for reads and small batches.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year

from quotemill import schemas
from quotemill.functions.text import date_literal

DEFAULT_TICKER_BUCKETS = 8

PARQUET_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class TableSpec:
    """Schema, partitioning and write settings for a warehouse table.

    `partition_by` maps each partition column to a SQL expression, which must return a non-null int
    unless it simply names one of `columns`. Derived partition columns are hidden from readers.
    In these expressions, `{ticker_buckets}` is replaced by the table's bucket count at creation.
    `defaults` holds SQL expressions for columns that a write may omit. With `track_size`, every
    write updates the catalog's size statistics, so views and plain SQL can broadcast the table too.
    Disabling `rebalance` skips the shuffle on write, which suits data that was just shuffled.
    `generated` holds SQL expressions for stored columns derived from other columns. They are
    computed after each write's final shuffle, so they add no shuffle data.
    """

    layer: str
    name: str
    columns: schemas.Columns
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    track_size: bool = False
    rebalance: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def month_of(column: str) -> str:
    """Return a SQL expression for a date's month as a yyyymm integer, or 0 if the date is null."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def year_of(column: str) -> str:
    """Return a SQL expression for a date's year, or 0 if the date is null."""
    return f"coalesce(year({column}), 0)"


def bucket_of(ticker_expr: str) -> str:
    """Return the SQL partition expression for a ticker's hash bucket."""
    return f"int(pmod(xxhash64({ticker_expr}), {{ticker_buckets}}))"


TRADE_MONTH_PARTITION = {"trade_month": month_of("trade_date")}
TICKER_BUCKET_PARTITION = {"ticker_bucket": bucket_of("ticker")}
RUN_DATE_PARTITION = {"run_date": "run_date"}

BAR_KEY = ("ticker", "trade_date")


def filter_traded_since(df: DataFrame, start: date | Column) -> DataFrame:
    """Filter to `trade_date >= start`, pruning older partitions if `trade_month` is present."""
    start = date_literal(start) if isinstance(start, date) else start
    if "trade_month" in df.columns:
        df = df.filter(col("trade_month") >= year(start) * 100 + month(start))
    return df.filter(col("trade_date") >= start)


def bar_table(layer: str, name: str, columns: schemas.Columns, **kwargs) -> TableSpec:
    """Define a table with one row per ticker and trade date, partitioned by month."""
    return TableSpec(layer, name, columns, TRADE_MONTH_PARTITION, BAR_KEY, **kwargs)


def bucketed_bar_table(
    layer: str, name: str, columns: schemas.Columns, **kwargs
) -> TableSpec:
    """Define a bar table for frequent corrections; each rewrites one ticker bucket of a month."""
    partition_by = {**TRADE_MONTH_PARTITION, **TICKER_BUCKET_PARTITION}
    return TableSpec(layer, name, columns, partition_by, BAR_KEY, **kwargs)


def ticker_table(
    layer: str, name: str, columns: schemas.Columns, **kwargs
) -> TableSpec:
    """Define a table with one or a few rows per ticker, partitioned by ticker bucket."""
    return TableSpec(
        layer, name, columns, TICKER_BUCKET_PARTITION, ("ticker",), **kwargs
    )


def _audit_defaults(source: str) -> dict[str, str]:
    now = "localtimestamp()"
    return {"_extracted_at": now, "_loaded_at": now, "_source": f"'{source}'"}


RAW_STOCK_PRICES = bar_table(
    "raw",
    "raw_stock_prices",
    schemas.RAW_STOCK_PRICES,
    defaults=_audit_defaults(schemas.PRICE_SOURCE),
)
RAW_COMPANY_PROFILES = ticker_table(
    "raw",
    "raw_company_profiles",
    schemas.RAW_COMPANY_PROFILES,
    defaults=_audit_defaults(schemas.PROFILE_SOURCE),
    track_size=True,
)
RAW_FINANCIAL_STATEMENTS = ticker_table(
    "raw",
    "raw_financial_statements",
    schemas.RAW_FINANCIAL_STATEMENTS,
    defaults=_audit_defaults(schemas.STATEMENT_SOURCE),
)
RAW_TABLES = {
    spec.name: spec
    for spec in (RAW_STOCK_PRICES, RAW_COMPANY_PROFILES, RAW_FINANCIAL_STATEMENTS)
}

_LINEAGE_COLUMNS = {
    "source_system": "string",
    "extracted_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

DIM_COMPANY = ticker_table(
    "marts",
    "dim_company",
    {
        "ticker": "string",
        "company_name": "string",
        "sector": "string",
        "exchange": "string",
        "country": "string",
        "currency": "string",
        "ipo_date": "date",
        "market_cap_millions": "double",
        "market_cap_tier": "string",
        **_LINEAGE_COLUMNS,
    },
    track_size=True,
)
FCT_STOCK_PRICES = bar_table(
    "marts",
    "fct_stock_prices",
    {
        "ticker": "string",
        "trade_date": "date",
        "sector": "string",
        "market_cap_tier": "string",
        **dict.fromkeys(schemas.PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "daily_return_pct": "double",
        **_LINEAGE_COLUMNS,
    },
)
