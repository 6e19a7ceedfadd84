"""Schemas of the inputs and raw tables, as ordered name-to-SQL-type mappings."""

from collections.abc import Iterable, Mapping

Columns = Mapping[str, str]


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks for use as SQL identifiers."""
    return [f"`{name}`" for name in names]


def to_ddl(columns: Columns) -> str:
    """Render columns as a Spark DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

BAR_VALUE_COLUMNS = {
    "trade_date": "date",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
}

PROFILE_VALUE_COLUMNS = {
    "company_name": "string",
    "sector": "string",
    "exchange": "string",
    "market_cap": "double",
    "country": "string",
    "currency": "string",
    "logo_url": "string",
    "ipo_date": "date",
    "weburl": "string",
}

STATEMENT_VALUE_COLUMNS = {
    "fiscal_date": "date",
    "fiscal_year": "string",
    "period": "string",
    "revenue": "double",
    "gross_profit": "double",
    "operating_income": "double",
    "net_income": "double",
    "eps": "double",
    "ebitda": "double",
}

AUDIT_COLUMNS = {
    "_extracted_at": "timestamp_ntz",
    "_loaded_at": "timestamp_ntz",
    "_source": "string",
}

RAW_STOCK_PRICES = {"ticker": "string", **BAR_VALUE_COLUMNS, **AUDIT_COLUMNS}
RAW_COMPANY_PROFILES = {"ticker": "string", **PROFILE_VALUE_COLUMNS, **AUDIT_COLUMNS}
RAW_FINANCIAL_STATEMENTS = {
    "ticker": "string",
    **STATEMENT_VALUE_COLUMNS,
    **AUDIT_COLUMNS,
}

WATCHLIST = {"sector": "string", "tickers": "array<string>"}

PRICE_FEED = {
    "ticker": "string",
    "bar_time": "timestamp_ntz",
    "bar_open": "double",
    "bar_high": "double",
    "bar_low": "double",
    "bar_close": "double",
    "bar_volume": "double",
}

RESPONSES = {
    "response_id": "bigint",
    "ticker": "string",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

ARCHIVE_OBJECTS = {
    "object_key": "string",
    "modified_at": "timestamp_ntz",
    "body": "string",
}

# Maximum length, in characters, that loads allow for each string column of the raw tables.
LENGTH_LIMITS = {
    "ticker": 10,
    "company_name": 200,
    "sector": 100,
    "exchange": 50,
    "country": 50,
    "currency": 10,
    "logo_url": 500,
    "weburl": 500,
    "fiscal_year": 4,
    "period": 10,
}

# The provider labels that loads write to the `_source` audit column.
PRICE_SOURCE = "yfinance"
PROFILE_SOURCE = "finnhub"
STATEMENT_SOURCE = "fmp"
