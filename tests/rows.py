"""Builders for small test inputs. All companies and values are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.run import Run
from quotemill.sources.providers import RecordedPriceFeed, RecordedProvider

NAN, INF = float("nan"), float("inf")
RUN = Run(date(2026, 3, 10))
RUN_AT = datetime(2026, 3, 10, 19)
EARLIER_RUN_AT = datetime(2026, 3, 3, 19)


def march(day: int) -> date:
    """Return the given day of March 2026; zero and negative days fall in earlier months."""
    return date(2026, 3, 1) + timedelta(day - 1)


def make_df(
    columns: schemas.Columns | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples; missing dict keys become nulls."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else schemas.to_ddl(columns)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, for comparison with `Counter([...])`."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


def collect_by_key(rows: DataFrame, key: str = "ticker") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    collected = rows.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}


def _audit_columns(source: str, loaded: datetime | None) -> dict:
    return {"_extracted_at": loaded, "_loaded_at": loaded, "_source": source}


def bar(ticker, trade_date, close=10.0, loaded=EARLIER_RUN_AT, **overrides) -> dict:
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    row = {"ticker": ticker, "trade_date": trade_date, **prices, "volume": 100}
    return {**row, **_audit_columns("yfinance", loaded), **overrides}


def profile(
    ticker, sector="Software", cap=5000.0, loaded=EARLIER_RUN_AT, **overrides
) -> dict:
    row = {
        "ticker": ticker,
        "company_name": f"{ticker} Ltd",
        "sector": sector,
        "market_cap": cap,
    }
    return {**row, **_audit_columns("finnhub", loaded), **overrides}


def statement(ticker, year, loaded=EARLIER_RUN_AT, **overrides) -> dict:
    row = {
        "ticker": ticker,
        "fiscal_date": date(year, 12, 31),
        "period": "FY",
        "revenue": 100.0,
    }
    return {
        **row,
        "fiscal_year": str(year),
        **_audit_columns("fmp", loaded),
        **overrides,
    }


def feed_bar(ticker, trade_date, close=10.0, **overrides) -> dict:
    prices = dict.fromkeys(("bar_open", "bar_high", "bar_low", "bar_close"), close)
    row = {"ticker": ticker, "bar_time": datetime.combine(trade_date, time()), **prices}
    return {**row, "bar_volume": 100.0, **overrides}


def answers(
    *attempts: tuple, run_date: date = RUN.run_date, first_id: int = 1
) -> list[dict]:
    """Build response rows in order from (ticker, status, body), JSON-encoding non-text bodies."""
    return [
        {
            "response_id": response_id,
            "ticker": ticker,
            "run_date": run_date,
            "fetched_at": datetime.combine(run_date, time(19))
            + timedelta(seconds=response_id),
            "http_status": status,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for response_id, (ticker, status, body) in enumerate(attempts, first_id)
    ]


def document(key: str, content, modified_at: datetime = EARLIER_RUN_AT) -> dict:
    body = (
        content
        if isinstance(content, str)
        else json.dumps(content, indent=2, default=str)
    )
    return {"object_key": key, "modified_at": modified_at, "body": body}


def bars(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_STOCK_PRICES, rows)


def profiles(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_COMPANY_PROFILES, rows)


def statements(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_FINANCIAL_STATEMENTS, rows)


def tickers(*symbols: str) -> DataFrame:
    return make_df("ticker string", [(symbol,) for symbol in symbols])


def feed(*rows: dict) -> RecordedPriceFeed:
    return RecordedPriceFeed(make_df(schemas.PRICE_FEED, rows))


def provider(*attempts: tuple) -> RecordedProvider:
    return RecordedProvider(make_df(schemas.RESPONSES, answers(*attempts)))


def make_returns_df(
    series: Mapping[str, Iterable[float]], start: date = date(2025, 1, 1)
) -> DataFrame:
    """Build a DataFrame of valid returns on consecutive days from `start`, omitting NaN days."""
    rows = [
        (ticker, start + timedelta(day), 10.0, 100, float(value))
        for ticker, values in series.items()
        for day, value in enumerate(values)
        if value == value
    ]
    schema = "ticker string, trade_date date, close_price double, volume bigint, return_pct double"
    return make_df(schema, rows)
