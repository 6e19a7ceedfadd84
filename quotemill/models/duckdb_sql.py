"""DuckDB SQL equivalents of this package's queries, used as references in tests."""

from quotemill.sources.duckdb_sql import (
    USABLE_PROFILES,
    USABLE_STATEMENTS,
    round_half_up,
)

MARKET_CAP_TIER = """CASE WHEN market_cap >= 200000 THEN 'Mega Cap' WHEN market_cap >= 10000 THEN 'Large Cap'
    WHEN market_cap >= 2000 THEN 'Mid Cap' WHEN market_cap >= 300 THEN 'Small Cap'
    ELSE 'Micro Cap' END"""

RETURN_PCT = "(close_price - open_price) / nullif(open_price, 0) * 100"


def deduplicate_clause(keys: str, *order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key, sorted descending, nulls last."""
    ordering = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {ordering}) = 1"


def staged_prices_sql(source: str) -> str:
    """Build the SQL for the price staging model over the `source` relation."""
    return f"""
        SELECT ticker, trade_date, {round_half_up("open_price", 2)} AS open_price,
            {round_half_up("high_price", 2)} AS high_price, {round_half_up("low_price", 2)} AS low_price,
            {round_half_up("close_price", 2)} AS close_price, volume,
            {round_half_up("exact_return", 4)} AS daily_return_pct,
            _source AS source_system, _extracted_at AS extracted_at, _loaded_at AS loaded_at
        FROM (SELECT *, {RETURN_PCT} AS exact_return FROM {source} WHERE close_price > 0)"""


def staged_profiles_sql(source: str) -> str:
    """Build the SQL for the profile staging model over the `source` relation."""
    return f"""
        SELECT ticker, company_name, sector, exchange, country, currency, ipo_date,
            {round_half_up("market_cap", 2)} AS market_cap_millions, {MARKET_CAP_TIER} AS market_cap_tier,
            _source AS source_system, _extracted_at AS extracted_at, _loaded_at AS loaded_at
        FROM {source} WHERE ticker IS NOT NULL"""


def fact(
    prices: str = "raw_stock_prices", profiles: str = "raw_company_profiles"
) -> str:
    """Build the SQL for the price fact table from the raw price and profile relations."""
    return f"""
        SELECT bar.ticker, trade_date, sector, market_cap_tier, bar.* EXCLUDE (ticker, trade_date)
        FROM ({staged_prices_sql(prices)}) AS bar
        LEFT JOIN ({staged_profiles_sql(profiles)}) AS company ON bar.ticker = company.ticker"""


STG_STOCK_PRICES = staged_prices_sql("raw_stock_prices")
STG_COMPANY_PROFILES = staged_profiles_sql("raw_company_profiles")
DIM_COMPANY = STG_COMPANY_PROFILES
FCT_STOCK_PRICES = fact()

USABLE_BARS = """(
    FROM raw_stock_prices
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
        AND isfinite(close_price) AND close_price > 0)"""

_BAR_ORDER = (
    "_loaded_at",
    "close_price",
    "volume",
    "open_price",
    "high_price",
    "low_price",
)

BARS = f"""(
    SELECT *, if({RETURN_PCT} BETWEEN -75 AND 75, {RETURN_PCT}, NULL) AS return_pct
    FROM {USABLE_BARS} {deduplicate_clause("ticker, trade_date", *_BAR_ORDER)})"""

CLOSES = f"(SELECT ticker, trade_date, close_price FROM {BARS})"
RETURNS = f"(FROM {BARS} WHERE return_pct IS NOT NULL)"

PROFILES = f"""(
    SELECT ticker, sector, market_cap, {MARKET_CAP_TIER} AS market_cap_tier
    FROM raw_company_profiles WHERE ticker IS NOT NULL
    {deduplicate_clause("ticker", "_loaded_at", "market_cap", "sector")})"""

_SNAPSHOTS = f"""(
    SELECT *, {MARKET_CAP_TIER} AS market_cap_tier
    FROM {USABLE_PROFILES} {deduplicate_clause("ticker, run_date", "response_id")})"""

PROFILE_HISTORY = f"""
    WITH compared AS (
        SELECT *, [company_name, sector, exchange, market_cap_tier] AS tracked,
            tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY run_date)
                AS changed
        FROM {_SNAPSHOTS}),
    numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY ticker ORDER BY run_date) AS version_no
        FROM compared)
    SELECT ticker, min(run_date) AS valid_from,
        lead(min(run_date)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to,
        company_name, sector, exchange, market_cap_tier, count(*) AS n_snapshots
    FROM numbered GROUP BY ticker, version_no, company_name, sector, exchange, market_cap_tier"""

FCT_POINT_IN_TIME = f"""
    SELECT bar.*, run_date AS profile_date, sector, market_cap_tier
    FROM {CLOSES} AS bar
    ASOF LEFT JOIN {_SNAPSHOTS} AS known ON bar.ticker = known.ticker AND trade_date >= run_date"""

TIER_MIGRATIONS = f"""
    SELECT run_date, from_tier, to_tier, count(*) AS n_tickers,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, from_tier) AS share
    FROM (
        SELECT run_date, market_cap_tier AS to_tier,
            lag(market_cap_tier) OVER (PARTITION BY ticker ORDER BY run_date) AS from_tier
        FROM {_SNAPSHOTS} WHERE market_cap IS NOT NULL)
    WHERE from_tier IS NOT NULL GROUP BY run_date, from_tier, to_tier"""

STATEMENT_RESTATEMENTS = f"""
    SELECT ticker, fiscal_date, run_date, lag(run_date) OVER fetches AS prev_run_date,
        revenue, lag(revenue) OVER fetches AS prev_revenue,
        net_income, lag(net_income) OVER fetches AS prev_net_income
    FROM (
        FROM {USABLE_STATEMENTS} WHERE period = 'FY' AND fiscal_date IS NOT NULL
        {deduplicate_clause("ticker, fiscal_date, run_date", "response_id", "item_no")})
    WINDOW fetches AS (PARTITION BY ticker, fiscal_date ORDER BY run_date)
    QUALIFY revenue <> prev_revenue OR net_income <> prev_net_income"""
