"""DuckDB SQL equivalents of this package's queries, used as reference implementations in tests."""

from quotemill.models.duckdb_sql import (
    BARS,
    CLOSES,
    USABLE_BARS,
    fact,
    deduplicate_clause,
    staged_prices_sql,
    staged_profiles_sql,
)
from quotemill.sources.duckdb_sql import ARCHIVED_BARS, WATCHED_TICKERS

_REQUIRED_COLUMNS = {
    "stg_stock_prices": "ticker trade_date close_price volume daily_return_pct",
    "stg_company_profiles": "ticker company_name market_cap_tier",
    "dim_company": "ticker company_name sector market_cap_tier",
    "fct_stock_prices": "ticker trade_date close_price daily_return_pct sector market_cap_tier",
}
_NOT_NULL_TESTS = [
    (model, column)
    for model, names in _REQUIRED_COLUMNS.items()
    for column in names.split()
]

_COMPANY_MODELS = ("stg_company_profiles", "dim_company")
_TIERS = "('Mega Cap', 'Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap')"
_ACCEPTED_VALUES_TESTS = [
    ("stg_stock_prices", "ticker", WATCHED_TICKERS),
    *((model, "market_cap_tier", _TIERS) for model in _COMPANY_MODELS),
]

_FACT_RULES = [
    ("close_positive", "positive", "close_price", "close_price <= 0"),
    ("volume_positive", "positive", "volume", "volume <= 0"),
    (
        "return_within_bounds",
        "within_bounds",
        "daily_return_pct",
        "abs(daily_return_pct) > 75",
    ),
]

_UNION = "\n    UNION ALL "


def models(
    prices: str = "raw_stock_prices", profiles: str = "raw_company_profiles"
) -> str:
    """Return a WITH clause that defines the four models as CTEs."""
    return f"""
        WITH stg_stock_prices AS ({staged_prices_sql(prices)}),
        stg_company_profiles AS ({staged_profiles_sql(profiles)}),
        dim_company AS (FROM stg_company_profiles),
        fct_stock_prices AS ({fact(prices, profiles)})
    """


def _duplicate_tickers_sql(model: str) -> str:
    return f"""SELECT '{model}' AS model, ticker, count(*) AS n_records
        FROM {model} GROUP BY ticker HAVING count(*) > 1"""


def _invalid_values_sql(model: str, column: str, accepted: str) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, {column} AS bad_value,
            count(*) AS n_records
        FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN {accepted} GROUP BY {column}"""


_VIOLATIONS = [
    *(
        (m, "not_null", column, f"FROM {m} WHERE {column} IS NULL")
        for m, column in _NOT_NULL_TESTS
    ),
    *((m, "unique", "ticker", _duplicate_tickers_sql(m)) for m in _COMPANY_MODELS),
    *(
        (m, "accepted_values", c, _invalid_values_sql(m, c, accepted))
        for m, c, accepted in _ACCEPTED_VALUES_TESTS
    ),
    *(
        (
            "fct_stock_prices",
            test,
            column,
            f"FROM fct_stock_prices WHERE {violation_expr}",
        )
        for _, test, column, violation_expr in _FACT_RULES
    ),
]

FAILURE_COUNTS = _UNION.join(
    f"""SELECT '{model}' AS model, '{test}' AS test, '{column}' AS column_name,
        count(*) AS failures, count(*) = 0 AS passed FROM ({violations})"""
    for model, test, column, violations in _VIOLATIONS
)

DQ_REPORT = models() + FAILURE_COUNTS

DQ_NOT_NULL = models() + _UNION.join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, ticker,
        {"NULL::DATE" if model in _COMPANY_MODELS else "trade_date"} AS trade_date
    FROM {model} WHERE {column} IS NULL""" for model, column in _NOT_NULL_TESTS
)

DQ_UNIQUE = models() + _UNION.join(map(_duplicate_tickers_sql, _COMPANY_MODELS))

DQ_ACCEPTED_VALUES = models() + _UNION.join(
    _invalid_values_sql(*test) for test in _ACCEPTED_VALUES_TESTS
)

DQ_FACT_RULES = models() + _UNION.join(
    f"""SELECT '{name}' AS rule_name, ticker, trade_date, close_price, volume, daily_return_pct
    FROM fct_stock_prices WHERE {violation_expr}"""
    for name, _, _, violation_expr in _FACT_RULES
)

DQ_REPEATED_BARS = """
    SELECT ticker, trade_date, count(*) AS n_rows,
        count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS n_versions,
        min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
    FROM raw_stock_prices WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ticker, trade_date HAVING count(*) > 1"""

DQ_BAR_CONSISTENCY = """
    SELECT ticker, trade_date, CASE
        WHEN NOT coalesce(isfinite(open_price) AND isfinite(high_price)
            AND isfinite(low_price) AND isfinite(close_price), false) THEN 'missing_price'
        WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            THEN 'not_positive'
        WHEN high_price < low_price THEN 'high_below_low'
        WHEN open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price THEN 'outside_range'
        END AS fault, open_price, high_price, low_price, close_price
    FROM raw_stock_prices WHERE fault IS NOT NULL"""

UNIVERSE_COVERAGE = f"""
    WITH prices AS (
        SELECT ticker, count(*) AS n, max(trade_date) AS last_trade_date
        FROM raw_stock_prices GROUP BY ticker),
    profiles AS (SELECT ticker, count(*) AS n FROM raw_company_profiles GROUP BY ticker),
    statements AS (
        SELECT ticker, count(*) AS n, max(fiscal_date) AS last_fiscal_date
        FROM raw_financial_statements GROUP BY ticker),
    dates AS (SELECT DISTINCT trade_date FROM raw_stock_prices)
    SELECT ticker, ticker IN {WATCHED_TICKERS} AS watched, coalesce(prices.n, 0) AS price_rows,
        coalesce(profiles.n, 0) AS profile_rows, coalesce(statements.n, 0) AS statement_rows,
        last_trade_date, last_fiscal_date,
        if(last_trade_date IS NULL, NULL,
            (SELECT count(*) FROM dates WHERE trade_date > last_trade_date)) AS days_behind
    FROM {WATCHED_TICKERS} FULL JOIN prices USING (ticker) FULL JOIN profiles USING (ticker)
        FULL JOIN statements USING (ticker)
    WHERE ticker IS NOT NULL"""

SOURCE_FRESHNESS = """
    SELECT table_name, _source AS source_system, count(*) AS n_rows, max(day) AS high_watermark,
        max(_loaded_at) AS last_loaded_at,
        (DATE '2026-03-10' - last_loaded_at::DATE)::INT AS days_since_load
    FROM (
        SELECT 'raw_stock_prices' AS table_name, _source, _loaded_at, trade_date AS day
            FROM raw_stock_prices
        UNION ALL SELECT 'raw_company_profiles', _source, _loaded_at, NULL FROM raw_company_profiles
        UNION ALL SELECT 'raw_financial_statements', _source, _loaded_at, fiscal_date
            FROM raw_financial_statements)
    GROUP BY table_name, _source"""

UNADJUSTED_SPLITS = f"""
    WITH steps AS (
        SELECT *, lag(close_price) OVER days AS previous_close,
            if(isfinite(open_price) AND open_price > 0, previous_close / open_price, NULL) AS step,
            lag(close_price, 2) OVER days / lead(close_price) OVER days AS wider_step,
            exp(avg(shares) OVER (days ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
                - avg(shares) OVER (days ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) AS traded
        FROM (SELECT *, ln(if(volume > 0, volume, NULL)) AS shares FROM {BARS})
        WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)),
    sized AS (
        SELECT *, exp(abs(ln(step))) AS size, round(size) AS whole, round(2 * size) / 2 AS half,
            CASE WHEN whole >= 2 AND size / whole BETWEEN 0.9 AND 1.1 THEN whole
                WHEN half IN (1.5, 2.5) AND size / half BETWEEN 0.97 AND 1.03
                    AND if(step > 1, traded, 1 / traded) > 1.05 THEN half END AS ratio
        FROM steps)
    SELECT ticker, trade_date, previous_close, open_price,
        if(step > 1, ratio, 1 / ratio) AS shares_per_old
    FROM sized
    WHERE ratio IS NOT NULL AND wider_step > step / sqrt(size) AND wider_step < step * sqrt(size)"""

LOAD_AUDIT = """
    SELECT _loaded_at::DATE AS load_date, _source AS source_system, count(*) AS n_rows,
        count(DISTINCT ticker) AS n_tickers, count(*) FILTER (delay > 4) AS late_rows,
        max(delay)::INT AS max_delay_days,
        count(*) FILTER (ticker IS NOT NULL AND trade_date IS NOT NULL AND _loaded_at > first_load)
            AS reloaded_rows
    FROM (
        SELECT *, _loaded_at::DATE - trade_date AS delay,
            min(_loaded_at) OVER (PARTITION BY ticker, trade_date) AS first_load
        FROM raw_stock_prices)
    GROUP BY load_date, source_system"""

MISSING_BAR_RANGES = f"""
    WITH present AS (SELECT DISTINCT ticker, trade_date FROM {USABLE_BARS}),
    steps AS (
        SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
        FROM present)
    SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
    FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM present)
        ON day > trade_date AND day < next_date
    GROUP BY ticker, trade_date"""

FCT_DRIFT_AUDIT = """
    SELECT ticker, count(*) AS n_rows, count(*) FILTER (NOT taken) AS missed_rows,
        count(DISTINCT trade_date) - count(DISTINCT trade_date) FILTER (taken) AS lost_dates,
        min(trade_date) FILTER (NOT taken) AS first_missed_date
    FROM (
        SELECT *, coalesce(trade_date > max(trade_date) OVER (
            ORDER BY _loaded_at::DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), true) AS taken
        FROM raw_stock_prices
        WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND _loaded_at IS NOT NULL
            AND close_price > 0)
    GROUP BY ticker"""

RECONCILE_ARCHIVE = f"""
    WITH archived AS (
        SELECT ticker, trade_date, close_price AS archived_close FROM {ARCHIVED_BARS}
        WHERE trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
        {deduplicate_clause("ticker, trade_date", "run_date", "item_no")}),
    spans AS (
        SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM archived GROUP BY ticker)
    SELECT ticker, trade_date, CASE
        WHEN close_price IS NULL THEN 'not_stored'
        WHEN archived_close IS NULL THEN 'not_archived'
        WHEN abs(archived_close - close_price) > 1.5e-6 THEN 'differs' END AS finding,
        archived_close, close_price AS stored_close
    FROM archived FULL JOIN {CLOSES} USING (ticker, trade_date) JOIN spans USING (ticker)
    WHERE finding IS NOT NULL AND trade_date BETWEEN first_date AND last_date"""
