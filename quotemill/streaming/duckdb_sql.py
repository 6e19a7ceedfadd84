"""Batch DuckDB queries that compute the expected output of each streaming job for the tests."""

from quotemill.models.duckdb_sql import (
    BARS,
    CLOSES,
    PROFILES,
    RETURN_PCT,
    deduplicate_clause,
    staged_prices_sql,
)
from quotemill.sources.duckdb_sql import (
    ARCHIVED_BARS,
    USABLE_PROFILES,
    USABLE_STATEMENTS,
    WATCHED_TICKERS,
)

STREAM_INCREMENTAL_LOAD = f"""
    SELECT * EXCLUDE (run_date, item_no), run_date FROM {ARCHIVED_BARS}
    WHERE trade_date IS NOT NULL {deduplicate_clause("ticker, trade_date", "run_date", "item_no")}"""

STREAM_PROFILE_UPSERT = f"""
    SELECT * EXCLUDE (response_id, run_date, fetched_at),
        min(fetched_at) OVER (PARTITION BY ticker) AS _extracted_at,
        fetched_at AS _loaded_at, 'finnhub' AS _source
    FROM {USABLE_PROFILES} {deduplicate_clause("ticker", "fetched_at", "response_id")}"""

STREAM_STATEMENT_REPLACE = f"""
    SELECT ticker, row_number() OVER (
            PARTITION BY ticker ORDER BY fiscal_date DESC NULLS LAST, item_no)::INT AS recency,
        * EXCLUDE (response_id, item_no, ticker, run_date, fetched_at), fetched_at
    FROM (
        FROM {USABLE_STATEMENTS}
        QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1)
    QUALIFY recency <= 5"""

STREAM_FCT_MERGE = f"""
    SELECT ticker, trade_date, sector, market_cap_tier, open_price, high_price, low_price,
        close_price, volume, daily_return_pct, loaded_at
    FROM ({staged_prices_sql(BARS)}) LEFT JOIN {PROFILES} USING (ticker)"""

STREAM_WEEKLY_CLOSES = f"""
    SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start, count(*)::INT AS n_days,
        arg_min(close_price, trade_date) AS first_close,
        arg_max(close_price, trade_date) AS last_close,
        max(close_price) AS high_close, min(close_price) AS low_close
    FROM {CLOSES} GROUP BY ticker, week_start"""

STREAM_LATEST_QUOTES = f"""
    SELECT *, lag(trade_date) OVER days AS prev_date, lag(close_price) OVER days AS prev_close,
        100 * (close_price / prev_close - 1) AS change_pct
    FROM {CLOSES} WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
    {deduplicate_clause("ticker", "trade_date")}"""

STREAM_QUALITY_MONITOR = f"""
    SELECT _loaded_at::DATE AS load_date, count(*) AS n_rows,
        count(*) FILTER (ticker IS NULL OR trade_date IS NULL) AS null_keys,
        count(ticker) FILTER (ticker NOT IN {WATCHED_TICKERS}) AS unwatched,
        count(*) FILTER (NOT good_close) AS bad_closes,
        count(*) FILTER (volume IS NULL OR volume <= 0) AS bad_volumes,
        count(*) FILTER (good_close AND coalesce({RETURN_PCT} NOT BETWEEN -75 AND 75, true))
            AS bad_returns
    FROM (
        SELECT *, coalesce(isfinite(close_price) AND close_price > 0, false) AS good_close
        FROM raw_stock_prices)
    GROUP BY load_date"""

STREAM_FETCH_HEALTH = """
    SELECT provider, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start,
        count(*) AS n_responses, count(*) FILTER (http_status = 200) AS n_ok,
        count(*) FILTER (http_status = 429) AS n_throttled,
        count(*) FILTER (http_status IN (401, 403, 404)) AS n_refused,
        count(*) FILTER (http_status IS NULL) AS n_timeouts,
        n_responses - n_ok - n_throttled - n_refused - n_timeouts AS n_other,
        n_ok < 0.8 * n_responses AS degraded
    FROM (
        SELECT 'profiles' AS provider, * FROM profile_responses
        UNION ALL SELECT 'statements', * FROM statement_responses)
    GROUP BY provider, window_start"""
