"""DuckDB reference queries for the expected output of this package's jobs, used in tests."""

from quotemill.models.duckdb_sql import BARS, CLOSES, USABLE_BARS, fact
from quotemill.quality.duckdb_sql import FAILURE_COUNTS, MISSING_BAR_RANGES, models
from quotemill.sources.duckdb_sql import (
    ARCHIVED_BARS,
    ARCHIVED_PROFILES,
    ARCHIVED_STATEMENTS,
    FETCH_PROFILES,
    NORMALIZE_PRICES,
    FINAL_STATEMENT_RESPONSES,
    STATEMENT_FIELDS,
    TICKER_UNIVERSE,
    WATCHED_TICKERS,
    select_documents,
    unnest_items,
)

RUN_DATE = "DATE '2026-03-10'"
RUN_TIME = "TIMESTAMP '2026-03-10 19:00:00'"


def _audit_columns_sql(source: str) -> str:
    return (
        f"{RUN_TIME} AS _extracted_at, {RUN_TIME} AS _loaded_at, '{source}' AS _source"
    )


def _resume_date_sql(table: str, run_date: str = RUN_DATE) -> str:
    return f"(SELECT coalesce(max(trade_date) + 1, {run_date} - 730) FROM {table})"


def _price_batch_sql(start: str) -> str:
    return f"""
        SELECT * EXCLUDE (reason), {_audit_columns_sql("yfinance")} FROM ({NORMALIZE_PRICES}) AS bar
        WHERE ticker IN {WATCHED_TICKERS} AND reason IS NULL
            AND trade_date >= {start} AND trade_date < {RUN_DATE}"""


LOAD_WINDOWS = f"""
    SELECT ticker, watch_sector, last_trade_date,
        coalesce(last_trade_date + 1, {RUN_DATE} - 730) AS own_start, shared_start,
        {RUN_DATE} AS window_end, greatest(shared_start - own_start, 0)::INT AS days_uncovered
    FROM (SELECT *, {_resume_date_sql("raw_stock_prices")} AS shared_start FROM ({TICKER_UNIVERSE}))
    LEFT JOIN (SELECT ticker, max(trade_date) AS last_trade_date FROM raw_stock_prices GROUP BY 1)
        USING (ticker)"""

FETCH_PRICES = f"""
    SELECT ticker, window_start, {RUN_DATE} AS window_end, * EXCLUDE (ticker, window_start)
    FROM (SELECT *, {_resume_date_sql("raw_stock_prices")} AS window_start FROM ({NORMALIZE_PRICES}))
    WHERE ticker IN {WATCHED_TICKERS} AND trade_date >= window_start AND trade_date < window_end"""

FIRST_LOAD_REPORT = f"""
    SELECT 'stock_prices' AS dataset, ticker,
        CASE count(trade_date) WHEN 0 THEN 'empty' WHEN count(reason) THEN 'rejected'
            ELSE 'loaded' END AS status,
        min(reason) AS reason, count(trade_date) - count(reason) AS rows_loaded,
        count(reason) AS rows_rejected, DATE '2024-03-10' AS window_start,
        {RUN_DATE} AS window_end, {RUN_DATE} AS run_date
    FROM {WATCHED_TICKERS} LEFT JOIN (
        FROM ({NORMALIZE_PRICES}) WHERE trade_date >= DATE '2024-03-10' AND trade_date < {RUN_DATE})
        USING (ticker)
    GROUP BY ticker"""

INGEST_PRICES = f"FROM raw_stock_prices UNION ALL {_price_batch_sql(_resume_date_sql('raw_stock_prices'))}"

INGEST_PRICES_FIRST_LOAD = _price_batch_sql("DATE '2024-03-10'")

CATCH_UP_PRICES = _price_batch_sql(
    _resume_date_sql("raw_stock_prices WHERE ticker = bar.ticker")
)

BACKFILL_PRICES = f"""
    WITH batch AS ({_price_batch_sql("DATE '2026-02-02'")})
    FROM raw_stock_prices
    WHERE (ticker IN (SELECT ticker FROM batch) AND trade_date >= DATE '2026-02-02') IS NOT TRUE
    UNION ALL FROM batch"""


def _scheduled_run_sql(run_no: int, iso_date: str) -> str:
    run_date = f"DATE '{iso_date}'"
    start = _resume_date_sql(f"table_{run_no - 1}", f"DATE '{iso_date}'")
    return f"""
        batch_{run_no} AS MATERIALIZED (
            FROM offered WHERE trade_date >= {start} AND trade_date < {run_date}),
        table_{run_no} AS MATERIALIZED (
            FROM table_{run_no - 1}
            UNION ALL SELECT trade_date FROM batch_{run_no} WHERE reason IS NULL),
        run_{run_no} AS (
            SELECT {run_no} AS run_no, {run_date} AS run_date, {start} AS window_start,
                count(DISTINCT ticker) FILTER (reason IS NULL) AS tickers_loaded,
                count(*) FILTER (reason IS NULL) AS rows_loaded, count(reason) AS rows_rejected,
                (SELECT count(*) FROM table_{run_no}) AS table_rows
            FROM batch_{run_no})"""


_SCHEDULE = {
    1: "2026-03-04",
    2: "2026-03-05",
    3: "2026-03-09",
    4: "2026-03-10",
    5: "2026-03-10",
}

SCHEDULED_PRICE_RUNS = f"""
    WITH offered AS (FROM ({NORMALIZE_PRICES}) WHERE ticker IN {WATCHED_TICKERS}),
    table_0 AS (SELECT trade_date FROM raw_stock_prices),
    {",".join(_scheduled_run_sql(*run) for run in _SCHEDULE.items())}
    {" UNION ALL ".join(f"FROM run_{run_no}" for run_no in _SCHEDULE)}"""

INGEST_PROFILES = f"""
    WITH batch AS (
        SELECT * EXCLUDE (run_date, outcome, attempts) FROM ({FETCH_PROFILES})
        WHERE run_date = {RUN_DATE} AND outcome = 'ok' AND ticker IN {WATCHED_TICKERS}
            AND (length(ticker) > 10 OR length(company_name) > 200 OR length(sector) > 100
                OR length(exchange) > 50 OR length(country) > 50 OR length(currency) > 10
                OR length(logo_url) > 500 OR length(weburl) > 500) IS NOT TRUE)
    SELECT * FROM raw_company_profiles ANTI JOIN batch USING (ticker)
    UNION ALL SELECT batch.*, _extracted_at, {RUN_TIME}, _source
        FROM batch JOIN raw_company_profiles USING (ticker)
    UNION ALL SELECT *, {_audit_columns_sql("finnhub")}
        FROM batch ANTI JOIN raw_company_profiles USING (ticker)"""

INGEST_FINANCIALS = f"""
    WITH kept AS (
        SELECT ticker, {STATEMENT_FIELDS}, {_audit_columns_sql("fmp")} FROM {unnest_items(FINAL_STATEMENT_RESPONSES)}
        WHERE run_date = {RUN_DATE} AND outcome = 'ok' AND ticker IN {WATCHED_TICKERS}
        QUALIFY row_number() OVER (
            PARTITION BY ticker ORDER BY fiscal_date DESC NULLS LAST, item_no) <= 5),
    batch AS (
        FROM kept WHERE ticker NOT IN (
            SELECT ticker FROM kept
            WHERE length(ticker) > 10 OR length(fiscal_year) > 4 OR length(period) > 10))
    SELECT * FROM raw_financial_statements ANTI JOIN batch USING (ticker)
    UNION ALL FROM batch"""


def _incremental_append_sql(existing_sql: str, incoming_sql: str) -> str:
    """Return SQL that appends incoming rows dated after the existing fact's latest trade date.

    If the existing fact has no trade dates, the query returns only the incoming rows.
    """
    return f"""
        WITH stored AS ({existing_sql}), latest AS (SELECT max(trade_date) FROM stored)
        FROM stored WHERE (FROM latest) IS NOT NULL
        UNION ALL FROM ({incoming_sql}) WHERE (FROM latest) IS NULL OR trade_date > (FROM latest)"""


DAILY_RUN = _incremental_append_sql(
    fact(), fact(f"({INGEST_PRICES})", f"({INGEST_PROFILES})")
)

_FIRST_BUILD = fact("(FROM raw_stock_prices WHERE _loaded_at < TIMESTAMP '2026-02-01')")

FCT_INCREMENTAL = _incremental_append_sql(_FIRST_BUILD, fact())

FCT_LOOKBACK_MERGE = f"""
    WITH stored AS ({_FIRST_BUILD}),
    batch AS (
        FROM ({fact()}) WHERE ticker IS NOT NULL
            AND trade_date > (SELECT coalesce(max(trade_date) - 7, '-infinity') FROM stored))
    SELECT * FROM stored ANTI JOIN batch USING (ticker, trade_date)
    UNION ALL FROM batch"""

_SYNCED_COLUMNS = "* EXCLUDE (extracted_at) REPLACE (volume::DOUBLE AS volume)"

FCT_SYNC_SCHEMA = _incremental_append_sql(
    f"SELECT {_SYNCED_COLUMNS}, NULL::DOUBLE AS traded_value FROM ({_FIRST_BUILD})",
    f"SELECT {_SYNCED_COLUMNS}, close_price * volume AS traded_value FROM ({fact()})",
)


def _build_results_sql(prices: str, profiles: str) -> str:
    return f"""
        {models(prices, profiles)},
        tests AS ({FAILURE_COUNTS}),
        built AS (
            SELECT 'stg_stock_prices' AS model, true AS is_built, count(*) AS n
                FROM stg_stock_prices
            UNION ALL SELECT 'stg_company_profiles', true, count(*) FROM stg_company_profiles
            UNION ALL SELECT 'dim_company',
                (SELECT bool_and(passed) FROM tests WHERE model = 'stg_company_profiles'), count(*)
                FROM dim_company
            UNION ALL SELECT 'fct_stock_prices',
                (SELECT bool_and(passed) FROM tests WHERE model LIKE 'stg%'), count(*)
                FROM fct_stock_prices)
        SELECT model AS node, if(is_built, 'built', 'skipped') AS status, if(is_built, n, NULL) AS n
            FROM built
        UNION ALL SELECT concat_ws('.', model, column_name, test),
            if(is_built, if(passed, 'pass', 'fail'), 'skipped'), if(is_built, failures, NULL)
            FROM tests JOIN built USING (model)"""


BUILD_MODELS = _build_results_sql("raw_stock_prices", "raw_company_profiles")

_IS_INVALID_PRICE = f"""coalesce(close_price > 0 AND (ticker IS NULL OR ticker NOT IN {WATCHED_TICKERS}
    OR trade_date IS NULL OR volume IS NULL OR coalesce(open_price, 0) = 0), false)"""

_IS_INVALID_PROFILE = """coalesce(ticker IS NOT NULL AND (company_name IS NULL OR ticker IN (
    SELECT ticker FROM raw_company_profiles GROUP BY ticker HAVING count(*) > 1)), false)"""

_VALID_ROWS_BUILD = _build_results_sql(
    f"(FROM raw_stock_prices WHERE NOT {_IS_INVALID_PRICE})",
    f"(FROM raw_company_profiles WHERE NOT {_IS_INVALID_PROFILE})",
)

BUILD_MODELS_QUARANTINED = f"""
    {_VALID_ROWS_BUILD}
    UNION ALL SELECT 'quarantine_prices', 'built', count(*)
        FROM raw_stock_prices WHERE {_IS_INVALID_PRICE}
    UNION ALL SELECT 'quarantine_profiles', 'built', count(*)
        FROM raw_company_profiles WHERE {_IS_INVALID_PROFILE}"""

COMPACT_RAW_PRICES = f"""
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
        _loaded_at AS loaded_at, n_superseded
    FROM {BARS} JOIN (
        SELECT ticker, trade_date, count(*) - 1 AS n_superseded FROM {USABLE_BARS} GROUP BY ALL)
        USING (ticker, trade_date)"""

REPAIR_ADJUSTED_HISTORY = f"""
    WITH provided AS (
        SELECT ticker, bar_time::DATE AS trade_date, max(bar_close) AS provided_close
        FROM price_feed WHERE isfinite(bar_close) AND bar_close > 0 GROUP BY ALL),
    stale AS (
        SELECT ticker, count(*) AS days_differing
        FROM {CLOSES} JOIN provided USING (ticker, trade_date)
        WHERE close_price / provided_close NOT BETWEEN 0.8 AND 1.25
        GROUP BY ticker HAVING count(*) >= 5),
    reloads AS (
        SELECT ticker, min(trade_date) AS reload_start, count(*) AS rows_loaded
        FROM ({NORMALIZE_PRICES}) WHERE reason IS NULL AND trade_date < {RUN_DATE} GROUP BY ticker)
    SELECT ticker, days_differing, reload_start,
        count(*) FILTER (trade_date >= reload_start) AS rows_deleted, rows_loaded,
        count(*) - rows_deleted + rows_loaded AS rows_after
    FROM stale JOIN reloads USING (ticker) JOIN raw_stock_prices USING (ticker)
    GROUP BY ticker, days_differing, reload_start, rows_loaded"""

READ_ARCHIVE_PRICES = f"FROM {ARCHIVED_BARS}"

_IS_LATEST = "run_date = max(run_date) OVER (PARTITION BY ticker)"

READ_ARCHIVE_PROFILES = f"SELECT *, {_IS_LATEST} AS is_latest FROM {ARCHIVED_PROFILES}"

RESTORE_PROFILES = f"FROM {ARCHIVED_PROFILES} QUALIFY {_IS_LATEST}"

RESTORE_STATEMENTS = f"FROM {ARCHIVED_STATEMENTS} QUALIFY {_IS_LATEST}"

RESTORE_PRICES = f"""
    WITH dated AS (FROM {ARCHIVED_BARS} WHERE trade_date IS NOT NULL)
    FROM dated AS bar WHERE NOT EXISTS (
        FROM dated AS later WHERE later.ticker = bar.ticker
            AND later.run_date > bar.run_date AND later.trade_date <= bar.trade_date)"""

FILL_PRICE_GAPS = f"""
    WITH requests AS MATERIALIZED (FROM ({MISSING_BAR_RANGES}) WHERE ticker IN {WATCHED_TICKERS}),
    fetched AS MATERIALIZED (
        SELECT bar.* EXCLUDE (reason), gap_start,
            (reason IS NULL AND isfinite(close_price) AND close_price > 0) IS TRUE AS accepted
        FROM ({NORMALIZE_PRICES}) AS bar JOIN requests USING (ticker)
        WHERE trade_date BETWEEN gap_start AND gap_end
            AND trade_date IN (SELECT trade_date FROM {USABLE_BARS})),
    loaded AS (
        SELECT * EXCLUDE (gap_start, accepted), {_audit_columns_sql("yfinance")} FROM fetched WHERE accepted),
    replaced AS (FROM raw_stock_prices SEMI JOIN loaded USING (ticker, trade_date)),
    afterwards AS (
        FROM raw_stock_prices ANTI JOIN loaded USING (ticker, trade_date) UNION ALL FROM loaded),
    facts AS MATERIALIZED ({fact("afterwards")}),
    counted AS (
        SELECT ticker, gap_start, gap_end, count(*) FILTER (accepted) AS rows_loaded,
            count(*) FILTER (NOT accepted) AS rows_rejected,
            missing_days - count(DISTINCT trade_date) FILTER (accepted) AS days_left
        FROM requests LEFT JOIN fetched USING (ticker, gap_start)
        GROUP BY ticker, gap_start, gap_end, missing_days)
    SELECT ticker, gap_start, gap_end,
        if(rows_loaded + rows_rejected = 0, 'empty', if(days_left = 0, 'filled', 'incomplete'))
            AS outcome,
        rows_loaded, rows_rejected,
        (SELECT count(*) FROM replaced
            WHERE ticker = gap.ticker AND trade_date BETWEEN gap_start AND gap_end)
            AS rows_replaced,
        days_left,
        (SELECT count(*) FROM facts
            WHERE ticker = gap.ticker AND trade_date BETWEEN gap_start AND gap_end) AS fact_rows
    FROM counted AS gap"""

GATED_RUN_LOG = f"""
    WITH prices AS MATERIALIZED ({INGEST_PRICES}), profiles AS MATERIALIZED ({INGEST_PROFILES}),
    first_build AS ({_build_results_sql("prices", "profiles")}),
    sound_profiles AS (
        FROM profiles QUALIFY count(*) OVER (PARTITION BY ticker) = 1
            AND company_name IS NOT NULL AND sector IS NOT NULL),
    figures AS (
        SELECT count(*) FILTER (status = 'fail')::INT AS failed,
            if(failed = 0, max(n) FILTER (node = 'fct_stock_prices'), NULL) AS first_rows,
            (SELECT count(*) FROM ({fact("prices", "sound_profiles")})
                WHERE ticker IN {WATCHED_TICKERS} AND trade_date IS NOT NULL AND sector IS NOT NULL
                    AND close_price > 0 AND volume > 0 AND abs(daily_return_pct) <= 75)
                AS sound_rows
        FROM first_build)
    SELECT 1 AS run_no, 'profiles' AS task, 'success' AS status, 1 AS attempts,
        NULL::INT AS failed_tests, count(*) AS n_rows FROM profiles
    UNION ALL SELECT 1, 'prices', 'success', 1, NULL, count(*) FROM prices
    UNION ALL SELECT 1, 'models', if(failed = 0, 'success', 'failed'), if(failed = 0, 1, 2), failed,
        first_rows FROM figures
    UNION ALL SELECT 1, 'complete', if(failed = 0, 'success', 'skipped'), (failed = 0)::INT, NULL,
        first_rows FROM figures
    UNION ALL SELECT 2, 'models', 'success', 1, 0, sound_rows FROM figures
    UNION ALL SELECT 2, 'complete', 'success', 1, NULL, sound_rows FROM figures"""

RETIRE_TICKERS = f"""
    SELECT table_name, ticker, count(*) FILTER (NOT retired) AS rows_kept,
        count(*) FILTER (retired) AS rows_moved
    FROM (
        SELECT *, ticker IS NOT NULL AND ticker NOT IN {WATCHED_TICKERS} AND EXISTS {WATCHED_TICKERS} AS retired
        FROM (
            SELECT 'raw_stock_prices' AS table_name, ticker FROM raw_stock_prices
            UNION ALL SELECT 'raw_company_profiles', ticker FROM raw_company_profiles
            UNION ALL SELECT 'raw_financial_statements', ticker FROM raw_financial_statements
            UNION ALL SELECT 'dim_company', ticker FROM raw_company_profiles
                WHERE ticker IS NOT NULL
            UNION ALL SELECT 'fct_stock_prices', ticker FROM ({fact()})
            UNION ALL SELECT 'archive_objects', if(len(parts) > 2, parts[2], NULL)
                FROM (SELECT split(object_key, '/') AS parts FROM archive_objects)))
    GROUP BY table_name, ticker"""


def _restored_per_document_sql(
    dataset: str, valid_shapes: tuple[str, str], restore_sql: str
) -> str:
    return f"""
        SELECT object_key, shape IN {valid_shapes} AS is_readable, n FROM {select_documents(dataset)}
        LEFT JOIN (SELECT ticker, run_date, count(*) AS n FROM ({restore_sql}) GROUP BY ALL)
            USING (ticker, run_date)"""


PRUNE_ARCHIVE = f"""
    SELECT object_key,
        CASE WHEN n > 0 THEN 'needed' WHEN is_readable THEN 'spare'
            WHEN NOT is_readable THEN 'unreadable' ELSE 'stray' END AS verdict,
        coalesce(n, 0) AS rows_restored, strlen(body) AS size_bytes
    FROM archive_objects LEFT JOIN (
        {_restored_per_document_sql("stock_prices", ("objects", "[]"), RESTORE_PRICES)} UNION ALL
        {_restored_per_document_sql("company_profiles", ("object", "{}"), RESTORE_PROFILES)} UNION ALL
        {_restored_per_document_sql("financial_statements", ("objects", "[]"), RESTORE_STATEMENTS)})
        USING (object_key)"""
