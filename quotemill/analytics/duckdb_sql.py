"""DuckDB reference SQL used in tests to validate this package's exact queries."""

from quotemill.models.duckdb_sql import (
    BARS,
    CLOSES,
    PROFILES,
    RETURNS,
    deduplicate_clause,
)

_DAYS_WINDOW = "WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)"

_MEMBERS = f"""(
    FROM {PROFILES} WHERE sector IS NOT NULL AND isfinite(market_cap) AND market_cap > 0)"""


def _rolling_aggregate(aggregate: str, n: int) -> str:
    window_expr = f"{aggregate} OVER (days ROWS {n - 1} PRECEDING)"
    return f"if(row_number() OVER days >= {n}, {window_expr}, NULL)"


def _correlation(left: str, right: str) -> str:
    both_non_constant = f"count(DISTINCT {left}) > 1 AND count(DISTINCT {right}) > 1"
    return f"if({both_non_constant}, corr({left}, {right}), NULL)"


PRICE_TRENDS = f"""
    SELECT *, 100 * (close_price / lag(close_price) OVER days - 1) AS change_pct,
        100 * (close_price / first(close_price) OVER days - 1) AS total_change_pct,
        {_rolling_aggregate("avg(close_price)", 20)} AS sma_20,
        {_rolling_aggregate("avg(close_price)", 50)} AS sma_50,
        {_rolling_aggregate("avg(close_price)", 200)} AS sma_200
    FROM {CLOSES} {_DAYS_WINDOW}"""

EMA_MACD = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER days AS day_no FROM {CLOSES} {_DAYS_WINDOW}),
    walk AS (
        SELECT ticker, trade_date, day_no, close_price AS fast, close_price AS slow, 0e0 AS signal
        FROM numbered WHERE day_no = 1
        UNION ALL
        SELECT today.ticker, today.trade_date, today.day_no,
            fast + 2 / 13 * (close_price - fast) AS next_fast,
            slow + 2 / 27 * (close_price - slow) AS next_slow,
            signal + 2 / 10 * (next_fast - next_slow - signal)
        FROM walk JOIN numbered AS today
            ON today.ticker = walk.ticker AND today.day_no = walk.day_no + 1)
    SELECT ticker, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
        signal AS macd_signal
    FROM walk"""

MONTHLY_BARS = f"""
    WITH months AS (
        SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
            arg_min(open_price, trade_date) FILTER (isfinite(open_price) AND open_price > 0)
                AS open_price,
            max(high_price) FILTER (isfinite(high_price) AND high_price > 0) AS high_price,
            min(low_price) FILTER (isfinite(low_price) AND low_price > 0) AS low_price,
            arg_max(close_price, trade_date) AS close_price,
            coalesce(sum(volume) FILTER (volume > 0), 0)::DOUBLE AS volume
        FROM {BARS} GROUP BY ticker, month_start)
    SELECT this.*, 100 * (this.close_price / previous.close_price - 1) AS return_pct
    FROM months AS this LEFT JOIN months AS previous ON previous.ticker = this.ticker
        AND previous.month_start + INTERVAL 1 MONTH = this.month_start"""

FILLED_PRICE_PANEL = f"""
    WITH closes AS {CLOSES},
    grid AS (
        SELECT ticker, day
        FROM (SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day
            FROM closes GROUP BY ticker)
        JOIN (SELECT DISTINCT trade_date AS day FROM closes) ON day BETWEEN first_day AND last_day)
    SELECT grid.ticker, day AS trade_date, close_price, closes.trade_date AS price_date,
        row_number() OVER (PARTITION BY grid.ticker, price_date ORDER BY day)::INT - 1 AS stale_days
    FROM grid ASOF JOIN closes ON grid.ticker = closes.ticker AND day >= closes.trade_date"""

VOLUME_SPIKES = f"""
    SELECT ticker, trade_date, volume,
        median(volume::DOUBLE) OVER (days ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
            AS usual_volume,
        volume / usual_volume AS volume_ratio
    FROM {BARS} WHERE volume > 0 {_DAYS_WINDOW}
    QUALIFY row_number() OVER days > 20 AND volume > 5 * usual_volume"""

ROLLING_VOLATILITY = f"""
    SELECT ticker, trade_date, return_pct,
        {_rolling_aggregate("stddev_samp(return_pct)", 21)} * sqrt(252) AS volatility_pct,
        -list_sort({_rolling_aggregate("list(return_pct)", 100)})[5] AS var_95_pct
    FROM {RETURNS} {_DAYS_WINDOW}"""

MAX_DRAWDOWN = f"""
    WITH falls AS (
        SELECT *, max(close_price) OVER days AS peak, 1 - close_price / peak AS drawdown
        FROM {CLOSES} {_DAYS_WINDOW}),
    worst AS (
        FROM falls
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, trade_date) = 1)
    SELECT ticker, drawdown AS max_drawdown,
        (SELECT max(trade_date) FROM falls WHERE ticker = worst.ticker
            AND trade_date < worst.trade_date AND close_price = worst.peak) AS peak_date,
        if(drawdown > 0, trade_date, NULL) AS trough_date,
        (SELECT min(trade_date) FROM falls WHERE ticker = worst.ticker AND worst.drawdown > 0
            AND trade_date > worst.trade_date AND close_price >= worst.peak) AS recovery_date
    FROM worst"""

MARKET_BETA = f"""
    SELECT ticker, count(*) AS n_days,
        if(count(DISTINCT market) > 1, regr_slope(return_pct, market), NULL) AS beta,
        if(count(DISTINCT market) > 1, regr_intercept(return_pct, market), NULL) AS alpha,
        {_correlation("return_pct", "market")} ** 2 AS r_squared
    FROM (SELECT *, avg(return_pct) OVER (PARTITION BY trade_date) AS market FROM {RETURNS})
    GROUP BY ticker HAVING count(*) >= 60"""

ADAPTIVE_RETURN_BOUNDS = f"""
    WITH RECURSIVE passes AS (
        SELECT ticker, count(*) AS n_returns, list(return_pct) AS kept
        FROM {RETURNS} GROUP BY ticker HAVING count(*) >= 30
        UNION ALL
        SELECT ticker, n_returns, list_filter(kept, lambda r: abs(r - mean) <= 3 * sd) AS fewer
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM passes)
        WHERE list_max(kept) - mean > 3 * sd OR mean - list_min(kept) > 3 * sd)
    SELECT ticker, n_returns, n_returns - len(kept) AS n_dropped,
        list_avg(kept) - 3 * list_stddev_samp(kept) AS lower_bound,
        list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_bound
    FROM passes {deduplicate_clause("ticker", "n_dropped")}"""

SECTOR_DAILY_RETURNS = f"""
    SELECT trade_date, sector, count(*) AS n_tickers, avg(return_pct) AS mean_return_pct,
        median(return_pct) AS median_return_pct,
        sum(return_pct * close_price * volume) FILTER (volume > 0)
            / sum(close_price * volume) FILTER (volume > 0) AS weighted_return_pct
    FROM {RETURNS} LEFT JOIN {PROFILES} USING (ticker) GROUP BY trade_date, sector"""

SECTOR_TIER_CUBE = f"""
    SELECT date_trunc('month', trade_date)::DATE AS month_start,
        CASE grouping(sector, market_cap_tier)
            WHEN 0 THEN 'sector_tier' WHEN 1 THEN 'sector' WHEN 2 THEN 'tier' ELSE 'all'
        END AS grain,
        sector, market_cap_tier, count(*) AS n_bars, count(DISTINCT ticker) AS n_tickers,
        avg(return_pct) AS mean_return_pct,
        coalesce(sum(close_price * volume) FILTER (volume > 0), 0) AS traded_value
    FROM {BARS} LEFT JOIN {PROFILES} USING (ticker)
    GROUP BY month_start, CUBE (sector, market_cap_tier)"""

SECTOR_INDEX = f"""
    WITH steps AS (
        SELECT *, lag(close_price) OVER days AS previous,
            market_cap / arg_max(close_price, trade_date) OVER (PARTITION BY ticker) AS shares
        FROM {CLOSES} JOIN {_MEMBERS} USING (ticker) {_DAYS_WINDOW}),
    factors AS (
        SELECT sector, trade_date, count(*) AS n_members,
            sum(shares * close_price) / sum(shares * previous) AS day_factor
        FROM steps WHERE close_price / previous BETWEEN 0.25 AND 1.75 GROUP BY sector, trade_date)
    SELECT *, 100 * product(day_factor) OVER (PARTITION BY sector ORDER BY trade_date)
        AS index_level
    FROM factors"""

SECTOR_CORRELATIONS = f"""
    WITH daily AS (
        SELECT trade_date, sector, avg(return_pct) AS mean
        FROM {RETURNS} JOIN {PROFILES} USING (ticker) GROUP BY trade_date, sector)
    SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_days,
        covar_samp(a.mean, b.mean) AS covariance, {_correlation("a.mean", "b.mean")} AS correlation
    FROM daily AS a JOIN daily AS b ON a.trade_date = b.trade_date AND a.sector <= b.sector
    GROUP BY sector_a, sector_b HAVING count(*) >= 20"""

# Iteratively increase the scale factor until the set of capped members converges.
CAPPED_INDEX_WEIGHTS = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT ticker, sector, market_cap / sum(market_cap) OVER peers AS raw_weight,
            5 / count(*) OVER peers AS ceiling
        FROM {_MEMBERS} WINDOW peers AS (PARTITION BY sector)),
    passes AS (
        SELECT DISTINCT sector, 1e0 AS factor, 0::BIGINT AS n_capped FROM members
        UNION ALL
        SELECT sector,
            (1 - sum(ceiling) FILTER (is_capped)) / sum(raw_weight) FILTER (NOT is_capped),
            count(*) FILTER (is_capped)
        FROM (
            SELECT *, factor * raw_weight > ceiling AS is_capped
            FROM passes JOIN members USING (sector))
        GROUP BY sector HAVING count(*) FILTER (is_capped) > max(n_capped))
    SELECT ticker, sector, raw_weight, least(ceiling, factor * raw_weight) AS weight
    FROM members JOIN (FROM passes {deduplicate_clause("sector", "n_capped")}) USING (sector)"""

TOP_MOVERS = f"""
    SELECT trade_date, if(return_pct > 0, 'gainer', 'loser') AS side,
        row_number() OVER (
            PARTITION BY trade_date, side ORDER BY abs(return_pct) DESC, ticker)::INT AS place,
        ticker, sector, return_pct
    FROM {RETURNS} LEFT JOIN {PROFILES} USING (ticker)
    WHERE return_pct <> 0 QUALIFY place <= 10"""

MARKET_BREADTH = f"""
    WITH compared AS (
        SELECT *, lag(close_price) OVER days AS previous,
            max(close_price) OVER past_year AS high, min(close_price) OVER past_year AS low
        FROM {CLOSES} {_DAYS_WINDOW}, past_year AS (
            PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
    daily AS (
        SELECT trade_date, count(*) AS n_tickers,
            count(*) FILTER (close_price > previous) AS advancers,
            count(*) FILTER (close_price < previous) AS decliners,
            count(*) FILTER (close_price > high) AS new_highs,
            count(*) FILTER (close_price < low) AS new_lows
        FROM compared GROUP BY trade_date)
    SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS ad_line FROM daily"""

MOMENTUM_QUINTILES = f"""
    WITH months AS (
        SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
            arg_max(close_price, trade_date) AS price
        FROM {CLOSES} GROUP BY ticker, month_start),
    signals AS (
        SELECT this.ticker, this.month_start, this.price / earlier.price - 1 AS momentum,
            later.price / this.price - 1 AS next_return
        FROM months AS this
        JOIN months AS earlier ON earlier.ticker = this.ticker
            AND earlier.month_start = this.month_start - INTERVAL 6 MONTH
        LEFT JOIN months AS later ON later.ticker = this.ticker
            AND later.month_start = this.month_start + INTERVAL 1 MONTH),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker) - 1 AS p,
            count(*) OVER (PARTITION BY month_start) AS n
        FROM signals)
    SELECT month_start, (1 + 5 * p // n)::INT AS quintile, count(*) AS n_tickers,
        median(momentum) AS median_momentum, median(next_return) AS median_next_return
    FROM ranked GROUP BY month_start, quintile"""


def _statements(*amount_cols: str) -> str:
    return f"""(
        FROM raw_financial_statements WHERE ticker IS NOT NULL AND fiscal_date IS NOT NULL
        {deduplicate_clause("ticker, fiscal_date, period", "_loaded_at", *amount_cols)})"""


LATEST_STATEMENTS = f"""
    SELECT ticker, row_number() OVER (
            PARTITION BY ticker ORDER BY fiscal_date DESC, period NULLS LAST)::INT AS recency,
        fiscal_date, period, revenue, net_income, eps
    FROM {_statements("revenue", "net_income", "eps")} QUALIFY recency <= 5"""

_AMOUNTS = ("revenue", "gross_profit", "operating_income", "net_income")

FINANCIAL_RATIOS = f"""
    SELECT ticker, fiscal_date, revenue,
        if(revenue > 0, gross_profit / revenue, NULL) AS gross_margin,
        if(revenue > 0, operating_income / revenue, NULL) AS operating_margin,
        if(revenue > 0, net_income / revenue, NULL) AS net_margin,
        if(fiscal_date - lag(fiscal_date) OVER years BETWEEN 330 AND 400
            AND lag(revenue) OVER years > 0, revenue / lag(revenue) OVER years - 1, NULL)
            AS revenue_growth
    FROM (
        SELECT ticker, fiscal_date,
            {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _AMOUNTS)}
        FROM {_statements(*_AMOUNTS)} WHERE period = 'FY')
    WINDOW years AS (PARTITION BY ticker ORDER BY fiscal_date)"""

PRICE_EARNINGS_ASOF = f"""
    SELECT bar.*, fiscal_date, eps,
        if(isfinite(eps) AND eps > 0, close_price / eps, NULL) AS pe_ratio
    FROM {CLOSES} AS bar ASOF LEFT JOIN (FROM {_statements("eps")} WHERE period = 'FY') AS annual
        ON bar.ticker = annual.ticker AND trade_date > fiscal_date"""

# Brute-force cosine similarity of all ordered pairs, as `ticker_a`, `ticker_b` and `similarity`.
ALL_COSINES = f"""(
    WITH centred AS (
        SELECT ticker, trade_date, return_pct - avg(return_pct) OVER own AS value
        FROM {RETURNS} WINDOW own AS (PARTITION BY ticker)
        QUALIFY count(*) OVER own >= 60 AND min(return_pct) OVER own < max(return_pct) OVER own),
    unit AS (
        SELECT ticker, trade_date,
            value / sqrt(sum(value * value) OVER (PARTITION BY ticker)) AS value
        FROM centred)
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.value * b.value) AS similarity
    FROM unit AS a JOIN unit AS b USING (trade_date) GROUP BY ticker_a, ticker_b)"""

COMOVEMENT_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT ticker_a, ticker_b FROM {ALL_COSINES}
        LEFT JOIN {PROFILES} AS a ON a.ticker = ticker_a
        LEFT JOIN {PROFILES} AS b ON b.ticker = ticker_b
        WHERE ticker_a = ticker_b OR similarity >= 0.8 AND a.sector = b.sector),
    reached AS (
        FROM links
        UNION
        SELECT reached.ticker_a, links.ticker_b
        FROM reached JOIN links ON links.ticker_a = reached.ticker_b)
    SELECT ticker_a AS ticker, min(ticker_b) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY ticker_a"""
