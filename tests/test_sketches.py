"""Check that approximate results stay within their stated error bounds."""

import math

from quotemill.analytics import queries, sketches
from quotemill.models.duckdb_sql import PROFILES, RETURNS
from tests.comparing import duckdb_rows
from tests.rows import bag

NON_NULL_KEY_PRICES = (
    "raw_stock_prices WHERE ticker IS NOT NULL AND trade_date IS NOT NULL"
)


def exact_results_by_key(sql: str, folder: str) -> dict[tuple, tuple]:
    """Run a DuckDB query and return its rows keyed by the first two columns."""
    return {row[:2]: row[2:] for row in duckdb_rows(sql, folder)}


def test_approx_quantiles_are_within_rank_error_bound(spark, rough_market):
    returns_by_group = exact_results_by_key(
        f"""SELECT sector, year(trade_date), list(return_pct ORDER BY return_pct)
        FROM {RETURNS} LEFT JOIN {PROFILES} USING (ticker) GROUP BY ALL""",
        rough_market,
    )
    result_rows = queries.approx_return_quantiles(spark, rough_market).collect()
    assert {row[:2] for row in result_rows} == set(returns_by_group)
    for row in result_rows:
        (sorted_returns,) = returns_by_group[row[:2]]
        assert row.n_returns == len(sorted_returns)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * len(sorted_returns)), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * len(sorted_returns) + 1),
                len(sorted_returns),
            )
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )


def test_active_ticker_count_is_exact_at_low_cardinality(spark, rough_market):
    expected = exact_results_by_key(
        f"""SELECT grain, date_trunc(grain, trade_date)::DATE, count(*), count(DISTINCT ticker)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {NON_NULL_KEY_PRICES} AND volume > 0)
        GROUP BY ALL""",
        rough_market,
    )
    result_rows = queries.approx_active_tickers(spark, rough_market).collect()
    assert {row[:2]: row[2:] for row in result_rows} == expected


def test_high_cardinality_estimate_is_accurate_regardless_of_order_and_duplicates(
    spark,
):
    raw_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS ticker",
        "date_add(DATE '2026-01-30', int(id DIV 50000)) AS trade_date",
        "1 AS volume",
    )

    def collect_estimates(df) -> dict:
        result_rows = sketches.estimate_active_tickers(
            sketches.daily_activity(df)
        ).collect()
        return {
            (row.grain, row.period_start.month): row.approx_tickers
            for row in result_rows
        }

    baseline = collect_estimates(raw_df)
    assert baseline == collect_estimates(raw_df.union(raw_df).repartition(5))
    for period, estimate in baseline.items():
        assert math.isclose(
            estimate, 50_000 if period == ("month", 2) else 100_000, rel_tol=0.03
        )


def test_heavy_hitters_match_exact_counts_on_market_data(spark, rough_market):
    exact_counts = exact_results_by_key(
        f"""SELECT date_trunc('month', trade_date)::DATE AS month_start, ticker,
            (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT, count(*)
        FROM {NON_NULL_KEY_PRICES} GROUP BY month_start, ticker""",
        rough_market,
    )
    heavy_hitters_df = queries.approx_heavy_tickers(spark, rough_market)
    actual = {row[:2]: row[2:] for row in heavy_hitters_df.collect()}
    assert actual == {
        key: (total, n)
        for key, (total, n) in exact_counts.items()
        if n >= 0.015 * total
    }


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = """CASE WHEN id % 50 = 0 THEN '' WHEN id % 101 = 1 THEN 'LIGHT'
        WHEN id % 3 = 0 THEN 'HOT' ELSE string(id) END"""
    raw_df = spark.range(200_000).selectExpr(
        f"{ticker_expr} AS ticker", "DATE '2026-01-05' AS trade_date"
    )
    exact_counts = bag(raw_df, "ticker")
    estimates = {
        row.ticker: row.approx_rows
        for row in sketches.find_heavy_hitters(raw_df).collect()
    }
    assert set(estimates) == {"", "HOT"}
    assert all(
        abs(estimates[ticker] - exact_counts[ticker,]) <= 0.001 * 200_000
        for ticker in estimates
    )
