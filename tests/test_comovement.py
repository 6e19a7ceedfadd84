"""Tests for similarity search, clustering and the market factor against dense matrix references."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from quotemill.analytics import comovement
from quotemill.analytics.duckdb_sql import ALL_COSINES
from quotemill.analytics.queries import market_factor, similar_ticker_pairs
from quotemill.models.duckdb_sql import RETURNS
from quotemill.operators.similarity import CosineSearch, find_spanning_pairs
from tests.comparing import duckdb_rows, duckdb_table
from tests.costs import measure_shuffle_bytes
from tests.rows import NAN, bag, collect_by_key, make_df, make_returns_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def center_and_normalize(matrix: np.ndarray) -> np.ndarray:
    centered = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def make_correlated_series(
    n_groups: int, group_size: int, noise: float
) -> dict[str, np.ndarray]:
    """Generate groups of correlated return series with about 2% of values missing."""
    rng = np.random.default_rng(5)
    returns = np.repeat(rng.normal(size=(n_groups, 80)), group_size, axis=0)
    returns += noise * rng.normal(size=returns.shape)
    returns[rng.random(returns.shape) < 0.02] = NAN
    return {f"T{n:04}": row for n, row in enumerate(returns)}


def brute_force_pairs(
    series: dict[str, np.ndarray], threshold: float
) -> dict[tuple, float]:
    tickers = list(series)
    vectors = center_and_normalize(np.stack(list(series.values())))
    cosines = np.triu(vectors @ vectors.T, k=1)
    return {
        (tickers[a], tickers[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= threshold)
    }


def run_pair_search(series, search: CosineSearch) -> dict[tuple, float]:
    pairs = comovement.find_similar_pairs(
        comovement.build_return_vectors(make_returns_df(series)), search
    ).collect()
    return {(row.ticker_a, row.ticker_b): row.similarity for row in pairs}


def test_block_search_matches_brute_force():
    series = make_correlated_series(20, 4, noise=0.4)
    ineligible_series = {"FLAT": [0.1] * 80, "SHORT": series["T0000"][:59]}
    expected = brute_force_pairs(series, 0.85)
    assert 20 < len(expected) < 120
    actual = run_pair_search(
        series | ineligible_series, CosineSearch(0.85, block_size=16)
    )
    assert actual == pytest.approx(expected)


def test_lsh_search_has_high_recall_and_no_false_positives():
    series = make_correlated_series(200, 2, noise=0.38)
    search = CosineSearch(0.85, miss_rate=0.005, block_size=16)
    assert search.banding(len(series)) != (0, 1)
    expected = brute_force_pairs(series, 0.85)
    actual = run_pair_search(series, search)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.97 * len(expected) > 50


@pytest.mark.parametrize("size", [2, 3_584, 3_585, 63_489, 82_000, 10**8])
def test_search_strategy_is_independent_of_input_size(size):
    assert comovement.CLUSTER_SEARCH.banding(size) == (0, 1)
    bits, bands = comovement.SIMILAR_PAIR_SEARCH.banding(size)
    bit_collision_prob = 1 - np.arccos(0.85) / np.pi
    assert bits > 0 and bands < 500 and (1 - bit_collision_prob**bits) ** bands <= 0.005


def test_near_duplicates_produce_few_spanning_pairs():
    vectors_df = comovement.build_return_vectors(
        make_returns_df(make_correlated_series(1, 120, noise=0.01))
    )
    assert (
        find_spanning_pairs(vectors_df, CosineSearch(0.8, block_size=40)).count()
        < 3 * 120
    )


def test_clusters_are_connected_components_within_each_sector():
    angles = np.arange(120) * 2 * np.pi / 120
    chain = {
        f"C{n:02}": np.cos(angles + 0.5 * step)
        for step, n in enumerate([5, 2, 7, 1, 6, 3, 4])
    }
    series = chain | dict.fromkeys(["OTHER", "NONE1", "NONE2"], chain["C05"])
    sector = expr("CASE left(ticker, 1) WHEN 'C' THEN 'x' WHEN 'O' THEN 'X' END")
    vectors_df = comovement.build_return_vectors(make_returns_df(series)).withColumn(
        "sector", sector
    )
    clusters = collect_by_key(
        comovement.cluster_tickers(
            vectors_df, replace(comovement.CLUSTER_SEARCH, block_size=2)
        )
    )
    assert {ticker: row[1:] for ticker, row in clusters.items()} == {
        ticker: ("C01", 7) if ticker in chain else (ticker, 1) for ticker in series
    }


def test_similar_ticker_pairs_match_duckdb(spark, rough_market):
    sql = f"FROM {ALL_COSINES} WHERE ticker_a < ticker_b AND similarity >= 0.85"
    expected = {row[:2]: row[2] for row in duckdb_rows(sql, rough_market)}
    actual = {
        row[:2]: row[2] for row in similar_ticker_pairs(spark, rough_market).collect()
    }
    assert actual == pytest.approx(expected) and actual


def test_market_factor_matches_svd(spark, rough_market):
    long_pdf = duckdb_table(f"FROM {RETURNS}", rough_market).to_pandas()
    wide_pdf = long_pdf.pivot(index="ticker", columns="trade_date", values="return_pct")
    wide_pdf = wide_pdf[(wide_pdf.count(axis=1) >= 60) & (wide_pdf.nunique(axis=1) > 1)]
    vectors = center_and_normalize(wide_pdf.to_numpy())
    loadings = vectors @ np.linalg.svd(vectors, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())

    actual = collect_by_key(market_factor(spark, rough_market))
    assert {t: row.loading for t, row in actual.items()} == pytest.approx(
        dict(zip(wide_pdf.index, loadings)), abs=1e-9
    )
    [explained_variance_ratio] = {row.explained_share for row in actual.values()}
    assert explained_variance_ratio == pytest.approx(np.mean(loadings**2))


def test_factor_loadings_are_unaffected_by_aggregation_depth_and_empty_partitions():
    vectors_df = comovement.build_return_vectors(
        make_returns_df(make_correlated_series(2, 4, noise=0.5))
    )
    expected = collect_by_key(
        comovement.compute_factor_loadings(vectors_df.coalesce(1))
    )
    actual = collect_by_key(
        comovement.compute_factor_loadings(
            vectors_df.repartition(12, "ticker"), fan_in=2
        )
    )
    assert [actual[t].loading for t in expected] == pytest.approx(
        [expected[t].loading for t in expected]
    )


def test_empty_input_returns_no_rows():
    vectors_df = comovement.build_return_vectors(make_returns_df({"A": [1.0, 2.0]}))
    assert comovement.find_similar_pairs(vectors_df).isEmpty()
    assert comovement.cluster_tickers(
        vectors_df.withColumn("sector", lit("x"))
    ).isEmpty()
    assert comovement.compute_factor_loadings(vectors_df).isEmpty()


def make_vectors_df(matrix: np.ndarray):
    rows = [
        (f"T{n:04}", list(range(len(row))), list(row)) for n, row in enumerate(matrix)
    ]
    return make_df("ticker string, days array<int>, `values` array<double>", rows)


@pytest.mark.usefixtures("no_broadcast")
def test_dissimilar_vectors_are_not_shuffled_in_full_for_every_band(setting):
    # With few partitions, copies of a vector would be adjacent and compression would hide their cost.
    setting("spark.sql.shuffle.partitions", "40")
    matrix = center_and_normalize(np.random.default_rng(1).normal(size=(300, 400)))
    vectors_df = make_vectors_df(np.vstack([matrix, matrix[0]]))
    result_dfs = []

    def run_search() -> None:
        # Keep a reference: Spark may clean up the shuffle files of an unreferenced DataFrame.
        result_dfs.append(comovement.find_similar_pairs(vectors_df))
        assert [row[:2] for row in result_dfs[0].collect()] == [("T0000", "T0300")]

    assert measure_shuffle_bytes(run_search) < 3 * matrix.nbytes


@pytest.mark.parametrize("block_size", [4, 512])
def test_sketches_cause_no_false_negatives_near_threshold(block_size):
    base, orthogonal = np.random.default_rng(2).normal(size=(2, 150, 400))
    # A single extreme return gives a sketch its worst-case precision.
    base = center_and_normalize(base + 300 * np.eye(150, 400))
    orthogonal = center_and_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = 0.85 + np.resize([1e-9, -1e-9], (150, 1))
    vectors_df = make_vectors_df(
        np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    )
    pairs_df = comovement.find_similar_pairs(
        vectors_df, CosineSearch(0.85, block_size=block_size)
    )
    expected = {(f"T{n:04}", f"T{n + 150:04}"): 1 for n in range(0, 150, 2)}
    assert bag(pairs_df, "ticker_a", "ticker_b") == expected
