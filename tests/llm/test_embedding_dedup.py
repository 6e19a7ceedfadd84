"""Tests for the pivot index against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from quotemill.llm.corpus import Corpus
from quotemill.llm.embedding_dedup import group_near_duplicate_vectors
from quotemill.llm.pivots import IndexSettings
from quotemill.llm.queries import embedding_groups
from tests.llm.texts import reference_connected_components, with_clashing_columns
from tests.rows import INF, NAN, bag, make_df

COLUMNS = "vec_id long, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_similar = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    return is_similar & ~np.eye(len(vectors), dtype=bool)


def run_dedup(vectors: np.ndarray, **settings) -> list:
    df = make_df(
        COLUMNS, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    return sorted(
        group_near_duplicate_vectors(df, settings=IndexSettings(**settings)).collect()
    )


@pytest.mark.parametrize("width", [4, 64])
def test_finds_pairs_just_above_threshold_and_none_below(width):
    rng = np.random.default_rng(width)
    base = normalize(rng.normal(size=(1000, width)))
    vectors = np.concatenate(
        [
            base,
            rotate_to_cosine(base, 0.9801, rng),
            rotate_to_cosine(base[:300], 0.9799, rng),
        ]
    )
    expected = brute_force_adjacency(vectors, np.zeros(len(vectors))).sum(axis=1)
    actual = np.array([row.n_links for row in run_dedup(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


@pytest.mark.usefixtures("no_broadcast", "many_tasks")
def test_counts_edges_of_skewed_cluster_across_tiles():
    rng = np.random.default_rng(1)
    background = normalize(rng.normal(size=(800, 64)))
    cluster = rotate_to_cosine(
        np.repeat(background[:1], 400, axis=0), rng.uniform(0.987, 0.999, (400, 1)), rng
    )
    vectors = rng.permutation(np.concatenate([background, cluster, cluster[:50]]))
    adjacency = brute_force_adjacency(vectors, np.zeros(len(vectors)))
    actual = run_dedup(vectors, tile_side=100)

    degrees = np.array([row.n_links for row in actual])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.95 * adjacency.sum()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row.vec_id: row.component_id for row in actual} == components


def test_finds_all_edges_in_dense_cluster_with_thousands_of_pivots():
    rng = np.random.default_rng(2)
    background = normalize(rng.normal(size=(4000, 64)))
    cluster = rotate_to_cosine(
        np.repeat(background[:1], 1000, axis=0), np.sqrt(0.8), rng
    )
    base = np.concatenate([cluster, background])
    vectors = np.concatenate([base, rotate_to_cosine(base[:1500], 0.9801, rng)])
    adjacency = brute_force_adjacency(vectors, np.zeros(len(vectors)))
    actual = run_dedup(vectors, min_pivots=4096)

    assert sum(row.n_links for row in actual) == adjacency.sum()
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row.vec_id: row.component_id for row in actual} == components


@pytest.mark.usefixtures("no_broadcast", "many_tasks")
@pytest.mark.parametrize("width", [3, 64])
def test_counts_each_edge_once_across_bundles_and_blocks(width):
    rng = np.random.default_rng(width)
    background = normalize(rng.normal(size=(500, width)))
    cluster = rotate_to_cosine(
        np.repeat(background[:1], 400, axis=0), rng.uniform(0.98, 0.999, (400, 1)), rng
    )
    vectors = np.concatenate(
        [background, rotate_to_cosine(background, 0.9801, rng), cluster, cluster[:50]]
    )
    adjacency = brute_force_adjacency(vectors, np.zeros(len(vectors)))
    actual = run_dedup(vectors, tile_side=50, block_values=150 * width)

    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row.vec_id: row.component_id for row in actual} == components


def test_isolates_invalid_vectors_and_groups_duplicates():
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INF]]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (24, [-1.0, -2.0], 0)]
    duplicates = [
        (31, [1.0, 2.0]),
        (31, [1.0, 2.0]),
        (30, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows_1d = [(40, [3.0], 0), (41, [5.0], 0)]
    df = make_df(COLUMNS, [*rows, *((*row, 0) for row in duplicates), *rows_1d])
    assert bag(group_near_duplicate_vectors(with_clashing_columns(df))) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in rows),
            *((vec_id, 3, 30, vec_id == 30) for vec_id, _ in duplicates),
            *((vec_id, 1, 40, vec_id == 40) for vec_id, _, _ in rows_1d),
        ]
    )


def test_rejects_max_pivots_that_would_overflow_postings():
    with pytest.raises(ValueError, match="pivots"):
        IndexSettings(max_pivots=40_000)


def test_empty_input_returns_no_rows():
    assert group_near_duplicate_vectors(make_df(COLUMNS, [])).collect() == []


def test_corpus_edge_counts_match_brute_force(spark, corpus_dir):
    ids, vectors, labels = zip(*sorted(Corpus(spark, corpus_dir).embeddings.collect()))
    expected = brute_force_adjacency(np.array(vectors), np.array(labels)).sum(axis=1)
    actual_df = embedding_groups(spark, corpus_dir)
    assert bag(actual_df, "vec_id", "n_links") == Counter(zip(ids, expected))
