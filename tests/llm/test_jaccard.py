"""Tests for the Jaccard similarity join and its groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm.batches import splitmix64
from quotemill.llm.duckdb_sql import JACCARD_GROUPS
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.prefix_signatures import signatures
from quotemill.llm.queries import jaccard_groups
from tests.comparing import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    prose,
    with_clashing_columns,
)
from tests.rows import bag, make_df


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_pairs(sets: list[set], threshold: Fraction) -> dict:
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by editing earlier ones, so that many pairs score near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_words in enumerate([3, 8, 20, 45, 60, 130, 140]):
        variants = [
            f"{prose(n_words, cluster_id)} {prose(n_words // 2, 'common')}".split()
        ]
        for _ in range(45):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def compute_signatures(sets: list[set], level_fn, threshold: Fraction) -> tuple:
    ordered = [
        sorted(tokens, key=lambda token: (level_fn(token), token)) for tokens in sets
    ]
    flat = [token for tokens in ordered for token in tokens]
    sizes = np.array(list(map(len, sets)))
    levels = np.array(list(map(level_fn, flat)), np.uint8)
    return signatures(
        sizes, sizes, splitmix64(np.array(flat, np.uint64)), levels, threshold, (1, 2)
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_signature_with_valid_overlap_bound(threshold):
    rng, sets = random.Random(5), []
    for size in [*range(1, 20), 31, 33, 64, 70, 130]:
        base = rng.sample(range(1, 400), size)
        sets += [
            set(rng.sample(base, rng.randint(size * 2 // 3 + 1, size)))
            for _ in range(12)
        ]
    bounds = defaultdict(dict)
    for set_id, signature, bound in zip(
        *compute_signatures(sets, lambda token: 1 + token % 3, threshold)
    ):
        bounds[set_id][signature] = bound
    for a, b in brute_force_pairs(sets, threshold):
        max_bound = max(
            min(bounds[a][s], bounds[b][s]) for s in bounds[a].keys() & bounds[b].keys()
        )
        assert max_bound >= len(sets[a] & sets[b])


def test_triple_signature_count_grows_linearly_with_set_size():
    sets = [set(range(1, 1 + size)) for size in (2_500, 20_000)]
    n_small, n_large = np.bincount(
        compute_signatures(sets, lambda token: 3, Fraction(4, 5))[0]
    )
    assert n_large / n_small == pytest.approx(8, rel=0.2)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("threshold", "width", "classes"), [(0.8, 5, (2, 4)), (0.9, 2, (5, 12))]
)
def test_groups_and_pairs_match_brute_force(threshold, width, classes):
    texts = [*make_near_duplicate_texts(width), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets = [shingles(text, width) for text in texts]
    edges = brute_force_pairs(sets, Fraction(str(threshold)))
    join = JaccardJoin(documents(texts), threshold, width, class_levels=classes)

    components = reference_connected_components(range(len(texts)), edges)
    assert bag(join.groups()) == Counter(
        (i, len(sets[i]), components[i]) for i in components
    )
    canonical = {
        i: [t or "" for t in texts].index(text or "") for i, text in enumerate(texts)
    }
    assert dict(join.copies().collect()) == canonical
    expected_pairs = [
        (a, b, j)
        for (a, b), j in edges.items()
        if (canonical[a], canonical[b]) == (a, b)
    ]
    assert bag(join.pairs()) == Counter(expected_pairs)


def test_large_cluster_needs_linear_number_of_comparisons(monkeypatch):
    words = prose(150, 1).split()
    candidate_counts = []
    original_verify = JaccardJoin._verified
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(600)
    ]

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert bag(JaccardJoin(documents(texts)).groups(), "component_id") == {(0,): 600}
    assert sum(candidate_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_and_preserves_schema():
    long_text = prose(60_000, 1)
    nine_words = prose(9, 2)
    at_threshold = nine_words.rsplit(" ", 1)[0]
    below_threshold = nine_words.split(" ", 2)[2]
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (5, nine_words),
        (5, nine_words),
        (6, at_threshold),
    ]
    rows += [(8, below_threshold), (None, "alone"), (9, None), (10, "")]
    rows += [(11, "É b"), (12, "é B"), (13, "é b")]
    df = with_clashing_columns(make_df("doc_id long, text string", rows))
    deduped_df = JaccardJoin(df).one_per_group()
    assert deduped_df.dtypes == df.dtypes
    assert bag(deduped_df, "doc_id", "key") == {
        (n, "mine"): 1 for n in (3, 5, 8, None, 9, 10, 11, 12)
    }


def test_empty_input_returns_no_groups():
    assert JaccardJoin(documents([])).groups().collect() == []


def test_corpus_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(jaccard_groups(spark, corpus_dir), JACCARD_GROUPS, corpus_dir)
