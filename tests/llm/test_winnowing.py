"""Tests for winnowing fingerprints against a window-by-window reference implementation."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.llm.winnowing import (
    Winnowing,
    hash_powers,
    likeness,
    matches,
    with_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import collect_by_key, make_df


def reference_winnowing(text: str, scheme: Winnowing) -> list[tuple[int, int]]:
    code_points = np.array([ord(character) for character in text], np.uint32)
    hashes = scheme.gram_hashes(code_points, hash_powers(len(code_points))).tolist()
    positions = set()
    for start in range(max(len(hashes) - scheme.window + 1, 1)):
        window = hashes[start : start + scheme.window]
        positions.add(start + len(window) - 1 - window[::-1].index(min(window)))
    return [(hashes[pos], pos) for pos in sorted(positions)]


def compare_pairs(pairs: list[tuple], scheme: Winnowing = Winnowing()) -> list:
    df = make_df("a string, b string", pairs)
    df = df.select(*(scheme.fingerprint(name).alias(name) for name in "ab"))
    cols = col("a"), col("b")
    return df.select(
        likeness(*cols).alias("likeness"), matches(*cols).alias("matches")
    ).collect()


@pytest.mark.parametrize("scheme", [Winnowing(), Winnowing(3, 4), Winnowing(1, 1)])
def test_selects_rightmost_minimum_hash_in_each_window(scheme):
    ties = ["a" * 200, "ab" * 100]
    texts = [
        *EDGE_CASE_TEXTS,
        *ties,
        prose(15_000, 1),
        *(prose(20, n)[:n] for n in range(60)),
    ]
    rows_by_id = collect_by_key(
        with_fingerprints(documents(texts), scheme=scheme), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        fingerprint = rows_by_id[doc_id].fingerprint
        if len(text or "") >= scheme.gram:
            assert list(zip(*fingerprint)) == reference_winnowing(text, scheme)
        else:
            assert fingerprint.positions == ([0] if text else [])


def test_always_locates_shared_passage_of_guaranteed_length():
    rng = random.Random(0)
    scheme = Winnowing()
    cases = []
    for seed in range(100):
        passage = prose(30, seed)[: scheme.guarantee]
        prefixes = [prose(rng.randrange(40), rng.random()) for _ in "ab"]
        cases.append(
            (
                prefixes,
                [prefix + passage + prose(9, rng.random()) for prefix in prefixes],
            )
        )
    for (prefixes, _), row in zip(
        cases, compare_pairs([tuple(pair) for _, pair in cases])
    ):
        offsets = [
            (m.left - len(prefixes[0]), m.right - len(prefixes[1])) for m in row.matches
        ]
        assert any(a == b and 0 <= a < scheme.window for a, b in offsets)


def test_similarity_reflects_text_overlap():
    text, other = prose(3000, 1), prose(3000, 2)
    spliced = text[: len(text) // 2] + other[: len(text) // 2]
    pairs = [
        (text, text),
        (text, spliced),
        (text, other),
        (None, ""),
        ("", "x"),
        ("ab", "ac"),
    ]
    similarities = [row.likeness for row in compare_pairs(pairs)]
    assert similarities == pytest.approx([1, 1 / 3, 0, 1, 0, 0], abs=0.04)


def test_preserves_columns_for_duplicate_rows_and_handles_empty_input():
    df = with_clashing_columns(documents([prose(50, 1)]))
    first, second = with_fingerprints(df.union(df)).collect()
    assert first == second and first[:-1] == df.first()
    assert with_fingerprints(documents([])).collect() == []
