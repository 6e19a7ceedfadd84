"""Check that the key Bloom filter preserves all rows and produces no false negatives."""

import pytest

from quotemill.operators.sieve import MAX_WORDS, KeyBloomFilter
from tests.rows import bag, make_df


@pytest.mark.parametrize(("max_words", "most_suspects"), [(MAX_WORDS, 110), (2, 600)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    max_words, most_suspects
):
    filter_keys = {(None,), *((n,) for n in range(50))}
    df = make_df("key int", [(n,) for n in (None, *range(500))] * 2)
    unmatched, candidates = map(
        bag, KeyBloomFilter(make_df("key bigint", filter_keys), max_words).sift(df)
    )
    assert (
        unmatched + candidates == bag(df) and not unmatched.keys() & candidates.keys()
    )
    assert filter_keys <= candidates.keys() and candidates.total() <= most_suspects
