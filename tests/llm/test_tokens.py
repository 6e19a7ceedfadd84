"""Tests for token counts and ids, using the tokenizer library as the reference."""

import os
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.corpus import Corpus
from quotemill.llm.queries import token_counts
from quotemill.llm.token_counts import TokenCounter, with_token_counts
from quotemill.llm.vocabulary import Encoder, Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import bag

FRAGMENTS = [*"  \n\t\xa0\N{EM SPACE}'éà7,.?", "'s", "ab", "<|endoftext|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    return lambda text: vocabulary.tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tools(vocabulary):
    return TokenCounter(vocabulary), Encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_counts_and_ids_match_tokenizer_library(tools, library_ids, texts):
    (counter, encoder), column = tools, pa.array(texts, pa.string())
    expected = list(map(library_ids, texts))
    ids, offsets = encoder.encode(column)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert counter.count(column).tolist() == list(map(len, expected))


def test_splitting_at_fragment_boundaries_preserves_tokens(tools, library_ids):
    texts = ["".join(parts) for parts in product(dict.fromkeys(FRAGMENTS), repeat=4)]
    (counter, encoder), column = tools, pa.array(texts)
    expected = list(map(library_ids, texts))
    assert encoder.encode(column)[0].tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    assert counter.count(column).tolist() == list(map(len, expected))


def test_preserves_columns_for_edge_case_long_and_duplicate_rows(
    vocabulary, library_ids
):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_001, " " * 5000, prose(100_000, 1)]
    df = with_clashing_columns(documents(texts))
    counts_df = with_token_counts(df.union(df), vocabulary)
    assert counts_df.columns == [*df.columns, "n_tokens"]
    expected = [
        (doc_id, len(library_ids(text)), "mine") for doc_id, text in enumerate(texts)
    ]
    assert bag(counts_df, "doc_id", "n_tokens", "size") == Counter(expected * 2)


def test_empty_input_returns_no_counts(vocabulary):
    assert with_token_counts(documents([]), vocabulary).collect() == []


def test_counts_tokens_for_every_corpus_document(spark, corpus_dir, library_ids):
    expected = Counter(
        (row.doc_id, len(row.text.encode()), n := len(library_ids(row.text)), n > 512)
        for row in Corpus(spark, corpus_dir).documents.collect()
    )
    assert bag(token_counts(spark, corpus_dir)) == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
