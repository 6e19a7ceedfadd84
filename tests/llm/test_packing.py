"""Tests for bin completion against exhaustive search, and for lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.bin_completion import best_fit_decreasing, complete_bins
from quotemill.llm.corpus import Corpus
from quotemill.llm.packing import assemble_sequences, pack_documents
from quotemill.llm.queries import packed_sequences
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import make_df

END = 2


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin's load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        steps = [
            (*best[subset ^ 1 << i], n)
            for i, n in enumerate(lengths)
            if subset >> i & 1
        ]
        candidates = (
            (b, load + n) if load + n <= capacity else (b + 1, n)
            for b, load, n in steps
        )
        best.append(min(candidates))
    return best[-1][0]


def assert_contiguous(pieces, capacity: int) -> None:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 31) | st.integers(6, 14), max_size=11),
    st.sampled_from([31, 32]),
)
def test_completed_search_is_optimal(lengths, capacity):
    bins = complete_bins(lengths, capacity, max_steps=10**9)
    assert Counter(n for contents in bins for n in contents) == Counter(lengths)
    assert all(sum(contents) <= capacity for contents in bins)
    assert len(bins) == optimal_bin_count(lengths, capacity)


def test_search_beats_best_fit_and_falls_back_to_it_at_step_limit():
    rng, lengths = random.Random(3), []
    for _ in range(12):
        first = rng.randint(38, 48)
        second = rng.randint(25, 30)
        lengths += [first, second, 100 - first - second]
    greedy_bins = best_fit_decreasing(lengths, 100)
    assert len(complete_bins(lengths, 100, max_steps=10**6)) == 12 < len(greedy_bins)
    assert complete_bins(lengths, 100, max_steps=0) == greedy_bins


@pytest.mark.usefixtures("many_tasks")
def test_packed_documents_round_trip_across_shards(vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        prose(20_000, 0),
        *(prose(n, n) for n in range(40)),
    ]
    df = with_clashing_columns(documents(texts))
    packed_df = pack_documents(
        df, vocabulary, END, capacity=32, shard_pieces=200
    ).checkpoint()
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous(pieces, 32)

    actual = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(actual[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 32
        )
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        actual[piece.doc_id] += ids[piece.offset : piece.offset + piece.length].tolist()
    encoded = vocabulary.tokenizer.encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert actual == {
        doc_id: [*encoding.ids, END] for doc_id, encoding in enumerate(encoded)
    }


def test_packs_duplicate_rows_and_null_ids(vocabulary):
    df = make_df("doc_id long, text string", [(1, " a a a")] * 5 + [(None, " a a a")])
    pieces = pack_documents(df, vocabulary, END, capacity=8).collect()
    assert_contiguous(pieces, 8)
    assert Counter(piece.doc_id for piece in pieces) == {1: 5, None: 1}
    assert len({piece.sequence_id for piece in pieces}) == 3


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16, 2**32 - 1])
def test_out_of_vocabulary_end_id_is_not_truncated(vocabulary, end_id):
    (piece,) = pack_documents(
        documents(["<|endoftext|>"]), vocabulary, end_id
    ).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [vocabulary.size - 1, end_id]


def test_shard_packing_is_independent_of_row_order_and_batch_size(vocabulary, setting):
    df = documents(prose(n % 9, n) for n in range(60))
    expected = sorted(pack_documents(df, vocabulary, END, capacity=16).collect())
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    reversed_df = df.orderBy("doc_id", ascending=False)
    assert (
        sorted(pack_documents(reversed_df, vocabulary, END, capacity=16).collect())
        == expected
    )


def test_empty_input_returns_no_pieces(vocabulary):
    assert pack_documents(documents([]), vocabulary, END).collect() == []


def test_corpus_packing_overhead_is_at_most_one_percent(spark, corpus_dir, vocabulary):
    pieces = packed_sequences(spark, corpus_dir).collect()
    ids = {
        row.doc_id: [
            *vocabulary.tokenizer.encode(row.text, add_special_tokens=False).ids,
            END,
        ]
        for row in Corpus(spark, corpus_dir).documents.collect()
    }
    assert_contiguous(pieces, 1024)
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * total_tokens / 1024
