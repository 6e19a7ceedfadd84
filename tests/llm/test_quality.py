"""Tests for the byte-level CNN: gradients, text coverage and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quotemill.llm.byte_cnn import CHUNK_BYTES, REPEAT_SYMBOL, ByteCnn, Chunks
from quotemill.llm.corpus import Corpus, is_held_out
from quotemill.llm.quality import fit_quality_model, filter_by_quality, quality_score
from quotemill.llm.queries import quality_scores
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import bag, make_df

LABEL_COLUMNS = "doc_id long, quality int"


def junk(n_words: int, seed: int) -> str:
    """Generate deliberately corrupted prose."""
    return prose(n_words, seed).replace(" ", "$$ ")


@pytest.fixture
def network() -> ByteCnn:
    rng = np.random.default_rng(0)
    weights = ByteCnn.untrained(rng, 0.5).weights
    return ByteCnn(*(values + rng.normal(0, 0.1, values.shape) for values in weights))


@pytest.fixture(scope="module")
def model() -> ByteCnn:
    texts = [(prose if i % 2 else junk)(i % 90 + 5, i) for i in range(200)]
    labels = [(i, i % 2) for i in range(200)] + [(1, 1), (3, None), (None, 0), (999, 0)]
    df = with_clashing_columns(documents([*texts, None]))
    return fit_quality_model(df, make_df(LABEL_COLUMNS, [*labels, (200, 1)]), steps=80)


@pytest.mark.parametrize("scale", [1, 30])
def test_gradients_match_finite_differences(network, scale):
    chunks = Chunks(pa.array([prose(90 * scale, 1), junk(60 * scale, 2)]))
    symbols = chunks.symbols(slice(None))
    counts = chunks.counts
    labels = np.array([1, 0])
    rng = np.random.default_rng(1)

    def compute_loss() -> float:
        logits = np.array(
            [v.mean() for v in np.split(network.votes(symbols), counts[:1])]
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        network.weights, network.gradients(symbols, counts, labels)
    ):
        delta = 1e-8 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_chunks_overlap_and_cover_the_whole_text():
    text = prose(400, 3)
    symbols = Chunks(pa.array([text])).symbols(slice(None))
    chunks = (symbols[:, :CHUNK_BYTES] % REPEAT_SYMBOL).astype(np.uint8)
    starts = [text.index(bytes(chunk).decode()) for chunk in chunks]
    assert (starts[0], starts[-1] + CHUNK_BYTES) == (0, len(text))
    assert np.diff(starts).max() < CHUNK_BYTES - 8


def test_drops_long_low_quality_text_despite_clean_prefix(model):
    texts = [
        prose(100_000, 1),
        f"{prose(3000, 1)} {junk(100_000, 2)}",
        junk(30, 3),
        prose(30, 4),
    ]
    df = with_clashing_columns(documents(texts))
    filtered_df = filter_by_quality(df.union(df), model)
    assert filtered_df.dtypes == df.dtypes and bag(filtered_df, "doc_id") == {
        (0,): 2,
        (3,): 2,
    }


def test_learns_low_quality_passage_at_any_offset_in_long_text():
    # Pairs of synthetic texts that differ only in one deliberately corrupted passage.
    clean = [prose(1000, seed)[:2700] for seed in range(12)]
    offsets = [50, 600, 1300, 2550] * 3
    passage = junk(60, 0)[:100]
    corrupted = [
        text[:pos] + passage + text[pos + 100 :] for text, pos in zip(clean, offsets)
    ]
    labels = make_df(
        LABEL_COLUMNS, [(i, int(i < len(clean))) for i in range(2 * len(clean))]
    )
    trained_model = fit_quality_model(documents(clean + corrupted), labels)
    assert trained_model.probabilities(pa.array(corrupted)).max() < 0.45
    assert trained_model.probabilities(pa.array(clean)).min() > 0.55


def test_edge_case_texts_get_valid_probabilities_and_null_scores_as_empty(model):
    scores = [
        row[0]
        for row in documents(EDGE_CASE_TEXTS).select(quality_score(model)).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_predicts_smoothed_prior_when_a_class_is_missing():
    df = documents(["one", "two"])
    single_class_model = fit_quality_model(df, make_df(LABEL_COLUMNS, [(0, 1), (1, 1)]))
    assert single_class_model.probabilities(pa.array(["three", ""])) == pytest.approx(
        [0.75, 0.75]
    )
    untrained_model = fit_quality_model(documents([]), make_df(LABEL_COLUMNS, []))
    assert filter_by_quality(documents([]), untrained_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir):
    assert Corpus(spark, corpus_dir).training_labels.filter(is_held_out()).isEmpty()
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scored_df = (
        quality_scores(spark, corpus_dir).filter(col("held_out")).join(labels, "doc_id")
    )
    confusion: Counter = bag(scored_df, "quality", "predicted")
    assert (
        confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] > 5 * confusion[0, 1]
    )
