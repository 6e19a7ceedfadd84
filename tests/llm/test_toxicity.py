"""Tests for maximal segments against brute force, and toxic passage detection on synthetic text."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.queries import toxicity_scores
from quotemill.llm.segments import maximal_segments
from quotemill.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import bag, make_df

LABEL_COLUMNS = "doc_id long, toxic int"

# Synthetic insults. STEM appears with many suffixes, each too rare to be learned by itself.
INSULT, STEM = "zorg", "fwip"
# A harmless word that appears in the training data only in the many duplicates of one toxic text.
NEUTRAL_WORD = "quux"


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse to its left and right."""
    spans = combinations(range(start, end + 1), 2)
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1, total),
        *reference_maximal_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model():
    rng, texts = random.Random(0), [prose(80, i) for i in range(400)]
    for i in range(60):
        words = prose(80, 1000 + i).split()
        for insult in (INSULT, STEM + prose(1, i)):
            words.insert(rng.randrange(80), insult)
        texts.append(" ".join(words))
    texts += [f"{prose(9, 1)} {NEUTRAL_WORD} {prose(9, 2)} {INSULT}"] * 100
    labels = [(i, int(i >= 400)) for i in range(len(texts))] + [
        (0, None),
        (None, 1),
        (560, 0),
    ]
    df = with_clashing_columns(documents([*texts, None]))
    return fit_toxicity_model(df, make_df(LABEL_COLUMNS, labels))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_locates_toxic_passages_at_start_and_end_of_long_text(model):
    passages = [
        f"{INSULT.upper()}, {INSULT}—{INSULT}",
        f"{STEM}zzz é {INSULT} {INSULT}",
    ]
    text = f"🙂 «{passages[0]}» {prose(100_000, 7)} {passages[1]}"
    result = with_toxicity(documents([text]), model).first().toxicity
    assert [
        text[span.start : span.end] for span in result.passages
    ] == passages and result.score > 0.5


def test_drops_only_toxic_rows_and_preserves_columns(model):
    clean = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 8),
        f"{prose(20, 9)} {NEUTRAL_WORD} {NEUTRAL_WORD}",
    ]
    df = with_clashing_columns(documents([*clean, f"{prose(40, 3)} {INSULT} {STEM}o"]))
    filtered_df = drop_toxic(df.union(df), model)
    assert filtered_df.dtypes == df.dtypes
    assert bag(filtered_df, "doc_id", "toxicity") == {
        (i, "mine"): 2 for i in range(len(clean))
    }


def test_model_without_training_data_flags_nothing():
    untrained_model = fit_toxicity_model(documents([]), make_df(LABEL_COLUMNS, []))
    assert drop_toxic(documents([INSULT, None]), untrained_model).count() == 2
    assert with_toxicity(documents([]), untrained_model).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, str(folder)).filter("held_out").join(labels, "doc_id")
    )
    confusion = bag(scored_df, "toxic", "predicted")
    assert confusion[1, 1] > 15 * (confusion[1, 0] + confusion[0, 1])
