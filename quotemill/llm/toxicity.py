"""Detects toxic passages as maximal-scoring segments and scores them by extreme-value statistics.

Each word's score is its log-odds of occurring in toxic versus clean text, under Dirichlet priors.
One linear scan finds every maximal segment. In a clean text of n words, the expected number of
segments scoring at least S (the E-value) is about K * n * exp(-lambda * S) (Karlin and Altschul,
1990), so length alone neither flags a text nor dilutes a toxic passage. Passages with an E-value
below 1 are significant, and the sum of their negative log E-values is mapped to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_distinct,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    log1p,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from quotemill.llm.batches import lengths_to_parent_indices, text_slices
from quotemill.llm.corpus import labelled_sample
from quotemill.llm.segments import STEM_LENGTHS, STEM_MARK, Lexicon, Words, scan
from quotemill.schemas import to_ddl
from quotemill.session import checkpoint

MAX_TOXICITY = 0.5

_MIN_LOG_ODDS = 2.0
_MAX_NEUTRAL_SCORE = -0.05
_OCCURRENCE_COLUMNS = {
    "term": "string",
    "before": "int",
    "after": "int",
    "clean": "long",
}
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "segments": pa.list_(_PASSAGE_TYPE)}
)
_SCAN_TYPE = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and logistic calibration parameters."""

    lexicon: Lexicon
    log_rate: float = 0.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def scan(self, text_col: Column | str) -> Column:
        """Scan the full text and return a struct of its `n_words` and all maximal `segments`."""
        lexicon = self.lexicon

        @arrow_udf(_SCAN_TYPE)
        def find_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, text_slice in text_slices(texts, 2 << 20):
                    yield pa.array(scan(text_slice, lexicon), _SCAN_RESULT_TYPE)

        return find_segments(make_valid_utf8(text_col))

    def passages(self, scan_col: Column) -> Column:
        """Return the significant segments, each with its `surprise` (negative log E-value)."""

        def add_surprise(segment: Column) -> Column:
            log_e_value = (
                self.log_rate + log(scan_col["n_words"]) - self.decay * segment["score"]
            )
            return segment.withField("surprise", -log_e_value)

        return F.filter(
            transform(scan_col["segments"], add_surprise), lambda x: x["surprise"] > 0
        )

    def evidence(self, scan_col: Column) -> Column:
        """Return log1p of the total `surprise` across all significant passages."""
        surprises = self.passages(scan_col)["surprise"]
        return log1p(aggregate(surprises, lit(0.0), lambda acc, x: acc + x))

    def probability(self, scan_col: Column) -> Column:
        """Return the calibrated probability that the text is toxic."""
        return 1 / (1 + exp(-self.intercept - self.slope * self.evidence(scan_col)))


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word counts for clean texts, and each occurrence with context hashes for toxic ones."""
    for batch in batches:
        is_toxic = pc.equal(batch["label"], 1)
        for _, texts in text_slices(batch["text"].filter(pc.invert(is_toxic))):
            words = Words(texts)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            nulls = pa.nulls(len(counts), pa.int32())
            yield pa.record_batch(
                [words.distinct, nulls, nulls, counts], list(_OCCURRENCE_COLUMNS)
            )
        for _, texts in text_slices(batch["text"].filter(is_toxic)):
            words = Words(texts)
            word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, word_bytes), np.uint32
            ).view(np.int32)
            # Pad with two zeros so context windows do not cross text boundaries.
            positions = np.arange(len(words.codes)) + 2 * (
                1 + lengths_to_parent_indices(np.diff(words.offsets))
            )
            padded = np.zeros(len(positions) + 2 * len(words.offsets), np.int32)
            padded[positions] = hashes[words.codes]
            contexts = [
                padded[positions + step] + 3 * padded[positions + 2 * step]
                for step in (-1, 1)
            ]
            columns = [
                words.distinct.take(words.codes),
                *contexts,
                np.zeros_like(positions),
            ]
            yield pa.record_batch(columns, list(_OCCURRENCE_COLUMNS))


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each `term` in `toxic` and `clean` texts.

    Duplicates and near-duplicates of a toxic text would make its benign words look toxic, so toxic
    occurrences that share the two preceding or the two following words are counted once.
    """
    labelled_texts = examples.select("label", make_valid_utf8("text").alias("text"))
    return checkpoint(
        labelled_texts.mapInArrow(
            _extract_term_occurrences, to_ddl(_OCCURRENCE_COLUMNS)
        )
        .groupBy("term", "before")
        .agg(F.min("after").alias("after"), F.sum("clean").alias("clean"))
        .groupBy("term")
        .agg(count_distinct("after").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _fit_lexicon(counts: DataFrame, pseudocount: float, max_terms: int) -> Lexicon:
    """Select statistically significant terms, aggregating the remaining words' counts by stem."""
    n_words, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon({}, _MAX_NEUTRAL_SCORE)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    toxic, clean = col("toxic"), col("clean")
    log_odds = log(
        (toxic / toxic_rate + pseudocount) / (clean / (1 - toxic_rate) + pseudocount)
    )
    log_ratio = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0.0)
        for count, expected in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    is_significant = (log_odds >= _MIN_LOG_ODDS) & (
        log_ratio >= math.log(10 + n_words / 10)
    )

    stems = array(*(concat(left("term", lit(n)), lit(STEM_MARK)) for n in STEM_LENGTHS))
    stem_counts = (
        counts.filter(~is_significant & (length("term") >= min(STEM_LENGTHS)))
        .withColumn("term", explode(array_distinct(stems)))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    ranked_terms = (
        counts.union(stem_counts)
        .filter(is_significant)
        .orderBy(log_ratio.desc(), "term")
    )
    terms = ranked_terms.limit(max_terms).withColumn("log_odds", log_odds).collect()
    coverage = min(sum(term.toxic for term in terms) / n_toxic, 0.5)
    neutral_score = min(math.log(1 - coverage), _MAX_NEUTRAL_SCORE)
    return Lexicon({term.term: term.log_odds for term in terms}, neutral_score)


def _fit_null_distribution(model: ToxicityModel, scans: DataFrame) -> ToxicityModel:
    """Fit K and lambda to clean-text segments by peaks over threshold, at the minimum term score.

    One pseudo-observation keeps lambda at 1, its value for exact log-odds, if no segments exist.
    """
    segments = col("scan.segments")
    excess = aggregate(
        segments["score"], lit(0.0), lambda acc, x: acc + x - _MIN_LOG_ODDS
    )
    totals = scans.filter("label = 0").agg(
        *map(F.sum, ("scan.n_words", size(segments), excess))
    )
    n_words, n_segments, total_excess = (
        1 + round(value or 0, 6) for value in totals.first()
    )
    decay = n_segments / total_excess
    log_rate = math.log(n_segments / n_words) + decay * _MIN_LOG_ODDS
    return replace(model, decay=decay, log_rate=log_rate)


def _fit_calibration(model: ToxicityModel, scans: DataFrame) -> ToxicityModel:
    """Fit logistic regression on binned evidence, weakly regularized to a conservative prior."""
    evidence = F.round(model.evidence(col("scan")), 2)
    histogram = sorted(scans.groupBy(evidence, "label").count().collect())
    values, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(values), values])
    prior_weights = np.array([-3.0, 3.0])
    reg_param = 0.1
    # The logistic loss has curvature at most 1/4, so every step improves the fit.
    inv_hessian_bound = np.linalg.inv(
        features.T * counts / 4 @ features + reg_param * np.eye(2)
    )
    weights, step = prior_weights, np.inf
    while np.abs(step).max() > 1e-4:
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        step = inv_hessian_bound @ (
            features.T @ (counts * errors) + reg_param * (weights - prior_weights)
        )
        weights = weights - step
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_terms: int = 50_000,
    pseudocount: float = 1.0,
) -> ToxicityModel:
    """Train a model to predict the 0/1 `toxic` label from document `text`, joining on doc_id.

    Training uses the full text of a sample of at most `max_documents`, and the model keeps the
    `max_terms` most discriminative words and stems. The Dirichlet priors add `pseudocount` to every
    term, split between the classes in proportion to their size. Null labels are ignored. If either
    class has no examples, the model finds no passages and gives all texts the same score.
    """
    examples = labelled_sample(documents, labels, "toxic", max_documents)
    model = ToxicityModel(_fit_lexicon(_word_counts(examples), pseudocount, max_terms))
    scans = checkpoint(examples.select("label", model.scan("text").alias("scan")))
    return _fit_calibration(_fit_null_distribution(model, scans), scans)


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct with each full text's `score` (0 to 1) and toxic `passages`. Does not shuffle.

    Each passage has zero-based `start` and `end` code point offsets, a `score` and a `surprise`.
    Null and empty texts have no passages and get the same score as any other text without them.
    Duplicate rows and other columns are preserved, but an existing `output_col` is overwritten.
    Empty input returns an empty DataFrame.
    """
    scan_col = col(output_col)
    toxicity = struct(
        model.probability(scan_col).alias("score"),
        model.passages(scan_col).alias("passages"),
    )
    return documents.withColumn(output_col, model.scan(text_col)).withColumn(
        output_col, toxicity
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all input columns."""
    nested_df = documents.select(struct("*").alias("row"), "text")
    return (
        with_toxicity(nested_df, model)
        .filter(col("toxicity.score") < threshold)
        .select("row.*")
    )
