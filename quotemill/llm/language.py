"""Identifies the language of web pages by combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood is naive Bayes over byte trigrams. The reliability of a declared language is
estimated from all pages. So is the host prior, which uses hierarchical smoothing: a host with few
pages backs off to its site, the site to its domain suffix, and the suffix to the whole crawl and
its country's language. The text dominates for long pages; the other signals decide short and empty
ones.
"""

import html
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from quotemill.llm.batches import text_slices, utf8_bytes
from quotemill.llm.markup import (
    address_parts,
    declared_language,
    language_code,
    visible_text,
)
from quotemill.operators.joins import lookup_join
from quotemill.session import broadcast_object, checkpoint

# Country-code TLDs, keyed by their predominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

MAX_LANGUAGES = 256

_HASH_BITS = 16
_NGRAM_BYTES = 3
_BYTE_NORMALISATION = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
# Assumed accuracy of a declared language or country suffix before any page is observed.
_PRIOR_ACCURACY = 0.8


def _hash_trigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    padded = np.insert(_BYTE_NORMALISATION[data], offsets, 0x20).astype(np.uint32)
    is_letter = padded[1:-1] != 0x20
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[is_letter]
    starts = np.minimum(offsets + np.arange(len(offsets)), len(is_letter))
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
    return buckets.astype(np.intp), starts - np.searchsorted(
        np.flatnonzero(~is_letter), starts
    )


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of hashed trigrams (256 KB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def evidence(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's `n_grams` and `log_likelihoods` relative to its most likely language."""
        buckets, offsets = _hash_trigrams(texts)
        n_grams = np.diff(offsets)
        has_grams = n_grams > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for column, log_probs in zip(scores.T, self.log_probabilities):
            column[has_grams] = np.add.reduceat(
                log_probs[buckets], offsets[:-1][has_grams], dtype=float
            )
        # Each byte appears in three trigrams, so divide to avoid counting it three times.
        scores = (scores - scores.max(axis=1, keepdims=True)) / _NGRAM_BYTES
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        columns = [
            pa.array(n_grams, pa.int64()),
            pa.ListArray.from_arrays(row_offsets, scores.ravel()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_grams", "log_likelihoods"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, texts in text_slices(language_texts, 1 << 20):
                buckets, _ = _hash_trigrams(texts)
                counts[language.as_py()] += np.bincount(
                    buckets, minlength=1 << _HASH_BITS
                )
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals)
        columns = [pa.repeat(language, len(buckets)), buckets, totals[buckets]]
        yield pa.record_batch(columns, ["lang", "cell", "n"])


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a trigram model on each full `text`, labelled by a `lang` tag such as `de` or `pt-BR`.

    Rows without a valid tag or without letters are ignored. If no rows remain, the model contains
    only `und` (undetermined). Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = documents.select(
        language_code(col("lang")).alias("lang"), "text"
    ).dropna()
    counts = (
        labelled.withColumn("text", make_valid_utf8("text"))
        .mapInArrow(_count_trigrams, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("cell", "n")).alias("cells"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    frequencies = np.zeros((max(len(counts), 1), 1 << _HASH_BITS))
    for row, bucket_counts in zip(frequencies, counts["cells"]):
        buckets, n = (field.to_numpy() for field in bucket_counts.values.flatten())
        row[buckets] = n / n.sum()
    # Use the same probability floor for all languages, so an unseen trigram favours none of them.
    smoothed = (
        0.98 * frequencies
        + 0.01 * frequencies.mean(axis=0)
        + 0.01 / frequencies.shape[1]
    )
    languages = tuple(counts["lang"].to_pylist()) or ("und",)
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalise(values: Column) -> Column:
    """Scale the array to sum to 1."""
    return aggregate(
        values,
        lit(0.0),
        lambda total, value: total + value,
        lambda total: transform(values, lambda value: value / total),
    )


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Checkpoint each page's features, dropping the HTML. `votes` is the text-only posterior."""
    broadcast_model = broadcast_object(pages.sparkSession, model)

    @arrow_udf("struct<n_grams: long, log_likelihoods: array<double>>")
    def score_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in text_slices(texts, 1 << 20):
                unescaped = pa.array(map(html.unescape, chunk.to_pylist()), pa.string())
                yield broadcast_model.value.evidence(unescaped)

    features = pages.select(
        "page_id",
        address_parts(col("url")).alias("address"),
        declared_language(col("html")).alias("declared"),
        score_text(visible_text(col("html"))).alias("text"),
    ).select("page_id", "address.*", "declared", "text.*")
    posterior = _normalise(transform("log_likelihoods", lambda value: exp(value)))
    zero_votes = array_repeat(lit(0.0), len(model.languages))
    votes = when(col("n_grams") > 0, posterior).otherwise(zero_votes)
    return checkpoint(features.withColumn("votes", votes))


def _sum_votes(df: DataFrame, keys: list[str], n_languages: int) -> DataFrame:
    sums = [coalesce(F.sum(col("votes")[i]), lit(0.0)) for i in range(n_languages)]
    return df.groupBy(*keys).agg(array(*sums).alias("votes"))


def _propagate_prior(
    children: DataFrame, parents: DataFrame, key: str, child_key: str, smoothing: float
) -> DataFrame:
    """Add a `prior` to each child: its siblings' votes plus `smoothing` times its parent's prior.

    The child's own votes are excluded so that no page is double-counted across levels.
    """
    parent_stats = parents.select(key, col("votes").alias("all_votes"), "prior")
    smoothed_votes = transform(
        "prior",
        lambda p, i: (
            greatest(col("all_votes")[i] - col("votes")[i], lit(0.0)) + smoothing * p
        ),
    )
    joined = lookup_join(children, parent_stats, [key], "left", [child_key])
    return joined.withColumn("prior", _normalise(smoothed_votes)).drop("all_votes")


def _suffix_prior(languages: tuple[str, ...], global_prior: Column) -> Column:
    suffix_to_index = {
        s: i for i, code in enumerate(languages) for s in COUNTRY_SUFFIXES.get(code, ())
    }
    if not suffix_to_index:
        return global_prior
    lang_index = create_map(
        *(lit(x) for pair in suffix_to_index.items() for x in pair)
    )[col("suffix")]
    country_prior = transform(
        global_prior,
        lambda p, i: (1 - _PRIOR_ACCURACY) * p
        + _PRIOR_ACCURACY * (i == lang_index).cast("int"),
    )
    return when(lang_index.isNull(), global_prior).otherwise(country_prior)


def _declaration_likelihoods(
    features: DataFrame,
    languages: tuple[str, ...],
    vote_totals: list[float],
    smoothing: float,
) -> DataFrame:
    """Estimate P(declared | language), with at most one row per model language."""

    def likelihood(votes: Column, i: Column) -> Column:
        is_match = lit(list(languages))[i] == col("declared")
        prior = when(is_match, _PRIOR_ACCURACY).otherwise(
            (1 - _PRIOR_ACCURACY) / len(languages)
        )
        return (votes + smoothing * prior) / (lit(vote_totals)[i] + smoothing)

    counts = _sum_votes(
        features.filter(col("declared").isin(*languages)), ["declared"], len(languages)
    )
    return counts.select(
        "declared", transform("votes", likelihood).alias("if_declared")
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Identify the language of each page, given page_id, url and html columns.

    Returns page_id, host, declared, text_language (from the text alone; null without letters),
    language and its posterior `confidence`. Each level of the prior weights its parent with a
    pseudocount of `smoothing` pages. HTML is scanned once and never shuffled, and skewed hosts are
    spread across partitions.

    Null or invalid URLs, HTML and declarations contribute no evidence; a page with no evidence gets
    the crawl's most common language. Ties are broken by language code. Duplicate rows are all
    counted and returned. Other columns are ignored, and empty input gives an empty result.
    """
    languages = model.languages
    n = len(model.languages)
    features = _extract_page_features(pages, model)
    vote_totals = _sum_votes(features, [], n).first().votes
    global_prior = lit([(votes + 1) / (sum(vote_totals) + n) for votes in vote_totals])

    hosts = checkpoint(
        _sum_votes(features.dropna(subset="host"), ["suffix", "site", "host"], n)
    )
    sites = _sum_votes(hosts, ["suffix", "site"], n)
    suffixes = _sum_votes(hosts, ["suffix"], n).withColumn(
        "prior", _suffix_prior(languages, global_prior)
    )
    sites = checkpoint(_propagate_prior(sites, suffixes, "suffix", "site", smoothing))
    hosts = checkpoint(_propagate_prior(hosts, sites, "site", "host", smoothing))
    declarations = _declaration_likelihoods(features, languages, vote_totals, smoothing)
    enriched = _propagate_prior(features, hosts, "host", "page_id", smoothing)
    enriched = enriched.join(broadcast(declarations), "declared", "left")

    def unnormalised_posterior(log_likelihood: Column, i: Column) -> Column:
        declared_likelihood = coalesce(col("if_declared")[i], lit(1.0))
        return (
            exp(log_likelihood)
            * declared_likelihood
            * coalesce("prior", global_prior)[i]
        )

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return element_at(lit(list(languages)), position)

    posterior = _normalise(transform("log_likelihoods", unnormalised_posterior))
    return enriched.withColumn("posterior", posterior).select(
        "page_id",
        "host",
        "declared",
        when(col("n_grams") > 0, argmax_language("votes")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
    )
