"""Scores document quality with a byte-level convolutional network trained on labelled documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from quotemill.llm.byte_cnn import ByteCnn, train
from quotemill.llm.corpus import labelled_sample

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train a classifier on the `text` of `documents` and the 0/1 `quality` labels, joined on doc_id.

    Training uses a sample of at most `max_documents` full texts, which must fit in the memory of
    the calling process. Null text is treated as empty, and null labels are ignored.
    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    examples = (
        labelled_sample(documents, labels, "quality", max_documents)
        .select("label", coalesce("text", lit("")).alias("text"))
        .distinct()
        .withColumn("digest", xxhash64("text"))
        .orderBy("digest", "label")
        .limit(max_documents)
        .toArrow()
    )
    return train(examples["text"], examples["label"].to_numpy(), steps, seed)


def quality_score(model: ByteCnn, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null text is scored as empty."""

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score_quality(text)


def filter_by_quality(
    documents: DataFrame, model: ByteCnn, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, unchanged and without a shuffle.

    The filter depends only on the text, so duplicate rows are kept or dropped together and other
    columns pass through. Empty input gives an empty result.
    """
    return documents.filter(quality_score(model) >= threshold)
