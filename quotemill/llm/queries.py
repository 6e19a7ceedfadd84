"""Queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from quotemill.llm.corpus import Corpus, is_held_out
from quotemill.llm.embedding_dedup import group_near_duplicate_vectors
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.language import fit_text_model, identify_languages
from quotemill.llm.mixing import (
    cyclic_weights,
    document_sizes,
    plan_mix,
    source_targets,
)
from quotemill.llm.packing import pack_documents
from quotemill.llm.quality import MIN_QUALITY, fit_quality_model, quality_score
from quotemill.llm.token_counts import with_token_counts
from quotemill.llm.toxicity import MAX_TOXICITY, fit_toxicity_model, with_toxicity
from quotemill.llm.vocabulary import Vocabulary

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
END_OF_DOCUMENT_ID = 2
LONG_DOCUMENT_TOKENS = 512


def _classify_scores(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5x the corpus word count, using each document at most twice."""
    sizes = document_sizes(documents)
    weights = cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    return plan_mix(sizes, source_targets(sizes, weights, MIX_SHARE, MAX_REPEATS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on no held-out labels."""
    corpus = Corpus(spark, folder)
    model = fit_quality_model(corpus.documents, corpus.training_labels)
    scores = corpus.documents.select("doc_id", quality_score(model).alias("score"))
    return _classify_scores(scores, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    corpus = Corpus(spark, folder)
    model = fit_toxicity_model(corpus.documents, corpus.training_labels)
    scores = with_toxicity(corpus.documents, model).select("doc_id", "toxicity.*")
    return _classify_scores(scores, MAX_TOXICITY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    plan = plan_production_mix(Corpus(spark, folder).documents)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return JaccardJoin(Corpus(spark, folder).documents).groups()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    chunks = pack_documents(
        Corpus(spark, folder).documents, Vocabulary.load(), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, flagging those over the token limit."""
    return with_token_counts(Corpus(spark, folder).documents, Vocabulary.load()).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > LONG_DOCUMENT_TOKENS).alias("over_limit"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents."""
    corpus = Corpus(spark, folder)
    return identify_languages(corpus.pages, fit_text_model(corpus.documents))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag which ones to keep."""
    return group_near_duplicate_vectors(Corpus(spark, folder).embeddings)
