"""Preprocess a directory of raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage takes the session, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the classifiers. Stage outputs are materialized as Parquet, so executor
loss never triggers recomputation of an earlier stage. All stages accept empty input, and all but
the last preserve every input column, regardless of its name or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.corpus import Corpus
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.mixing import apply_mix
from quotemill.llm.packing import pack_documents
from quotemill.llm.quality import fit_quality_model, filter_by_quality
from quotemill.llm.queries import END_OF_DOCUMENT_ID, plan_production_mix
from quotemill.llm.toxicity import drop_toxic, fit_toxicity_model
from quotemill.llm.vocabulary import Vocabulary
from quotemill.session import build_session, new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    corpus = Corpus(spark, sf_dir)
    return filter_by_quality(
        docs, fit_quality_model(corpus.documents, corpus.training_labels)
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing any toxic passage. Documents with null or empty text are kept."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity_model(corpus.documents, corpus.training_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (lowest doc_id) and all documents with no words."""
    return JaccardJoin(docs).one_per_group()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving doc_id. Documents with no words are dropped."""
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats. Return token ids, sequence and offset per chunk."""
    return pack_documents(docs, Vocabulary.load(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Stage outputs are retained in the shared directory."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
