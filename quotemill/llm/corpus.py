"""Reads corpus tables and samples labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Read-only access to the tables stored at `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents: doc_id, text, lang, source, n_chars."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Training labels, excluding the holdout set: doc_id, quality, toxic."""
        return self._read("labels").filter(~is_held_out())

    @property
    def pages(self) -> DataFrame:
        """Web pages: page_id, url, html."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns: conv_id, turn, role, text."""
        return self._read("conversations")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: vec_id, embedding, label."""
        return self._read("embeddings")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return `text` and a binary `label` for a deterministic sample of up to `max_documents` ids.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels resolve to 1. The sample
    is drawn from the labels table alone and broadcast, so document texts are not shuffled.
    """
    sample = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
