"""File stream sources and helpers for writing streams to warehouse tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx

from quotemill import paths
from quotemill.operators.versions import deduplicate_by_key
from quotemill.schemas import Columns, to_ddl
from quotemill.session import checkpoint
from quotemill.sources.folders import LISTING, list_folder, with_bodies
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import PARQUET_OPTIONS, TableSpec
from quotemill.warehouse.table import Table

MAX_BATCH_BYTES = 256 * 2**30

BatchHandler = Callable[[Table, DataFrame], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in a folder, regardless of their modification time."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **paths.ANY_FILE_AGE
    )
    return reader.schema(to_ddl(columns)).parquet(folder)


def read_document_stream(
    warehouse: Warehouse, root: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Recursively stream the files under `root` as archive objects.

    Each call lists the folder and appends new or modified files to a manifest, which drives the
    stream. No file is skipped because of its name, size or age, and rewritten files are read again.
    """
    spark = warehouse.spark
    manifest_path = warehouse.folder("progress", "landed_documents")
    paths.make_folder(spark, manifest_path)
    known_files = spark.read.schema(to_ddl(LISTING)).parquet(manifest_path)
    new_files = checkpoint(list_folder(spark, root).subtract(known_files))
    if total_bytes := new_files.agg(F.sum(col("size_bytes") + 1)).first()[0]:
        batches = new_files.repartition(
            math.ceil(total_bytes / max_batch_bytes), "object_key"
        )
        batches.write.mode("append").parquet(manifest_path)
    reader = spark.readStream.options(maxFilesPerTrigger=1, **paths.ANY_FILE_AGE)
    return with_bodies(reader.schema(to_ddl(LISTING)).parquet(manifest_path), root)


def process_available_batches(
    warehouse: Warehouse,
    stream: DataFrame,
    spec: TableSpec,
    process_batch: BatchHandler,
    source: str = "landing",
) -> DataFrame:
    """Apply all available micro-batches to a table, then stop and return its contents.

    Progress is checkpointed per table and `source`, so the next call resumes where this one ended.
    """
    table = warehouse.table(spec)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _batch_id: process_batch(table, batch))
        .option("checkpointLocation", warehouse.folder("progress", spec.name, source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def upsert_max_by(keys: Sequence[str], order_by: Sequence[str]) -> BatchHandler:
    """Return a batch handler that upserts by `keys`, keeping the row with the max `order_by`."""

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            existing.unionByName(updates.select(*existing.columns)), keys, order_by
        )

    return lambda table, batch: table.merge_keys(batch, keys, merge_rows)


def replay(
    df: DataFrame, arrival_col: str, folder: str, deliveries: int
) -> Iterator[DataFrame]:
    """Write `df` to `folder` in arrival order, split into `deliveries` batches of similar size.

    Yields a stream over the folder after each write, for a job to process. Use this to backfill a
    new streaming table in batches of bounded size.
    """
    seconds = expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', `{arrival_col}`)"
    )
    arrival_seconds = coalesce(seconds, lit(0))
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    bounds = (
        df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
        or [0] * deliveries
    )
    for lower, upper in pairwise([float("-inf"), *bounds[:-1], float("inf")]):
        batch = df.filter((arrival_seconds > lower) & (arrival_seconds <= upper))
        batch.write.mode("append").options(**PARQUET_OPTIONS).parquet(folder)
        yield read_parquet_stream(df.sparkSession, folder, dict(df.dtypes))
