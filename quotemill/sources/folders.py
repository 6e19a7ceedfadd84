"""List and read folders of files as archive objects on the executors.

Spark's file sources skip empty files and names that begin with `.` or `_`. An archive has to
account for every key, so these functions use Arrow's file systems instead, which read their
credentials from the executors' environment.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from quotemill import paths
from quotemill.schemas import to_ddl
from quotemill.session import checkpoint, create_small_df

LISTING = {
    "object_key": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
}

# Depth of the ticker folders, each of which is listed recursively by a single task.
_PARALLEL_LISTING_DEPTH = 2
_BATCH_BYTES = 16 << 20
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its file system and a base path with a trailing slash."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", root, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), f"{path.rstrip('/')}/"
    filesystem, base = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    )
    return filesystem, f"{base.rstrip('/')}{path.rstrip('/')}/"


def _expand_folders(listing_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder (an entry with a null size) with its contents."""

    def list_dir(filesystem: fs.FileSystem, base: str, folder: str) -> Iterator[dict]:
        selector = fs.FileSelector(
            base + folder, allow_not_found=True, recursive=recursive
        )
        for info in filesystem.get_file_info(selector):
            key = info.path[len(base) :]
            if info.is_file:
                yield dict(zip(LISTING, (key, info.mtime_ns // 1000, info.size)))
            elif not recursive:
                yield {"object_key": f"{key}/"}

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _resolve_filesystem(root)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for folder in (
                batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    list(list_dir(filesystem, base, folder)), _LISTING_ARROW_SCHEMA
                )

    return listing_df.mapInArrow(expand_batches, to_ddl(LISTING))


def _spread(df: DataFrame) -> DataFrame:
    # Entries are tiny but each costs a request, so Spark must not coalesce partitions by size.
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "object_key")


def list_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List files under `root` whose key starts with `prefix`; empty if the folder is missing."""
    root = paths.qualify_path(spark, root)
    start_folder = prefix[: prefix.rfind("/") + 1]
    listing_df = create_small_df(spark, [(start_folder, None, None)], LISTING)
    for _ in range(start_folder.count("/"), _PARALLEL_LISTING_DEPTH):
        listing_df = _spread(_expand_folders(listing_df, root, recursive=False))
    matches_prefix = col("object_key").startswith(prefix)
    listing_df = listing_df.filter(
        matches_prefix | lit(prefix).startswith(col("object_key"))
    )
    return checkpoint(
        _expand_folders(listing_df, root, recursive=True).filter(matches_prefix)
    )


def with_bodies(listing_df: DataFrame, root: str) -> DataFrame:
    """Add each file's `body`, null for missing files. Files are read only if the column is used."""
    root = paths.qualify_path(listing_df.sparkSession, root)

    @arrow_udf("binary")
    def read_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base = _resolve_filesystem(root)
        bodies, buffered_bytes = [], 0
        for key in (key for keys in batches for key in keys.to_pylist()):
            try:
                with filesystem.open_input_file(base + key) as file:
                    bodies.append(file.read())
                    buffered_bytes += file.size()
            except FileNotFoundError:
                bodies.append(None)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.array(bodies, pa.binary())
                bodies, buffered_bytes = [], 0
        if bodies:
            yield pa.array(bodies, pa.binary())

    return _spread(listing_df).withColumn(
        "body", read_file("object_key").cast("string")
    )


def read_folder_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return the files listed by `list_folder`, with their contents as `body`."""
    return with_bodies(list_folder(spark, root, prefix), root)
