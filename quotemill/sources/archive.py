"""The JSON archive that every load writes to before updating a table.

An entry is keyed by dataset, ticker and run date. Entries are stored as gzipped JSON Lines under
`archive/<dataset>/run_date=<date>/ticker_bucket=<n>/`. Compared with a document per entry, a run
writes a few large files, a skewed ticker is split across tasks, and looking up an entry still
reads a single partition. Uncompressed JSON Lines files in those partitions are read as well.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemill.operators.merges import Merge, replace_groups
from quotemill.paths import ANY_FILE_AGE
from quotemill.run import Run
from quotemill.sources.documents import Dataset
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    RUN_DATE_PARTITION,
    TICKER_BUCKET_PARTITION,
    TableSpec,
)

_REPLACE_ENTRIES = partial(replace_groups, keys=["ticker"])

# Records are mostly repeated field names, which compress well even at the fastest level.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def archive_table(dataset: Dataset) -> TableSpec:
    """Return the table spec for a dataset's archive entries."""
    return TableSpec(
        "archive",
        dataset.name,
        {"run_date": "date", "ticker": "string", **dataset.layout.columns},
        partition_by={**RUN_DATE_PARTITION, **TICKER_BUCKET_PARTITION},
        sort_by=("ticker",),
        file_format="json",
        options={"ignoreNullFields": "false", **_COMPRESSION},
    )


class Archive:
    """Reads and writes one dataset's entries in an environment's archive."""

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        self._table = warehouse.table(archive_table(dataset))
        self._columns = self._table.spec.columns

    def write(
        self, records_df: DataFrame, run: Run, merge_fn: Merge = _REPLACE_ENTRIES
    ) -> None:
        """Archive records under the run date, merging with that date's data using `merge_fn`.

        By default, only the entries for tickers present in `records_df` are replaced.
        """
        self._table.merge(run.dated(records_df), merge_fn)

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the archived records, optionally filtered to one run date."""
        records_df = self._table.read().select(*self._columns)
        return (
            records_df.filter(col("run_date") == run_date) if run_date else records_df
        )

    def entry(self, ticker: str, run_date: date) -> DataFrame:
        """Read the records for one ticker and run date, scanning only their partition."""
        key_df = self._table.spark.range(1).select(
            lit(run_date).alias("run_date"), lit(ticker).alias("ticker")
        )
        bucket_df = self._table.read(self._table.partitions_of(key_df))
        return bucket_df.filter(col("ticker") == ticker).select(*self._columns)

    def stream(self) -> DataFrame:
        """Stream the archived records, with the file modification time as `filed_at`.

        A same-day rerun rewrites a bucket's records to new files and deletes the old ones.
        """
        table = self._table
        reader = table.spark.readStream.schema(table.scan().schema)
        stream_df = reader.options(ignoreMissingFiles=True, **ANY_FILE_AGE).json(
            table.location
        )
        return stream_df.selectExpr(
            *self._columns, "_metadata.file_modification_time AS filed_at"
        )
