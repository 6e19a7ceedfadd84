"""Reads and partition-level writes for a single catalog table.

File-based tables have no row-level updates, so a change rewrites the affected partitions. Tables
are declared with dynamic partition overwrite: Spark stages the new files and commits them only
after every task has succeeded, so a lost executor or a failed job leaves the existing rows intact.
Each table assumes one writer at a time.
"""

from collections.abc import Sequence, Set
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, desc, expr, lit, struct

from quotemill import paths
from quotemill.operators.merges import Merge, conform_to_schema
from quotemill.operators.sieve import KeyBloomFilter
from quotemill.schemas import Columns, to_ddl, quote_identifiers
from quotemill.session import checkpoint, run_concurrently, estimate_size_bytes
from quotemill.warehouse.layout import (
    DEFAULT_TICKER_BUCKETS,
    PARQUET_OPTIONS,
    TableSpec,
)

# An empty marker directory named <prefix><count> stores the bucket count in the table location.
_BUCKET_MARKER_PREFIX = "_ticker_buckets_"

# Approximate ratio of the in-memory size of rows during a sort to their size on disk.
_SORT_EXPANSION_FACTOR = 8

# A _SUCCESS marker costs one request per write and is meaningless for a frequently written table.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def _intersect_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in both inputs. Unlike a join, aggregating reduces hot keys pre-shuffle."""
    tagged_df = target_df.select(*keys, lit(1).alias("_side")).union(
        batch_df.select(*keys, lit(2))
    )
    grouped_df = tagged_df.groupBy(*keys).agg(bit_or("_side").alias("_sides"))
    return grouped_df.filter("_sides = 3").select(*keys)


class Table:
    """A table in the session's catalog, created on first use.

    Partition names use the `SHOW PARTITIONS` format, for example `trade_month=202603`. Their number
    is bounded by the date range and the bucket count, so they are safe to collect to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        namespace: str,
        location: str,
        ticker_buckets: int = DEFAULT_TICKER_BUCKETS,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{namespace}.{spec.name}"
        self.location = location
        self._derived = [name for name in spec.partition_by if name not in spec.columns]
        format_options = PARQUET_OPTIONS if spec.file_format == "parquet" else {}
        self._options = {**format_options, **spec.options, **_WRITE_OPTIONS}
        if not spark.catalog.tableExists(self.name):
            is_new = not paths.exists(spark, location)
            if is_new and self._is_bucketed():
                paths.make_folder(
                    spark, f"{location}/{_BUCKET_MARKER_PREFIX}{ticker_buckets}"
                )
            self._register(spec.columns if is_new else self._columns_in_files(), is_new)

    @cached_property
    def ticker_buckets(self) -> int:
        """The bucket count fixed at table creation, unaffected by later config changes."""
        marker = paths.find_first_match(
            self.spark, self.location, f"{_BUCKET_MARKER_PREFIX}*"
        )
        return (
            int(marker.removeprefix(_BUCKET_MARKER_PREFIX))
            if marker
            else DEFAULT_TICKER_BUCKETS
        )

    def scan(self) -> DataFrame:
        """Return all rows, including the partition columns so that callers can filter on them."""
        # This no-op filter makes Spark estimate the table size from its files. Without it, the
        # planner assumes that any partitioned table is very large.
        predicates = [f"{name} IS NOT NULL" for name in self.spec.partition_by]
        return self.spark.table(self.name).filter(" AND ".join(predicates) or "true")

    def read(self, partitions: Set[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.scan()
        if partitions is not None:
            df = df.filter(self._partition_name().isin(sorted(partitions)))
        return df.drop(*self._derived)

    def read_to_rewrite(self, partitions: Set[str]) -> DataFrame:
        """Read partitions in tasks that are small enough to sort their rows without a shuffle.

        Spark packs the files of a scan into few tasks, so a large read is split into several scans.
        """
        cores = self.spark.sparkContext.defaultParallelism
        names = sorted(partitions)
        bytes_per_scan = cores * self.spark._jconf.filesMaxPartitionBytes()
        sort_bytes = _SORT_EXPANSION_FACTOR * estimate_size_bytes(self.read(partitions))
        n_scans = min(sort_bytes // bytes_per_scan + 1, len(names)) or 1
        return reduce(
            DataFrame.union, (self.read(set(names[i::n_scans])) for i in range(n_scans))
        )

    def partitions(self) -> set[str]:
        """Return the partitions registered in the catalog."""
        if not self.spec.partition_by:
            return set()
        return {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def discover_partitions(self) -> None:
        """Register partition directories left by an earlier or interrupted write in the catalog."""
        self.spark.catalog.recoverPartitions(self.name)
        self._record_size()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to."""
        names_df = (
            self._with_partition_columns(df).select(self._partition_name()).distinct()
        )
        return {row[0] for row in names_df.collect()}

    def latest(self, column: str) -> date | None:
        """Return the maximum date in the column that the table is partitioned by, or None.

        Partitions are scanned newest first, so this normally reads only one.
        """
        for partition in sorted(
            self.partitions(), key=lambda p: (len(p), p), reverse=True
        ):
            dates_df = self.read({partition}).select(column).dropna()
            if latest_row := dates_df.orderBy(desc(column)).first():
                return latest_row[0]
        return None

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add the table's default values for columns that are missing from `df`."""
        defaults = self.spec.defaults.items()
        return df.withColumns(
            {col: expr(sql) for col, sql in defaults if col not in df.columns}
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with the table's defaults."""
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.replace_partitions(df, also=self.partitions())

    def replace_partitions(
        self,
        df: DataFrame,
        also: Set[str] = frozenset(),
        settled: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any in `also` that get no rows.

        `settled` holds unchanged rows read directly from this table. They are written along with
        `df` but are not shuffled.
        """
        dirs = {partition: f"{self.location}/{partition}" for partition in sorted(also)}
        old_files = {
            p: paths.find_first_match(self.spark, dirs[p], "[^._]*") for p in dirs
        }
        self._insert(df, overwrite=True, settled=settled)
        # Dynamic overwrite skips partitions that receive no rows. Detect them by their leftover
        # files to avoid recomputing the DataFrame.
        for partition, old_file in old_files.items():
            if old_file and paths.exists(self.spark, f"{dirs[partition]}/{old_file}"):
                self._clear(partition)

    def merge(
        self, batch_df: DataFrame, merge_fn: Merge, keys: Sequence[str] = ()
    ) -> None:
        """Overwrite the batch's partitions with `merge_fn(existing rows, batch_df)`.

        The merge key must determine the partition. The batch is read more than once, so an
        expensive one should be checkpointed first. If `merge_fn` changes only rows whose keys are
        in the batch, pass `keys` to rewrite the other rows without a shuffle.
        """
        affected = self._stored_partitions_of(batch_df)
        if keys:
            unchanged_df, target_df = KeyBloomFilter(batch_df.select(*keys)).sift(
                self.read_to_rewrite(affected)
            )
        else:
            unchanged_df = None
            target_df = self.read(affected)
        self._insert(
            merge_fn(target_df, self.with_defaults(batch_df)),
            overwrite=True,
            settled=unchanged_df,
        )

    def merge_keys(
        self, batch_df: DataFrame, keys: Sequence[str], merge_fn: Merge
    ) -> None:
        """Upsert into a table with one row per key, shuffling only the keys of most existing rows.

        `merge_fn` is called on subsets of the keys and must handle each key independently. Only
        partitions with an updated row are rewritten, and new keys in other partitions are appended,
        so a replayed batch writes nothing. Key comparison is null-safe.
        """
        existing_partitions = self.partitions()
        batch_df = self.with_defaults(batch_df)
        batch_partitions = (
            self.partitions_of(batch_df) if existing_partitions else set()
        )
        affected = existing_partitions & batch_partitions
        target_df = self.read(affected).drop(*self.spec.generated)
        if not affected:
            self._insert(merge_fn(target_df, batch_df), overwrite=True)
            return

        key = struct(*keys).alias("key")

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            return df.select(key, struct(*target_df.columns).alias(alias))

        bloom = KeyBloomFilter(_intersect_keys(target_df, batch_df, keys))
        (unmatched_df, candidates_df), current_df = (
            bloom.sift(batch_df),
            bloom.sift(target_df).suspects,
        )
        merged_df = pack_rows(merge_fn(current_df, candidates_df), "new").join(
            pack_rows(current_df, "old"), "key", "left"
        )
        changed_df = merged_df.filter("NOT new <=> old").selectExpr(
            "new.*", "old IS NULL AS _new"
        )
        changed_df = checkpoint(changed_df)

        def get_upserts(partitions: Set[str]) -> DataFrame:
            inserts_df = merge_fn(
                target_df.limit(0), self._within(unmatched_df, partitions)
            )
            upserts_df = self._within(changed_df, partitions)
            return inserts_df.select(*target_df.columns).union(
                upserts_df.select(*target_df.columns)
            )

        append_partitions = affected - self.partitions_of(changed_df.filter("NOT _new"))
        # The two writes share no partition or staging directory, and a retry completes either one.
        writes = (
            [partial(self.append, get_upserts(append_partitions))]
            if append_partitions
            else []
        )
        # Overwrite unregistered partitions too, as they may hold files from an interrupted write.
        if rewrite_partitions := batch_partitions - append_partitions:
            old_df = self.read_to_rewrite(rewrite_partitions & affected)
            unchanged_df, maybe_changed_df = bloom.sift(
                old_df.select(*target_df.columns)
            )
            retained_df = pack_rows(maybe_changed_df, "old").join(
                changed_df.select(key), "key", "left_anti"
            )
            output_df = retained_df.select("old.*").union(
                get_upserts(rewrite_partitions)
            )
            writes.append(
                partial(self._insert, output_df, overwrite=True, settled=unchanged_df)
            )
        run_concurrently(self.spark, *writes)

    def supersede(
        self, deletes_df: DataFrame, batch_df: DataFrame, merge_fn: Merge
    ) -> None:
        """Merge using a `merge_fn` that deletes exactly `deletes_df` and inserts the batch.

        The deleted rows may be in any partition. If there are none, no existing file is rewritten.
        """
        if delete_partitions := self.partitions_of(deletes_df):
            insert_partitions = self.partitions_of(batch_df)
            merged_df = merge_fn(
                self.read(delete_partitions | insert_partitions), batch_df
            )
            self.replace_partitions(
                merged_df, also=delete_partitions - insert_partitions
            )
        else:
            self.append(batch_df)

    def sync_schema(self, columns: Columns) -> bool:
        """Add, drop and cast columns to match `columns`, and return whether the schema changed.

        Every partition is rewritten. Existing rows are preserved, with nulls in added columns.
        """
        if self.read().dtypes == list(columns.items()):
            return False
        if self.partitions():
            writer = self._laid_out(conform_to_schema(self.read(), columns)).write.mode(
                "overwrite"
            )
            writer = writer.format(self.spec.file_format).options(**self._options)
            writer.partitionBy(*self.spec.partition_by).save(self.location)
        # The table is external, so dropping it removes the old schema but keeps the data files.
        self.spark.sql(f"DROP TABLE {self.name}")
        self._register(columns, is_new=False)
        return True

    def _stored_partitions_of(self, df: DataFrame) -> set[str]:
        existing_partitions = self.partitions()
        return existing_partitions and existing_partitions & self.partitions_of(df)

    def _is_bucketed(self) -> bool:
        return any("{ticker_buckets}" in sql for sql in self.spec.partition_by.values())

    def _columns_in_files(self) -> Columns:
        """Infer the schema of existing files, which may differ from the declared schema."""
        if self.spec.file_format != "parquet":
            return self.spec.columns
        try:
            return dict(
                self.spark.read.parquet(self.location).drop(*self._derived).dtypes
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return self.spec.columns
            raise

    def _register(self, columns: Columns, is_new: bool) -> None:
        spec = self.spec
        column_defs = {
            name: (
                f"{sql_type} DEFAULT {spec.defaults[name]}"
                if name in spec.defaults
                else sql_type
            )
            for name, sql_type in {
                **columns,
                **dict.fromkeys(self._derived, "int"),
            }.items()
        }
        options_sql = ", ".join(
            f"{name} '{value}'" for name, value in self._options.items()
        )
        partitioning = ", ".join(spec.partition_by)
        paths.make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(column_defs)})"
            f" USING {spec.file_format} OPTIONS ({options_sql})"
            + (f" PARTITIONED BY ({partitioning})" if partitioning else "")
            + " LOCATION :location",
            args={"location": self.location},
        )
        if partitioning and not is_new:
            self.discover_partitions()

    def _record_size(self) -> None:
        if self.spec.track_size:
            self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def _partition_name(self) -> Column:
        parts = ", ".join(f"'{name}=' || {name}" for name in self.spec.partition_by)
        return expr(f"concat_ws('/', {parts})")

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        n_buckets = self.ticker_buckets if self._is_bucketed() else None
        templates = self.spec.partition_by
        derived = {
            name: templates[name].format(ticker_buckets=n_buckets)
            for name in self._derived
        }
        return df.withColumns({name: expr(sql) for name, sql in derived.items()})

    def _within(self, df: DataFrame, partitions: Set[str]) -> DataFrame:
        partition_filter = self._partition_name().isin(sorted(partitions))
        return (
            self._with_partition_columns(df)
            .filter(partition_filter)
            .drop(*self._derived)
        )

    def _laid_out(self, df: DataFrame, settled: DataFrame | None = None) -> DataFrame:
        """Cluster rows into a few sorted files. Rebalancing splits a large partition across tasks.

        `settled` rows are read directly from the table's files, so they are already clustered.
        """
        partition_by = list(self.spec.partition_by)
        is_clustered = partition_by and self.spec.rebalance
        df = self._with_partition_columns(df)
        if is_clustered:
            df = df.hint("rebalance", *partition_by)
        if settled is not None:
            settled = self._with_partition_columns(settled)
            df = settled.union(df.selectExpr(*quote_identifiers(settled.columns)))
        if not is_clustered:
            return df
        return df.sortWithinPartitions(*partition_by, *self.spec.sort_by)

    def _insert(
        self, df: DataFrame, overwrite: bool, settled: DataFrame | None = None
    ) -> None:
        generated = {name: expr(sql) for name, sql in self.spec.generated.items()}
        df = self._laid_out(self.with_defaults(df), settled).withColumns(generated)
        # insertInto resolves columns by position.
        ordered_df = df.selectExpr(*quote_identifiers(self.scan().columns))
        ordered_df.write.insertInto(self.name, overwrite=overwrite)
        self._record_size()
        # Streaming micro-batches run in a cloned session with its own file listing cache.
        self.spark.catalog.refreshTable(self.name)

    def _clear(self, partition: str) -> None:
        values = dict(part.split("=") for part in partition.split("/"))
        target = ", ".join(f"{name} = '{value}'" for name, value in values.items())
        nulls = ", ".join("NULL" for name in self.scan().columns if name not in values)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({target}) SELECT {nulls} LIMIT 0"
        )
