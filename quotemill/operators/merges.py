"""Merge strategies, as pure functions from stored rows and a batch to the new table contents.

All are idempotent: applying a batch twice equals applying it once. Key matching is not null-safe
unless stated otherwise, so stored rows with a null key are never modified.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from quotemill.operators.joins import lookup_join
from quotemill.schemas import Columns, quote_identifiers

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _join_stored(
    stored: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return lookup_join(stored, lookup, keys, how, spread_by=stored.columns)


def _union_aligned(
    stored: DataFrame, retained: DataFrame, inserts: DataFrame
) -> DataFrame:
    columns = quote_identifiers(stored.columns)
    return retained.selectExpr(*columns).union(inserts.selectExpr(*columns))


def replace_groups(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key in the batch, delete all its stored rows and insert all its batch rows."""
    retained = _join_stored(stored, batch.select(*keys).distinct(), keys, "left_anti")
    return _union_aligned(stored, retained, batch)


def _flag_range(
    stored: DataFrame, batch: DataFrame, key: str, date: str, start: str
) -> DataFrame:
    starts = (
        batch.filter(col(date) >= col(start))
        .groupBy(key)
        .agg(F.min(start).alias("_start"))
    )
    return lookup_join(stored, starts, [key], "left", spread_by=[date]).withColumn(
        "_in_range", expr(f"(`{date}` >= _start) IS TRUE")
    )


def rows_in_range(
    stored: DataFrame, batch: DataFrame, key: str, date: str, start: str
) -> DataFrame:
    """Return the stored rows that `replace_range` would delete."""
    return (
        _flag_range(stored, batch, key, date, start)
        .filter("_in_range")
        .select(*stored.columns)
    )


def replace_range(
    stored: DataFrame, batch: DataFrame, key: str, date: str, start: str
) -> DataFrame:
    """For each key in the batch, replace stored rows dated on or after `start` with its batch rows.

    `start` is a batch column that is constant per key. The range has no upper bound, so dates
    missing from the batch are deleted. Batch rows dated before their start are dropped: they fall
    outside the range, so every rerun would duplicate them.
    """
    retained = _flag_range(stored, batch, key, date, start).filter("NOT _in_range")
    return _union_aligned(stored, retained, batch.filter(col(date) >= col(start)))


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Update stored rows that match a batch key and insert unmatched batch rows. Never deletes.

    Updates overwrite all but the `insert_only` columns, even with nulls. The batch must have one
    row per key; duplicate keys in `stored` are not deduplicated.
    """
    update_cols = [name for name in stored.columns if name not in (*keys, *insert_only)]
    updates = batch.select(*keys, struct(*update_cols).alias("_new"))
    existing = _join_stored(stored, updates, keys, "left").withColumns(
        {
            name: expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
            for name in update_cols
        }
    )
    inserts = batch.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    return _union_aligned(stored, existing, inserts)


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Cast `df` to `schema`, adding missing columns as nulls and dropping extra columns."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (col(name) if name in existing_cols else lit(None))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in schema.items()
        )
    )
