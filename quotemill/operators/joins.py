"""Skew-aware lookup joins and an as-of join."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from quotemill.schemas import quote_identifiers
from quotemill.session import estimate_size_bytes

# Salt buckets per key when skew cannot be measured, as in streams and persistent views.
DEFAULT_SALT_BUCKETS = 32

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_GROUPS = 200
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


class _SaltingPlan(NamedTuple):
    """The number of salt buckets per key (`ways`) and the hash that assigns rows to buckets."""

    ways: Column
    row_hash: Column


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [str(8 * (1 + len(df.columns)))] + [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, sql_type in df.dtypes
        if sql_type.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's estimate is free, but far too high after a join. Rows that fail it are measured, which
    costs much less than shuffling a large table for nothing.
    """
    threshold = _get_broadcast_threshold(df)
    return threshold > 0 and (
        _estimate_fits_broadcast(df) or _measure_size_bytes(df) <= threshold
    )


def _plan_salting(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> _SaltingPlan | None:
    """Return a salting plan that balances rows across tasks, or None if there are no hot keys.

    The plan is based on a sample. It affects only performance, never the result.
    """
    row_hash = F.hash(*spread_by)
    if df.isStreaming:
        return _SaltingPlan(
            lit(DEFAULT_SALT_BUCKETS), F.hash(row_hash, spark_partition_id())
        )

    key_hash = f"xxhash64({', '.join(quote_identifiers(keys))})"
    top_groups = (
        df.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .select(expr(key_hash).alias("key"), row_hash.alias("contents"))
        .rollup("key", "contents")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"))
        .take(_MAX_HOT_GROUPS)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = max(
        [
            _MIN_SAMPLED_ROWS,
            *(group.n / num_partitions for group in top_groups if group.key is None),
        ]
    )
    hot_groups = [
        group for group in top_groups if group.key is not None and group.n > target_rows
    ]
    if not hot_groups:
        return None

    # Salt buckets can hash to the same partition, so allocate extra buckets to each hot key.
    cases = " ".join(
        f"WHEN {group.key}L THEN {math.ceil(4 * group.n / target_rows)}"
        for group in hot_groups
    )
    # Duplicate rows differ only by partition ID. Hashing it blocks predicate pushdown, so only do
    # so when the duplicates of a single row cause skew.
    if any(group.contents is not None for group in hot_groups):
        row_hash = F.hash(row_hash, spark_partition_id())
    return _SaltingPlan(expr(f"CASE {key_hash} {cases} ELSE 1 END"), row_hash)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table with few rows per key.

    The lookup is broadcast if it passes the size check. Otherwise hot keys are salted with a hash
    of `spread_by`, and only their lookup rows are replicated. Salts are neither random nor
    dependent on row order, so a retried task assigns the same salts. Join keys must have the same
    types on both sides.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"join type must be one of {_ONE_SIDED_JOINS}, not {how!r}")
    # A small input cannot overload a task, so skip measuring size and skew.
    if not df.isStreaming and _estimate_fits_broadcast(df):
        return df.join(lookup, list(keys), how)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join like `lookup_join` but skip the size check, for a lookup known to grow with `df`."""
    plan = _plan_salting(df, keys, spread_by)
    if plan is None:
        return df.join(lookup, list(keys), how)
    salted = df.withColumn("_salt", pmod(plan.row_hash, plan.ways))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), plan.ways - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    version_date_col: str,
    *,
    same_day: bool,
) -> DataFrame:
    """Join each row to the latest earlier version of its key; unmatched rows get nulls.

    With `same_day`, a version also matches rows on the same date. Both sides must have at most one
    row per key and date, which bounds the rows per key by the number of dates. The sides are
    unioned and sorted by date in one shuffle, so no row is compared with every version of its key.
    """
    attributes = [name for name in versions.columns if name != key]
    events = versions.select(
        key,
        col(version_date_col).alias(date_col),
        struct(*attributes).alias("_version"),
    )
    is_version = col("_version").isNotNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_version.desc() if same_day else is_version.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(events, allowMissingColumns=True)
        .withColumn("_current", last("_version", ignorenulls=True).over(running_window))
        .filter(~is_version)
        .select(*df.columns, "_current.*")
    )
