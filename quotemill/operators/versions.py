"""Deduplicate rows by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key (nulls lowest, NaN highest).

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of
    a window lets each task reduce a hot key to one row before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_greatest")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_greatest.`{name}`" for name in df.columns)
    )
