"""Similarity search, clustering and principal component analysis of ticker returns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    pandas_udf,
    spark_partition_id,
    sqrt,
    stddev_pop,
    try_divide,
)

from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup_join
from quotemill.operators.similarity import (
    CosineSearch,
    find_spanning_pairs,
    to_dense_matrix,
    similar_pairs,
)
from quotemill.operators.timeseries import collect_ticker_series
from quotemill.session import checkpoint

MIN_VECTOR_DAYS = 60

SIMILAR_PAIR_SEARCH = CosineSearch(threshold=0.85, miss_rate=0.005)

# A missed edge could split a cluster, so this search is exact regardless of input size. Large
# blocks reduce replication, as each vector is copied once per block in its sector.
CLUSTER_SEARCH = CosineSearch(threshold=0.8, block_size=2048)

# Number of partial day-by-day Gram matrices merged per task.
_MERGE_FAN_IN = 64


def build_return_vectors(
    returns: DataFrame, min_days: int = MIN_VECTOR_DAYS
) -> DataFrame:
    """Build a mean-centred, L2-normalised sparse vector per ticker with non-constant returns."""
    by_ticker = Window.partitionBy("ticker")
    value = col("return_pct")
    norm = stddev_pop(value).over(by_ticker) * sqrt(count(value).over(by_ticker))
    scaled = returns.withColumns(
        {
            "scaled": try_divide(value - avg(value).over(by_ticker), norm),
            "varies": F.min(value).over(by_ticker) < F.max(value).over(by_ticker),
        }
    )
    return collect_ticker_series(scaled.where("varies"), "scaled", min_days).selectExpr(
        "ticker", "transform(dates, date -> unix_date(date)) AS days", "`values`"
    )


def find_similar_pairs(
    vectors: DataFrame, search: CosineSearch = SIMILAR_PAIR_SEARCH
) -> DataFrame:
    """Find ticker pairs across all sectors whose returns have high cosine similarity."""
    return similar_pairs(checkpoint(vectors), search)


def cluster_tickers(
    sector_vectors: DataFrame, search: CosineSearch = CLUSTER_SEARCH
) -> DataFrame:
    """Cluster each sector's tickers into connected components of the return similarity graph."""
    vectors = checkpoint(sector_vectors)
    edges = find_spanning_pairs(
        vectors.where("sector IS NOT NULL"), search, within=["sector"]
    )
    labels = connected_components(edges, "ticker_a", "ticker_b").withColumnRenamed(
        "node", "ticker"
    )
    members = vectors.join(labels, "ticker", "left").selectExpr(
        "ticker", "coalesce(component, ticker) AS cluster_id"
    )
    counts = labels.groupBy(col("component").alias("cluster_id")).count()
    return lookup_join(
        members, counts, ["cluster_id"], "left", spread_by=["ticker"]
    ).selectExpr("ticker", "cluster_id", "1 + coalesce(count, 0) AS cluster_size")


def _compute_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, fan_in: int
) -> np.ndarray:
    """Sum each vector's outer product with itself. The matrix size depends only on the calendar.

    Each non-empty partition produces one partial sum, and these are merged by tree aggregation.
    """

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        branch, gram = None, 0
        for batch in batches:
            matrix = to_dense_matrix(batch["days"], batch["values"], calendar)
            branch = batch["branch"].iloc[0]
            gram = gram + matrix.T @ matrix
        if branch is not None:
            yield pd.DataFrame({"branch": [branch], "cells": [gram.ravel()]})

    def merge_partials(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"branch": [pdf["branch"].iloc[0]], "cells": [sum(pdf["cells"])]}
        )

    schema = "branch long, cells array<double>"
    leaves = vectors.select("days", "values", spark_partition_id().alias("branch"))
    sums = leaves.mapInPandas(compute_partial_gram, schema)
    max_branch = leaves.agg(F.max("branch")).first()[0]
    while max_branch:
        parents = sums.withColumn("branch", floor(col("branch") / fan_in)).groupBy(
            "branch"
        )
        sums = parents.applyInPandas(merge_partials, schema)
        max_branch = max_branch // fan_in
    cells = sums.toArrow()["cells"].combine_chunks().flatten()
    return cells.to_numpy().reshape(len(calendar), len(calendar))


def compute_factor_loadings(
    vectors: DataFrame, fan_in: int = _MERGE_FAN_IN
) -> DataFrame:
    """Compute the first principal component's ticker loadings and explained variance ratio.

    There are far fewer days than tickers, so the eigendecomposition uses the day-by-day matrix.
    """
    vectors = checkpoint(vectors)
    daily_totals = (
        vectors.selectExpr("inline(arrays_zip(days, `values`))")
        .groupBy("days")
        .agg(F.sum("values").alias("total"))
        .toArrow()
        .sort_by("days")
    )
    calendar = daily_totals["days"].to_numpy()
    if not len(calendar):
        return vectors.selectExpr("ticker", "0D AS loading", "0D AS explained_share")

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_matrix(vectors, calendar, fan_in)
    )
    factor = eigenvectors[:, -1]
    if factor @ daily_totals["total"].to_numpy() < 0:
        factor = -factor

    @pandas_udf("double")
    def loading_udf(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(to_dense_matrix(days, values, calendar) @ factor)

    # The vectors have unit norm, so the eigenvalues sum to the number of vectors.
    explained_ratio = lit(float(eigenvalues[-1] / eigenvalues.sum()))
    return vectors.select(
        "ticker",
        loading_udf("days", "values").alias("loading"),
        explained_ratio.alias("explained_share"),
    )
