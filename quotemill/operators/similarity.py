"""Find tickers whose daily vectors have high cosine similarity, without materializing candidates.

Each unit-length vector is a row of `ticker`, `days` (days since 1970) and `values`. Vectors are
hash-partitioned into blocks of bounded size, and each task multiplies a pair of blocks (a tile) as
matrices. This distributes a group of any size across many tasks and emits only matching pairs.

The caller chooses the method; it does not change with input size. Comparing all blocks of a group
is exact but quadratic. With a `miss_rate`, vectors are first bucketed by random-hyperplane
locality-sensitive hashing (LSH; Charikar, STOC 2002), using enough bands to keep the false negative
probability within that rate. Reported similarities are always exact.

Both methods replicate each vector to many tasks, so vectors are quantized to one byte per day to
reduce shuffle size. The prefilter accounts for quantization error and discards only pairs that
cannot meet the threshold. Full-precision vectors are compared only within the resulting connected
components.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    struct,
)

from quotemill.operators.joins import lookup_join
from quotemill.session import checkpoint

# Takes a tile's sorted tickers, the two index arrays of its matching pairs, and their similarities.
TileResult = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]

_MIN_BITS, _MAX_BITS = 4, 48

# This many quantized vectors (sketches) fit in the memory of one full-precision vector. Their
# blocks are multiplied in chunks of `_STRIP_ROWS` rows.
_SKETCHES_PER_VECTOR = 8
_STRIP_ROWS = 256


@dataclass(frozen=True)
class CosineSearch:
    """Similarity search settings. A zero `miss_rate` selects exact search; any other uses LSH."""

    threshold: float
    miss_rate: float = 0.0
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if self.miss_rate and not (0 < self.miss_rate < 1 and 0 < self.threshold < 1):
            raise ValueError(
                "hashing needs a miss rate and a threshold between 0 and 1"
            )

    def banding(self, group_size: int) -> tuple[int, int]:
        """Return the LSH (bits, bands) that minimize replication, or (0, 1) for exact search."""
        if self.miss_rate == 0:
            return 0, 1
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        options = [
            (
                bits,
                math.ceil(
                    math.log(self.miss_rate) / math.log1p(-(collision_prob**bits))
                ),
            )
            for bits in range(_MIN_BITS, _MAX_BITS + 1)
        ]

        def estimate_replication(option: tuple[int, int]) -> int:
            bits, bands = option
            return bands * math.ceil(group_size / 2**bits / self.block_size)

        return min(options, key=estimate_replication)


def to_dense_matrix(
    days: pd.Series, values: pd.Series, calendar: np.ndarray
) -> np.ndarray:
    """Convert sparse vectors to dense rows over the sorted `calendar`, zero-filling missing days."""
    matrix = np.zeros((len(days), len(calendar)))
    rows = np.repeat(np.arange(len(days)), days.map(len))
    columns = np.searchsorted(calendar, np.concatenate(days.to_list()))
    matrix[rows, columns] = np.concatenate(values.to_list())
    return matrix


def _assign_lsh_buckets(
    vectors: DataFrame, search: CosineSearch, within: Sequence[str]
) -> DataFrame:
    """Assign each `ticker` one `_bucket` per band, keyed by its group and, with LSH, its hash."""
    if search.miss_rate == 0:
        return vectors.select("ticker", struct(lit(0), *within).alias("_bucket"))
    max_group_size = (
        vectors.groupBy(*within).count().agg(F.max("count")).first()[0] or 0
    )
    (bits, bands), seed = search.banding(max_group_size), search.seed

    @pandas_udf("array<bigint>")
    def hash_vectors(days: pd.Series, values: pd.Series) -> pd.Series:
        calendar = np.unique(np.concatenate(days.to_list()))
        hyperplanes = np.stack(
            [
                np.random.default_rng([seed, int(day) % 2**32]).standard_normal(
                    bands * bits
                )
                for day in calendar
            ]
        )
        sign_bits = to_dense_matrix(days, values, calendar) @ hyperplanes > 0
        return pd.Series(
            list(sign_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits)))
        )

    hashed = vectors.select(
        "*", posexplode(hash_vectors("days", "values")).alias("_band", "_hash")
    )
    return checkpoint(
        hashed.select("ticker", struct("_band", "_hash", *within).alias("_bucket"))
    )


def _quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Quantize each vector to int8 `codes`, with scale `step` and L2 quantization `error`."""
    dates = vectors.select(explode("days").alias("day")).distinct()
    calendar = np.sort(dates.toArrow()["day"].to_numpy())

    @pandas_udf("codes binary, step double, error double")
    def quantize(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        matrix = to_dense_matrix(days, values, calendar)
        step = np.abs(matrix).max(axis=1) / 127
        codes = np.rint(matrix / step[:, None]).astype(np.int8)
        error = np.linalg.norm(matrix - codes * step[:, None], axis=1)
        return pd.DataFrame(
            {"codes": list(map(bytes, codes)), "step": step, "error": error}
        )

    return vectors.select("ticker", quantize("days", "values").alias("_")).select(
        "ticker", "_.*"
    )


def _group_into_tiles(
    members: DataFrame, vectors: DataFrame, block_size: int
) -> GroupedData:
    """Split each bucket's `vectors` into blocks and group them by block pair.

    Bucket sizes are computed and singleton buckets dropped before joining the vector data.
    """
    block_counts = (
        members.groupBy("_bucket")
        .count()
        .where("count > 1")
        .selectExpr("_bucket", f"ceil(count / {block_size}) AS blocks")
    )
    return (
        lookup_join(members, block_counts, ["_bucket"], "inner", spread_by=["ticker"])
        .join(vectors, "ticker")
        .selectExpr(
            "*",
            "pmod(xxhash64(ticker), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS partner",
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
        .groupBy("_bucket", "low", "high")
    )


def _refine_buckets(
    vectors: DataFrame, search: CosineSearch, within: Sequence[str]
) -> DataFrame:
    """Refine buckets using quantized vectors. Matching pairs that shared a bucket still do."""
    threshold = search.threshold

    def prefilter_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker")
        codes = np.frombuffer(b"".join(tile["codes"]), np.int8).reshape(len(tile), -1)
        step, error = (tile[[name]].to_numpy(np.float32) for name in ("step", "error"))
        # With errors a and b, the true cosine is at most (1 + a)(1 + b) - 1 above the estimate.
        matrix = np.hstack([codes * step, 1 + error])
        cutoff = 1 + threshold - 8 * matrix.shape[1] * np.finfo(np.float32).eps
        low = np.flatnonzero(tile["block"] == tile["low"])
        high = np.flatnonzero(tile["block"] == tile["high"])
        high_matrix = matrix[high].T
        labels = np.arange(len(tile))
        for start in range(0, len(low), _STRIP_ROWS):
            chunk = low[start : start + _STRIP_ROWS]
            is_candidate = matrix[chunk] @ high_matrix >= cutoff
            chunk_idx, high_idx = np.unravel_index(
                np.flatnonzero(is_candidate), is_candidate.shape
            )
            labels = _label_components(
                len(tile), labels[chunk[chunk_idx]], labels[high[high_idx]]
            )[labels]
        return _build_star_edges(labels, tile["ticker"].to_numpy())

    block_size = search.block_size * _SKETCHES_PER_VECTOR
    tiles = _group_into_tiles(
        _assign_lsh_buckets(vectors, search, within),
        _quantize_vectors(vectors),
        block_size,
    )
    members = tiles.applyInPandas(
        prefilter_tile, "ticker_a string, ticker_b string"
    ).selectExpr("explode(array(ticker_a, ticker_b)) AS ticker", "ticker_a AS _bucket")
    return checkpoint(members.distinct())


def _search_tiles(
    vectors: DataFrame,
    search: CosineSearch,
    within: Sequence[str],
    emit_pairs: TileResult,
    schema: str,
) -> DataFrame:
    """Compute exact similarities in each refined bucket; pass each tile's matches to `emit_pairs`."""
    vector_data = vectors.select("ticker", "days", "values")
    tiles = _group_into_tiles(
        _refine_buckets(vectors, search, within), vector_data, search.block_size
    )
    threshold = search.threshold

    def compare_blocks(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker")
        calendar = np.unique(np.concatenate(tile["days"].to_list()))
        matrix = to_dense_matrix(tile["days"], tile["values"], calendar)
        low = np.flatnonzero(tile["block"] == tile["low"])
        high = np.flatnonzero(tile["block"] == tile["high"])
        cosines = matrix[low] @ matrix[high].T
        is_match = cosines >= threshold
        if np.array_equal(low, high):
            is_match = np.triu(is_match, k=1)
        low_idx, high_idx = np.nonzero(is_match)
        return emit_pairs(
            tile["ticker"].to_numpy(), low[low_idx], high[high_idx], cosines[is_match]
        )

    return tiles.applyInPandas(compare_blocks, schema)


def _emit_all_pairs(
    tickers: np.ndarray, left: np.ndarray, right: np.ndarray, cosines: np.ndarray
) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "ticker_a": tickers[np.minimum(left, right)],
            "ticker_b": tickers[np.maximum(left, right)],
            "similarity": cosines,
        }
    )


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


def _build_star_edges(labels: np.ndarray, tickers: np.ndarray) -> pd.DataFrame:
    is_leaf = labels != np.arange(len(tickers))
    return pd.DataFrame(
        {"ticker_a": tickers[labels[is_leaf]], "ticker_b": tickers[is_leaf]}
    )


def _emit_spanning_pairs(
    tickers: np.ndarray, left: np.ndarray, right: np.ndarray, _cosines: np.ndarray
) -> pd.DataFrame:
    """Link each ticker to the smallest ticker in its connected component within the tile."""
    return _build_star_edges(_label_components(len(tickers), left, right), tickers)


def similar_pairs(
    vectors: DataFrame, search: CosineSearch, within: Sequence[str] = ()
) -> DataFrame:
    """Return pairs `ticker_a` < `ticker_b` whose `similarity` meets the threshold.

    Only tickers with equal values in the `within` columns are compared.
    """
    schema = "ticker_a string, ticker_b string, similarity double"
    pairs = _search_tiles(vectors, search, within, _emit_all_pairs, schema)
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.max("similarity").alias("similarity")
    )


def find_spanning_pairs(
    vectors: DataFrame, search: CosineSearch, within: Sequence[str] = ()
) -> DataFrame:
    """Return edges that form the same connected components as `similar_pairs`.

    At most one edge is emitted per vector and tile. A large cluster of near-duplicate listings
    would otherwise produce a quadratic number of pairs.
    """
    schema = "ticker_a string, ticker_b string"
    return _search_tiles(vectors, search, within, _emit_spanning_pairs, schema)
