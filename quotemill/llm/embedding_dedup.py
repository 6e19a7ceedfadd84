"""Finds and groups near-duplicate embeddings using a pivot-permutation index.

Identical vectors are deduplicated first. Short inverted lists are bundled, and a vector is shuffled
to each bundle only once, even if it appears in several of the bundle's lists. Long lists are split
into blocks. Each task emits link counts and a spanning forest, which avoids materializing one row
per pair for a cluster of near-duplicates.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from quotemill.llm.batches import list_array
from quotemill.llm.linking import find_connected_components
from quotemill.llm.pivots import (
    PIVOT_ID_DTYPE,
    IndexSettings,
    choose_pivots,
    compare_inverted_lists,
    find_candidate_pivots,
    fallback_pivots,
)
from quotemill.operators.joins import lookup_join
from quotemill.session import checkpoint

# Blocking keys: vectors are compared only if they match on these columns.
_GROUP_KEYS = ["label", "width"]


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return col("label").isNotNull() & coalesce(is_finite & is_nonzero, lit(False))


def _digest() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    return struct(*hashes)


def _ordered_pair(a: Column, b: Column, min_alias: str, max_alias: str) -> list[Column]:
    return [least(a, b).alias(min_alias), greatest(a, b).alias(max_alias)]


def _fit_pivots(vectors: DataFrame, min_cosine: float, settings: IndexSettings) -> dict:
    """Fit pivots for each of the eight most common vector lengths in a sample."""
    n_pivots = min(
        max(2 * math.isqrt(vectors.count()), settings.min_pivots), settings.max_pivots
    )
    by_width = defaultdict(list)
    for vector in (
        vectors.orderBy("digest").limit(4 * n_pivots).select("embedding").toArrow()[0]
    ):
        by_width[len(vector)].append(vector.values.to_numpy())
    widths = sorted(by_width, key=lambda width: -len(by_width[width]))[:8]
    return {
        width: choose_pivots(np.stack(by_width[width]), n_pivots, min_cosine)
        for width in widths
    }


def _assign_pivots(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Add each node's `width` and candidate `pivots`, and checkpoint the result."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        _fit_pivots(vectors, min_cosine, settings)
    )

    @arrow_udf("array<smallint>")
    def get_pivot_ids(embeddings: pa.Array) -> pa.Array:
        widths = pc.list_value_length(embeddings).to_numpy()
        pivot_ids_by_row = np.empty(len(widths), object)
        for width in np.unique(widths).tolist():
            row_indices = np.flatnonzero(widths == width)
            fitted_pivots = broadcast_pivots.value.get(width)
            pivots = (
                fallback_pivots(width, min_cosine)
                if fitted_pivots is None
                else fitted_pivots
            )
            matrix = (
                embeddings.take(row_indices).flatten().to_numpy().reshape(-1, width)
            )
            candidate_pivots = find_candidate_pivots(
                matrix, pivots, min_cosine, settings.nearest
            )
            for row_index, pivot_ids in zip(row_indices, candidate_pivots):
                pivot_ids_by_row[row_index] = pivot_ids
        return list_array(list(pivot_ids_by_row), PIVOT_ID_DTYPE)

    width = size("embedding").alias("width")
    pivots = get_pivot_ids("embedding").alias("pivots")
    return checkpoint(
        vectors.select("node", "copies", "embedding", "label", width, pivots)
    )


def _plan_partitions(indexed_vectors: DataFrame, block_values: int) -> DataFrame:
    """Compute `n_bundles` for short lists and `blocks` for each long list, per label and width."""
    list_sizes = (
        indexed_vectors.select(*_GROUP_KEYS, explode("pivots").alias("pivot"))
        .groupBy(*_GROUP_KEYS, "pivot")
        .agg((count("*") * col("width") / block_values).alias("load"))
    )
    n_bundles = expr("greatest(ceil(sum(load) FILTER (WHERE load <= 1)), 1)")
    blocks = expr("collect_list(struct(pivot, ceil(load))) FILTER (WHERE load > 1)")
    aggregates = n_bundles.alias("n_bundles"), map_from_entries(blocks).alias("blocks")
    return checkpoint(list_sizes.groupBy(*_GROUP_KEYS).agg(*aggregates))


def _partition_vectors(indexed_vectors: DataFrame, block_values: int) -> DataFrame:
    """Replicate each vector once per `bundle` and block pair that needs it.

    `lists` holds the vector's inverted lists within that bundle. Each long list gets a dedicated
    bundle with a negative id.
    """

    def get_bundle_id(pivot: Column) -> Column:
        is_long = map_contains_key("blocks", pivot)
        return when(is_long, -1 - pivot).otherwise(pivot % col("n_bundles"))

    n_blocks = coalesce(try_element_at("blocks", get("lists", 0)), lit(1))
    block_pair = _ordered_pair(col("block"), col("other"), "low", "high")
    vector_cols = ["node", "copies", "embedding", "pivots", "lists", "block"]
    return (
        lookup_join(
            indexed_vectors,
            _plan_partitions(indexed_vectors, block_values),
            _GROUP_KEYS,
            "inner",
            ["node"],
        )
        .withColumn(
            "bundle", explode(array_distinct(transform("pivots", get_bundle_id)))
        )
        .withColumn(
            "lists",
            F.filter("pivots", lambda pivot: get_bundle_id(pivot) == col("bundle")),
        )
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(*_GROUP_KEYS, "bundle", *block_pair, *vector_cols)
    )


def _verify_candidates(
    partitioned: DataFrame, min_cosine: float, tile_side: int
) -> DataFrame:
    """Compare candidates and return each linked `node` with its per-task `n_links` and `root`."""

    def compare_group(members: pa.Table) -> pa.Table:
        nodes, copies, blocks = (
            members[name].to_numpy() for name in ("node", "copies", "block")
        )
        embeddings, candidate_pivots, list_ids = (
            members[name].combine_chunks() for name in ("embedding", "pivots", "lists")
        )
        low, high = (members[name][0].as_py() for name in ("low", "high"))
        vectors = embeddings.flatten().to_numpy().reshape(len(nodes), -1)
        is_left = None if low == high else blocks == low
        n_links, root_indices = compare_inverted_lists(
            vectors, candidate_pivots, list_ids, copies, is_left, min_cosine, tile_side
        )
        result = pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[root_indices]}
        )
        return result.filter(pa.array(n_links > 0))

    tasks = partitioned.groupBy(*_GROUP_KEYS, "bundle", "low", "high")
    return checkpoint(
        tasks.applyInArrow(compare_group, "node long, n_links long, root long")
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group rows of vec_id, embedding and label whose cosine similarity is at least `min_cosine`.

    Returns, for each row: vec_id; n_links, the number of directly linked rows; component_id, the
    minimum vec_id in its connected component; and kept, whether vec_id equals component_id. The
    links match an all-pairs comparison in double precision: the index prunes only pairs that cannot
    meet the threshold.

    Only vectors with the same label and length are compared. A row is never linked if its label is
    null, or if its vector is null, empty, zero or contains a null or non-finite element. Duplicate
    rows link to each other, and null ids are ignored when finding a group's minimum. Other columns
    are ignored, and empty input produces empty output.
    """
    hashed_rows = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_comparable(), _digest()).alias("digest"),
    )
    vectors = checkpoint(
        hashed_rows.dropna(subset="digest")
        .groupBy("digest", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    partitioned = _partition_vectors(
        _assign_pivots(vectors, min_cosine, settings), settings.block_values
    )
    matches = _verify_candidates(partitioned, min_cosine, settings.tile_side)

    nodes = checkpoint(
        vectors.select("node", "digest", "copies", "first_id")
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            find_connected_components(
                matches.selectExpr("root AS left", "node AS right")
            ),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    linked = checkpoint(
        lookup_join(nodes, component_ids, ["component"], "inner", ["digest"])
    )
    result = lookup_join(
        hashed_rows.select("vec_id", "digest"), linked, ["digest"], "left", ["vec_id"]
    )
    return result.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
