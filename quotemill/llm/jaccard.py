"""Groups near-duplicate documents using an exact n-gram Jaccard similarity self-join.

Distinct texts are indexed by their prefix signatures. Texts that share a signature form a bucket,
and every matching pair shares at least one bucket. Candidates are verified on full shingle sets.

Grouping can skip pairs that are already in the same connected component. Each bucket's leader, its
most representative text, is therefore compared with the other members first, which connects a
cluster of near-duplicates in linear time. Candidate pairs that remain in different components are
then verified too, so the groups match those of the full join.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from quotemill.llm.batches import split_by_size, unpack_binary
from quotemill.llm.linking import find_connected_components
from quotemill.llm.prefix_signatures import CLASS_LEVELS, signatures
from quotemill.llm.shingle_profiles import build_shingle_profiles, text_digest
from quotemill.llm.shingles import SHINGLE_WORDS
from quotemill.operators.joins import lookup_join
from quotemill.session import checkpoint

_ROW_OVERHEAD_BYTES = 64
_TOKENS_PER_BATCH = 200_000
_TILE_SIDE = 512
# Another round of leader comparisons is only worthwhile above this many unresolved pairs per member.
_PAIRS_PER_MEMBER = 64


class JaccardJoin:
    """Links rows of doc_id and text whose word-shingle Jaccard similarity is at least `threshold`.

    The threshold is checked with integer arithmetic, so a pair exactly at the threshold is linked.
    See `shingles` for how the sets are built: null, empty and blank texts are never linked, even to
    each other. Duplicate rows and rows with a null id are included. Other columns are ignored, and
    empty input produces empty output. `block_bytes` and `class_levels` affect only performance.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = SHINGLE_WORDS,
        block_bytes: int = 8 << 20,
        class_levels: tuple[int, ...] = CLASS_LEVELS,
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle at least one word"
            )
        self._documents = documents
        self._class_levels = class_levels
        n_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
        self._members = checkpoint(
            documents.select(
                "doc_id", text_digest().alias("digest"), n_bytes.alias("n_bytes")
            )
        )
        total_bytes = self._members.agg(F.sum("n_bytes")).first()[0] or 0
        n_blocks = math.ceil(total_bytes / block_bytes)
        self._texts = build_shingle_profiles(
            documents, shingle_words, self._threshold, n_blocks
        )
        self._linkable = self._texts.filter(size("shared") > 0)

    def _is_similar(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        union_size = left_size + right_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _postings(self) -> DataFrame:
        """Return one posting per text and signature. Each text starts in its own `component`."""
        threshold = self._threshold
        class_levels = self._class_levels

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_shared = (
                    pc.list_value_length(batch["shared"]).to_numpy().astype(np.int64)
                )
                for span in split_by_size(n_shared, _TOKENS_PER_BATCH):
                    texts = batch[span]
                    text_indices, hashes, max_overlap = signatures(
                        texts["size"].to_numpy(),
                        n_shared[span],
                        texts["shared"].flatten().to_numpy().view(np.uint64),
                        unpack_binary(texts["levels"], np.uint8),
                        threshold,
                        class_levels,
                    )
                    postings = texts.select(["node", "size", "oddity"]).take(
                        text_indices
                    )
                    postings = postings.append_column("signature", pa.array(hashes))
                    yield postings.append_column("reach", pa.array(max_overlap))

        schema = "node long, size long, oddity double, signature long, reach long"
        return self._linkable.mapInArrow(compute_signatures, schema).withColumn(
            "component", col("node")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct (`left`, `right`) pairs that meet the threshold, with `jaccard`."""

        def select_shingle_sets(side: str) -> DataFrame:
            shingles = struct("size", "shared").alias(f"{side}_set")
            return self._linkable.select(col("node").alias(side), shingles)

        pairs = checkpoint(candidates.select("left", "right").distinct())
        overlap_expr = size(
            array_intersect("left_set.shared", "right_set.shared")
        ).cast("long")
        left_size = col("left_set.size")
        right_size = col("right_set.size")
        overlap = col("overlap")
        # The `left` join key is skewed: the leader of a large cluster appears in many pairs.
        return (
            lookup_join(
                pairs, select_shingle_sets("left"), ["left"], "inner", ["right"]
            )
            .join(select_shingle_sets("right"), "right")
            .withColumn("overlap", explode(array(overlap_expr)))
            .filter(self._is_similar(overlap, left_size, right_size))
            .select(
                "left",
                "right",
                (overlap / (left_size + right_size - overlap)).alias("jaccard"),
            )
        )

    def _with_leaders(self, postings: DataFrame, rank: Column) -> DataFrame:
        """Checkpoint postings that can still match, with their bucket's lowest-`rank` `leader`."""
        buckets = postings.groupBy("signature").agg(
            (F.min("component") != F.max("component")).alias("is_open"),
            F.min("size").alias("least_size"),
            min_by("node", rank).alias("leader"),
        )
        buckets = checkpoint(buckets.filter("is_open").drop("is_open"))
        with_leaders = lookup_join(postings, buckets, ["signature"], "inner", ["node"])
        can_match = self._is_similar(col("reach"), col("size"), col("least_size"))
        return checkpoint(with_leaders.filter(can_match).drop("least_size"))

    @staticmethod
    def _open_buckets(postings: DataFrame) -> DataFrame:
        """Checkpoint multi-component buckets with their largest (`major`) component and counts."""
        component_counts = postings.groupBy("signature", "component").count()
        buckets = component_counts.groupBy("signature").agg(
            max_by("component", "count").alias("major"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_minor"),
        )
        return checkpoint(buckets.filter("n_minor > 0"))

    def _pairs_apart(self, members: DataFrame) -> DataFrame:
        """Generate all cross-component candidate pairs from postings joined with `_open_buckets`.

        At least one node of each pair is outside the bucket's largest component. Large buckets are
        split into tiles for the join.
        """

        def assign_tiles(
            df: DataFrame, side: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            n_tiles = {
                name: ceil(col(name) / _TILE_SIDE) for name in (salt_col, replica_col)
            }
            return df.select(
                "signature",
                pmod(xxhash64("node"), n_tiles[salt_col]).alias(salt_col),
                explode(sequence(lit(0), n_tiles[replica_col] - 1)).alias(replica_col),
                struct("node", "component", "major", "size", "reach").alias(side),
            )

        minor_members = assign_tiles(
            members.filter("component != major"), "a", "n_minor", "n_members"
        )
        all_members = assign_tiles(members, "b", "n_members", "n_minor")
        max_overlap = least("a.reach", "b.reach")
        return (
            minor_members.join(all_members, ["signature", "n_minor", "n_members"])
            .filter("b.component = b.major OR a.component < b.component")
            .filter(self._is_similar(max_overlap, col("a.size"), col("b.size")))
            .selectExpr(
                "least(a.node, b.node) AS left", "greatest(a.node, b.node) AS right"
            )
        )

    def _components(self) -> DataFrame:
        """Return the `component` of each linked `node`, as in `find_connected_components`."""
        with_leaders = self._with_leaders(self._postings(), col("oddity"))
        links, n_open_pairs = None, float("inf")
        while True:
            non_leaders = with_leaders.filter("node != leader")
            matches = self._verified(
                non_leaders.selectExpr("leader AS left", "node AS right")
            )
            components = find_connected_components(
                matches.drop("jaccard").union(links) if links else matches
            )
            links = components.toDF("right", "left").select("left", "right")
            # Drop each leader from its bucket, since it has been compared with every member.
            postings = checkpoint(
                non_leaders.drop("leader", "component")
                .join(components, "node", "left")
                .withColumn("component", coalesce("component", "node"))
            )
            buckets = self._open_buckets(postings)
            prev_open_pairs = n_open_pairs
            totals = buckets.selectExpr(
                "sum(n_members)", "sum(1D * n_minor * n_members)"
            )
            n_members, n_open_pairs = totals.first()
            if not n_members:
                return components
            members = lookup_join(postings, buckets, ["signature"], "inner", ["node"])
            if (
                n_open_pairs <= _PAIRS_PER_MEMBER * n_members
                or n_open_pairs > 0.9 * prev_open_pairs
            ):
                remaining_matches = self._verified(self._pairs_apart(members))
                return find_connected_components(
                    remaining_matches.drop("jaccard").union(links)
                )
            minor_first_rank = col("oddity") + (col("component") == col("major")).cast(
                "int"
            )
            with_leaders = self._with_leaders(members, minor_first_rank).select(
                *postings.columns, "leader"
            )

    def _first_rows(self) -> DataFrame:
        """Return the digest, node, size and minimum `doc_id` of each distinct text."""
        min_ids = self._members.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        return self._texts.select("digest", "node", "size").join(min_ids, "digest")

    def _grouped_rows(self) -> DataFrame:
        """Return each row's doc_id, digest and size, with its group's `first` doc_id and digest."""
        texts = checkpoint(
            self._first_rows()
            .join(self._components(), "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        canonical_docs = checkpoint(texts.groupBy("component").agg(canonical_key))
        text_groups = lookup_join(
            texts, canonical_docs, ["component"], "inner", ["node"]
        )
        text_groups = checkpoint(text_groups.select("digest", "size", "first"))
        return lookup_join(self._members, text_groups, ["digest"], "inner", ["doc_id"])

    def groups(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (its group's minimum doc_id)."""
        return self._grouped_rows().selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, first.doc_id) AS component_id",
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate documents, keeping the full row with the minimum doc_id in each group.

        If several rows have the same doc_id and text, only one is kept.
        """
        key = struct("doc_id", "digest").alias("key")
        is_canonical = "size = 0 OR (doc_id <=> first.doc_id AND digest = first.digest)"
        canonical_keys = self._grouped_rows().filter(is_canonical).select(key)
        keyed_rows = self._documents.select(
            struct("doc_id", text_digest().alias("digest")).alias("key"),
            struct("*").alias("row"),
        )
        return (
            keyed_rows.dropDuplicates(["key"])
            .join(canonical_keys.distinct(), "key")
            .select("row.*")
        )

    def copies(self) -> DataFrame:
        """Return each row's doc_id and text_id (the minimum doc_id with identical text)."""
        text_ids = self._members.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
        joined = lookup_join(self._members, text_ids, ["digest"], "inner", ["doc_id"])
        return joined.select("doc_id", "text_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as left_id, right_id and `jaccard`.

        The ids are the text_id values from `copies`, with left_id < right_id. Unlike `groups`, the
        output grows quadratically with the size of a near-duplicate cluster.
        """
        postings = self._with_leaders(self._postings(), col("oddity"))
        buckets = self._open_buckets(postings)
        members = lookup_join(postings, buckets, ["signature"], "inner", ["node"])
        links = self._verified(self._pairs_apart(members))
        ids = self._first_rows()
        for side in ("left", "right"):
            links = links.join(
                ids.selectExpr(f"node AS {side}", f"doc_id AS {side}_doc"), side
            )
        return links.select(
            least("left_doc", "right_doc").alias("left_id"),
            greatest("left_doc", "right_doc").alias("right_id"),
            "jaccard",
        )
