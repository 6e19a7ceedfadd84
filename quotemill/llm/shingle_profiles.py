"""Computes shingle document frequencies over distinct texts and sorts each shingle set by them.

Exploding to one row per shingle would produce several times the corpus size. Instead, distinct
texts are hash-partitioned into blocks. Each block sends its distinct shingles and their local
counts, as packed arrays, to buckets partitioned by hash range, and receives one byte per shingle.
This limits skew: a shingle that occurs in every text adds only one entry per block to its bucket.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, sha2, substring, unhex, xxhash64

from quotemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    unpack_binary,
)
from quotemill.llm.shingles import shingle_sets
from quotemill.session import checkpoint

_REQUEST_SCHEMA = "bucket long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, bucket long, levels binary"
_PROFILE_SCHEMA = "digest binary, node long, size long, oddity double, shared array<long>, levels binary"


def text_digest() -> Column:
    """Return a 128-bit digest of the `text` column, treating null as an empty string."""
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16)


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap a set of each size needs to reach the Jaccard `threshold`."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition's texts before the shuffle so duplicates cannot skew a block."""
    seen = set()
    for batch in batches:
        new_rows = {
            d: i for i, d in enumerate(batch["digest"].to_pylist()) if d not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _build_frequency_requests(texts: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Group a block's shingle counts into buckets by high hash bits, keyed by the low 32 bits.

    A collision on both bucket and key only overestimates frequency, so no matching pair is missed.
    """
    sets = shingle_sets(texts["text"], width)
    hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
    buckets, sizes = np.unique(
        (hashes >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
    )
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": pa.repeat(texts["block"][0], len(buckets)),
            "keys": binary_array(hashes.astype(np.uint32), lengths_to_offsets(sizes)),
            "counts": binary_array(counts.astype(np.uint32), lengths_to_offsets(sizes)),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    """Return each requested shingle's frequency level, defined as ceil(log2(global count))."""
    keys = unpack_binary(requests["keys"], np.uint32)
    _, shingle_ids = np.unique(keys, return_inverse=True)
    counts = np.bincount(shingle_ids, unpack_binary(requests["counts"], np.uint32))
    levels = np.ceil(np.log2(counts)).astype(np.uint8)[shingle_ids]
    offsets = lengths_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
    )
    routing_keys = requests.select(["block", "bucket"])
    return routing_keys.append_column("levels", binary_array(levels, offsets))


def _build_block_profiles(
    texts: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    texts = texts.sort_by("digest")
    sets = shingle_sets(texts["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    levels = unpack_binary(responses.sort_by("bucket")["levels"], np.uint8)[shingle_ids]
    text_ids = lengths_to_parent_indices(sizes)

    n_shared = np.bincount(text_ids[levels > 0], minlength=len(sets))
    n_shared[n_shared < min_required_overlap(sizes, threshold)] = 0
    shared_idx = np.flatnonzero((levels > 0) & (n_shared > 0)[text_ids])
    shared_idx = shared_idx[np.lexsort((levels[shared_idx], text_ids[shared_idx]))]
    offsets = lengths_to_offsets(n_shared).astype(np.int32)
    rarity = (
        np.bincount(text_ids[shared_idx], 0.5 ** levels[shared_idx], len(sets))
        + sizes
        - n_shared
    )
    return pa.table(
        {
            "digest": texts["digest"],
            "node": (texts["block"][0].as_py() << 32) + np.arange(len(sets)),
            "size": sizes,
            "oddity": rarity / np.maximum(sizes, 1),
            "shared": pa.ListArray.from_arrays(
                offsets, hashes[shared_idx].view(np.int64)
            ),
            "levels": binary_array(levels[shared_idx], offsets),
        }
    )


def build_shingle_profiles(
    documents: DataFrame, width: int, threshold: Fraction, min_blocks: int
) -> DataFrame:
    """Build and checkpoint one profile per distinct `text`, shuffling the text only once.

    Each row has the text's `digest`, a unique `node` ID, its shingle set `size`, and `oddity`, the
    approximate mean inverse frequency of its shingles. `shared` lists the shingles that also occur
    in other texts, in a global order by `levels` and then hash. To save space, it is empty when
    the text shares too few shingles to reach `threshold` with any other text.
    """
    n_blocks = max(
        min_blocks, 2 * documents.sparkSession.sparkContext.defaultParallelism
    )
    blocks = (
        documents.select(text_digest().alias("digest"), "text")
        .mapInArrow(_deduplicate_partition, "digest binary, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        lambda texts: _build_frequency_requests(texts, width, n_blocks), _REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_frequency_responses, _RESPONSE_SCHEMA
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))

    def profile_block(texts: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _build_block_profiles(texts, block_responses, width, threshold)

    return checkpoint(cogrouped.applyInArrow(profile_block, _PROFILE_SCHEMA))
