"""Prefix-filter signatures built from token combinations (based on Wang et al., SIGMOD 2016).

All sets sort their tokens in one global order, rarest first. A token's frequency determines its
class k: rare tokens are indexed individually, frequent ones in pairs, and the most frequent in
triples. This prevents a common line alone from making two texts a candidate pair. Each class is
hash-partitioned and tokens combine only within a partition, so the number of signatures grows
linearly with set size.

For two similar sets, consider the first token at which they share k tokens of one partition. Before
it, all but k - 1 tokens of each partition are missing from the other set; their count is the
coverage. The similarity threshold limits how many tokens can be missing, so extending the prefix
until the coverage exceeds that limit gives no false negatives. The coverage also gives an upper
bound on the pair's overlap.
"""

from fractions import Fraction

import numpy as np

from quotemill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from quotemill.llm.shingle_profiles import min_required_overlap

# Tokens in more than 2**5 texts are indexed in pairs, and in more than 2**12 in triples.
CLASS_LEVELS = (5, 12)

_COVER_PER_PART = 2


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _parts_per_class(
    size_buckets: np.ndarray, threshold: Fraction, n_classes: int
) -> np.ndarray:
    """Return the partition count per class for each log2 size bucket.

    The count is low enough that any qualifying overlap contains a full combination in some
    partition. It is 0 if only single-token signatures can be used.
    """
    min_size = 1 << size_buckets
    min_overlap = min_required_overlap(min_size, threshold)
    target_partitions = np.maximum((min_size - min_overlap) // _COVER_PER_PART, 1)
    return np.minimum(
        target_partitions, (min_overlap - 1) // max(sum(range(n_classes)), 1)
    )


def signatures(
    sizes: np.ndarray,
    n_shared: np.ndarray,
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and overlap upper bound of every signature in a batch of sets.

    Set `i` has `sizes[i]` tokens, of which `n_shared[i]` also occur in other sets. `tokens` and
    `levels` list these shared tokens, set by set in the global order. Tokens unique to a set sort
    first and count towards the coverage.

    Both sets of a pair must use the same partition count, which depends on the log2 size bucket of
    the smaller set. Signatures are therefore generated for every bucket the smaller set could be in.
    """
    min_bucket = _floor_log2(min_required_overlap(sizes, threshold))
    n_buckets = _floor_log2(sizes) - min_bucket + 1
    replica_sets = lengths_to_parent_indices(n_buckets)
    size_buckets = concat_ranges(min_bucket, n_buckets)
    token_indices = concat_ranges(
        lengths_to_offsets(n_shared)[replica_sets], n_shared[replica_sets]
    )
    replica = lengths_to_parent_indices(n_shared[replica_sets])
    tokens = tokens[token_indices]

    n_partitions = _parts_per_class(size_buckets, threshold, len(class_levels) + 1)[
        replica
    ]
    token_class = np.where(
        n_partitions > 0, np.searchsorted(class_levels, levels[token_indices]), 0
    )
    partition = (tokens % np.maximum(n_partitions, 1).astype(np.uint64)).astype(
        np.int64
    )
    group = (replica * (len(class_levels) + 1) + token_class) << 32 | np.where(
        token_class > 0, partition, 0
    )
    group_order = np.argsort(group, kind="stable")
    group_start = np.searchsorted(group[group_order], group)
    rank = np.empty_like(group_order)
    rank[group_order] = np.arange(len(group))

    ends_signature = rank - group_start >= token_class
    coverage = lengths_to_offsets(ends_signature)
    set_ids = replica_sets[replica]
    max_overlap = n_shared[set_ids] - (
        coverage[:-1] - coverage[lengths_to_offsets(n_shared[replica_sets])[replica]]
    )
    last_token = np.flatnonzero(
        ends_signature
        & (max_overlap >= min_required_overlap(sizes, threshold)[set_ids])
    )

    # Build combinations backwards from their last token, over all earlier tokens in the partition.
    hashes = (
        tokens[last_token]
        + splitmix64(size_buckets.astype(np.uint64))[replica[last_token]]
    )
    position, completed = rank[last_token], []
    for n_added in range(len(class_levels) + 1):
        is_complete = token_class[last_token] == n_added
        completed.append((last_token[is_complete], hashes[is_complete]))
        n_choices = np.where(is_complete, 0, position - group_start[last_token])
        position = concat_ranges(group_start[last_token], n_choices)
        last_token = np.repeat(last_token, n_choices)
        hashes = np.repeat(hashes, n_choices) + tokens[group_order[position]]
    last_token, hashes = map(np.concatenate, zip(*completed))
    return set_ids[last_token], hashes.view(np.int64), max_overlap[last_token]
