"""Indexes vectors by their nearest reference points, or pivots (Chávez, Figueroa and Navarro, 2008).

Each pivot has an inverted list and a Voronoi cell: the directions for which it is the nearest pivot.
The midpoint of two matching vectors lies in some cell, and both are within half the threshold angle
of it. Indexing a vector under every pivot whose cell may be that close therefore guarantees that
matching vectors share a list. The number of lists per vector depends on the local pivot density.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import lengths_to_parent_indices
from quotemill.llm.linking import local_connected_components

# Every posting stores its vector's leading pivot ids, so use a narrow dtype.
PIVOT_ID_DTYPE = np.int16

_ROWS_PER_BATCH = 512
_N_FALLBACK_PIVOTS = 256
_PIVOT_SEPARATION_FACTOR = 5

# Well above floating-point error, so borderline cells are never pruned.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Partitioning settings for the similarity search. They affect performance, never results.

    A vector's `nearest` pivots are used to prune cells. The pivot count is twice the square root of
    the vector count, clamped to `min_pivots` and `max_pivots`, and pivots are chosen from a sample
    four times that size. A task holds one or two blocks of about `block_values` vector components,
    and compares `tile_side` by `tile_side` vectors at once.
    """

    nearest: int = 16
    min_pivots: int = 128
    max_pivots: int = 8192
    tile_side: int = 512
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if self.max_pivots > np.iinfo(PIVOT_ID_DTYPE).max:
            raise ValueError(
                f"an index has at most {np.iinfo(PIVOT_ID_DTYPE).max} pivots"
            )


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors scaled near 1 by powers of two (which is exact), and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _unit_vectors(vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    vectors, norms = _rescale(vectors)
    return (vectors / norms[:, None]).astype(dtype)


def choose_pivots(sample: np.ndarray, n_pivots: int, min_cosine: float) -> np.ndarray:
    """Choose up to `n_pivots` unit vectors (at least two), first from the sample, then at random.

    Pivots are separated by several times the threshold angle. Otherwise a dense cluster would
    supply many pivots, and each of its members would be indexed under most of them.
    """
    dim = sample.shape[1]
    random_vectors = np.random.default_rng(dim).normal(size=(max(n_pivots, 64), dim))
    max_cosine = np.cos(
        min(_PIVOT_SEPARATION_FACTOR * np.arccos(np.clip(min_cosine, 0, 1)), np.pi / 2)
    )
    candidates = _unit_vectors(np.concatenate([sample, random_vectors]))
    pivots = candidates[:0]
    for start in range(0, len(candidates), _ROWS_PER_BATCH):
        batch = candidates[start : start + _ROWS_PER_BATCH]
        is_eligible = (batch @ pivots.T).max(axis=1, initial=-1) <= max_cosine
        for i, too_close in enumerate(batch @ batch.T > max_cosine):
            if is_eligible[i]:
                is_eligible[i + 1 :] &= ~too_close[i + 1 :]
        pivots = np.concatenate([pivots, batch[is_eligible]])
        if len(pivots) >= n_pivots:
            break
    return pivots[:n_pivots]


def fallback_pivots(dim: int, min_cosine: float) -> np.ndarray:
    """Generate deterministic pivots for a vector dimension that was missing from the sample."""
    return choose_pivots(np.empty((0, dim)), _N_FALLBACK_PIVOTS, min_cosine)


def find_candidate_pivots(
    vectors: np.ndarray, pivots: np.ndarray, min_cosine: float, n_nearest: int
) -> Iterator[np.ndarray]:
    """For each vector, yield the ids of pivots whose cells may be within half the threshold angle.

    A cell is pruned if the hyperplane bisecting its pivot and a nearer one is beyond that margin.
    """
    margin = np.sqrt(max(1 - min_cosine, 0) / 2)
    pivots = _unit_vectors(pivots, np.float64)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        cosines = (
            _unit_vectors(vectors[start : start + _ROWS_PER_BATCH], np.float64)
            @ pivots.T
        )
        best = cosines.argmax(axis=1)
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        for gap, is_candidate in zip(
            gaps, _is_within_margin(gaps, pivots[best] @ pivots.T, margin)
        ):
            ids = np.flatnonzero(is_candidate)
            nearest = ids[np.argsort(gap[ids])[:n_nearest]]
            in_margin = _is_within_margin(
                gap[ids, None] - gap[nearest], pivots[ids] @ pivots[nearest].T, margin
            )
            yield ids[in_margin.all(axis=1)]


def _is_within_margin(
    gaps: np.ndarray, pivot_cosines: np.ndarray, margin: float
) -> np.ndarray:
    """Check whether a vector is at most `margin` beyond the hyperplane bisecting each pivot pair."""
    return gaps <= margin * np.sqrt(np.maximum(2 - 2 * pivot_cosines, 0)) + _TOLERANCE


def _postings(pivots: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row pivot lists into parallel arrays of row indices and pivot ids."""
    return (
        lengths_to_parent_indices(pc.list_value_length(pivots).to_numpy()),
        pivots.flatten().to_numpy(),
    )


def _tiles(
    pivot_lists: pa.ListArray, is_left: np.ndarray | None, tile_side: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (pivot, left rows, right rows) tiles covering all pairs in every inverted list."""
    rows, pivots = _postings(pivot_lists)
    order = np.argsort(pivots, kind="stable")
    pivot_ids, starts = np.unique(pivots[order], return_index=True)
    for pivot, members in zip(pivot_ids, np.split(rows[order], starts[1:])):
        left = members if is_left is None else members[is_left[members]]
        right = members if is_left is None else members[~is_left[members]]
        for i in range(0, len(left), tile_side):
            for j in range(i if is_left is None else 0, len(right), tile_side):
                yield pivot, left[i : i + tile_side], right[j : j + tile_side]


def _shares_lower_pivot(
    leading_pivots: pa.ListArray, left: np.ndarray, right: np.ndarray, pivot: int
) -> np.ndarray:
    """Check whether each left-right pair shares a leading pivot with an id below `pivot`."""
    rows, pivots = _postings(leading_pivots.take(np.concatenate([left, right])))
    lower_pivots, columns = np.unique(pivots[pivots < pivot], return_inverse=True)
    membership = np.zeros((len(left) + len(right), len(lower_pivots)), np.float32)
    membership[rows[pivots < pivot], columns] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0


def compare_inverted_lists(
    vectors: np.ndarray,
    leading_pivots: pa.ListArray,
    pivot_lists: pa.ListArray,
    copy_counts: np.ndarray,
    is_left: np.ndarray | None,
    min_cosine: float,
    tile_side: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match vectors within each inverted list: left against right, or all pairs if `is_left` is None.

    Returns each vector's match count, weighted by `copy_counts`, and the smallest index in its
    connected component. To deduplicate pairs, each counts only under its lowest shared leading pivot.
    """
    vectors, norms = _rescale(vectors)
    n_matches = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for pivot, left, right in _tiles(pivot_lists, is_left, tile_side):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = cosines >= min_cosine
        if is_left is None:
            is_match &= left[:, None] < right
        left_mask = is_match.any(axis=1)
        right_mask = is_match.any(axis=0)
        if not left_mask.any():
            continue
        left = left[left_mask]
        right = right[right_mask]
        is_match = is_match[np.ix_(left_mask, right_mask)]
        is_match &= ~_shares_lower_pivot(leading_pivots, left, right, pivot)
        n_matches[left] += is_match @ copy_counts[right]
        n_matches[right] += copy_counts[left] @ is_match
        i, j = np.nonzero(is_match & (roots[left, None] != roots[right]))
        if len(i):
            roots = local_connected_components(
                len(vectors), roots[left[i]], roots[right[j]]
            )[roots]
    return n_matches, roots
