"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for every k-gram of `gram` code points. From every `window` consecutive
hashes, the minimum (the rightmost on ties) is selected along with its position. Two texts with a
common substring of `gram + window - 1` code points are therefore guaranteed to share a fingerprint
within it, and matches shorter than `gram` are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    arrow_udf,
    coalesce,
    element_at,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    try_divide,
)

from quotemill.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    text_slices,
)

FINGERPRINT_TYPE = "struct<hashes: array<long>, positions: array<int>>"

# Pack a hash and its position in the block into one integer, so a single minimum yields both.
_POSITION_BITS = 16
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_BLOCK_SIZE = 1 << _POSITION_BITS - 1
_HASH_BASE = 0x9E3779B97F4A7C15
_PADDING_CODE_POINT = 0x110000


@dataclass(frozen=True)
class Winnowing:
    """Winnowing k-gram and window sizes. The defaults detect all matches of 50+ code points."""

    gram: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > _BLOCK_SIZE:
            raise ValueError(
                f"gram and window must be positive and span at most {_BLOCK_SIZE}"
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: the minimum match length that is always detected."""
        return self.gram + self.window - 1

    def gram_hashes(self, code_points: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """Compute a 48-bit polynomial rolling hash of each k-gram using prefix sums."""
        base_powers, inverse_powers = powers
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * base_powers[: len(code_points)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        return (
            splitmix64(gram_sums * inverse_powers[: len(gram_sums)]) >> _POSITION_BITS
        )

    def _window_minima(self, hashes: np.ndarray, is_gram: np.ndarray) -> np.ndarray:
        """Return the index of the rightmost minimum hash in each sliding window."""
        reverse_index = np.arange(
            _POSITION_MASK, _POSITION_MASK - len(hashes), -1
        ).astype(np.uint64)
        keys = hashes << _POSITION_BITS | reverse_index
        keys[~is_gram] = np.iinfo(np.uint64).max
        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        return (~keys).astype(np.uint16)

    def _select(self, texts: pa.StringArray, powers: np.ndarray) -> pa.StructArray:
        """Concatenate the texts, padding short ones to a full window, and winnow them in blocks."""
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        widths = np.maximum(lengths, self.guarantee)
        bounds = lengths_to_offsets(widths)
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        code_points = np.insert(
            code_points,
            np.repeat(np.cumsum(lengths), widths - lengths),
            _PADDING_CODE_POINT,
        )

        def build_prefix_mask(counts: np.ndarray) -> np.ndarray:
            """Mark the first `counts` positions of each text: at least one, unless it is empty."""
            counts = np.where(lengths > 0, np.maximum(counts, 1), 0)
            mask = np.ones(len(code_points), bool)
            mask[concat_ranges(bounds[:-1] + counts, widths - counts)] = False
            return mask

        is_gram = build_prefix_mask(lengths - self.gram + 1)
        is_window = build_prefix_mask(lengths - self.guarantee + 1)
        indices, hashes, prev_index = [], [], -1
        for start in range(0, len(code_points) - self.guarantee + 1, _BLOCK_SIZE):
            block = self.gram_hashes(
                code_points[start : start + _BLOCK_SIZE + self.guarantee - 1], powers
            )
            min_indices = self._window_minima(
                block, is_gram[start : start + len(block)]
            )
            min_indices = min_indices[
                is_window[start : start + len(min_indices)]
            ].astype(np.int64)
            min_indices = min_indices[
                np.diff(min_indices, prepend=prev_index - start) != 0
            ]
            prev_index = start + min_indices[-1] if len(min_indices) else prev_index
            indices.append(start + min_indices)
            hashes.append(block[min_indices].astype(np.int64))
        indices = np.concatenate(indices)
        offsets = np.searchsorted(indices, bounds).astype(np.int32)
        positions = (indices - np.repeat(bounds[:-1], np.diff(offsets))).astype(
            np.int32
        )
        lists = [
            pa.ListArray.from_arrays(offsets, v)
            for v in (np.concatenate(hashes), positions)
        ]
        return pa.StructArray.from_arrays(lists, ["hashes", "positions"])

    def fingerprint(self, text_col: Column | str) -> Column:
        """Return a text's selected `hashes` and their zero-based code point `positions`.

        A null or empty text has no hashes. A text shorter than a window has one, and a text shorter
        than a k-gram is hashed in full. Identical texts have identical fingerprints.
        """

        @arrow_udf(FINGERPRINT_TYPE)
        def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            powers = hash_powers(2 * _BLOCK_SIZE)
            for texts in batches:
                for _, chunk in text_slices(texts, 1 << 20):
                    yield self._select(chunk, powers)

        return winnow(make_valid_utf8(text_col))


def hash_powers(count: int) -> np.ndarray:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2**64."""
    factors = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
    return np.cumprod(np.broadcast_to(factors, (2, count)), axis=1)


def with_fingerprints(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    scheme: Winnowing = Winnowing(),
) -> DataFrame:
    """Add a fingerprint column (see `Winnowing.fingerprint`) without a shuffle.

    Duplicate rows and all other columns are preserved; an existing `output_col` is overwritten.
    Empty input produces empty output.
    """
    return documents.withColumn(output_col, scheme.fingerprint(text_col))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return the first `left` and `right` position of each hash that two fingerprints share."""

    def get_first_position(fingerprint: Column, value: Column) -> Column:
        index = array_position(fingerprint["hashes"], value).cast("int")
        return element_at(fingerprint["positions"], index)

    return transform(
        array_intersect(left["hashes"], right["hashes"]),
        lambda value: struct(
            get_first_position(left, value).alias("left"),
            get_first_position(right, value).alias("right"),
        ),
    )
