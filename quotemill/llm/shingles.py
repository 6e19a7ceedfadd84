"""Converts texts to sets of word shingles.

Texts are split on ASCII whitespace, and only A-Z is lowercased. Each set contains the distinct
n-grams of `width` words. A shorter text yields one shingle, and a text with no words yields none.
Shingles are represented by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    text_slices,
)

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    word_bytes = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    codes = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string when splitting.
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return hashes[codes[non_empty]], np.diff(
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. Null texts yield none."""
    sets = []
    for _, text_slice in text_slices(texts, 1 << 20):
        word_hashes, word_counts = _word_hashes(text_slice)
        # Zero padding completes a short text's shingle and stops shingles from spanning texts.
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
        hashes = splitmix64(hashes)
        sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        sets += [
            sorted_distinct(hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]
    return sets
