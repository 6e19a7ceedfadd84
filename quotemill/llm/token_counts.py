"""Computes exact BPE token counts using a heap and a linked list, without producing token IDs."""

from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from quotemill.llm.batches import lengths_to_offsets, text_slices
from quotemill.llm.vocabulary import ChunkCache, Runs, Vocabulary
from quotemill.session import broadcast_object

# Byte-level BPE pre-tokenization pattern. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# End of the Latin, Greek and Cyrillic blocks. Above it, letter classes vary by Unicode version.
_STABLE_SCRIPTS_END = chr(0x530)
_RANK_SHIFT = 32
_PLACE_MASK = (1 << _RANK_SHIFT) - 1
_NO_SYMBOL = -1


class TokenCounter:
    """Counts the tokens a vocabulary's tokenizer produces. Each special token counts as one."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo = ChunkCache()
        self._words = regex.compile(WORD_PATTERN)
        special_tokens = sorted(vocabulary.special_strings, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

    @cached_property
    def _rules(self) -> tuple[list[dict[int, int]], list[int]]:
        """Merge tables: `ranks[left][right]` (heap key without position) and symbol by rank."""
        merges = self._vocabulary.merges
        symbols = {bytes([byte]): byte for byte in range(256)}
        merged_symbols = [
            symbols.setdefault(left + right, len(symbols)) for left, right in merges
        ]
        # The extra trailing entry is for `_NO_SYMBOL`, which has no merges.
        ranks = [{} for _ in range(len(symbols) + 1)]
        for rank, (left, right) in enumerate(merges):
            if left in symbols and right in symbols:
                ranks[symbols[left]][symbols[right]] = rank << _RANK_SHIFT
        return ranks, merged_symbols

    def count_word(self, word: bytes) -> int:
        """Count a word's tokens in O(n log n), merging by lowest rank, then leftmost position."""
        ranks, merged_symbols = self._rules
        size = len(word)
        # Both ends of the linked list share one sentinel, at indices `size` and -1.
        symbols = [*word, _NO_SYMBOL]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            key | pos
            for pos in range(size - 1)
            if (key := ranks[word[pos]].get(word[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            left = entry & _PLACE_MASK
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            symbols[left] = symbol = merged_symbols[entry >> _RANK_SHIFT]
            symbols[right] = _NO_SYMBOL
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            n_merges += 1
            if (key := ranks[symbol].get(symbols[successor])) is not None:
                heappush(heap, key | left)
            if (key := ranks[symbols[prev_pos[left]]].get(symbol)) is not None:
                heappush(heap, key | prev_pos[left])
        return size - n_merges

    def _split(self, text: str) -> list[str]:
        if max(text, default="") < _STABLE_SCRIPTS_END:
            return self._words.findall(text)
        pre_tokens = self._vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pre_tokens]

    def _count_run(self, chunk: bytes) -> int:
        text_parts = self._special.split(chunk.decode())
        total = len(text_parts) - 1
        for text in text_parts:
            for word in self._split(text):
                total += self.count_word(word.encode())
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        totals = np.zeros(len(texts), np.int64)
        for rows, text_slice in text_slices(texts):
            chunks = Runs.of(text_slice)
            counts = self._memo.results(
                chunks.distinct, lambda misses: list(map(self._count_run, misses))
            )
            totals[rows] = np.diff(
                lengths_to_offsets(np.array(counts, np.int64)[chunks.codes])[
                    chunks.offsets
                ]
            )
        return totals


def with_token_counts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add each text's untruncated token count, without BOS or EOS tokens. Does not shuffle.

    Null and empty texts have a count of 0. Duplicate rows and other columns are preserved, but an
    existing `output_col` is overwritten. Empty input returns an empty DataFrame.
    """
    counter = broadcast_object(documents.sparkSession, TokenCounter(vocabulary))

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(counter.value.count(texts))

    return documents.withColumn(output_col, count_tokens(make_valid_utf8(text_col)))
