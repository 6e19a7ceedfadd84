"""Splits texts into words, scores them and finds all maximal-scoring segments."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import binary_array, lengths_to_offsets, utf8_bytes

# Out-of-vocabulary words are looked up by prefix plus `STEM_MARK`, longest prefix first.
STEM_LENGTHS = (6, 5, 4)
STEM_MARK = "*"

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_SEPARATORS = r"[^\p{L}\p{N}\p{M}]"


class Words:
    """Non-null texts split into lowercase, dictionary-encoded alphanumeric words.

    The words of text `i` are `distinct[codes[offsets[i] : offsets[i + 1]]]`.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        self._data, self._text_offsets = utf8_bytes(texts)
        in_word = _IS_WORD_BYTE[self._data]
        _clear_unicode_separators(self._data, in_word)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        raw_words = binary_array(
            self._data[in_word], lengths_to_offsets(self._ends - self._starts)
        )
        words = raw_words.dictionary_encode()
        self.distinct = pc.utf8_lower(words.dictionary.view(pa.string()))
        self.codes = words.indices.to_numpy()
        self.offsets = np.searchsorted(self._starts, self._text_offsets)

    def spans(
        self, text_idx: int, first_words: Sequence[int], last_words: Sequence[int]
    ) -> np.ndarray:
        """Convert inclusive word index ranges to code point ranges within one text."""
        start, end = self._text_offsets[text_idx : text_idx + 2]
        char_starts = start + np.flatnonzero(self._data[start:end] & 0xC0 != 0x80)
        return np.searchsorted(
            char_starts, [self._starts[first_words], self._ends[last_words]]
        ).T


def _clear_unicode_separators(data: np.ndarray, in_word: np.ndarray) -> None:
    """Clear the `in_word` mask in place for non-ASCII punctuation, whitespace and symbols."""
    char_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    is_multibyte = data >= 0x80
    chars = binary_array(
        data[is_multibyte], lengths_to_offsets(widths)
    ).dictionary_encode()
    is_separator = pc.match_substring_regex(
        chars.dictionary.view(pa.string()), _UNICODE_SEPARATORS
    )
    is_word_char = ~is_separator.to_numpy(zero_copy_only=False)[
        chars.indices.to_numpy()
    ]
    in_word[is_multibyte] = np.repeat(is_word_char, widths)


class Lexicon:
    """Log-odds for discriminative words and stems, with a negative default for all other words."""

    def __init__(self, log_odds: Mapping[str, float], neutral_score: float) -> None:
        self.terms = pa.array(list(log_odds), pa.string())
        self._scores = np.array([*log_odds.values(), neutral_score])

    def scores(self, words: pa.StringArray) -> np.ndarray:
        """Score each word, falling back to its longest known stem, then to the neutral score."""
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
            )
            for length in STEM_LENGTHS
        )
        term_indices = pc.coalesce(
            *(pc.index_in(terms, self.terms) for terms in (words, *stems))
        )
        return self._scores[term_indices.fill_null(-1).to_numpy()]


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower_before: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first, last, score), in linear time.

    Implements the Ruzzo-Tompa algorithm (ISMB 1999). `low` and `high` are the cumulative scores at
    a segment's start and end. A new segment is compared with the nearest one that has a smaller
    `low`. If the new `high` is greater, the two are merged along with all segments between them.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[_Segment] = []
    for last in np.flatnonzero(scores > 0).tolist():
        first = last
        low = prefix_sums[last]
        high = prefix_sums[last + 1]
        idx = len(stack) - 1
        while True:
            while idx >= 0 and stack[idx].low >= low:
                idx = stack[idx].lower_before
            if idx < 0 or stack[idx].high >= high:
                break
            previous = stack[idx]
            del stack[idx:]
            first = previous.first
            low = previous.low
            idx = previous.lower_before
        stack.append(_Segment(first, last, low, high, idx))
    return [
        (segment.first, segment.last, float(segment.high - segment.low))
        for segment in stack
    ]


def scan(texts: pa.StringArray, lexicon: Lexicon) -> list[tuple[int, list[tuple]]]:
    """Return the word count and the (start, end, score) segments of each non-null text."""
    words = Words(texts)
    scores = lexicon.scores(words.distinct)[words.codes]
    results = [(n_words, []) for n_words in np.diff(words.offsets).tolist()]
    candidates = (
        np.searchsorted(words.offsets, np.flatnonzero(scores > 0), side="right") - 1
    )
    for text_idx in np.unique(candidates):
        start, end = words.offsets[text_idx : text_idx + 2]
        first_words, last_words, totals = map(
            np.array, zip(*maximal_segments(scores[start:end]))
        )
        spans = words.spans(text_idx, start + first_words, start + last_words).tolist()
        results[text_idx][1].extend(
            (*span, total) for span, total in zip(spans, totals.tolist())
        )
    return results
