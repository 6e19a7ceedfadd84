"""Byte-level BPE vocabularies and an encoder that tokenizes each distinct word only once."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = "<u4"

_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_CHUNK_BYTES = 40
_CHUNKS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Texts may be split before these characters, so special tokens must not contain them.
_SEPARATORS = frozenset(" \n,.;:!?")
_IS_SEPARATOR = np.array([chr(byte) in _SEPARATORS for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Printable non-space bytes represent themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON definition, serialized to executors so they do not need the file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a plain byte-level BPE file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        vocabulary = cls(file.read_text(encoding="utf-8"))
        if not vocabulary._is_plain_byte_bpe():
            raise ValueError(
                f"{file} is not a byte-level BPE tokenizer without normalisation"
            )
        return vocabulary

    def __reduce__(self):
        return type(self), (self.definition,)

    @cached_property
    def _parsed(self) -> dict:
        return json.loads(self.definition)

    def _is_plain_byte_bpe(self) -> bool:
        model = self._parsed["model"]
        pre_tokenizer = self._parsed["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "end_of_word_suffix",
            "continuing_subword_prefix",
        )
        return (
            (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (self._parsed["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(model.get(name) for name in unsupported_options)
            and not any(
                _SEPARATORS.intersection(token["content"])
                or any(map(token.get, ("lstrip", "rstrip", "single_word")))
                for token in self._parsed["added_tokens"]
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The Hugging Face tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the maximum token ID plus one."""
        return len(self.token_bytes)

    @property
    def special_strings(self) -> list[str]:
        """Strings that are encoded as a single token wherever they occur in a text."""
        return [token["content"] for token in self._parsed["added_tokens"]]

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, indexed by token ID."""
        alphabet = _byte_alphabet()
        token_to_id = self._parsed["model"]["vocab"]
        id_to_bytes = {
            token["id"]: token["content"].encode()
            for token in self._parsed["added_tokens"]
        }
        for token_str, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(alphabet.get, token_str))
        return [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]

    @property
    def merges(self) -> list[tuple[bytes, bytes]]:
        """The BPE merge pairs, lowest rank first."""
        alphabet = _byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in self._parsed["model"]["merges"]
        )
        return [
            (bytes(map(alphabet.get, a)), bytes(map(alphabet.get, b))) for a, b in pairs
        ]


@dataclass(frozen=True)
class Runs:
    """Texts split at safe token boundaries into dictionary-encoded chunks of roughly one word.

    Text `i` is the concatenation of `distinct[c] for c in codes[offsets[i] : offsets[i + 1]]`.
    """

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Runs":
        """Split non-null texts into chunks."""
        data, text_offsets = utf8_bytes(texts)
        separators = np.flatnonzero(_IS_SEPARATOR[data[1:]]) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators[_is_safe_token_boundary(data, separators)]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            chunks.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


def _is_safe_token_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether splitting at each byte position is guaranteed not to change tokenization.

    This holds before a space or line feed that follows a visible character, and before any
    separator that follows an ASCII letter or digit.
    """
    penultimate = data[np.maximum(positions - 2, 0)]
    last = data[positions - 1]
    following = data[positions]
    is_visible = (last > 0x20) & (
        (last < 0x80) | ~np.isin(penultimate, _UNICODE_SPACE_PENULTIMATE_BYTES)
    )
    is_whitespace = (following == 0x20) | (following == 0x0A)
    return (
        is_visible & is_whitespace | _IS_ALPHANUMERIC[last] & _IS_SEPARATOR[following]
    )


class ChunkCache:
    """Caches results for short chunks, evicting all entries when the size limit is exceeded."""

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def results(
        self, chunks: list[bytes], compute: Callable[[list[bytes]], list]
    ) -> list:
        """Return the result for each chunk, passing only cache misses to `compute`."""
        if len(self._known) > _CACHE_MAX_ENTRIES:
            self._known.clear()
        results = list(map(self._known.get, chunks))
        misses = [i for i, result in enumerate(results) if result is None]
        if misses:
            for i, result in zip(
                misses, compute([chunks[i] for i in misses]), strict=True
            ):
                results[i] = result
                if len(chunks[i]) <= _CACHE_MAX_CHUNK_BYTES:
                    self._known[chunks[i]] = result
        return results


class Encoder:
    """Produces the same token IDs as the Hugging Face tokenizer, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo = ChunkCache()

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self._vocabulary.token_bytes])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null texts and the offsets of each text."""
        chunks = Runs.of(texts)
        packed = self._memo.results(chunks.distinct, self._encode_runs)
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        starts = lengths_to_offsets(counts)[chunks.codes]
        lengths = counts[chunks.codes]
        ids = np.frombuffer(b"".join(packed), ID_TYPE)[concat_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[chunks.offsets]

    def _encode_runs(self, chunks: list[bytes]) -> list[bytes]:
        """Return packed IDs per chunk, concatenating chunks where safe to reduce call overhead."""
        buffer = b"".join(chunks)
        data = np.frombuffer(buffer, np.uint8)
        chunk_offsets = lengths_to_offsets(
            np.fromiter(map(len, chunks), np.int64, len(chunks))
        )
        boundaries = chunk_offsets[1:-1]
        can_concat = _is_safe_token_boundary(data, boundaries)
        can_concat[::_CHUNKS_PER_CALL] = False
        batch_offsets = [0, *boundaries[~can_concat].tolist(), len(buffer)]
        encode = self._vocabulary.tokenizer.encode_batch_fast
        ids = []
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            ids += encode([buffer[start:end].decode()], add_special_tokens=False)[0].ids
        ids = np.array(ids, ID_TYPE)
        packed_offsets = (
            4
            * np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), chunk_offsets
            )
        ).tolist()
        packed = ids.tobytes()
        return [
            packed[start:end] for start, end in zip(packed_offsets, packed_offsets[1:])
        ]
