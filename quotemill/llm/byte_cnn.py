"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a small hidden layer to produce a logit. The text's logit is
the mean over its chunks. Chunk logits are bounded, so one outlier cannot dominate a long text,
and averaging avoids length bias.

Convolution filters cannot compare bytes with each other. To make repetition detectable, a learned
repeat vector is added to the embedding of each byte that ends a recently seen 4-gram.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from quotemill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_slices,
    utf8_bytes,
)

CHUNK_BYTES = 255
OVERLAP_BYTES = 31
FILTER_BYTES = 8

# Pad each chunk by one symbol so the row length is a multiple of the filter width.
ROW_SYMBOLS = CHUNK_BYTES + 1

# The vocabulary is 256 byte values plus padding. Repeat variants are offset by `REPEAT_SYMBOL`.
_PADDING = 256
REPEAT_SYMBOL = _PADDING + 1

_REPEAT_LOOKBACK = 20
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BATCH = 64


def _find_repeats(rows: np.ndarray) -> np.ndarray:
    """Flag positions that end a byte 4-gram also seen within the lookback window of the same row."""
    ngrams = rows.T.astype(np.uint32, order="C")
    ngrams[1:] |= ngrams[:-1] << 8
    ngrams[2:] |= ngrams[:-2] << 16
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    return is_repeat.T


class Chunks:
    """Overlapping byte chunks of non-null texts. Text `i` has `counts[i]` chunks (at least one).

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        data, offsets = utf8_bytes(texts)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        lengths = np.diff(offsets)
        last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        self.counts = 1 + -(-last_starts // stride)
        text_indices = lengths_to_parent_indices(self.counts)
        relative_starts = stride * concat_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self._starts = offsets[text_indices] + np.minimum(
            relative_starts, last_starts[text_indices]
        )
        self._lengths = np.minimum(lengths, CHUNK_BYTES)[text_indices]
        padded = np.concatenate([data, np.zeros(ROW_SYMBOLS, np.uint8)])
        self._windows = np.lib.stride_tricks.sliding_window_view(padded, ROW_SYMBOLS)

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Encode each selected chunk as a row of symbols, offsetting repeats by `REPEAT_SYMBOL`."""
        data = self._windows[self._starts[indices]]
        rows = data + _find_repeats(data) * np.int16(REPEAT_SYMBOL)
        rows[np.arange(ROW_SYMBOLS) >= self._lengths[indices, None]] = _PADDING
        return rows


def _batch_slices(n_chunks: int) -> list[slice]:
    return [
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, n_chunks, _CHUNKS_PER_BATCH)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _mean_per_text(logits: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(
            logits.astype(np.float64), lengths_to_offsets(chunk_counts)[:-1]
        )
        / chunk_counts
    )


@dataclass
class ByteCnn:
    """Byte-level CNN with about 5,000 parameters. The last embedding row is the repeat vector."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, base_rate: float) -> "ByteCnn":
        """Create a randomly initialised model whose output layer always predicts `base_rate`."""
        fan_in = FILTER_BYTES * _EMBEDDING
        weights = (
            np.vstack(
                [rng.normal(0, 0.2, (REPEAT_SYMBOL, _EMBEDDING)), np.ones(_EMBEDDING)]
            ),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.full(_FILTERS, -0.5),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.log([base_rate / (1 - base_rate)]),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """All parameter arrays, in the same order as `gradients`."""
        return [getattr(self, field.name) for field in fields(self)]

    def _symbol_vectors(self) -> np.ndarray:
        base_embeddings = self.embedding[:REPEAT_SYMBOL]
        return np.vstack(
            [base_embeddings, base_embeddings + self.embedding[REPEAT_SYMBOL]]
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Compute feature maps as [phase, chunk, step, filter], for position `step * width + phase`.

        Windows within a phase do not overlap, so each phase is one matmul on a zero-copy view.
        """
        embedded = self._symbol_vectors().take(
            np.append(symbols, [_PADDING] * FILTER_BYTES), axis=0
        )
        shape = (FILTER_BYTES, symbols.size // FILTER_BYTES, _FILTERS)
        feature_maps = np.empty(shape, embedded.dtype)
        for phase in range(FILTER_BYTES):
            windows = embedded[phase : phase + symbols.size].reshape(
                -1, len(self.filters)
            )
            np.matmul(windows, self.filters, out=feature_maps[phase])
        return feature_maps.reshape(FILTER_BYTES, len(symbols), -1, _FILTERS)[:, :, :-1]

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)

    def votes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the logit for each chunk."""
        pooled = self._responses(symbols).max(axis=0).max(axis=1)
        return self._activations(pooled) @ self.output + self.output_bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text from its mean chunk logit."""
        result = np.empty(len(texts))
        for row_slice, batch in text_slices(texts):
            chunks = Chunks(batch)
            starts = range(0, chunks.counts.sum(), _CHUNKS_PER_BATCH)
            logits = [
                self.votes(chunks.symbols(slice(start, start + _CHUNKS_PER_BATCH)))
                for start in starts
            ]
            result[row_slice] = _sigmoid(
                _mean_per_text(np.concatenate(logits), chunks.counts)
            )
        return result

    def _peaks(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled output per chunk and filter, and the symbols that produced it."""
        feature_maps = self._responses(symbols)
        max_by_step = feature_maps.max(axis=0)
        step = max_by_step.argmax(axis=1)
        pooled = max_by_step.max(axis=1)
        chunk_indices = np.arange(len(symbols))[:, None]
        phase = feature_maps[:, chunk_indices, step, np.arange(_FILTERS)].argmax(axis=0)
        positions = (step * FILTER_BYTES + phase)[..., None] + np.arange(FILTER_BYTES)
        return pooled, symbols[chunk_indices[..., None], positions]

    def gradients(
        self, symbols: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> list:
        """Backpropagate the mean log loss over texts. Gradients flow only through pooled maxima."""
        batches = _batch_slices(len(symbols))
        pooled, argmax_symbols = map(
            np.concatenate, zip(*(self._peaks(symbols[batch]) for batch in batches))
        )

        activations = self._activations(pooled)
        errors = (
            _sigmoid(
                _mean_per_text(
                    activations @ self.output + self.output_bias, chunk_counts
                )
            )
            - labels
        )
        d_logits = np.repeat(errors / chunk_counts / len(labels), chunk_counts).astype(
            activations.dtype
        )
        d_hidden = d_logits[:, None] * self.output * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        embeddings = self._symbol_vectors()
        d_embeddings = np.zeros(embeddings.shape)
        d_filters = np.zeros(self.filters.shape)
        for batch in batches:
            windows = embeddings.take(argmax_symbols[batch], axis=0).reshape(
                *pooled[batch].shape, -1
            )
            d_filters += np.einsum("cfw,cf->wf", windows, d_pooled[batch])
            d_windows = (d_pooled[batch, :, None] * self.filters.T).reshape(
                -1, _EMBEDDING
            )
            symbol_ids = argmax_symbols[batch].ravel().astype(np.intp)
            d_embeddings += np.stack(
                [np.bincount(symbol_ids, d, 2 * REPEAT_SYMBOL) for d in d_windows.T],
                axis=1,
            )
        d_base, d_repeat = np.split(d_embeddings, 2)
        return [
            np.vstack([d_base + d_repeat, d_repeat.sum(axis=0)]),
            d_filters,
            d_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> ByteCnn:
    """Train with Adam and learning rate decay, or return a base-rate model if a class is missing.

    Texts must be non-null. As in inference, each step uses every chunk of its sampled texts.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(np.unique(labels)) < 2:
        return model
    first_moments, second_moments = (
        [np.zeros_like(w) for w in model.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=batch_size)
        chunks = Chunks(pa.array([texts[i].as_py() for i in text_indices], pa.string()))
        symbols = np.concatenate(
            [chunks.symbols(batch) for batch in _batch_slices(chunks.counts.sum())]
        )
        gradients = model.gradients(symbols, chunks.counts, labels[text_indices])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-6)
    return model
