"""Packs tokenised documents into fixed-length training sequences, aiming to minimise their number."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from quotemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_slices,
    unpack_binary,
)
from quotemill.llm.bin_completion import complete_bins
from quotemill.llm.vocabulary import ID_TYPE, Encoder, Vocabulary
from quotemill.session import broadcast_object

SEQUENCE_TOKENS = 1024

_TYPICAL_BYTES_PER_TOKEN = 3
_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
_TIE_BREAK_ORDER = [(name, "ascending") for name in ("doc_id", "piece", "start", "ids")]
_PIECES_PER_BATCH = 1024


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split documents into pieces, returning each piece's document index and the piece columns."""
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // capacity)
    doc_indices = lengths_to_parent_indices(n_pieces)
    piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    first_length = (sizes - (n_pieces - 1) * capacity)[doc_indices]
    length = np.where(piece == 0, first_length, capacity)
    return doc_indices, {
        "piece": piece.astype(np.int32),
        "start": np.where(piece == 0, 0, first_length + (piece - 1) * capacity),
        "length": length,
        "ids": binary_array(
            np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
        ),
    }


def _tokenise_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int,
    id_type: np.dtype,
) -> DataFrame:
    """Tokenise documents into one row per piece, with its `ids` packed as `id_type`."""
    encoder = broadcast_object(documents.sparkSession, Encoder(vocabulary))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, texts in text_slices(batch["text"]):
                ids, offsets = encoder.value.encode(texts)
                doc_indices, columns = _split_into_pieces(
                    ids.astype(id_type), offsets, eos_id, capacity
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][span].take(doc_indices), **columns}
                )

    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenise, f"doc_id {dict(texts.dtypes)['doc_id']}, {_PIECE_COLUMNS}"
    )


def _upcast_ids(pieces: pa.RecordBatch, id_type: np.dtype) -> pa.RecordBatch:
    """Upcast the packed `ids` column from `id_type` to 32-bit integers."""
    ids = unpack_binary(pieces["ids"], id_type).astype(ID_TYPE)
    packed = binary_array(ids, lengths_to_offsets(pieces["length"].to_numpy()))
    return pieces.set_column(pieces.schema.get_field_index("ids"), "ids", packed)


def assign_bins(
    lengths: np.ndarray, capacity: int, search_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal lengths are placed in input order."""
    bins = complete_bins(lengths[lengths < capacity].tolist(), capacity, search_steps)
    bins += [(capacity,)] * int((lengths == capacity).sum())
    slot_lengths = np.array([length for contents in bins for length in contents])
    slots_per_bin = np.array([len(contents) for contents in bins])
    slot_bin = lengths_to_parent_indices(slots_per_bin)
    slot_start = lengths_to_offsets(slot_lengths)[:-1]
    slot_offset = (
        slot_start - slot_start[lengths_to_offsets(slots_per_bin)[:-1]][slot_bin]
    )
    # Assign equal-length slots across bins first, to spread duplicate documents over sequences.
    assigned_slots = np.empty(len(lengths), np.int64)
    assigned_slots[np.argsort(lengths, kind="stable")] = np.lexsort(
        (slot_bin, slot_offset, slot_lengths)
    )
    return slot_bin[assigned_slots], slot_offset[assigned_slots]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 16_384,
    search_steps: int = 30_000,
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and pack it into sequences of `capacity` tokens.

    Only documents longer than a sequence are split: the first piece holds the remainder and the
    rest are full. Returns per piece: doc_id, piece (from 0), start (token offset in its document),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset (contiguous from 0).

    A single shuffle hash-partitions the pieces into shards of about `shard_pieces`, and each shard
    is packed by bin completion. `search_steps` limits the per-shard search for a better packing
    than best fit; every piece is placed regardless of this limit.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and
    null ids. Ties between equal lengths are broken by doc_id. Other columns are ignored, and empty
    input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    text_bytes = coalesce(octet_length("text"), lit(0))
    estimated_pieces = documents.agg(
        F.sum(1 + floor(text_bytes / (_TYPICAL_BYTES_PER_TOKEN * capacity)))
    )
    n_shards = math.ceil((estimated_pieces.first()[0] or 1) / shard_pieces)
    # Token ids dominate the shuffle size, so use the narrowest dtype that fits the vocabulary.
    id_type = np.min_scalar_type(max(vocabulary.size - 1, eos_id))
    pieces = _tokenise_into_pieces(documents, vocabulary, eos_id, capacity, id_type)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).drop_columns("shard")
        order = pc.sort_indices(shard, _TIE_BREAK_ORDER).to_numpy()
        lengths = shard["length"].to_numpy()[order]
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = assign_bins(lengths, capacity, search_steps)
        packed = shard.append_column(
            "sequence_id", pa.array(bins * n_shards + key[0].as_py())
        )
        packed = packed.append_column("offset", pa.array(offsets))
        for batch in packed.to_batches(max_chunksize=_PIECES_PER_BATCH):
            yield _upcast_ids(batch, id_type)

    # Salt the hash with the input partition id so heavily duplicated rows spread across shards.
    shard = pmod(
        xxhash64("doc_id", "piece", "length", spark_partition_id()), lit(n_shards)
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with ids, doc_ids and offsets.

    A sequence has at most as many pieces as tokens, so every group is small.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
