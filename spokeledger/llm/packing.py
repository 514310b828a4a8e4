"""Online best-fit packing of tokenized documents into training sequences, in bounded memory.

Each task keeps a fixed number of open bins and assigns each document to the tightest fit. When no
bin has room, the fullest is emitted. Only the tokens in bins still open at the end of a task are
shuffled; a second packing pass merges them.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    inline,
    length,
    lit,
    rpad,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokeledger.llm.arrays import RaggedArray
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.runtime import Batches, map_partitions
from spokeledger.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    encoder_for,
    read_tokenizer_definition,
)
from spokeledger.storage.files import materialize

LEFTOVERS_PER_TASK = 4_096
_SEQUENCES_PER_BATCH = 256

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_TYPE = pa.struct(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingRules:
    """Sequences hold ``capacity`` tokens, of which at most ``max_gap`` are left for padding."""

    capacity: int = 4_096
    open_windows: int = 64
    max_gap: int = 32

    def __post_init__(self) -> None:
        if self.open_windows < 1 or not 0 <= self.max_gap < self.capacity:
            raise ValueError(
                "packing needs an open window, and a gap below the capacity"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class SequenceBin:
    """A bin that accumulates the pieces of one training sequence."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of the piece as fits and return the remainder."""
        # Copy the slice so that an open bin does not keep the whole batch in memory.
        packed_ids = piece.ids[: self.room].copy()
        self.pieces.append(piece._replace(ids=packed_ids))
        self.room -= len(packed_ids)
        return piece._replace(
            start=piece.start + len(packed_ids), ids=piece.ids[len(packed_ids) :]
        )


def pack_best_fit(
    pieces: Iterable[Piece], config: PackingRules
) -> Iterator[SequenceBin]:
    """Yield bins as they close, followed by the remaining open bins, fullest first.

    A piece is split only if it exceeds the bin capacity, or to fill a bin that would otherwise
    close with more than ``max_gap`` unused tokens.
    """
    open_bins: list[SequenceBin] = []
    for piece in pieces:
        while size := len(piece.ids):
            best_fit_idx = bisect_left(open_bins, size, key=_remaining_capacity)
            if best_fit_idx < len(open_bins):
                seq_bin = open_bins.pop(best_fit_idx)
            elif size >= config.capacity or len(open_bins) < config.open_windows:
                seq_bin = SequenceBin(config.capacity)
            elif open_bins[0].room <= config.max_gap:
                yield open_bins.pop(0)
                continue
            else:
                seq_bin = open_bins.pop(0)
            piece = seq_bin.take(piece)
            if seq_bin.room:
                insort(open_bins, seq_bin, key=_remaining_capacity)
            else:
                yield seq_bin
    yield from open_bins


def merge_leftovers(
    pieces: Iterable[Piece], config: PackingRules
) -> Iterator[SequenceBin]:
    """Run ``pack_best_fit``, then repack the underfilled bins so that at most one remains."""
    remaining_pieces: list[Piece] = []
    for seq_bin in pack_best_fit(pieces, config):
        if seq_bin.room <= config.max_gap:
            yield seq_bin
        else:
            remaining_pieces += seq_bin.pieces
    yield from pack_best_fit(remaining_pieces, replace(config, open_windows=1))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingRules = PackingRules(),
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``token_ids``, ``pieces``, ``n_tokens``.

    Each document is tokenized and terminated with ``eos_id``, so null or empty text yields only that
    id. Every token belongs to exactly one piece, even for duplicate rows or a null ``doc_id``.
    ``token_ids`` holds little-endian unsigned 32-bit ids, without padding. Each piece records its
    ``doc_id``, its ``start`` within that document's ``doc_tokens``, its ``length``, and its
    ``offset`` in the sequence. Sequence ids are unique but not consecutive.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    eos = np.array([eos_id], TOKEN_ID_DTYPE)
    sequence_ddl = from_arrow_type(_SEQUENCE_TYPE).simpleString()
    schema = f"full {sequence_ddl}, short {sequence_ddl}"

    def tokenize(batches: Batches) -> Iterator[Piece]:
        for batch in batches:
            ids = encoder_for(definition.value).encode(
                RaggedArray.of_bytes(batch["text"])
            )
            for row_idx, document_id in enumerate(batch["doc_id"].to_pylist()):
                token_ids = np.concatenate([ids[row_idx], eos])
                yield Piece(document_id, 0, len(token_ids), token_ids)

    def pack_partition(batches: Batches) -> Batches:
        return _as_batches(
            pack_best_fit(tokenize(batches), config), config, pass_number=0
        )

    def repack_partition(batches: Batches) -> Batches:
        return _as_batches(
            merge_leftovers(_read_stored_pieces(batches), config), config, pass_number=1
        )

    texts = documents.select(doc_id(), text_or_empty("text"))
    packed_df = materialize(map_partitions(texts, pack_partition, schema))
    leftovers = packed_df.where(col("short").isNotNull()).select("short.*")
    num_partitions = max(1, math.ceil(leftovers.count() / LEFTOVERS_PER_TASK))
    partitioned_df = leftovers.repartition(
        num_partitions, "sequence_id"
    ).sortWithinPartitions("sequence_id")
    merged_df = map_partitions(partitioned_df, repack_partition, schema).select(
        coalesce("full", "short")
    )
    return (
        packed_df.select("full")
        .where(col("full").isNotNull())
        .union(merged_df)
        .select("full.*")
        .withColumn(
            "n_tokens", (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
        )
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, config: PackingRules = PackingRules()
) -> DataFrame:
    """Right-pad ``token_ids`` to the capacity, unless ``n_tokens`` is a power of two."""
    target_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        config.capacity
    )
    pad_bytes = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad(
        "token_ids", (target_length * TOKEN_ID_DTYPE.itemsize).cast("int"), pad_bytes
    )
    return sequences.withColumn("token_ids", padded_ids)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its ``sequence_id`` and ``token_ids``."""
    first_byte = (col("offset") * TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    num_bytes = (col("length") * TOKEN_ID_DTYPE.itemsize).cast("int")
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn("token_ids", substring("token_ids", first_byte, num_bytes))


def _as_batches(
    bins: Iterable[SequenceBin], config: PackingRules, pass_number: int
) -> Batches:
    """Convert bins to Arrow batches. Underfilled bins get their own column to allow column pruning."""
    first_id = (2 * TaskContext.get().partitionId() + pass_number) << 32
    rows = (
        {
            "full" if seq_bin.room <= config.max_gap else "short": _as_row(
                seq_bin, sequence_id
            )
        }
        for sequence_id, seq_bin in enumerate(bins, first_id)
    )
    schema = pa.schema({"full": _SEQUENCE_TYPE, "short": _SEQUENCE_TYPE})
    for batch_rows in batched(rows, _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), schema)


def _as_row(seq_bin: SequenceBin, sequence_id: int) -> tuple:
    pieces, offset = [], 0
    for piece in seq_bin.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return (
        sequence_id,
        b"".join(piece.ids.tobytes() for piece in seq_bin.pieces),
        pieces,
    )


def _read_stored_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
            for piece in row["pieces"]:
                piece_tokens = ids[piece["offset"] : piece["offset"] + piece["length"]]
                yield Piece(
                    piece["doc_id"], piece["start"], piece["doc_tokens"], piece_tokens
                )
