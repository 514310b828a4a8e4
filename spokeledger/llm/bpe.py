"""Byte-level BPE encoding and decoding, with caching of chunks shared across documents.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs.
Chunks are counted by fingerprint across the corpus, and repeated chunks are encoded once and
broadcast. A chunk boundary may fall inside a word, so the words around each boundary are
re-encoded, expanding outwards until they match the existing tokens. No text is shuffled.
"""

import json
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, xxhash64

from spokeledger.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.runtime import map_batches
from spokeledger.llm.tokenizing import (
    BYTE_TO_UNICODE,
    TOKEN_ID_DTYPE,
    encoder_for,
    read_tokenizer_definition,
    word_offsets,
)

MEAN_CHUNK_BYTES = 256
MIN_CHUNK_BYTES = 32
# Together with the number of shared chunks, this bounds the size of the broadcast table.
MAX_SHARED_CHUNK_BYTES = 1_024

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    max_shared_chunks: int = 30_000,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, identical to tokenizing the whole text.

    No special tokens are added. Up to ``max_shared_chunks`` chunks with the largest savings are
    encoded once and cached; the rest are encoded inline, so the limit does not affect the result.
    Null or empty text produces no tokens. Rows with a duplicate or null ``doc_id`` are encoded
    normally.

    Setting ``decoded`` is equivalent to calling ``decode`` on the result, but avoids a second
    Python worker per task.
    """
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(_load_byte_level_definition(tokenizer_path))
    texts = documents.select(doc_id(), text_or_empty("text"))
    chunk_cache = sc.broadcast(
        encode_shared_chunks(texts, definition, max_shared_chunks)
    )

    def encode_batch(ids: pa.Array, text: pa.Array) -> dict:
        tokens = encode_by_chunks(
            RaggedArray.of_bytes(text), definition.value, chunk_cache.value
        )
        columns = {
            "doc_id": ids,
            "token_ids": tokens.as_lists().cast(pa.list_(pa.int32())),
        }
        return _with_decoded_text(columns, definition.value) if decoded else columns

    return map_batches(
        texts, encode_batch, _DECODED_SCHEMA if decoded else _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    bytes become replacement characters.
    """
    definition = encoded_df.sparkSession.sparkContext.broadcast(
        _load_byte_level_definition(tokenizer_path)
    )

    def decode_batch(ids: pa.Array, token_ids: pa.ListArray) -> dict:
        return _with_decoded_text(
            {"doc_id": ids, "token_ids": token_ids}, definition.value
        )

    tokens_df = encoded_df.select(doc_id(), col("token_ids").cast("array<int>"))
    return map_batches(tokens_df, decode_batch, _DECODED_SCHEMA)


def _with_decoded_text(
    columns: dict[str, pa.Array], definition: str
) -> dict[str, pa.Array]:
    vocab_bytes = token_bytes(definition)
    token_ids = columns["token_ids"]
    flat_ids = np.asarray(token_ids.flatten().fill_null(-1)).view(TOKEN_ID_DTYPE)
    decoded_tokens = RaggedArray.of_bytes(
        vocab_bytes.take(flat_ids.clip(max=len(vocab_bytes) - 1))
    )
    text_offsets = decoded_tokens.offsets[
        lengths_to_offsets(np.asarray(token_ids.value_lengths().fill_null(0)))
    ]
    texts = RaggedArray(decoded_tokens.values, text_offsets).as_bytes().to_pylist()
    return columns | {
        "text": pa.array([x.decode(errors="replace") for x in texts], pa.string())
    }


def encode_shared_chunks(
    texts: DataFrame, definition: Broadcast, most: int
) -> dict[bytes, bytes]:
    """Map up to ``most`` repeated chunks to their token ids, prioritized by bytes saved."""

    def split_into_chunks(text: pa.Array) -> dict:
        text_bytes = RaggedArray.of_bytes(text)
        return {
            "chunk": RaggedArray(text_bytes.values, chunk_offsets(text_bytes))
            .as_bytes()
            .cast("binary")
        }

    def encode_batch(chunk: pa.Array) -> dict:
        ids = encoder_for(definition.value).encode(RaggedArray.of_bytes(chunk))
        return {"chunk": chunk, "ids": ids.as_bytes().cast("binary")}

    chunks_df = (
        map_batches(texts.select("text"), split_into_chunks, "chunk binary")
        .withColumns({"fingerprint": xxhash64("chunk"), "size": length("chunk")})
        .filter(col("size") <= MAX_SHARED_CHUNK_BYTES)
    )
    top_fingerprints_df = (
        chunks_df.groupBy("fingerprint")
        .agg((F.sum("size") - F.max("size")).alias("saved"))
        .filter(col("saved") > 0)
        .orderBy(desc("saved"), "fingerprint")
        .limit(most)
    )
    distinct_chunks_df = (
        chunks_df.join(broadcast(top_fingerprints_df), "fingerprint", "semi")
        .select("chunk")
        .distinct()
    )
    table = map_batches(
        distinct_chunks_df, encode_batch, "chunk binary, ids binary"
    ).toArrow()
    return dict(zip(table["chunk"].to_pylist(), table["ids"].to_pylist(), strict=True))


def chunk_offsets(texts: RaggedArray) -> np.ndarray:
    """Return chunk offsets, splitting at text boundaries and at low 16-byte rolling hash values."""
    rolling_hash = _GEAR_TABLE[texts.values]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash < 2**16 // MEAN_CHUNK_BYTES)
    is_char_start = texts.values[candidates] & 0xC0 != 0x80
    boundaries = np.union1d(candidates[is_char_start], texts.offsets)
    return np.union1d(
        boundaries[1:][np.diff(boundaries) >= MIN_CHUNK_BYTES], texts.offsets
    )


def encode_by_chunks(
    texts: RaggedArray, definition: str, chunk_cache: Mapping[bytes, bytes]
) -> RaggedArray:
    """Encode each UTF-8 text by concatenating its chunks' token ids and repairing the boundaries."""
    boundaries = chunk_offsets(texts)
    chunks = RaggedArray(texts.values, boundaries).as_bytes()
    cached_ids = pa.array(
        map(chunk_cache.get, chunks.to_pylist()), pa.large_binary(), size=len(chunks)
    )
    uncached_ids = encoder_for(definition).encode(
        RaggedArray.of_bytes(chunks.filter(cached_ids.is_null()))
    )
    merged_ids = pc.replace_with_mask(
        cached_ids, cached_ids.is_null(), uncached_ids.as_bytes()
    )
    inner_boundaries = np.setdiff1d(boundaries, texts.offsets)
    return _repair_chunk_boundaries(
        texts,
        RaggedArray.of_bytes(merged_ids, TOKEN_ID_DTYPE).values,
        inner_boundaries,
        definition,
    )


def _repair_chunk_boundaries(
    texts: RaggedArray, ids: np.ndarray, chunk_boundaries: np.ndarray, definition: str
) -> RaggedArray:
    word_boundaries = word_offsets(texts)
    words = RaggedArray(texts.values, word_boundaries).as_bytes()
    token_starts = lengths_to_offsets(
        np.asarray(pc.binary_length(token_bytes(definition)))[ids]
    )
    word_ids = RaggedArray(
        ids, np.searchsorted(token_starts, word_boundaries)
    ).as_bytes()

    checked = np.zeros(len(words), bool)
    pending = checked.copy()
    pending[
        np.searchsorted(
            word_boundaries,
            np.concatenate([chunk_boundaries - 1, chunk_boundaries]),
            "right",
        )
        - 1
    ] = True
    while pending.any():
        reencoded = encoder_for(definition).encode_words(words.filter(pending))
        differs = np.asarray(pc.not_equal(reencoded, word_ids.filter(pending)))
        word_ids = pc.replace_with_mask(word_ids, pending, reencoded)
        changed = np.flatnonzero(pending)[differs]
        checked |= pending
        pending[np.concatenate([changed - 1, changed + 1]).clip(0, len(words) - 1)] = (
            True
        )
        pending &= ~checked
    repaired = RaggedArray.of_bytes(word_ids, TOKEN_ID_DTYPE)
    return RaggedArray(
        repaired.values,
        repaired.offsets[np.searchsorted(word_boundaries, texts.offsets)],
    )


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> pa.LargeBinaryArray:
    """Return the bytes of each token, indexed by id, with a trailing empty entry for unknown ids."""
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
    tokenizer = json.loads(definition)
    bytes_by_id = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in tokenizer["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]}
    return pa.array(
        [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _load_byte_level_definition(path: str) -> str:
    definition = read_tokenizer_definition(path)
    tokenizer = json.loads(definition)
    if (
        tokenizer["normalizer"]
        or (tokenizer["decoder"] or {}).get("type") != "ByteLevel"
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that keeps its text unchanged"
        )
    return definition
