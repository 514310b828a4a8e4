"""Split batches of texts into words on ASCII whitespace, and hash words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spokeledger.llm.arrays import RaggedArray, lengths_to_offsets


class WordBatch(NamedTuple):
    """Dictionary-encoded batch: the distinct words, and each text as a list of indices into them."""

    distinct: pa.StringArray
    texts: RaggedArray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words, lowercasing ASCII letters. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = np.asarray(pc.binary_length(tokens.values)) > 0
    dict_encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[np.asarray(tokens.offsets)]
    return WordBatch(
        dict_encoded.dictionary, RaggedArray(np.asarray(dict_encoded.indices), offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
