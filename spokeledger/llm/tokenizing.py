"""Encode texts as token IDs, tokenizing each distinct word only once per batch.

Texts are split only at boundaries where the pre-tokenizer always splits, so the IDs match those
from encoding the full text. This holds for byte-level BPE tokenizers with the standard split
pattern and for tokenizers that drop whitespace; others are rejected. Most words contain only plain
letters and take a fast path that applies BPE merges in NumPy. The rest fall back to the
``tokenizers`` library, which supports the full tokenizer definition.
"""

import json
import os
from functools import lru_cache
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from spokeledger.llm.arrays import RaggedArray
from spokeledger.llm.merges import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = [
    chr(b if b in _PRINTABLE else 0x100 + _UNPRINTABLE.index(b)) for b in range(256)
]

# Latin and Cyrillic letters that are unaffected by normalization, apart from case changes.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]{1,32}$"
_WORDS_PER_CALL = 256
# Delimits words in one tokenizer call. No word can contain it, since texts are split at its space.
_SEPARATOR = "| |"
_PROBE_TEXT = "It's  two Words.\n\n 12345   Été!\r\nend, \tÀ Ещё "

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b"!\"#$%&'()*+,-./:;=?@"))
# Exclude the leading bytes of non-ASCII whitespace and special tokens.
_IS_SAFE_WORD_START = (_BYTES > 0x20) & ~np.isin(_BYTES, list(b"\xc2\xe1\xe2\xe3<"))


def word_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets where UTF-8 texts can be split without changing their tokens."""
    data = texts.values
    positions = 1 + np.flatnonzero(data[1:] < ord("A"))
    prev_byte = data[positions - 1]
    curr_byte = data[positions]
    next_byte = data.take(positions + 1, mode="clip")
    is_first_space = _IS_SPACE[curr_byte] & _IS_VISIBLE[prev_byte]
    is_last_space = _IS_SPACE[curr_byte] & _IS_SAFE_WORD_START[next_byte]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_last_space &= ~is_boundary[positions + 1]
    is_boundary[
        positions[
            is_first_space
            | is_last_space
            | (_IS_PUNCTUATION[curr_byte] & _IS_LETTER[prev_byte])
        ]
    ] = True
    # Only a literal space attaches to the next word, so split again after other whitespace.
    is_boundary[positions[is_last_space & (curr_byte != ord(" "))] + 1] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encoder that reproduces the output of a ``tokenizers`` tokenizer from its JSON definition."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._drops_spaces = not self._ids(" ")
        self._lowers = self._ids("A") == self._ids("a")

        model = json.loads(definition)["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merge_pairs)
        self._inner_ids, self._last_ids = (
            np.array(
                [vocabulary[char + suffix] for char in BYTE_TO_UNICODE], TOKEN_ID_DTYPE
            )
            for suffix in ("", word_suffix)
        )
        if self.encode(
            RaggedArray.of_bytes(pa.array([_PROBE_TEXT]))
        ).values.tolist() != self._ids(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer does not split texts into words in the usual way"
            )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token IDs of each UTF-8 text."""
        boundaries = word_offsets(texts)
        ids = RaggedArray.of_bytes(
            self.encode_words(RaggedArray(texts.values, boundaries).as_bytes()),
            TOKEN_ID_DTYPE,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return token IDs, packed as bytes, for words split at ``word_offsets``."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_string())
        is_plain = np.asarray(
            pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        )
        plain_ids = self._merge(distinct_words.filter(is_plain))
        fallback_ids = self._tokenize(distinct_words.filter(~is_plain))
        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        ids = pa.concat_arrays([plain_ids.as_bytes(), fallback_ids.as_bytes()])
        return ids.take(positions).take(dict_encoded.indices)

    def _merge(self, words: pa.Array) -> RaggedArray:
        words = pc.ascii_ltrim_whitespace(words) if self._drops_spaces else words
        word_bytes = RaggedArray.of_bytes(
            pc.utf8_lower(words) if self._lowers else words
        )
        symbols = self._inner_ids[word_bytes.values]
        last_positions = word_bytes.offsets[1:] - 1
        symbols[last_positions] = self._last_ids[word_bytes.values[last_positions]]
        return self._merges.apply(RaggedArray(symbols, word_bytes.offsets))

    def _tokenize(self, words: pa.Array) -> RaggedArray:
        chunks = (
            _SEPARATOR.join([*batch, ""])
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [np.array(self._ids(chunk), TOKEN_ID_DTYPE) for chunk in ("", *chunks)]
        )
        sep_positions = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return RaggedArray(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(sep_positions))),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return the encoder for a tokenizer, cached per process for reuse across tasks."""
    return WordEncoder(definition)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")
