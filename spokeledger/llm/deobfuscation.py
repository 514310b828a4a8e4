"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each observed character has a few candidates: itself, a letter that it resembles, or deletion.
These form a lattice in which each candidate's cost is its negative log-probability under the
channel model. Viterbi decoding finds the path that minimizes the combined cost under the channel
and a character language model of the corpus. Decoding is vectorized over a batch's distinct words.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeledger.llm.arrays import RaggedArray, is_run_start, lengths_to_offsets
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.runtime import Batches, map_batches, map_partitions
from spokeledger.llm.words import WordBatch, split_words

# Digits, symbols and Cyrillic letters, mapped to the Latin letters that they substitute for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}
# Characters inserted between the letters of a word; the last three are invisible.
SEPARATORS = " .-_*/~\u00ad\u200b\u200d"

# Channel model costs, in nats.
HOMOGLYPH_COST = 1.0
IN_WORD_SYMBOL_COST = 4.0
SEPARATOR_COST = 4.0
SPELLED_OUT_COST = 0.3
DOUBLED_CHAR_COST = 6.0
ELONGATION_COST = 0.5
# Per-character cost of treating a word as out-of-vocabulary and leaving it unchanged.
FOREIGN_COST = 5.0

# The language model predicts one of 32 symbols from the previous three in the same word:
# 0 is any non-letter, 1 to 26 are a-z, and all other letters share the remaining symbols.
NUM_SYMBOLS = 32
NUM_CONTEXTS = NUM_SYMBOLS**3
_BACKOFF_WEIGHT = 4.0

# Longer words are decoded in segments of this many characters to bound the Viterbi steps per batch.
_STRETCH = 128
_ITSELF, _NOTHING = 0, 3
_END_OF_WORD = ord("\n")
_BMP_SIZE = 2**16

_CODE_POINT_TO_SYMBOL = np.array(
    [27 + code % 5 if chr(code).isalpha() else 0 for code in range(_BMP_SIZE)]
)
_CODE_POINT_TO_SYMBOL[ord("a") : ord("z") + 1] = range(1, 27)
_IS_SEPARATOR = np.isin(
    np.arange(_BMP_SIZE), [ord(separator) for separator in SEPARATORS]
)
_HOMOGLYPH_TABLE = np.zeros((_BMP_SIZE, 2), np.uint32)
_HOMOGLYPH_TABLE[[ord(glyph) for glyph in HOMOGLYPHS]] = [
    [ord(letter) for letter in letters.ljust(2, "\0")]
    for letters in HOMOGLYPHS.values()
]


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model and return each symbol's negative log-probability per context.

    The table has a fixed size. An empty corpus yields a uniform distribution.
    """

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
        for batch in batches:
            words = split_words(batch["text"])
            word_codes = _to_normalized_code_points(words.distinct)
            word_counts = np.bincount(words.texts.values, minlength=len(word_codes))
            counts += np.bincount(
                _ngram_indices(word_codes.values),
                word_counts[word_codes.owners],
                len(counts),
            )
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = map_partitions(
        documents.select(text_or_empty("text")), count_ngrams, "gram long, n double"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()

    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, 5):
        ngram_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        # Scale the backoff weight so the lower-order model contributes at any corpus size. This
        # keeps the cost of unseen words low enough for them to be left unchanged.
        weight = _BACKOFF_WEIGHT + context_counts / 1_000
        probs = (ngram_counts + weight * probs) / (context_counts + weight)
    costs = -np.log(probs).ravel().astype(np.float32)
    costs[0] = 0
    return costs


def deobfuscate_texts(documents: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and the ``restored`` text for each row, lowercased and single-spaced.

    Null text is treated as empty.
    """
    model = documents.sparkSession.sparkContext.broadcast(character_model)

    def deobfuscate_batch(ids: pa.Array, texts: pa.Array) -> dict:
        distinct_words, word_indices = deobfuscate_words(texts, model.value)
        word_lists = pa.ListArray.from_arrays(
            word_indices.offsets, distinct_words.take(word_indices.values)
        )
        return {"doc_id": ids, "restored": pc.binary_join(word_lists, " ")}

    texts_df = documents.select(doc_id(), text_or_empty("text"))
    return map_batches(texts_df, deobfuscate_batch, "doc_id long, restored string")


def deobfuscate_words(
    texts: pa.Array, model: np.ndarray, letters_only: bool = False
) -> WordBatch:
    """Return each word's most likely decoding. ``letters_only`` replaces non-letters with spaces."""
    words = _join_spelled_out(split_words(texts))
    word_codes = _to_normalized_code_points(words.distinct)
    codes = _decode(word_codes, model)
    if letters_only:
        codes[
            (_look_up(_CODE_POINT_TO_SYMBOL, codes) == 0) & (codes != _END_OF_WORD)
        ] = ord(" ")
    lines = pc.split_pattern(
        pa.array([codes.tobytes().decode("utf-32-le")]), "\n"
    ).values
    return WordBatch(lines[:-1], words.texts)


def _join_spelled_out(words: WordBatch) -> WordBatch:
    """Merge each run of single-character words into one word, keeping the spaces between them."""
    word_indices = words.texts.values
    offsets = words.texts.offsets
    is_single_char = np.asarray(
        pc.match_substring_regex(words.distinct, r"^\pP*.\pP*$")
    )[word_indices]
    continues_run = np.zeros(len(word_indices) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[offsets] = False
    in_run = continues_run[:-1] | continues_run[1:]
    is_word_start = ~continues_run[:-1]
    run_offsets = np.append(np.flatnonzero(is_word_start[in_run]), in_run.sum())
    runs = pa.ListArray.from_arrays(
        run_offsets, words.distinct.take(word_indices[in_run])
    )
    merged_indices = word_indices.copy()
    merged_indices[in_run & is_word_start] = len(words.distinct) + np.arange(len(runs))
    distinct_words = pa.concat_arrays([words.distinct, pc.binary_join(runs, " ")])
    return WordBatch(
        distinct_words,
        RaggedArray(
            merged_indices[is_word_start], lengths_to_offsets(is_word_start)[offsets]
        ),
    )


def _to_normalized_code_points(words: pa.Array) -> RaggedArray:
    """Return each word's NFKC-normalized, lowercased code points, followed by a line feed."""
    lines = RaggedArray.of_bytes(pc.binary_join_element_wise(words, "\n", "")).values
    normalized = unicodedata.normalize("NFKC", lines.tobytes().decode()).lower()
    codes = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    return RaggedArray(codes, np.append(0, np.flatnonzero(codes == _END_OF_WORD) + 1))


def _look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table.take(codes, axis=0, mode="clip")


def _ngram_indices(codes: np.ndarray) -> np.ndarray:
    """Return each character's n-gram index, which encodes its symbol and preceding context."""
    symbols = _look_up(_CODE_POINT_TO_SYMBOL, codes)
    ngrams = symbols.copy()
    for _ in range(3):
        ngrams[1:] = (
            np.where(symbols[:-1] > 0, ngrams[:-1], 0) * NUM_SYMBOLS + symbols[1:]
        )
    return ngrams


def _decode(word_codes: RaggedArray, model: np.ndarray) -> np.ndarray:
    """Return the code points of the deobfuscated words. Unambiguous words skip Viterbi decoding."""
    codes = word_codes.values
    word_indices = word_codes.owners
    is_letter = _look_up(_CODE_POINT_TO_SYMBOL, codes) > 0
    is_homoglyph = _look_up(_HOMOGLYPH_TABLE[:, 0] > 0, codes)
    has_alternatives = (
        is_homoglyph
        | (is_letter & (codes == np.roll(codes, 1)))
        | (_look_up(_IS_SEPARATOR, codes) & np.roll(is_letter | is_homoglyph, -1))
    )
    is_ambiguous = np.zeros(len(word_codes), bool)
    is_ambiguous[word_indices[has_alternatives]] = True
    is_ambiguous &= np.bincount(word_indices[is_letter], minlength=len(word_codes)) > 0
    positions = np.flatnonzero(is_ambiguous[word_indices])

    candidates, costs = _build_lattice(codes[positions])
    segment_starts = np.flatnonzero(
        (positions - word_codes.offsets[word_indices[positions]]) % _STRETCH == 0
    )
    offsets = np.append(segment_starts, len(positions))
    path, path_costs = viterbi(
        _look_up(_CODE_POINT_TO_SYMBOL, candidates), costs, offsets, model
    )
    path[np.repeat(path_costs > FOREIGN_COST * np.diff(offsets), np.diff(offsets))] = (
        _ITSELF
    )
    restored = codes.copy()
    restored[positions] = candidates[np.arange(len(positions)), path]
    return np.delete(restored, positions[path == _NOTHING])


def _build_lattice(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs: itself, two homoglyphs, and deletion."""
    substitutes = _look_up(_HOMOGLYPH_TABLE, codes)
    is_letter_like = (_look_up(_CODE_POINT_TO_SYMBOL, codes) > 0) | (
        substitutes[:, 0] > 0
    )
    is_repeat = is_letter_like & (codes == np.roll(codes, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_separator = _look_up(_IS_SEPARATOR, codes) & (np.roll(codes, -1) != _END_OF_WORD)
    is_spelled_out = (
        is_separator & ~np.roll(is_letter_like, 2) & ~np.roll(is_letter_like, -2)
    )
    within_word = np.roll(is_letter_like, -1) | (
        np.roll(is_letter_like, 1) & (codes != ord("!"))
    )
    costs = np.column_stack(
        [
            np.where((substitutes[:, 0] > 0) & within_word, IN_WORD_SYMBOL_COST, 0),
            np.where(substitutes > 0, HOMOGLYPH_COST, np.inf),
            np.select(
                [is_elongated, is_repeat, is_spelled_out, is_separator],
                [ELONGATION_COST, DOUBLED_CHAR_COST, SPELLED_OUT_COST, SEPARATOR_COST],
                np.inf,
            ),
        ]
    )
    return np.column_stack([codes, substitutes, codes]), costs


def viterbi(
    symbols: np.ndarray, costs: np.ndarray, offsets: np.ndarray, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate indices and total cost of the minimum-cost path through each lattice.

    Consecutive ``offsets`` delimit the lattices.
    """
    lattice = np.arange(len(offsets) - 1)
    context = np.zeros_like(lattice)
    path_costs = np.zeros(len(lattice))
    active = np.arange(len(lattice))
    backpointers, best_costs = [], path_costs.copy()
    while len(active):
        positions = offsets[lattice[active]] + len(backpointers)
        source, candidate = np.nonzero(np.isfinite(costs[positions]))
        positions = positions[source]
        parent = active[source]
        symbol = symbols[positions, candidate]
        is_deletion = candidate == _NOTHING
        ngram = context[parent] * NUM_SYMBOLS + symbol
        path_costs = (
            path_costs[parent]
            + costs[positions, candidate]
            + np.where(is_deletion, 0, model[ngram])
        )
        context = np.where(
            is_deletion, context[parent], np.where(symbol > 0, ngram % NUM_CONTEXTS, 0)
        )
        lattice = lattice[parent]
        is_final = positions + 1 == offsets[lattice + 1]

        state = lattice * NUM_CONTEXTS + np.where(is_final, 0, context)
        order = np.lexsort((path_costs, state))
        best = order[is_run_start(state[order])]
        lattice = lattice[best]
        context = context[best]
        path_costs = path_costs[best]
        finished = np.flatnonzero(is_final[best])
        active = np.flatnonzero(~is_final[best])
        backpointers.append((positions[best], candidate[best], parent[best], finished))
        best_costs[lattice[finished]] = path_costs[finished]

    path = np.full(len(symbols), _ITSELF)
    selected = active
    for positions, candidate, parent, finished in reversed(backpointers):
        selected = np.concatenate([selected, finished])
        path[positions[selected]] = candidate[selected]
        selected = parent[selected]
    return path, best_costs
