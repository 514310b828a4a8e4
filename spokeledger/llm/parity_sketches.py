"""Shingle sets and their parity sketches.

A sketch is a very long bit string in which each shingle flips the bit indexed by its hash. Shared
shingles flip the same bits, so the Hamming distance between two sketches is at most the size of the
sets' symmetric difference. The bound also holds for the two compact forms used here, which split the
sketch into blocks: one fingerprints each block by XORing its shingles, the other folds it to 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokeledger.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    is_run_start,
    mix64,
    lengths_to_offsets,
)
from spokeledger.llm.words import hash_words, split_words

# A signature stores its band in its lowest bits.
NUM_BANDS = 32


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``.

    A pair is compared in the size band of its smaller set; band ``b`` ends at size ``2**b``.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is 1 to 100 percent"
            )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set index and band for every band where a set could match."""
        upper_bounds = 2 ** np.arange(NUM_BANDS)
        min_band = np.searchsorted(upper_bounds, -(-sizes * self.percent // 100))
        counts = np.where(
            sizes > 0, np.searchsorted(upper_bounds, sizes) - min_band + 1, 0
        )
        set_idx = np.repeat(np.arange(len(sizes)), counts)
        return (
            set_idx,
            min_band[set_idx]
            + np.arange(len(set_idx))
            - lengths_to_offsets(counts)[set_idx],
        )

    def slack(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return the maximum number of blocks in which a set can differ from a match in the band."""
        max_match_size = np.where(size > 2**band, 2**band, size * 100 // self.percent)
        return self.max_difference(size, max_match_size)

    def blocks(self, band: np.ndarray) -> np.ndarray:
        """Return the band's block count, which exceeds any slack so that matches share a block."""
        return self.slack(2**band, band) * 5 // 4 + 1


class Signatures(NamedTuple):
    """One entry per block: its set index, its hash ``value`` and the set's slack in that band."""

    owner: np.ndarray
    value: np.ndarray
    slack: np.ndarray
    filled: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted distinct shingle hashes. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.texts.values]
    text_idx = words.texts.owners
    words_remaining = words.texts.offsets[text_idx + 1] - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles = shingles * GOLDEN_RATIO_64 + np.roll(hashes, -shift) * (
            words_remaining > shift
        )
    is_start = (words_remaining >= width) | is_run_start(text_idx)
    sets = RaggedArray(
        mix64(shingles[is_start]), lengths_to_offsets(is_start)[words.texts.offsets]
    )
    for i in range(len(sets)):
        sets[i].sort()
    is_distinct = is_run_start(sets.values) | is_run_start(text_idx[is_start])
    return RaggedArray(
        sets.values[is_distinct], lengths_to_offsets(is_distinct)[sets.offsets]
    )


def compute_signatures(sets: RaggedArray, config: Similarity) -> Signatures:
    """Hash the band, position and content of every block in each set's sketches."""
    set_idx, bands = config.bands(sets.lengths)
    num_blocks = config.blocks(bands)
    shingles = RaggedArray.of_bytes(sets.as_bytes().take(set_idx), np.uint64)
    block_offsets = lengths_to_offsets(num_blocks)
    sketch_idx = shingles.owners
    parity = np.zeros(block_offsets[-1], np.uint64)
    block_idx = block_offsets[sketch_idx] + _block_index(
        shingles.values, num_blocks[sketch_idx]
    )
    np.bitwise_xor.at(parity, block_idx, shingles.values)
    position = np.arange(len(parity)) - np.repeat(block_offsets[:-1], num_blocks)
    value = mix64(parity ^ mix64(position)).view(np.int64) & -NUM_BANDS | np.repeat(
        bands, num_blocks
    )
    slack = config.slack(sets.lengths[set_idx], bands)
    return Signatures(
        np.repeat(set_idx, num_blocks), value, np.repeat(slack, num_blocks), parity != 0
    )


def merge_classes(
    sets: RaggedArray, class_ids: np.ndarray, band: int, config: Similarity
) -> np.ndarray:
    """Merge classes connected by matching sets and return each set's smallest connected class id.

    Sets already in the same class are not compared. Most other pairs are pruned by the Hamming
    distance of their folded sketches, and the remaining candidates are verified on the full sets.
    """
    sketches = _folded_sketches(sets, band, config)
    sizes = sets.lengths
    merged_ids = class_ids.copy()
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(merged_ids[:i] != merged_ids[i])
        max_diffs = config.max_difference(sizes[i], sizes[candidates])
        within_bound = (
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_diffs
        )
        candidates = candidates[within_bound]
        max_diffs = max_diffs[within_bound]
        while len(candidates):
            difference = np.setxor1d(sets[i], sets[candidates[0]], assume_unique=True)
            if len(difference) <= max_diffs[0]:
                min_id, max_id = sorted(merged_ids[[i, candidates[0]]])
                merged_ids[merged_ids == max_id] = min_id
            unmerged_idx = 1 + np.flatnonzero(
                merged_ids[candidates[1:]] != merged_ids[i]
            )
            candidates = candidates[unmerged_idx]
            max_diffs = max_diffs[unmerged_idx]
    return merged_ids


def find_similar_pairs(
    sets: RaggedArray, band: int, config: Similarity
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices of each matching pair, smaller first, with their Jaccard similarity."""
    sketches = _folded_sketches(sets, band, config)
    sizes = sets.lengths
    for i in range(len(sets)):
        candidates = np.arange(i + 1, len(sets))
        max_diffs = config.max_difference(sizes[i], sizes[candidates])
        within_bound = (
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_diffs
        )
        for j, max_diff in zip(
            candidates[within_bound], max_diffs[within_bound], strict=True
        ):
            difference = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
            if difference <= max_diff:
                total_size = sizes[i] + sizes[j]
                yield i, j, (total_size - difference) / (total_size + difference)


def _folded_sketches(sets: RaggedArray, band: int, config: Similarity) -> np.ndarray:
    num_blocks = int(config.blocks(np.int64(band)))
    sketches = np.zeros((len(sets), num_blocks), np.uint64)
    block_idx = sets.owners * num_blocks + _block_index(sets.values, num_blocks)
    np.bitwise_xor.at(sketches.ravel(), block_idx, np.uint64(1) << sets.values % 64)
    return sketches


def _block_index(shingles: np.ndarray, num_blocks: np.ndarray | int) -> np.ndarray:
    return (shingles >> 33).view(np.int64) * num_blocks >> 31
