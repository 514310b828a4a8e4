"""Vectorized byte-pair encoding (BPE) merges for batches of short words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from spokeledger.llm.arrays import RaggedArray, lengths_to_offsets

_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's BPE merge rules, ordered by rank."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self._results = np.array([vocabulary[a + b] for a, b in merges], np.uint32)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the leftmost lowest-rank pair of token ids in each word until no merge applies.

        Words of equal length are processed as one matrix. Each merge shortens a word by one token,
        so it moves into the batch for the next shorter length.
        """
        merged = words.values.copy()
        lengths = words.lengths
        max_length = lengths.max(initial=0)
        word_idx = np.zeros(0, np.int64)
        ids = ranks = np.zeros((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            new_ids = words.values[words.offsets[new_idx, None] + np.arange(length)]
            new_ranks = np.full(new_ids.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_ids[:, :-1], new_ids[:, 1:])
            word_idx, ids, ranks = map(
                np.concatenate,
                ((word_idx, new_idx), (ids, new_ids), (ranks, new_ranks)),
            )

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            merged[words.offsets[word_idx[done], None] + np.arange(length)] = ids[done]
            lengths[word_idx[done]] = length
            word_idx, (ids, ranks) = word_idx[~done], self._merge(
                ids[~done], ranks[~done], merge_pos[~done]
            )
        position = np.arange(len(merged)) - words.offsets[words.owners]
        return RaggedArray(
            merged[position < lengths[words.owners]], lengths_to_offsets(lengths)
        )

    def _merge(
        self, ids: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> list[np.ndarray]:
        """Merge one pair per row. ``ranks`` holds the merge rank of each id paired with the next."""
        row = np.arange(len(merge_pos))
        width = ids.shape[1] - 1
        ids[row, merge_pos] = self._results[ranks[row, merge_pos]]
        keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
        ids, ranks = (
            matrix[keep_mask].reshape(len(merge_pos), width) for matrix in (ids, ranks)
        )
        for left in (merge_pos - 1, merge_pos):
            ranks[row, left] = self._ranks(ids[row, left], ids[row, left + 1 - width])
        ranks[:, -1:] = _NO_MERGE
        return [ids, ranks]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)
