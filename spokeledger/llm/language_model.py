"""Train a maximum-entropy language model on a corpus and score texts with it.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. Contexts consist
of whole tokens. Each frequent token has its own output unit in a hierarchical softmax that grows
with the number of frequent tokens. Rare tokens are bucketed into shared units by prefix, with
probabilities proportional to their add-one smoothed counts within a unit. Each shared unit reserves
one count for out-of-vocabulary words, so the vocabulary is open and probabilities sum to one.

The token count table stays distributed. Only the few tokens above a fixed relative frequency are
broadcast; the rest are looked up with a join.
"""

import heapq
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.llm.arrays import RaggedArray, mix64, find_sorted_indices
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.maxent import Maxent
from spokeledger.llm.runtime import Batches, map_batches, map_partitions, steps
from spokeledger.llm.words import hash_words, split_words
from spokeledger.storage.files import materialize

# Weight updates are split into _WEIGHT_BLOCKS blocks and aggregated at most _FAN_IN at a time.
_WEIGHT_BLOCKS = 64
_FAN_IN = 256
_PREFIX_BYTES = 3
# Minimum number of rows in the weight table, per frequent token and in total.
_ROWS_PER_TOKEN, _LEAST_ROWS = 2, 2**17


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each round trains on a different shard of the texts, for one epoch in total. Fewer than
    ``broadcast_words`` token counts are broadcast. If ``hash_bits`` is None, the weight table is
    sized from the number of broadcast tokens.
    """

    branching: int = 24
    hash_bits: int | None = None
    rounds: int = 2
    learning_rate: float = 0.1
    broadcast_words: int = 2**20


class _TokenBatch(NamedTuple):
    """A dictionary-encoded batch of tokenized texts.

    ``texts`` holds indices into the distinct tokens' ``hashes`` and prefix hashes (``beginnings``).
    """

    hashes: np.ndarray
    beginnings: np.ndarray
    texts: RaggedArray

    @property
    def words(self) -> np.ndarray:
        """The hash of every token in the batch, in order."""
        return self.hashes[self.texts.values]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from tokens to output units.

    ``frequent`` holds the sorted hashes of the frequent tokens, aligned with ``counts`` and
    ``units``. All other tokens map to the ``shared`` units. ``mass`` is each unit's total add-one
    smoothed token count.
    """

    frequent: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shared: np.ndarray
    mass: np.ndarray

    def units_of(self, tokens: _TokenBatch) -> RaggedArray:
        """Encode each text as a sequence of unit ids."""
        frequent_indices = find_sorted_indices(self.frequent, tokens.hashes)
        units = self.shared[tokens.beginnings % len(self.shared)]
        units[frequent_indices >= 0] = self.units[
            frequent_indices[frequent_indices >= 0]
        ]
        return RaggedArray(units[tokens.texts.values], tokens.texts.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized ``counts`` (``token``, ``n``) and the state to broadcast."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    maxent: Maxent


def train_language_model(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train a model on the full text of every document.

    Null text is treated as empty and contributes only the end-of-text token. Duplicate rows are
    counted each time they occur. An empty corpus yields a uniform distribution over units.
    """
    texts = documents.select(text_or_empty("text"))

    def count_tokens(text: pa.Array) -> dict:
        tokens = _tokenize(text)
        token_counts = np.bincount(tokens.texts.values, minlength=len(tokens.hashes))
        return {
            "token": tokens.hashes,
            "beginning": tokens.beginnings,
            "n": token_counts,
        }

    batch_counts = map_batches(
        texts, count_tokens, "token long, beginning long, n long"
    )
    counts = materialize(
        batch_counts.groupBy("token").agg(
            *alias_columns(beginning=F.min("beginning"), n=F.sum("n"))
        )
    )
    n_tokens, n_distinct = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    vocabulary, parents = _build_vocabulary(counts, n_tokens, training)
    mass = vocabulary.mass.reshape(-1, training.branching)
    n_weight_rows = max(_ROWS_PER_TOKEN * len(vocabulary.frequent), _LEAST_ROWS)
    hash_bits = (
        (n_weight_rows - 1).bit_length()
        if training.hash_bits is None
        else training.hash_bits
    )
    maxent = Maxent.untrained(
        mass / mass[: training.branching].sum(), hash_bits, parents
    )
    for shard in range(training.rounds):
        in_shard = pmod(xxhash64("text"), lit(training.rounds)) == shard
        maxent = _train_round(
            texts.filter(in_shard), vocabulary, maxent, training.learning_rate
        )
    return LanguageModel(counts, n_tokens, n_distinct, vocabulary, maxent)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the full
    text: ``score`` under the model and ``base_score`` under an add-one smoothed unigram baseline.
    Null text is treated as empty. Rows with duplicate or null ids are scored like any other.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.maxent)
    )

    def compute_partial_scores(ids: pa.Array, keys: pa.Array, text: pa.Array) -> dict:
        return {
            "doc_id": ids,
            "row_key": keys,
            **_score_batch(_tokenize(text), *broadcast_model.value),
        }

    schema = (
        "doc_id long, row_key long, n_tokens long, n_frequent long, log_frequent double, "
        "log_context double, rare array<long>"
    )
    row_key = xxhash64(doc_id(), text_or_empty("text"))
    rows = documents.select(doc_id(), row_key, text_or_empty("text"))
    partial_scores = materialize(map_batches(rows, compute_partial_scores, schema))
    rare_scores = (
        partial_scores.dropDuplicates(["row_key"])
        .select("row_key", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row_key")
        .agg(*alias_columns(n_rare=count("*"), log_rare=F.sum(log10(col("n") + 1))))
    )
    log_counts = col("log_frequent") + coalesce("log_rare", lit(0))
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    return partial_scores.join(rare_scores, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        *alias_columns(
            n_known=col("n_frequent") + coalesce("n_rare", lit(0)),
            base_score=log_counts - col("n_tokens") * log_normalizer,
            score=log_counts + col("log_context"),
        ),
    )


def _tokenize(texts: pa.Array) -> _TokenBatch:
    """Tokenize a batch. The end-of-text token is the empty string, which is never a real word."""
    words = split_words(texts)
    distinct = pa.concat_arrays([words.distinct, pa.array([""])])
    token_indices = np.insert(
        words.texts.values, words.texts.offsets[1:], len(words.distinct)
    )
    sequences = RaggedArray(
        token_indices, words.texts.offsets + np.arange(len(texts) + 1)
    )
    prefixes = RaggedArray.of_bytes(
        pc.binary_slice(distinct.cast(pa.binary()), 0, _PREFIX_BYTES)
    )
    byte_positions = np.arange(len(prefixes.values)) - prefixes.offsets[prefixes.owners]
    packed_prefixes = np.bincount(
        prefixes.owners, prefixes.values * 256.0**byte_positions, len(distinct)
    )
    prefix_hashes = (mix64(packed_prefixes) >> 48).view(np.int64)
    return _TokenBatch(hash_words(distinct).view(np.int64), prefix_hashes, sequences)


def _build_vocabulary(
    counts: DataFrame, n_tokens: int, training: TrainingConfig
) -> tuple[Vocabulary, list[int]]:
    """Return the vocabulary and the parent unit of each added softmax class.

    Up to half of the root units are assigned to the most frequent tokens. The remaining tokens are
    bucketed by prefix into the other root units. Each bucket is split until every frequent token
    has its own unit and the rare tokens share one.
    """
    is_frequent = col("n") > n_tokens // training.broadcast_words
    table = counts.filter(is_frequent).toArrow().sort_by("token")
    frequent, prefix_hashes, token_counts = (
        table[name].to_numpy() for name in ("token", "beginning", "n")
    )
    top_indices = np.sort(
        np.argsort(-token_counts, kind="stable")[: training.branching**2 // 2]
    )
    shared = np.arange(len(top_indices), training.branching**2)
    roots = shared[prefix_hashes % len(shared)]
    roots[top_indices] = np.arange(len(top_indices))
    rare_mass = np.ones(len(shared))
    rare_by_bucket = counts.filter(~is_frequent).groupBy(col("beginning") % len(shared))
    for bucket, total in rare_by_bucket.agg(F.sum(col("n") + 1)).collect():
        rare_mass[bucket] += total
    leaves, mass, parents = _split_units(
        np.append(roots, shared),
        np.append(token_counts + 1, rare_mass),
        training.branching,
    )
    return (
        Vocabulary(frequent, token_counts, *np.split(leaves, [len(frequent)]), mass),
        parents,
    )


def _split_units(
    roots: np.ndarray, leaf_masses: np.ndarray, branching: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Build a Huffman tree under each root unit, so that frequent leaves need fewer softmaxes.

    Returns the unit of each leaf, the mass of each unit and the parent unit of each added class.
    """
    heaps = [[] for _ in range(branching**2)]
    for leaf, (root, weight) in enumerate(
        zip(roots.tolist(), leaf_masses.tolist(), strict=True)
    ):
        heapq.heappush(heaps[root], (weight, leaf))
    units = roots.tolist()
    mass = np.bincount(roots, leaf_masses).tolist()
    for root, heap in enumerate(heaps):
        while len(heap) > 1:
            # Only the first, lowest-mass class can have fewer than `branching` children.
            children = [
                heapq.heappop(heap)
                for _ in range((len(heap) - 2) % (branching - 1) + 2)
            ]
            for weight, child in children:
                units[child] = len(mass)
                mass.append(weight)
            mass += [0] * (branching - len(children))
            heapq.heappush(heap, (sum(mass[-branching:]), len(units)))
            units.append(root)
    return np.array(units[: len(roots)]), np.array(mass), units[len(roots) :]


def _train_round(
    texts: DataFrame, vocabulary: Vocabulary, maxent: Maxent, rate: float
) -> Maxent:
    """Run one round of distributed training with parameter averaging.

    Each task runs gradient descent from the same weights. The deltas are averaged, weighted by
    token count, in a tree aggregation so that the driver collects only one update.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast((vocabulary, maxent))
    schema = "block long, sender long, tokens long, change binary"

    def train_partition(batches: Batches) -> Batches:
        vocab, initial_model = broadcast_model.value
        local_model = replace(initial_model, weights=initial_model.weights.copy())
        n_tokens = 0
        for batch in batches:
            token_batch = _tokenize(batch["text"])
            units = vocab.units_of(token_batch)
            local_model.descend(units, rate, token_batch.words)
            n_tokens += len(units.values)
        deltas = np.array_split(
            (local_model.weights - initial_model.weights).ravel(), _WEIGHT_BLOCKS
        )
        for block, delta in enumerate(deltas if n_tokens else []):
            yield _build_update_batch(
                block, TaskContext.get().partitionId(), n_tokens, delta
            )

    def average_updates(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        deltas = RaggedArray.of_bytes(
            group["change"].combine_chunks(), np.float16
        ).values
        token_counts = group["tokens"].to_numpy()
        mean = (token_counts / token_counts.sum()).astype(np.float32) @ deltas.reshape(
            len(group), -1
        )
        return pa.table(
            _build_update_batch(
                key[0].as_py(), key[1].as_py(), token_counts.sum(), mean
            )
        )

    updates = map_partitions(texts, train_partition, schema)
    n_senders = texts.rdd.getNumPartitions()
    while True:
        n_senders = max(1, math.ceil(n_senders / _FAN_IN))
        rekeyed = updates.withColumn("sender", col("sender") % n_senders)
        updates = rekeyed.groupBy("block", "sender").applyInArrow(
            average_updates, schema
        )
        if n_senders == 1:
            break
    # Run as a step so that this round's deltas are deleted from disk before the next are written.
    with steps(texts.sparkSession) as step:
        blocks = step(updates).toArrow().sort_by("block")["change"].to_pylist()
    broadcast_model.destroy()
    if not blocks:
        return maxent
    delta = np.frombuffer(b"".join(blocks), np.float16).reshape(maxent.weights.shape)
    return replace(maxent, weights=maxent.weights + delta)


def _build_update_batch(
    block: int, sender: int, tokens: int, change: np.ndarray
) -> pa.RecordBatch:
    packed = change.astype(np.float16).tobytes()
    return pa.record_batch(
        {"block": [block], "sender": [sender], "tokens": [tokens], "change": [packed]}
    )


def _score_batch(tokens: _TokenBatch, vocabulary: Vocabulary, maxent: Maxent) -> dict:
    """Compute each text's partial score and list its ``rare`` tokens for a later count lookup."""
    texts = tokens.texts
    units = vocabulary.units_of(tokens)
    log_probs = maxent.log_chances(units, tokens.words) / math.log(10)
    log_context = log_probs - np.log10(vocabulary.mass[units.values])
    counts = np.append(vocabulary.counts, 0)[
        find_sorted_indices(vocabulary.frequent, tokens.hashes)
    ]
    rare_indices = np.flatnonzero((counts == 0)[texts.values])
    rare_tokens = RaggedArray(
        tokens.hashes[texts.values[rare_indices]],
        np.searchsorted(rare_indices, texts.offsets),
    )
    return {
        "n_tokens": texts.lengths,
        "n_frequent": texts.lengths - rare_tokens.lengths,
        "log_frequent": np.add.reduceat(
            np.log10(counts + 1)[texts.values], texts.offsets[:-1]
        ),
        "log_context": np.add.reduceat(log_context, texts.offsets[:-1]),
        "rare": rare_tokens.as_lists(),
    }
