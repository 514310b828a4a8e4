"""Tests that token counts are exact, probabilities sum to one and the model learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spokeledger.llm import language_model
from spokeledger.llm.arrays import RaggedArray
from spokeledger.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from spokeledger.llm.maxent import Maxent
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows


def generate_patterned_text(seed, num_words=300):
    """Generate text in which each word is determined by the word two positions earlier."""
    rng = random.Random(seed)
    starts = rng.randrange(12), rng.randrange(12)
    return " ".join(f"w{(starts[n % 2] + n // 2) % 12}" for n in range(num_words))


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = Maxent.untrained(rng.dirichlet(np.ones(16)).reshape(4, 4), hash_bits=8)
    model.descend(RaggedArray(np.arange(9_000) % 5, np.array([0, 9_000])), rate=0.5)
    trigrams = np.column_stack([np.full(16, 1), np.full(16, 2), np.arange(16)])
    probabilities = np.exp(
        model.log_chances(RaggedArray(trigrams.ravel(), np.arange(17) * 3))
    )[2::3]
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities.argmax() == 3


@pytest.mark.parametrize("broadcast_words", [1, 1_500, 2**20])
def test_base_scores_are_exact_for_any_broadcast_limit(spark, broadcast_words):
    train_rows = make_edge_case_rows()
    rows = [*train_rows, (200, generate_text(2, 500, vocabulary=9_000))]
    config = TrainingConfig(rounds=1, hash_bits=10, broadcast_words=broadcast_words)
    model = train_language_model(
        with_conflicting_columns(make_documents(spark, train_rows)), config
    )
    actual = score_texts(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = Counter()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected[
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        ] += 1
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert Counter((*row[:3], round(row.base_score, 4)) for row in actual) == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_learns_word_order_regardless_of_tree_depth(spark, monkeypatch):
    train_df = make_documents(
        spark, [(n, generate_patterned_text(n)) for n in range(600)]
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_patterned_text(999).split(), 300)
    )
    held_out_df = make_documents(
        spark, enumerate([generate_patterned_text(999), shuffled_text])
    )
    flat_scores = score_texts(
        held_out_df, train_language_model(train_df, TrainingConfig(hash_bits=14))
    )
    ordered, shuffled = flat_scores.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score

    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    deep_scores = score_texts(
        held_out_df, train_language_model(train_df, TrainingConfig(hash_bits=14))
    )
    assert_same_rows(deep_scores.drop("score"), flat_scores.drop("score"))
    assert deep_scores.orderBy("doc_id").first().score == pytest.approx(
        ordered.score, rel=0.01
    )


def test_distinguishes_words_with_shared_prefix_as_context_and_target(spark):
    def generate_word_pairs(seed, shift=0):
        word_ids = random.Random(seed).choices(range(1_000), k=500)
        return " ".join(f"word{n} word{1_000 + (n + shift) % 1_000}" for n in word_ids)

    # Add higher-frequency words so that the paired words are not among the top-ranked units.
    frequent_words = " ".join(f"c{n}" for n in range(300))
    train_df = make_documents(
        spark, [(n, f"{frequent_words} {generate_word_pairs(n)}") for n in range(400)]
    )
    held_out_df = make_documents(
        spark, enumerate([generate_word_pairs(999), generate_word_pairs(999, shift=1)])
    )
    matched, mismatched = (
        score_texts(held_out_df, train_language_model(train_df))
        .orderBy("doc_id")
        .collect()
    )
    assert matched.score - mismatched.score > 0.25 * matched.n_tokens


def test_probabilities_sum_to_one_with_unbalanced_class_tree():
    rng = np.random.default_rng(0)
    roots = np.append(np.arange(16), rng.integers(12, 16, 184))
    units, mass, parents = language_model._split_units(
        roots, rng.dirichlet(np.ones(200)), 4
    )
    model = Maxent.untrained(mass.reshape(-1, 4), 10, parents)
    model.descend(
        RaggedArray(units[np.arange(9_000) % 200], np.array([0, 9_000])), rate=0.5
    )
    bigrams = np.column_stack([np.full(200, units[50]), units])
    probabilities = np.exp(
        model.log_chances(RaggedArray(bigrams.ravel(), np.arange(201) * 2))
    )[1::2]
    assert len(set(units)) == 200 and probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_texts(make_documents(spark, []), model).collect() == []
    (row,) = score_texts(make_documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(1 / 24**2))
