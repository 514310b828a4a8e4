"""Tests for deobfuscation and toxicity detection. All insults and obfuscations are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from spokeledger.llm.deobfuscation import (
    NUM_CONTEXTS,
    NUM_SYMBOLS,
    deobfuscate_texts,
    viterbi,
)
from spokeledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "moron", "trash"]
OBFUSCATED_TEXTS = {
    "1d10t $tup1d m0r0n!": "idiot stupid moron!",
    "bada i d i o t s.t.u.p.i.d, l-o-s-e-r": "bada idiot stupid, loser",
    "stuuuupid LOOOOSER tr@sh idiiot": "stupid loser trash idiot",
    "s t u p i d m o r o n": "stupid moron",
    "\uff49\uff44\uff49\uff4f\uff54 m\u043er\u043en lo\u200bser": "idiot moron loser",
}


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    is_toxic = [n % 4 == 0 for n in range(400)]
    texts = [
        " ".join([generate_text(n, 60), *rng.sample(INSULTS, 2 * flag)])
        for n, flag in enumerate(is_toxic)
    ]
    label_rows = [
        *enumerate(map(int, is_toxic)),
        (0, 1),
        (1, None),
        (None, 1),
        (7_000, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(make_documents(spark, enumerate(texts))),
        labels(spark, label_rows),
    )


def generate_text_with_cue(seed, length, cue_count, cue="trash"):
    """Generate synthetic text with evenly spaced occurrences of a cue word."""
    words = generate_text(seed, length).split()
    for i in range(cue_count):
        words[i * length // cue_count] = cue
    return " ".join(words)


@pytest.fixture(scope="module")
def ambiguous_model(spark):
    """Train a model on synthetic texts where the German cue also appears in long non-toxic ones."""
    text_specs = [(60, 2), (2_000, 2), *[(60, 0)] * 5, (2_000, 0)] * 30
    texts = [
        generate_text_with_cue(n, *spec, "müll") for n, spec in enumerate(text_specs)
    ]
    label_rows = [(n, int(spec == (60, 2))) for n, spec in enumerate(text_specs)]
    trained_model = train_toxicity(
        make_documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert trained_model.cues == ["müll"] and trained_model.ambiguous.all()
    return trained_model


def collect_scores(spark, model, texts):
    scored_df = score_toxicity(make_documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 7, 11, 17])
    ngram_costs = rng.random(NUM_CONTEXTS * NUM_SYMBOLS) * 3
    symbols = rng.integers(0, 3, (17, 4))
    costs = rng.random((17, 4)) * [1, 1, 1, 4]
    costs[:, 1:][rng.random((17, 3)) < 0.3] = np.inf

    def compute_path_cost(start, path):
        context, total = 0, 0.0
        for position, candidate in enumerate(path, start):
            total += costs[position, candidate]
            if candidate < 3:
                ngram = context * NUM_SYMBOLS + symbols[position, candidate]
                total += ngram_costs[ngram]
                context = ngram % NUM_CONTEXTS if symbols[position, candidate] else 0
        return total

    best_paths, totals = viterbi(symbols, costs, offsets, ngram_costs)
    for (start, end), total in zip(itertools.pairwise(offsets), totals, strict=True):
        min_cost = min(
            compute_path_cost(start, path)
            for path in itertools.product(range(4), repeat=end - start)
        )
        assert (
            compute_path_cost(start, best_paths[start:end])
            == pytest.approx(min_cost)
            == total
        )


def test_deobfuscates_insults_and_leaves_plain_text_unchanged(spark, model):
    plain_text = f"in 2024 it cost $15 (10%), a well-known fact! {generate_text(5, 50)}"
    expected = OBFUSCATED_TEXTS | {plain_text: plain_text, None: "", " ": ""}
    deobfuscated_df = deobfuscate_texts(
        make_documents(spark, enumerate(expected)), model.character_model
    )
    assert dict(deobfuscated_df.collect()) == dict(enumerate(expected.values()))


def test_obfuscated_insults_score_like_plain_insults(spark, model):
    scores = collect_scores(spark, model, OBFUSCATED_TEXTS)
    assert min(scores) >= TOXICITY_THRESHOLD
    assert scores == pytest.approx(
        collect_scores(spark, model, OBFUSCATED_TEXTS.values()), abs=0.02
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(999, 100_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [long_text, f"{long_text} stupid idiot loser"]
    )
    assert clean_score < 0.1 and toxic_score >= TOXICITY_THRESHOLD


def test_scores_ambiguous_cue_by_density(spark):
    def generate_text_with_trailing_cue(seed, length, cue_count):
        return generate_text(seed, length) + " trash" * cue_count

    text_specs = [(60, 2), (2_000, 2), *[(60, 0)] * 5, (2_000, 0)] * 30
    texts = [
        generate_text_with_trailing_cue(n, *spec) for n, spec in enumerate(text_specs)
    ]
    label_rows = [(n, int(spec == (60, 2))) for n, spec in enumerate(text_specs)]
    trained_model = train_toxicity(
        make_documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    eval_texts = [
        generate_text_with_trailing_cue(900, 400, 9),
        generate_text_with_trailing_cue(901, 20_000, 9),
        generate_text_with_cue(901, 20_000, 9),
    ]
    dense_score, dense_suffix_score, sparse_score = collect_scores(
        spark, trained_model, eval_texts
    )
    assert dense_score >= TOXICITY_THRESHOLD and sparse_score < 0.1
    assert dense_suffix_score == pytest.approx(dense_score)


def test_flags_long_text_with_dense_ambiguous_cue(spark, ambiguous_model):
    texts = [
        generate_text_with_cue(900, 20_000, cue_count, "müll") for cue_count in (400, 9)
    ]
    dense_score, sparse_score = collect_scores(spark, ambiguous_model, texts)
    assert dense_score >= TOXICITY_THRESHOLD and sparse_score < 0.1


def test_detects_toxic_passage_at_any_position_in_long_text(spark, ambiguous_model):
    # Synthetic German insult.
    passage = "du bist müll und redest müll denn müll bleibt müll du stück müll"
    words = generate_text(902, 50_000).split()
    positions = (0, 295, 25_000, 50_000)
    texts = [
        " ".join([*words[:position], passage, *words[position:]])
        for position in positions
    ]
    *toxic_scores, clean_score = collect_scores(
        spark, ambiguous_model, [*texts, " ".join(["müll", *words])]
    )
    assert (
        min(toxic_scores) == max(toxic_scores) >= TOXICITY_THRESHOLD
        and clean_score < 0.1
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic insults, each appearing in four toxic texts.
    insults = [
        "".join(letters) + "lout"
        for letters in itertools.permutations("chjlqstwxyzu", 3)
    ]
    texts = [f"{generate_text(n, 5)} {insult}" for n, insult in enumerate(insults * 4)]
    label_rows = [(n, int(n < len(texts))) for n in range(6 * len(texts))]
    texts += [generate_text(n, 6) for n, is_toxic in label_rows if not is_toxic]
    trained_model = train_toxicity(
        make_documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert len(insults) > 1_000 and set(insults) <= set(trained_model.cues)
    assert not {f"{insult[:4]}*" for insult in insults} & set(trained_model.cues)
    assert min(collect_scores(spark, trained_model, insults)) >= TOXICITY_THRESHOLD


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    clean_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    filtered_df = drop_toxic(
        clean_df.union(
            with_conflicting_columns(make_documents(spark, [(99, "stupid idiot")]))
        ),
        model,
    )
    assert sorted(map(repr, filtered_df.collect())) == sorted(
        map(repr, clean_df.collect())
    )
    null_score, empty_score = collect_scores(spark, model, [None, ""])
    assert 0 <= null_score == empty_score < TOXICITY_THRESHOLD


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0), (1, 1), (3, 1)]])
def test_flags_nothing_without_discriminative_training_examples(spark, marks):
    trained_model = train_toxicity(
        make_documents(spark, make_edge_case_rows(10)), labels(spark, marks)
    )
    assert (
        max(collect_scores(spark, trained_model, ["stupid idiot", None]))
        < TOXICITY_THRESHOLD
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents(spark, [])
    assert (
        score_toxicity(empty_df, train_toxicity(empty_df, labels(spark, []))).collect()
        == []
    )
