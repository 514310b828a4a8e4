"""Tests for quality filtering: counts are exact and cutoffs apply only where labels show they are safe."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from spokeledger.llm.binomial import binomial_cdf
from spokeledger.llm.quality import (
    RiskControl,
    Rule,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
    compute_quality_metrics,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_as_dict, get_physical_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id, text):
    words = tokenize_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_corrupted_text(seed):
    """Generate low-quality text by inserting pipe symbols between words."""
    return generate_text(seed, 40).replace(" ", " | ")


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    repeated_text = generate_text(0, 12)
    fragments = ["a", "b", "#\n", "\n \n"]
    random_texts = [
        " ".join(rng.choices(fragments, [9, 9, 2, 1], k=n)) for n in range(150)
    ]
    boundary_texts = [
        f"{repeated_text} {generate_text(1, gap_words)} {repeated_text}"
        for gap_words in (55, 56)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *boundary_texts, "ha " * 30_000], 100),
    ]
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, rows))
    ).select(*COUNT_COLUMNS, "base_failed")
    assert Counter(map(tuple, metrics_df.collect())) == Counter(
        compute_expected_counts(*row) for row in rows
    )
    assert "Python" not in get_physical_plan(metrics_df)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 59),
        (1, 20),
        (3, 21),
        (21, 21),
        (40, 1_000),
        (90, 1_000),
        (150, 4_000),
    ]
    df = table(spark, cases, k=pa.int64(), n=pa.int64())
    actual = collect_as_dict(
        df.withColumn("p", binomial_cdf(df.k, df.n, 0.05)), "k n", "p"
    )
    for k, n in cases:
        expected = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert actual[k, n] == pytest.approx(float(expected), rel=1e-9)


def test_rules_apply_only_in_strata_with_enough_good_labels(spark):
    # With three strata, zero rejections is statistically significant for 80 good documents but not 79.
    rows, label_rows = [], []
    for lang, num_good in (("en", 80), ("de", 79), (None, 80)):
        texts = [(generate_text(n, 40), 1) for n in range(num_good)] + [
            (generate_corrupted_text(n), 0) for n in range(5)
        ]
        for text, quality in [
            *texts,
            (generate_corrupted_text(9), None),
            ("too short", 1),
        ]:
            label_rows += [(len(rows), quality)] * 2
            rows.append((len(rows), text, lang))
    input_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    rejected_df = evaluate_quality(input_df, labels(spark, label_rows)).filter(
        "NOT kept"
    )
    assert Counter(
        (row.stratum, *row.broken_rules) for row in rejected_df.collect()
    ) == {
        ("en", "symbols"): 6,
        ("", "symbols"): 6,
        ("en",): 1,
        ("de",): 1,
        ("",): 1,
    }


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good documents are uniform on [0, 1], so a cutoff c has a true false rejection rate of 1 - c. The
    # many bad documents fall in [0.7, 1], pushing calibration towards the strictest allowed cutoff.
    risk_control = RiskControl(0.1, rules=[Rule("x", "x", "one", 1.0, 0.7)], levels=40)
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "string(id % 50) AS stratum",
        "int(id < 20000) AS quality",
        "if(id < 20000, rand(1), 0.7 + 0.3 * rand(2)) AS x",
        "1 AS one",
        "false AS base_failed",
    )
    cutoffs_df = calibrate_cutoffs(
        df.drop("quality"), df.select("doc_id", "quality"), risk_control
    )
    risks = [1 - cutoff for (cutoff,) in cutoffs_df.select(col("cutoffs.x")).collect()]
    assert len(risks) == 50
    assert 0.02 < min(risks) and max(risks) <= risk_control.false_rejection


def test_filter_preserves_columns_and_duplicates(spark):
    good_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, [*good_rows, (1, "short"), (2, None), (None, "")])
    )
    filtered_df = filter_by_quality(input_df, labels(spark, []))
    assert filtered_df.columns == input_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(good_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(make_documents(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )
