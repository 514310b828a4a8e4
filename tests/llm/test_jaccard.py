"""Tests that the parity-sketch join finds the same clusters as brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from spokeledger.llm import jaccard
from spokeledger.llm.components import connected_components
from spokeledger.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from spokeledger.llm.parity_sketches import (
    NUM_BANDS,
    Similarity,
    build_shingle_sets,
    compute_signatures,
)
from spokeledger.llm.runtime import steps
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import LARGE_DATA_SETTINGS, session_settings


def shingles(text, width=5):
    words = tokenize_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_by_brute_force(rows, similarity=Similarity()):
    shingle_sets = [(doc_id, shingles(text, similarity.width)) for doc_id, text in rows]
    root = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and root[a] != root[b]
            and meets_jaccard_threshold(left, right, similarity.percent)
        ):
            min_root, max_root = sorted((root[a], root[b]))
            root = {
                node: min_root if label == max_root else label
                for node, label in root.items()
            }
    return Counter(
        (doc_id, len(shingle_set), root[doc_id]) for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(text, edits, seed):
    """Return a copy of ``text`` with random word substitutions, insertions and deletions."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"w{rng.randrange(9)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_groups():
    """Build variants of many sizes around the threshold, a transitive chain and boilerplate texts."""
    texts = [
        apply_random_edits(
            generate_text(size, size), edits=1 + variant * size // 500, seed=variant
        )
        for size in (5, 9, 13, 21, 36, 68, 132, 260, 520)
        for variant in range(14)
    ]
    texts += [
        apply_random_edits(generate_text(7, 100), 2 + variant % 4, variant)
        for variant in range(200)
    ]
    texts += [
        " ".join(generate_text(8, 400).split()[n : n + 100]) for n in range(0, 300, 10)
    ]
    texts += [
        f"{generate_text(9, 80)} {generate_text(100 + n, 5 + n)}" for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def collect_clusters(df, *args):
    result = near_duplicate_classes(df, *args).drop("row_key")
    return Counter(map(tuple, result.collect()))


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(2, 40), Similarity(3, 100)]
)
def test_block_mismatches_between_similar_sets_are_within_slack(similarity):
    texts = [text for _, text in make_near_duplicate_groups()[:150]]
    hashed_sets = build_shingle_sets(pa.array(texts), similarity.width)
    sets = [shingles(x, similarity.width) for x in texts]
    signatures = compute_signatures(hashed_sets, similarity)
    assert hashed_sets.lengths.tolist() == [len(shingle_set) for shingle_set in sets]
    for a, b in combinations(range(len(texts)), 2):
        if meets_jaccard_threshold(sets[a], sets[b], similarity.percent):
            band = (min(len(sets[a]), len(sets[b])) - 1).bit_length()
            mask_a, mask_b = (
                (signatures.owner == n) & (signatures.value % NUM_BANDS == band)
                for n in (a, b)
            )
            num_mismatches = np.sum(
                signatures.value[mask_a] != signatures.value[mask_b]
            )
            assert num_mismatches <= signatures.slack[mask_a | mask_b].min()
            assert signatures.slack[mask_a | mask_b].max() < mask_a.sum()


def test_clusters_match_brute_force_when_groups_span_many_tiles(spark):
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        actual = collect_clusters(
            make_documents(spark, make_near_duplicate_groups()), Similarity(), 3_000
        )
    assert actual == cluster_by_brute_force(make_near_duplicate_groups())


def test_returns_all_similar_pairs_weighted_by_duplicate_count(spark):
    rows = [
        *make_near_duplicate_groups(),
        *[(1_000 + n, text) for n, text in make_near_duplicate_groups()[:40]],
        *make_edge_case_rows(100),
    ]
    ids_by_shingles = {}
    for doc_id, text in rows:
        if doc_id is not None and shingles(text):
            ids_by_shingles.setdefault(frozenset(shingles(text)), []).append(doc_id)
    expected = [
        (min(x), min(x), 1.0, math.comb(len(x), 2))
        for x in ids_by_shingles.values()
        if len(x) > 1
    ]
    expected += [
        (
            *sorted([min(a), min(b)]),
            len(left & right) / len(left | right),
            len(a) * len(b),
        )
        for (left, a), (right, b) in combinations(ids_by_shingles.items(), 2)
        if meets_jaccard_threshold(left, right)
    ]
    actual = jaccard.near_duplicate_pairs(
        with_conflicting_columns(make_documents(spark, rows)), Similarity(), 3_000
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_compared_rows_scale_linearly_with_group_size(spark, monkeypatch):
    near_duplicates = [f"{generate_text(1, 100)} w{n}" for n in range(1_500)]
    templated = [
        f"{generate_text(2, 85)} {generate_text(10 + n, 15, 90_000)}"
        for n in range(1_500)
    ]
    row_counts, original_links = [], jaccard._links

    def spy_on_links(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    actual = collect_clusters(
        make_documents(spark, enumerate(near_duplicates + templated)),
        Similarity(),
        10_000,
    )
    assert all(root == (0 if doc_id < 1_500 else doc_id) for doc_id, _, root in actual)
    assert sum(row_counts) <= 2 * actual.total()


def test_clusters_edge_case_rows_and_pairs_at_threshold(spark):
    at_threshold = generate_text(3, 14).split()
    below_threshold = generate_text(4, 13).split()
    rows = [
        *make_edge_case_rows(),
        *[(20 + doc_id, text) for doc_id, text in make_edge_case_rows()[:11]],
        (40, "two words"),
        (41, "THAT"),
        (42, "no id"),
        *enumerate(map(" ".join, [at_threshold, at_threshold[:12]]), 50),
        *enumerate(map(" ".join, [below_threshold, below_threshold[:11]]), 60),
    ]
    actual = collect_clusters(with_conflicting_columns(make_documents(spark, rows)))
    assert actual == cluster_by_brute_force(rows)
    assert {
        (51, 8, 50),
        (61, 7, 61),
        (20, 0, 20),
        (40, 1, 4),
        (None, 1, None),
    } <= actual.keys()


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(3, "a b"), (1, "A  b"), (1, "A  b"), (2, None), (4, None), (None, "a b")]
    input_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[3:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert not collect_clusters(make_documents(spark, []))


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(path), *[(999, n) for n in range(200, 300)], (5_000, 5_000)]
    with steps(spark) as step:
        actual = connected_components(
            table(spark, edges, a=pa.int64(), b=pa.int64()), step
        )
        assert dict(actual.collect()) == (
            dict.fromkeys(range(1, 100), 0)
            | dict.fromkeys([*range(201, 300), 999], 200)
        )
