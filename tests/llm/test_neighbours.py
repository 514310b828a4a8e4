"""Tests for graph search against brute force: exact match on small tables, recall on larger ones."""

import math

import numpy as np
import pyarrow as pa

from spokeledger.llm.neighbour_graph import NNDescentConfig
from spokeledger.llm.neighbours import build_index, search
from tests.llm.support import table, with_conflicting_columns


def make_embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_neighbours(rows, query_id, k):
    query = np.float32(dict(rows)[query_id]).astype(float)
    scored = {
        (-np.cumsum(np.float32(vector) * query)[-1], vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    }
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


def test_nn_descent_and_narrow_beam_search_have_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4_000, 16)) * rng.uniform(0.7, 1.3, (4_000, 1))
    rows = list(enumerate(vectors.tolist()))
    index = build_index(make_embeddings(spark, rows), k=10, shard_nodes=2_000)

    nodes = index.nodes.filter("shard = 0").collect()
    shard_vectors = np.array([row.vector for row in nodes])
    positions = {row.node: i for i, row in enumerate(nodes)}
    nearest = (
        shard_vectors @ shard_vectors.T - 1e9 * np.eye(len(shard_vectors))
    ).argmax(axis=1)
    has_nearest = [
        best in map(positions.get, row.neighbours)
        for best, row in zip(nearest, nodes, strict=True)
    ]
    assert index.shards == 2 and np.mean(has_nearest) > 0.9

    actual = set(
        search(index, make_embeddings(spark, rows[:40]), beam=48).drop("rank").collect()
    )
    expected = {
        (query_id, *hit[2:])
        for query_id in range(40)
        for hit in brute_force_neighbours(rows, query_id, 10)
    }
    assert len(actual) == len(expected) and len(actual & expected) > 0.95 * len(
        expected
    )


def test_handles_ties_duplicates_and_invalid_rows(spark):
    valid_rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)] + [
        (5, [1.0, 9.0]),
        (5, [1.0, 9.0]),
    ]
    valid_rows += [(1, [-1.0, 0.5]), (2, [3e38, -3e38]), (3, [1e-40, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    input_df = with_conflicting_columns(
        make_embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
        )
    )
    result_df = search(
        build_index(input_df, k=4, descent=NNDescentConfig(rounds=1)), input_df
    )
    expected = [
        hit
        for query_id in dict(valid_rows)
        for hit in brute_force_neighbours(valid_rows, query_id, 4)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    rows = [(1, [1.0]), (2, [-2.0])]
    for count, expected in ((2, [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]), (1, []), (0, [])):
        input_df = make_embeddings(spark, rows[:count])
        result_df = search(
            build_index(input_df, k=20, descent=NNDescentConfig(rounds=1)), input_df
        )
        assert sorted(result_df.collect()) == expected
