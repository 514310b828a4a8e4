"""Approximate k-NN graph construction with NN-descent, which explores neighbours of neighbours.

The graph is initialized from random groups. Each round builds every node's neighbourhood from its
forward and reverse edges, joins in the members' vectors and scores the members pairwise. Each node
then keeps its nearest candidates so far. A task holds only one batch of neighbourhoods at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.llm.arrays import RaggedArray, is_run_start
from spokeledger.llm.runtime import Batches, Step, map_batches, map_partitions
from spokeledger.operators.sizes import get_shuffle_partitions


@dataclass(frozen=True)
class NNDescentConfig:
    """Nodes keep ``degree`` neighbours and get ``offers`` candidates per neighbourhood per round."""

    degree: int = 16
    rounds: int = 4
    offers: int = 2


def build_graph(
    nodes: DataFrame, shard_nodes: int, config: NNDescentConfig, step: Step
) -> DataFrame:
    """Return edges (``node``, ``neighbour``, ``score``), at most twice the degree per node.

    ``nodes`` has a unique ``node``, a ``vector`` and a ``shard`` of about ``shard_nodes`` nodes.
    The initial groups are sampled within shards, so edges never cross shards.
    """
    quantized_df = step(
        map_batches(
            nodes.select("node", "vector"), _quantize_vectors, _QUANTIZED_SCHEMA
        )
    )
    num_groups = max(1, shard_nodes // (2 * config.degree))
    group_ids = [
        pmod(xxhash64(lit(seed), "node"), lit(num_groups)) for seed in range(2)
    ]
    group_keys = array(
        *(xxhash64("shard", lit(seed), group) for seed, group in enumerate(group_ids))
    )
    random_groups = nodes.select(
        *alias_columns(neighbour="node", node=explode(group_keys))
    )
    edges = step(
        _top_k_edges(
            _local_join(random_groups, quantized_df, config.degree // 2), config.degree
        )
    )
    for _ in range(config.rounds):
        candidate_edges = _local_join(
            _build_neighbourhoods(edges, config), quantized_df, config.offers
        )
        edges = step(
            _top_k_edges(candidate_edges.union(_symmetrize_edges(edges)), config.degree)
        )
    return _build_neighbourhoods(edges, config)


_QUANTIZED_SCHEMA = "neighbour long, code binary, scale double"


def _quantize_vectors(nodes: pa.Array, vectors: pa.ListArray) -> dict:
    """Quantize vectors to half precision to reduce the cost of repeated shuffles."""
    matrix = np.asarray(vectors.flatten(), np.float64).reshape(len(nodes), -1)
    scale = np.abs(matrix).max(axis=1)
    quantized = (matrix / scale[:, None]).astype(np.float16)
    packed = RaggedArray(
        quantized.ravel(), np.arange(len(nodes) + 1) * quantized.shape[1]
    ).as_bytes()
    return {"neighbour": nodes, "code": packed.cast(pa.binary()), "scale": scale}


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node", "score"))


def _build_neighbourhoods(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    return _top_k_edges(_symmetrize_edges(edges), 2 * config.degree)


def _top_k_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return each node's top ``k`` distinct edges. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("score"), "neighbour")
    )
    top_edges = edges.withColumn("place", rank).filter(col("place") <= k)
    return top_edges.groupBy("node", "neighbour").agg(F.max("score").alias("score"))


def _local_join(
    neighbourhoods: DataFrame, quantized_df: DataFrame, num_candidates: int
) -> DataFrame:
    """Return candidate edges from each member of a neighbourhood to its nearest other members."""

    def score_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(is_run_start(np.asarray(rows["node"])))[
                -1
            ]
            yield from _generate_candidate_edges(
                rows[:last_group_start], num_candidates
            )
            pending = [rows[last_group_start:]]
        for rows in pending:
            yield from _generate_candidate_edges(rows, num_candidates)

    members = neighbourhoods.select("node", "neighbour").join(quantized_df, "neighbour")
    partitioned_df = members.repartition(
        get_shuffle_partitions(members), "node"
    ).sortWithinPartitions("node")
    return map_partitions(
        partitioned_df, score_partition, "node long, neighbour long, score double"
    )


def _generate_candidate_edges(rows: pa.RecordBatch, num_candidates: int) -> Batches:
    """Yield candidate edges, scoring equal-sized neighbourhoods in one batched matrix multiply."""
    starts = np.flatnonzero(is_run_start(np.asarray(rows["node"])))
    sizes = np.diff(starts, append=len(rows))
    ids = np.asarray(rows["neighbour"])
    scales = np.asarray(rows["scale"])
    codes = RaggedArray.of_bytes(rows["code"], np.float16).values.astype(np.float64)
    for size in np.unique(sizes[sizes > 1]):
        member_idx = starts[sizes == size, None] + np.arange(size)
        code = codes.reshape(len(rows), -1)[member_idx]
        scale = scales[member_idx]
        scores = (
            code @ code.transpose(0, 2, 1) * (scale[:, :, None] * scale[:, None, :])
        )
        scores[:, np.arange(size), np.arange(size)] = -np.inf
        k = min(max(num_candidates, 1), size - 1)
        top_idx = np.argpartition(scores, -k, axis=2)[:, :, -k:]
        yield pa.record_batch(
            {
                "node": np.repeat(ids[member_idx], k),
                "neighbour": ids[member_idx[:, :1, None] + top_idx].ravel(),
                "score": np.take_along_axis(scores, top_idx, axis=2).ravel(),
            }
        )
