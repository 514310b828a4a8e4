"""Approximate nearest neighbours by inner product, using beam search over NN-descent graphs.

Each distinct vector is a node in one shard of bounded size, so a shard's graph fits in one task and
recall is independent of the shard count. Queries are sent to every shard in blocks. Each shard's
graph is searched greedily with exact scores, and the per-shard results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.llm.arrays import RaggedArray, is_run_start
from spokeledger.llm.neighbour_graph import NNDescentConfig, build_graph
from spokeledger.llm.runtime import prepare_workers, steps
from spokeledger.operators.sizes import get_shuffle_partitions
from spokeledger.storage.files import materialize

QUERIES_PER_BLOCK = 8_192
# Number of nodes expanded per beam search iteration.
_STRIDE = 32


@dataclass(frozen=True)
class GraphIndex:
    """Materialized ``nodes`` (``shard``, ``node``, ``vector``, ``ids``, ``neighbours``) that support
    searches for up to ``k`` results over vectors of a fixed ``dimension``."""

    nodes: DataFrame
    shards: int
    dimension: int
    k: int


def build_index(
    embeddings: DataFrame,
    k: int,
    shard_nodes: int = 32_768,
    descent: NNDescentConfig = NNDescentConfig(),
) -> GraphIndex:
    """Build a graph index from the valid ``vec_id`` and ``embedding`` rows.

    Rows are skipped if the id is null, or if the vector is null, all zeros, contains a null or
    non-finite value, or differs from the most common length. Duplicate vectors share a node that
    stores their ``k + 1`` smallest ids: ties go to the smaller id, so no others can be returned.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dimension = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0] or 0
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    with steps(embeddings.sparkSession) as step:
        distinct_df = step(
            valid_df.filter(size("vector") == dimension)
            .withColumn("place", id_rank)
            .filter(col("place") <= k + 1)
            .groupBy("vector")
            .agg(collect_set("vec_id").alias("ids"))
            .withColumn("node", xxhash64("vector"))
        )
        num_nodes = distinct_df.count()
        num_shards = max(1, math.ceil(num_nodes / shard_nodes))
        nodes = distinct_df.withColumn("shard", pmod("node", lit(num_shards)))
        edges = build_graph(nodes, num_nodes // num_shards, descent, step)
        adjacency_df = edges.groupBy("node").agg(
            collect_list("neighbour").alias("neighbours")
        )
        return GraphIndex(
            materialize(nodes.join(adjacency_df, "node", "left")),
            num_shards,
            dimension,
            k,
        )


def search(index: GraphIndex, queries: DataFrame, beam: int = 512) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same schema as the indexed table; invalid rows produce no results. A query's
    own id is excluded. The score is the double-precision inner product of the original vectors, and
    ties go to the smaller id. An id with multiple vectors appears once, with its highest score. A
    wider ``beam`` improves recall.
    """
    spark, k = queries.sparkSession, index.k
    prepare_workers(spark)
    valid_queries = (
        _filter_valid_embeddings(queries)
        .filter(size("vector") == index.dimension)
        .distinct()
    )
    valid_queries = materialize(
        valid_queries.withColumnsRenamed({"vec_id": "query_id", "vector": "query"})
    )
    num_blocks = max(
        math.ceil(valid_queries.count() / QUERIES_PER_BLOCK),
        math.ceil(spark.sparkContext.defaultParallelism / index.shards),
    )

    def replicate_rows(df: DataFrame, column_name: str, num_copies: int) -> DataFrame:
        replica_ids = sequence(lit(0), lit(num_copies - 1).cast("long"))
        replicated_df = df.withColumn(column_name, explode(replica_ids))
        return replicated_df.repartition(get_shuffle_partitions(df), "shard", "block")

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, max(beam, k + 1))

    query_blocks = valid_queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(num_blocks))
    )
    matches = (
        replicate_rows(index.nodes, "block", num_blocks)
        .groupBy("shard", "block")
        .cogroup(
            replicate_rows(query_blocks, "shard", index.shards).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search_block, "query_id long, ids array<long>, score double")
        .select("query_id", explode("ids").alias("vec_id"), "score")
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = embeddings.filter(
        all_not_null("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.select(
        *alias_columns(vec_id=col("vec_id").cast("long"), vector=vector)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten(), np.float64).reshape(
        len(vectors), -1
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    """Return the shard's top ``k + 1`` nodes per query, since one may be a self-match."""
    if not len(shard) or not len(block):
        fields = {
            "query_id": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "score": pa.float64(),
        }
        return pa.schema(fields).empty_table()
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["vector"])
    adjacency = _build_adjacency(shard)
    ids = RaggedArray.of_lists(shard["ids"].combine_chunks())
    min_ids = np.minimum.reduceat(ids.values, ids.offsets[:-1])
    nodes, scores = [], []
    for query in _to_matrix(block["query"]):
        candidates = _beam_search(vectors, adjacency, query, beam)
        # Sum left to right so that a score does not depend on the other vectors in the batch.
        exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_idx = np.lexsort((min_ids[candidates], -exact_scores))[: k + 1]
        nodes.append(candidates[top_idx])
        scores.append(exact_scores[top_idx])
    return pa.table(
        {
            "query_id": np.repeat(
                block["query_id"].to_numpy(), [len(x) for x in nodes]
            ),
            "ids": shard["ids"].take(np.concatenate(nodes)).cast(pa.list_(pa.int64())),
            "score": np.concatenate(scores),
        }
    )


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Return one row of neighbour indices per node, padded with the next node in hash order.
    The padding gives each node one long-range edge and makes every node reachable."""
    neighbours = RaggedArray.of_lists(shard["neighbours"].combine_chunks())
    successors = np.roll(np.arange(len(shard)), -1)
    adjacency = np.repeat(successors[:, None], neighbours.lengths.max() + 1, axis=1)
    column = np.arange(len(neighbours.values)) - neighbours.offsets[neighbours.owners]
    adjacency[neighbours.owners, column] = np.searchsorted(
        shard["node"].to_numpy(), neighbours.values
    )
    return adjacency


def _beam_search(
    vectors: np.ndarray, adjacency: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Expand the highest-scoring nodes until the top ``beam`` are all expanded, then return them."""
    nodes = np.arange(0, len(vectors), math.ceil(len(vectors) / beam))
    scores = vectors[nodes] @ query
    unexpanded = np.ones(len(nodes), bool)
    visited = np.zeros(len(vectors), bool)
    visited[nodes] = True
    while True:
        top_idx = np.argsort(-scores)[:beam]
        nodes = nodes[top_idx]
        scores = scores[top_idx]
        unexpanded = unexpanded[top_idx]
        to_expand = np.flatnonzero(unexpanded)[:_STRIDE]
        if not len(to_expand):
            return nodes
        unexpanded[to_expand] = False
        neighbours = adjacency[nodes[to_expand]].ravel()
        neighbours = np.sort(neighbours[~visited[neighbours]])
        neighbours = neighbours[is_run_start(neighbours)]
        visited[neighbours] = True
        nodes = np.append(nodes, neighbours)
        scores = np.append(scores, vectors[neighbours] @ query)
        unexpanded = np.append(unexpanded, np.ones(len(neighbours), bool))
