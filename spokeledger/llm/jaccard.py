"""Cluster near-duplicate documents using an exact Jaccard similarity join on parity sketches.

Matching sets differ in fewer blocks than a sketch contains, so by the pigeonhole principle they
share a block, and an equi-join on block signatures has no false negatives. The stages are:

1. Prune sets with more unique blocks than their slack (the number of blocks allowed to differ).
   They cannot have a match. This eliminates most documents.
2. Deduplicate identical sets.
3. Apply a prefix filter: keep each set's slack + 1 rarest signatures. Matching sets still share
   at least one, and the buckets caused by boilerplate are dropped.
4. Group sets by the minimum key in their buckets (the ``team`` column) and compare each group in
   tiles of bounded size. A tile emits cluster merges rather than all matching pairs, so large
   groups of near-duplicates are connected with linear work.
5. Resolve buckets that still span multiple clusters exactly, using cross-group tiles. Sets that
   only share a template have too many unique shingles to match and are never compared.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.llm.arrays import RaggedArray
from spokeledger.llm.components import connected_components
from spokeledger.llm.expressions import doc_id, text_or_empty
from spokeledger.llm.parity_sketches import (
    NUM_BANDS,
    Similarity,
    find_similar_pairs,
    merge_classes,
    build_shingle_sets,
    compute_signatures,
)
from spokeledger.llm.runtime import Batches, Step, map_batches, steps
from spokeledger.operators.joins import join_dimension
from spokeledger.storage.files import materialize

# A set's weight is its shingle count plus this overhead, which also caps the sets per tile.
_SET_WEIGHT = 128
# Rounds of reassigning unresolved members to a lower group id. Affects performance, not results.
_GROUP_MERGE_ROUNDS = 2
_PAIRS_PER_BATCH = 50_000


def near_duplicate_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    slice_weight: int = 250_000,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the row's connected
    component) and ``row_key`` (a hash of the id and text).

    Matching is ASCII case-insensitive and the threshold is inclusive. Null texts and texts without
    words have no shingles and no matches. Rows with the same id are all retained and share a
    component. Rows with a null id match nothing and get a null component. A tile holds about
    twice ``slice_weight`` shingles; this setting does not affect the result.
    """
    texts = documents.select(doc_id(), _row_key(), text_or_empty("text"))
    with steps(documents.sparkSession) as step:
        rows = step(
            _prefilter_shingle_sets(
                texts, step(_count_unique_blocks(texts, similarity)), similarity
            )
        )
        candidates = rows.filter(all_not_null("digest"))
        dedup_aggs = alias_columns(
            key=F.min("row_key"), node=F.min("doc_id"), shingles=first("shingles")
        )
        sets = step(candidates.groupBy("digest").agg(*dedup_aggs))
        members = step(_build_band_members(sets, similarity, step))

        group_edges = _links(
            _build_group_tiles(members, slice_weight), sets, similarity
        )
        components = connected_components(group_edges, step)
        members = step(_relabel_with_roots(members, "node", components))
        for _ in range(_GROUP_MERGE_ROUNDS):
            members = step(_find_unresolved_members(members))
        members = step(_prune_and_flag_outliers(members, sets, similarity))
        resolution_edges = _links(
            _build_resolution_tiles(members, slice_weight, step), sets, similarity
        )

        doc_nodes = join_dimension(
            candidates.drop("shingles"), sets.select("digest", "node"), "digest"
        )
        edges = (
            doc_nodes.select("doc_id", "node").union(components).union(resolution_edges)
        )
        initial_labels = rows.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id"), "row_key"
        )
        return materialize(
            _relabel_with_roots(
                initial_labels, "component_id", connected_components(edges, step)
            )
        )


def near_duplicate_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    slice_weight: int = 250_000,
) -> DataFrame:
    """Return all directly matching pairs as ``doc_id``, ``other_id``, ``jaccard`` and ``n_links``.

    Rows with identical shingle sets are duplicates, represented by their minimum id. Each pair of
    matching sets yields one row with the lower id first, and a set with duplicates also yields a
    self-pair. ``n_links`` is the number of input row pairs represented. Rows with no words or a
    null id match nothing. Unlike the cluster output, the number of pairs is quadratic in the size
    of a group of distinct near-duplicates.
    """
    texts = documents.select(doc_id(), _row_key(), text_or_empty("text"))
    with steps(documents.sparkSession) as step:
        rows = _prefilter_shingle_sets(
            texts, step(_count_unique_blocks(texts, similarity)), similarity
        )
        dedup_aggs = alias_columns(
            key=F.min("row_key"), doc_id=F.min("doc_id"), shingles=first("shingles")
        )
        by_digest = rows.filter(all_not_null("digest")).groupBy("digest")
        # Treat each set as its own cluster so that the resolution tiles cover every matching pair.
        sets = step(
            by_digest.agg(
                *dedup_aggs, *alias_columns(node=F.min("row_key"), copies=F.count("*"))
            )
        )
        members = step(
            _prune_and_flag_outliers(
                step(_build_band_members(sets, similarity, step)), sets, similarity
            )
        )
        pairs = _pairs(
            _build_resolution_tiles(members, slice_weight, step), sets, similarity
        )
        self_pairs = sets.filter(col("copies") > 1).select(
            "doc_id", "doc_id", lit(1.0), expr("copies * (copies - 1) div 2")
        )
        return materialize(pairs.union(self_pairs))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    clusters = near_duplicate_classes(documents, similarity)
    roots_by_id = clusters.filter(col("doc_id") == col("component_id")).groupBy(
        "doc_id"
    )
    canonical_keys = roots_by_id.agg(*alias_columns(row_key=F.min("row_key"))).select(
        "row_key"
    )
    keyed = documents.filter(all_not_null("doc_id")).select(
        struct("*").alias("row"), _row_key()
    )
    deduplicated = (
        keyed.dropDuplicates(["row_key"])
        .join(canonical_keys, "row_key", "semi")
        .select("row.*")
    )
    return deduplicated.union(documents.filter(~all_not_null("doc_id")))


def _row_key() -> Column:
    return xxhash64(doc_id(), text_or_empty("text")).alias("row_key")


def _band() -> Column:
    return pmod("signature", lit(NUM_BANDS)).alias("band")


def _find_singleton_items(
    postings: DataFrame, item_col: str, key_col: str
) -> DataFrame:
    """Return the items that occur exactly once, each with its ``key_col`` value."""
    item_counts = postings.groupBy(item_col).agg(
        F.count("*").alias("holders"), F.min(key_col).alias(key_col)
    )
    return item_counts.filter(col("holders") == 1)


def _count_unique_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count, per row and band, the sketch blocks that appear in no other row."""

    def emit_signatures(keys: pa.Array, text: pa.Array) -> dict:
        signatures = compute_signatures(
            build_shingle_sets(text, similarity.width), similarity
        )
        row_indices = signatures.owner[signatures.filled]
        values = signatures.value[signatures.filled]
        return {"row_key": keys.take(row_indices), "signature": values}

    postings = map_batches(
        texts.select("row_key", "text"), emit_signatures, "row_key long, signature long"
    )
    return (
        _find_singleton_items(postings, "signature", "row_key")
        .groupBy("row_key", _band())
        .count()
        .groupBy("row_key")
        .agg(collect_list(struct("band", "count")).alias("own"))
    )


def _prefilter_shingle_sets(
    texts: DataFrame, unique_block_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each row's shingle count, plus its shingles and digest if it could have a match."""

    def prefilter_batch(
        keys: pa.Array, ids: pa.Array, text: pa.Array, unique_counts: pa.ListArray
    ) -> dict:
        sets = build_shingle_sets(text, similarity.width)
        row_indices = np.asarray(unique_counts.value_parent_indices())
        band, count = map(np.asarray, unique_counts.flatten().flatten())
        n_pruned_bands = np.bincount(
            row_indices,
            count > similarity.slack(sets.lengths[row_indices], band),
            len(sets),
        )
        n_bands = np.bincount(similarity.bands(sets.lengths)[0], minlength=len(sets))
        is_pruned = (n_pruned_bands >= n_bands) | np.asarray(ids.is_null())
        shingles = sets.as_bytes().take(pa.array(np.arange(len(sets)), mask=is_pruned))
        digests = [
            content and xxhash.xxh3_128_digest(content)
            for content in shingles.to_pylist()
        ]
        return {
            "row_key": keys,
            "doc_id": ids,
            "n_shingles": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "shingles": shingles.cast(pa.binary()),
        }

    schema = (
        "row_key long, doc_id long, n_shingles long, digest binary, shingles binary"
    )
    texts_with_counts = texts.join(
        unique_block_counts.hint("shuffle_hash"), "row_key", "left"
    )
    return map_batches(texts_with_counts, prefilter_batch, schema)


def _build_band_members(
    sets: DataFrame, similarity: Similarity, step: Step
) -> DataFrame:
    """Return the prefix-filtered shared ``signatures`` and group id (``team``) per set and band."""

    def emit_signatures(keys: pa.Array, nodes: pa.Array, shingles: pa.Array) -> dict:
        shingle_sets = RaggedArray.of_bytes(shingles, np.uint64)
        signatures = compute_signatures(shingle_sets, similarity)
        return {
            "key": keys.take(signatures.owner),
            "node": nodes.take(signatures.owner),
            "weight": shingle_sets.lengths[signatures.owner] + _SET_WEIGHT,
            "slack": signatures.slack,
            "signature": signatures.value,
        }

    schema = "key long, node long, weight long, slack long, signature long"
    postings = step(
        map_batches(sets.select("key", "node", "shingles"), emit_signatures, schema)
    )
    buckets = postings.groupBy("signature").agg(
        *alias_columns(size=F.count("*"), leader=F.min("key"))
    )
    group_id = xxhash64("band", F.min("leader"))
    rarest_first = Window.partitionBy("key", "band").orderBy("size", "signature")
    return (
        join_dimension(postings, buckets, "signature", "inner")
        .select("*", _band())
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("slack") + 1) & (col("size") > 1))
        .groupBy("key", "band", "node", "weight")
        .agg(*alias_columns(team=group_id, signatures=collect_list("signature")))
    )


def _with_slice_counts(members: DataFrame, group: str, slice_weight: int) -> DataFrame:
    """Add a ``slices`` column with the number of slices to split each member's group into."""
    counts = members.groupBy(group).agg(
        ceil(F.sum("weight") / slice_weight).alias("slices")
    )
    return join_dimension(members, counts, group, "inner")


def _slice(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "key"), col("slices"))


def _build_group_tiles(members: DataFrame, slice_weight: int) -> DataFrame:
    """Hash each member into up to two slices of its group, so that the overlap connects them."""
    tiles = array_distinct(array(*(xxhash64("team", _slice(seed)) for seed in (0, 1))))
    return _with_slice_counts(members, "team", slice_weight).withColumn(
        "tile", explode(tiles)
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple clusters, with only those ``signatures``.

    Each member is reassigned to the minimum group id across its buckets. This merges overlapping
    near-duplicates into a few large groups, avoiding pairwise comparison of many small ones.
    """
    postings = members.withColumn("signature", explode("signatures")).drop("signatures")
    buckets = postings.groupBy("signature").agg(
        *alias_columns(mixed=F.min("node") < F.max("node"), least_team=F.min("team"))
    )
    return (
        join_dimension(postings, buckets.filter("mixed"), "signature", "inner")
        .groupBy("key", "band", "node", "weight")
        .agg(
            *alias_columns(
                team=F.min("least_team"), signatures=collect_list("signature")
            )
        )
    )


def _prune_and_flag_outliers(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members with too many unique shingles to match any other set, and flag outliers.

    A member is an outlier (``loner``) if its unique shingles exceed half the allowed difference,
    so two outliers can never match each other.
    """

    def explode_shingles(keys: pa.Array, shingles: pa.Array) -> dict:
        shingle_sets = RaggedArray.of_bytes(shingles, np.int64)
        return {"key": keys.take(shingle_sets.owners), "shingle": shingle_sets.values}

    member_sets = sets.join(members, "key", "semi").select("key", "shingles")
    postings = map_batches(member_sets, explode_shingles, "key long, shingle long")
    counts = (
        _find_singleton_items(postings, "shingle", "key")
        .groupBy("key")
        .agg(F.count("*").alias("own"))
    )
    n_unique = coalesce("own", lit(0))
    percent = similarity.percent
    diff_budget = (100 - percent) * (col("weight") - _SET_WEIGHT)
    candidates = members.join(counts, "key", "left").filter(
        100 * n_unique <= diff_budget
    )
    return candidates.select(
        *members.columns, ((100 + percent) * n_unique > diff_budget).alias("loner")
    )


def _build_resolution_tiles(
    members: DataFrame, slice_weight: int, step: Step
) -> DataFrame:
    """Build tiles that cover every remaining candidate pair of members sharing a bucket.

    The ``clan`` column is an exclusion key: members that share it need not be compared with each
    other. Each cluster spanning multiple slices has its own key; the remaining outliers share one.
    """
    is_outlier = col("loner")
    is_large_cluster = col("slices") > 1
    exclusion_key = when(is_large_cluster, col("node").cast("string")).when(
        is_outlier, "loners"
    )
    group_id = xxhash64("band", exclusion_key, when(~is_large_cluster, col("team")))
    by_cluster = _with_slice_counts(members, "node", slice_weight)
    regrouped = step(
        by_cluster.withColumns({"team": group_id, "clan": exclusion_key}).drop("slices")
    )
    sliced = step(
        _with_slice_counts(regrouped, "team", slice_weight).withColumn(
            "slice", _slice(0)
        )
    )

    group_struct = struct("team", "slices", "clan")
    bucket_groups = sliced.select(
        explode("signatures").alias("signature"), group_struct.alias("own")
    ).distinct()
    slice_pairs = (
        bucket_groups.join(bucket_groups.withColumnRenamed("own", "other"), "signature")
        .filter(coalesce(col("own.clan") != col("other.clan"), lit(True)))
        .select("own", "other")
        .distinct()
        .withColumn("slice", explode(sequence(lit(0), col("own.slices") - 1)))
        .withColumn("other_slice", explode(sequence(lit(0), col("other.slices") - 1)))
    )
    slice_hashes = xxhash64("own.team", "slice"), xxhash64("other.team", "other_slice")
    tile = xxhash64(least(*slice_hashes), greatest(*slice_hashes)).alias("tile")
    return sliced.join(slice_pairs.select("own.team", "slice", tile), ["team", "slice"])


def _links(tiled: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges between clusters that should be merged, at most one per tile member."""

    def merge_tile_clusters(tile: pa.Table) -> pa.Table:
        shingle_sets = RaggedArray.of_bytes(
            tile["shingles"].combine_chunks(), np.uint64
        )
        nodes = tile["node"].to_numpy()
        roots = merge_classes(shingle_sets, nodes, tile["band"][0].as_py(), similarity)
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})

    tile_sets = tiled.select("band", "tile", "key", "node").join(
        sets.select("key", "shingles"), "key"
    )
    return tile_sets.groupBy("band", "tile").applyInArrow(
        merge_tile_clusters, "node long, root long"
    )


def _pairs(tiled: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return matching pairs of distinct sets, deduplicated across tiles."""

    def find_tile_pairs(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        tile = pa.Table.from_batches(batches).sort_by(
            [(x, "ascending") for x in ("doc_id", "key")]
        )
        shingle_sets = RaggedArray.of_bytes(
            tile["shingles"].combine_chunks(), np.uint64
        )
        keys, ids, row_counts = (
            tile[name].to_numpy() for name in ("key", "doc_id", "copies")
        )
        for pair_batch in batched(
            find_similar_pairs(shingle_sets, key[0].as_py(), similarity),
            _PAIRS_PER_BATCH,
        ):
            left, right, jaccard = map(np.array, zip(*pair_batch, strict=True))
            yield pa.record_batch(
                {
                    "key": keys[left],
                    "other_key": keys[right],
                    "doc_id": ids[left],
                    "other_id": ids[right],
                    "jaccard": jaccard,
                    "n_links": row_counts[left] * row_counts[right],
                }
            )

    schema = "key long, other_key long, doc_id long, other_id long, jaccard double, n_links long"
    tile_sets = tiled.select("band", "tile", "key").join(
        sets.drop("digest", "node"), "key"
    )
    pairs = tile_sets.groupBy("band", "tile").applyInArrow(find_tile_pairs, schema)
    return pairs.distinct().drop("key", "other_key")


def _relabel_with_roots(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with the root of its connected component, if it has one."""
    roots = components.select(col("node").alias(column), "root")
    relabelled = rows.join(roots, column, "left").withColumn(
        column, coalesce("root", column)
    )
    return relabelled.select(*rows.columns)
