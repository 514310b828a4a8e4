"""Persisted stream history for joining against later micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeledger.operators.joins import union_by_name, prune_by_key_blocks
from spokeledger.operators.sizes import is_broadcastable
from spokeledger.storage.versioned import LoadId, VersionedTable

# Tiered compaction: this many folders in one tier are merged into one folder in the next. This keeps
# the folder count low, and a row is rewritten only once per tenfold increase in the batch count.
MERGE_FACTOR = 10


def _count_folders_to_merge(batch_number: int) -> int:
    """Return how many of the latest folders to compact with the given batch (numbered from 1)."""
    quotient, remainder = divmod(batch_number, MERGE_FACTOR)
    return 0 if remainder else MERGE_FACTOR - 1 + _count_folders_to_merge(quotient)


class AppendOnlyTable:
    """An append-only table with a single lookup key."""

    def __init__(self, table: VersionedTable, key: str) -> None:
        self.table = table
        self.key = key

    def around(self, batch: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Return rows from earlier batches, pruned to the key blocks present in ``batch``.

        Before the first write, the result is empty, with the schema of ``like`` (default ``batch``).
        """
        if not self.table.exists():
            return (batch if like is None else like).limit(0)
        return prune_by_key_blocks(self.table.read(), batch, self.key)

    def record(
        self,
        batch: DataFrame,
        load_id: LoadId,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch idempotently, applying ``prune`` to any existing rows compacted with it."""
        if self.table.has_taken(load_id):
            return
        if num_folders := _count_folders_to_merge(self.table.version + 1):
            latest_parts = self.table.parts()[-num_folders:]
            existing_df = self.table.read(latest_parts)
            compacted_df = (prune(existing_df) if prune else existing_df).unionByName(
                batch
            )
            self.table.replace(latest_parts, compacted_df.orderBy(self.key), load_id)
        else:
            output_df = batch.hint("rebalance") if is_broadcastable(batch) else batch
            self.table.append(output_df.sortWithinPartitions(self.key), load_id)


class ParentChildJoin:
    """Joins one micro-batch of a parent stream and a child stream. Each parent must arrive only once.

    Every parent is stored, but a child is buffered only if it arrives before its parent. Buffered
    children are evicted at the next compaction of their folders after the parent arrives.
    """

    def __init__(
        self,
        parent_table: AppendOnlyTable,
        orphan_table: AppendOnlyTable,
        parents: DataFrame,
        children: DataFrame,
    ) -> None:
        self._known = parent_table
        self._waiting = orphan_table
        self._key = parent_table.key
        self._new_parents = parents
        self._children = children
        self._parents = union_by_name(
            [parent_table.around(children, like=parents), parents]
        )

    def matches(self) -> DataFrame:
        """Join children to parents, emitting each pair in the batch where its later row arrives."""
        buffered_children = self._waiting.around(self._new_parents, like=self._children)
        join_inputs = (self._children, self._parents), (
            buffered_children,
            self._new_parents,
        )
        return union_by_name(
            children.join(parents, self._key) for children, parents in join_inputs
        )

    def record(self, load_id: LoadId) -> None:
        """Persist the join state. Call this last, so a retried batch never joins to its own rows."""

        def filter_unmatched(children: DataFrame) -> DataFrame:
            seen_parents = union_by_name(
                [
                    self._known.around(children, like=self._new_parents),
                    self._new_parents,
                ]
            )
            return children.join(seen_parents, self._key, "left_anti")

        orphans = self._children.join(self._parents, self._key, "left_anti")
        self._waiting.record(orphans, load_id, filter_unmatched)
        self._known.record(self._new_parents, load_id)
