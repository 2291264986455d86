"""A merge-on-read table with one row per key, where upsert cost depends only on batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.storage.versioned import VersionedTable

# Compact once the pending-to-base size ratio or the pending batch count reaches its threshold.
_MAX_PENDING_RATIO = 0.25
_MAX_PENDING_BATCHES = 100


class KeyedTable:
    """A base table in `<path>/settled`, plus pending batches that have not been compacted yet.

    Even a few late updates touch nearly every partition, so batches are appended without reading
    or rewriting existing rows. Reads always apply the pending batches. Threshold-based compaction
    keeps write amplification bounded.

    `resolve` deduplicates rows to one per key. Its result must not depend on how they were batched.
    The base table is partitioned by the `by` columns. Pending batches are written as is, without a
    shuffle, unless `pending_by` specifies partition columns for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        by: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        pending_by: Sequence[str] = (),
    ):
        self.key = key
        self.resolve = resolve
        self.settled = VersionedTable(spark, f"{path}/settled", schema, by)
        self._path = path
        self._schema = schema
        self._pending_by = pending_by

    def changes(self) -> set[str]:
        """Return the change IDs of the batches applied so far."""
        return {*self.settled.changes(), *self._pending().changes()}

    def merge(self, change_id: str, df: DataFrame) -> None:
        """Atomically upsert rows by key, unless `change_id` has already been applied."""
        if not (base_change_ids := self.settled.changes()):
            self.settled.append(change_id, self.resolve(df))
        elif change_id not in base_change_ids:
            self._pending().append(change_id, df)

    def compact(self) -> None:
        """Merge the pending batches into the base table."""
        pending = self._pending()
        if change_ids := pending.changes():
            self.settled.merge(change_ids, pending.read(), self.key, self.resolve)

    def compact_if_due(self) -> None:
        """Compact if the pending size (from the manifests) or batch count reaches its threshold."""
        pending = self._pending()
        size_limit_reached = (
            pending.n_bytes() >= _MAX_PENDING_RATIO * self.settled.n_bytes()
        )
        if size_limit_reached or len(pending.changes()) >= _MAX_PENDING_BATCHES:
            self.compact()

    def read(self) -> DataFrame:
        """Return one row per key. Only keys with pending rows are deduplicated again."""
        base_df = self.settled.read()
        pending = self._pending()
        if not pending.changes():
            return base_df
        pending_df = pending.read()
        keys = pending_df.select(self.key).distinct()
        updated_df = self.resolve(
            base_df.join(keys, self.key, "semi").unionByName(pending_df)
        )
        return (
            base_df.join(keys, self.key, "anti")
            .unionByName(updated_df)
            .select(*base_df.columns)
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows for `keys`. If `keys` is small and staged, no other rows are shuffled."""
        stored_df = self.settled.read().unionByName(self._pending().read())
        return self.resolve(stored_df.join(keys.select(self.key), self.key, "semi"))

    def _pending(self) -> VersionedTable:
        # Pending batches are scoped to one base table version, so compaction supersedes them all.
        path = f"{self._path}/pending/{len(self.settled.changes())}"
        return VersionedTable(self.settled.spark, path, self._schema, self._pending_by)
