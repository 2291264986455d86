"""Incremental maintenance of stored user tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import email_provider, utc_month
from tidemill.operators import select_columns, sum_or_zero
from tidemill.plans.users.accounts import (
    RECENCY,
    current_accounts,
    flatten_account_records,
)
from tidemill.plans.users.publish import EXPORT_PARTITIONS, FLAT_USER_SCHEMA
from tidemill.sinks import write_csv
from tidemill.storage.keyed import KeyedTable
from tidemill.storage.scratch import cut_lineage, stage
from tidemill.storage.versioned import VersionedTable

_EXPORT_SCHEMA = f"{FLAT_USER_SCHEMA}, record_id bigint, fetched_at timestamp"


def open_append_export(spark: SparkSession, output: str) -> VersionedTable:
    """Open the export of all records at `<output>/appended_users` for appends and compaction."""
    return VersionedTable(
        spark, f"{output}/appended_users", _EXPORT_SCHEMA, EXPORT_PARTITIONS
    )


def open_current_export(spark: SparkSession, output: str) -> KeyedTable:
    """Open the export of each account's latest record at `<output>/stored_users` for upserts."""
    path = f"{output}/stored_users"
    partition_cols = EXPORT_PARTITIONS
    return KeyedTable(
        spark,
        path,
        _EXPORT_SCHEMA,
        "username",
        partition_cols,
        current_accounts,
        pending_by=partition_cols,
    )


def upsert_account_records(
    export: KeyedTable, batch_id: str, records: DataFrame
) -> None:
    """Upsert each account's latest record, changing its partition if its gender or state changed.

    Readers immediately see a moved account only in its new partition. The stale row is removed
    from the active data files by the next compaction.
    """
    export.merge(batch_id, flatten_account_records(records))


def summarize_partitions(export: VersionedTable) -> DataFrame:
    """Count the rows, distinct usernames and data files in each gender and state partition."""
    return (
        export.read(with_file=True)
        .groupBy(*EXPORT_PARTITIONS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("username").alias("n_usernames"),
            F.count_distinct("file").alias("n_files"),
        )
    )


class ProviderCounts:
    """Incremental account counts per gender and email provider, stored as one snapshot per load.

    A separate table tracks the group each account is counted in. A load uses it to decrement the
    previous group when an account changes groups, so earlier loads are never reprocessed.
    """

    _GROUP = ("gender", "email_provider")

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        group_schema = "gender string, email_provider string"
        self.accounts = KeyedTable(
            spark,
            f"{output}/counted_accounts",
            f"username string, fetched_at timestamp, record_id bigint, {group_schema}, seen_month date",
            key="username",
            by=["seen_month"],
            resolve=current_accounts,
        )
        self.history = VersionedTable(
            spark,
            f"{output}/count_history",
            f"load_date date, {group_schema}, n_users bigint, net_change bigint",
            by=["load_date"],
        )

    def load(self, load_date: date, records: DataFrame) -> None:
        """Apply one load per date, skipping it if completed and resuming it if interrupted."""
        load_id = load_date.isoformat()
        completed_loads = self.accounts.changes()
        if load_id in completed_loads:
            return
        if incomplete_loads := set(self.history.changes()) - {
            *completed_loads,
            load_id,
        }:
            raise RuntimeError(
                f"the load of {min(incomplete_loads)} stopped halfway; repeat it first"
            )

        incoming_records = select_columns(
            flatten_account_records(records),
            "username",
            *RECENCY,
            "gender",
            email_provider=email_provider("email"),
            seen_month=utc_month("fetched_at"),
        )
        recency = F.struct(*RECENCY)
        group_key = F.struct(*self._GROUP)
        incoming_accounts = stage(current_accounts(incoming_records), "seen-accounts")
        existing_accounts = self.accounts.look_up(incoming_accounts)
        old_values = select_columns(
            existing_accounts, "username", old_recency=recency, old=group_key
        )
        is_newer = F.col("old_recency").isNull() | (recency > F.col("old_recency"))
        updates = cut_lineage(
            incoming_accounts.join(old_values, "username", "left").filter(is_newer)
        )
        # Write the counts first, since they are computed from the accounts as of before this load.
        snapshot = self._counts_after(updates).withColumn("load_date", F.lit(load_date))
        self.history.append(load_id, snapshot)
        self.accounts.merge(load_id, updates.select(*incoming_records.columns))

    def latest(self) -> DataFrame:
        """Return the counts as of the latest load: `gender`, `email_provider` and `n_users`."""
        load_ids = self.history.changes()
        snapshot = self.history.read_partition(
            f"load_date={load_ids[-1] if load_ids else ''}"
        )
        return snapshot.filter(F.col("n_users") > 0).select(*self._GROUP, "n_users")

    def publish(self) -> None:
        """Write the latest counts as CSV to `<output>/account_counts`."""
        counts = self.latest().withColumnRenamed("n_users", "count")
        write_csv(counts, f"{self.output}/account_counts")

    def _counts_after(self, updates: DataFrame) -> DataFrame:
        increments = select_columns(updates, *self._GROUP, change=F.lit(1))
        decrements = select_columns(
            updates.filter(F.col("old").isNotNull()), "old.*", change=F.lit(-1)
        )
        net_change = sum_or_zero("change")
        return (
            increments.unionByName(decrements)
            .unionByName(self.latest(), allowMissingColumns=True)
            .groupBy(*self._GROUP)
            .agg(
                (sum_or_zero("n_users") + net_change).alias("n_users"),
                net_change.alias("net_change"),
            )
            .filter("n_users <> 0 OR net_change <> 0")
        )
