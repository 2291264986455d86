"""Tests for scratch storage, commit records, versioned and keyed tables, and rotating outputs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import list_data_files, new_scratch_labels, collect_sorted_rows
from tidemill.operators import latest_per_key
from tidemill.session import session_settings
from tidemill.storage.filesystem import Folder
from tidemill.storage.keyed import KeyedTable
from tidemill.storage.scratch import (
    cut_lineage,
    create_scratch_folder,
    get_shared_folder,
    stage,
    tracking_tables,
)
from tidemill.storage.switched import RotatingOutput
from tidemill.storage.versioned import VersionedTable

SCHEMA = "user string, time int, state string"


def test_intermediate_results_are_stored_in_shared_folder(spark):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    assert Path(urlsplit(create_scratch_folder(spark, "job")).path).is_relative_to(
        shared_dir
    )
    assert all(
        str(shared_dir) in file
        for file in stage(spark.range(3), "numbers").inputFiles()
    )
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoint_dir.iterdir())
    checkpointed_df = cut_lineage(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - before
    )
    assert checkpointed_df.count() == 3


def test_discarding_tracked_tables_leaves_others_intact(spark):
    with new_scratch_labels(spark) as labels:
        earlier_df = stage(spark.range(3), "earlier")
        with tracking_tables() as tables:
            doubled_df = stage(earlier_df.selectExpr("2 * id AS id"), "doubled")
            with tracking_tables():
                nested_df = stage(doubled_df, "nested")
        later_df = stage(nested_df, "later")
        for table in tables * 2:
            table.discard()
    assert labels == ["earlier", "later"]
    assert collect_sorted_rows(later_df) == [(0,), (2,), (4,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, **conf: str):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:/a"})
        )
        == "hdfs:/a"
    )
    assert Path(get_shared_folder(make_fake_session("local[8]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_session_settings_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 99, "spark.tidemill.other": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.tidemill.other", None) is None


def test_write_record_never_overwrites(spark, output):
    folder = Folder(spark, output)
    folder.write_record("1.json", {"by": "é"})
    with pytest.raises(FileExistsError):
        folder.write_record("1.json", {"by": "another"})
    assert folder.find("*.json") == ["1.json"]
    assert folder.read_record("1.json") == {"by": "é"}


@pytest.fixture
def table(spark, output):
    return VersionedTable(spark, output, SCHEMA, by=["state"])


def newest(rows):
    return latest_per_key(rows, ["user"], ["time"])


def merge(table: VersionedTable, change_id: str, *rows: tuple) -> None:
    batch_df = table.spark.createDataFrame(rows, SCHEMA)
    table.merge([change_id], batch_df, "user", newest)


def test_merge_rewrites_only_affected_partitions(table):
    merge(table, "first", ("ann", 1, "a b/%+é"), ("bob", 1, "quiet"))
    emptied_partition, untouched_partition = table.folders()
    merge(table, "second", ("ann", 2, None), ("bob", 0, "outdated"))
    merge(table, "second", ("ann", 3, "replayed"))
    assert collect_sorted_rows(table.read()) == [("ann", 2, None), ("bob", 1, "quiet")]
    assert untouched_partition in table.folders()
    assert table.unused_folders() == [emptied_partition]
    assert table.changes() == ["first", "second"]


def test_commit_record_does_not_grow_with_partition_count(spark, table, output):
    df = spark.range(40).selectExpr(
        "string(id) user", "1 time", "concat('a +%/é', id) state"
    )
    table.append("load", df)
    (commit_file,) = Path(output, "versions").glob("*.json")
    assert commit_file.stat().st_size < 100
    assert len(table.folders()) == 40 and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(df)
    assert table.n_bytes() == sum(
        file.stat().st_size for file in list_data_files(f"{output}/data")
    )


def test_merge_supports_commit_record_with_inline_partition_list(spark, table, output):
    merge(table, "first", ("ann", 1, "x"), ("bob", 1, "y"))
    commit_record = {
        "number": 2,
        "changes": ["first"],
        "folder_bytes": dict.fromkeys(table.folders(), 1),
    }
    Folder(spark, f"{output}/versions").write_record(f"{2:012d}.json", commit_record)
    merge(table, "second", ("ann", 2, "z"))
    assert collect_sorted_rows(table.read()) == [("ann", 2, "z"), ("bob", 1, "y")]


def test_failure_before_commit_leaves_table_unchanged(
    spark, table, stop_before_record, output
):
    for i in range(2):
        table.append(f"load {i}", spark.createDataFrame([(f"u{i}", 1, "x")], SCHEMA))
    before = collect_sorted_rows(table.read())
    for operation in (table.compact, lambda: merge(table, "move", ("u0", 2, "y"))):
        with stop_before_record():
            operation()
        assert collect_sorted_rows(table.read()) == before

    table.compact()
    (partition_dir,) = table.folders()
    assert len(list_data_files(f"{output}/data/{partition_dir}")) == 1
    merge(table, "move", ("u0", 2, "y"))
    assert collect_sorted_rows(table.read()) == [("u0", 2, "y"), ("u1", 1, "x")]


def test_upsert_writes_only_batch_rows_and_is_immediately_visible(
    spark, output, stop_before_record
):
    table = KeyedTable(spark, output, SCHEMA, "user", ["state"], newest)
    expected = {}

    def upsert_and_verify(change_id: str, users: str, time: int) -> None:
        rows = [(user, time, change_id) for user in users]
        table.merge(change_id, spark.createDataFrame(rows, SCHEMA))
        expected.update({row[0]: max(row, expected.get(row[0], row)) for row in rows})
        assert collect_sorted_rows(table.read()) == sorted(expected.values())

    upsert_and_verify("all", "abcdefghijkl", 5)
    base_files = list_data_files(f"{output}/settled")
    upsert_and_verify("newer", "a", 6)
    upsert_and_verify("late", "a", 1)
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(output))
        == 12 + 2
    )
    with stop_before_record():
        upsert_and_verify("enough", "bz", 7)
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert table.settled.changes() == ["all"] and all(
        file.exists() for file in base_files
    )

    upsert_and_verify("enough", "bz", 7)
    keys_df = spark.createDataFrame([("a",), ("c",)], "user string")
    assert collect_sorted_rows(table.look_up(keys_df)) == [expected["a"], expected["c"]]
    with stop_before_record():
        table.compact()
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    table.compact()
    assert collect_sorted_rows(table.settled.read()) == sorted(expected.values())
    assert table.changes() == {"all", "newer", "late", "enough"}


def test_compaction_runs_only_when_pending_data_reaches_threshold(spark, output):
    table = KeyedTable(spark, output, SCHEMA, "user", ["state"], newest)
    for time, (n_users, n_compacted) in enumerate([(5000, 1), (10, 1), (2500, 3)]):
        users_df = spark.range(n_users).selectExpr(
            "md5(string(id)) user", f"{time} time", "'x' state"
        )
        table.merge(f"batch {time}", users_df)
        table.compact_if_due()
        assert len(table.settled.changes()) == n_compacted


def test_rotating_output_is_replaced_atomically(spark, output, stop_before_record):
    rotating_output = RotatingOutput(spark, output)

    def publish(n_rows: int) -> None:
        rotating_output.replace(spark.range(n_rows).write.mode("overwrite").parquet)

    for version in range(1, 6):
        with stop_before_record():
            publish(99)
        assert (
            spark.read.schema("id bigint").parquet(rotating_output.current()).count()
            == version - 1
        )
        publish(version)
