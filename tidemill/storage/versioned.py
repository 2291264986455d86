"""A partitioned Parquet table with atomic commits."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sinks.files import write_partitioned_parquet
from tidemill.sinks.folders import from_folder_values, stored_schema
from tidemill.storage.filesystem import Folder
from tidemill.storage.scratch import stage

_LISTING_SCHEMA = "folder string, n_bytes bigint, n_files bigint"


class VersionedTable:
    """Plain Parquet directories, plus a commit log that points to a manifest of the active ones.

    A commit rewrites the affected directories as `data/write=<id>/<column>=<value>/...`, writes the
    Parquet manifest `listings/<id>`, and then adds the next commit record under `versions/`. A job
    that fails before the last step leaves the table unchanged and can be retried. Each change has
    an ID, and committed IDs are skipped, so replaying a batch is a no-op. Nothing is overwritten or
    deleted; `unused_folders` lists what a retention job can remove. Only one writer at a time is
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: Sequence[str]):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.by = list(by)
        self._data = Folder(spark, f"{path}/data")
        self._listings = f"{path}/listings"
        self._versions = Folder(spark, f"{path}/versions")

    def changes(self) -> list[str]:
        """Return the committed change IDs, oldest first."""
        return self._current()["changes"]

    def folders(self) -> list[str]:
        """Return the active data directories, relative to `data/`."""
        return _collect_folder_names(self._listing())

    def n_bytes(self) -> int:
        """Return the size of the active data in bytes."""
        return self._listing().agg(F.sum("n_bytes")).first()[0] or 0

    def unused_folders(self) -> list[str]:
        """Return the data directories that were superseded, or orphaned by a failed job."""
        all_folders = self._data.find(
            "/".join(f"{name}=*" for name in ["write", *self.by])
        )
        return sorted(set(all_folders) - set(self.folders()))

    def read(self, with_file: bool = False) -> DataFrame:
        """Read the current snapshot, optionally with each row's data file in a `file` column."""
        return self._scan(self._listing(), with_file)

    def read_partition(self, name: str) -> DataFrame:
        """Read one partition, such as 'year=2020', without listing files in the others."""
        return self._scan(self._listing().filter(F.col("folder").endswith(f"/{name}")))

    def append(self, change_id: str, df: DataFrame) -> None:
        """Append `df` to the table."""
        if change_id not in self.changes():
            self._commit([change_id], df, staying=self._listing())

    def replace(self, change_id: str, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        if change_id not in self.changes():
            self._commit([change_id], df, staying=self._list_files([]))

    def merge(
        self,
        change_ids: Sequence[str],
        df: DataFrame,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert by `key`, rewriting only the directories that contain outdated rows.

        `resolve` deduplicates existing and new rows to one per key, which may move a row to another
        partition. It only receives keys present in `df`. Since `df` is read twice, it should be
        materialized.
        """
        if set(change_ids) <= set(self.changes()):
            return
        columns = self.schema.fieldNames()
        keys = df.select(key).distinct()
        existing = stage(
            self.read(with_file=True).join(keys, key, "semi"), "known-rows"
        )
        resolved = resolve(existing.drop("file").unionByName(df))
        before = existing.select(key, F.struct(*columns).alias("_before"), "file")
        is_changed = ~F.struct(*columns).eqNullSafe(F.col("_before"))
        compared = resolved.join(before, key, "left")
        changed = stage(compared.filter(is_changed).drop("_before"), "changes")

        manifest = self._listing()
        affected = changed.select(self._folder_of("file")).distinct()
        outdated = manifest.join(affected, "folder", "semi")
        unchanged = self._scan(outdated).join(changed.select(key), key, "anti")
        retained = manifest.join(affected, "folder", "anti")
        self._commit(change_ids, unchanged.unionByName(changed.drop("file")), retained)

    def compact(self, one_file: bool = False) -> None:
        """Rewrite partitions that span multiple writes, or multiple files if `one_file` is set."""
        manifest = self._listing().withColumn(
            "partition", F.regexp_replace("folder", "^[^/]+", "")
        )
        n_fragments = F.sum("n_files") if one_file else F.count("*")
        fragmented = (
            manifest.groupBy("partition")
            .agg(n_fragments.alias("n_pieces"))
            .filter("n_pieces > 1")
        )
        if not fragmented.isEmpty():
            change_id = f"compaction of version {self._current()['number']}"
            rows_to_compact = self._scan(manifest.join(fragmented, "partition", "semi"))
            retained = manifest.join(fragmented, "partition", "anti").drop("partition")
            self._commit([change_id], rows_to_compact, retained, one_file)

    def _current(self) -> dict:
        commit_files = self._versions.find("*.json")
        if not commit_files:
            return {"number": 0, "changes": []}
        return self._versions.read_record(commit_files[-1])

    def _listing(self) -> DataFrame:
        """Return the current manifest: each active `folder` with its `n_bytes` and `n_files`."""
        commit = self._current()
        if name := commit.get("listing"):
            return self.spark.read.schema(_LISTING_SCHEMA).parquet(
                f"{self._listings}/{name}"
            )
        # Legacy commit records store the directory list inline.
        return _aggregate_by_folder(
            self._list_files(list(commit.get("folder_bytes", ())))
        )

    def _list_files(self, folders: Sequence[str]) -> DataFrame:
        """Return one manifest row per file under `folders`, without opening any file."""
        if not folders:
            return self._no_rows(StructType.fromDDL(_LISTING_SCHEMA))
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(
            [f"{self._data.path}/{folder}" for folder in folders]
        ).select(
            self._folder_of("_metadata.file_path"),
            F.col("_metadata.file_size").alias("n_bytes"),
            F.lit(1).alias("n_files"),
        )

    def _folder_of(self, path_col: str) -> Column:
        relative_path = F.substring_index(path_col, "/", -len(self.by) - 2)
        encoded_folder = F.substring_index(relative_path, "/", len(self.by) + 1)
        # Plus signs in paths are literal, so escape them or url_decode turns them into spaces.
        return F.url_decode(F.replace(encoded_folder, F.lit("+"), F.lit("%2B"))).alias(
            "folder"
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def _scan(self, manifest: DataFrame, with_file: bool = False) -> DataFrame:
        columns = self.schema.fieldNames() + ["file"] * with_file
        # Spark's reader needs the paths as a list, and then lists only those directories.
        if not (folders := _collect_folder_names(manifest)):
            return (
                self._no_rows(self.schema)
                .withColumn("file", F.lit(""))
                .select(*columns)
            )
        reader = self.spark.read.schema(stored_schema(self.schema, self.by))
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        df = reader.option("basePath", self._data.path).parquet(*paths)
        relative_path = F.substring_index("_metadata.file_path", "/", -len(self.by) - 2)
        return from_folder_values(df.withColumn("file", relative_path), self.by).select(
            *columns
        )

    def _commit(
        self,
        change_ids: Sequence[str],
        df: DataFrame,
        staying: DataFrame,
        one_file: bool = False,
    ) -> None:
        parent = self._current()
        version = parent["number"] + 1
        write_id = f"v{version}-{uuid.uuid4().hex[:12]}"
        target_path = f"{self._data.path}/write={write_id}"
        if self.by:
            write_partitioned_parquet(
                df.to(self.schema), target_path, self.by, "error", one_file
            )
        else:
            df.to(self.schema).write.parquet(target_path)
        manifest = _aggregate_by_folder(
            staying.unionByName(self._list_files([f"write={write_id}"]))
        )
        # Reserve the `part-*` prefix for data files.
        writer = manifest.write.option("mapreduce.output.basename", "listing")
        writer.parquet(f"{self._listings}/{write_id}")
        commit = {
            "number": version,
            "changes": [*parent["changes"], *change_ids],
            "listing": write_id,
        }
        self._versions.write_record(f"{version:012d}.json", commit)


def _aggregate_by_folder(manifest: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_bytes", "n_files"))
    return manifest.groupBy("folder").agg(*totals)


def _collect_folder_names(manifest: DataFrame) -> list[str]:
    return sorted(name for (name,) in manifest.select("folder").collect())
