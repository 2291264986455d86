"""The `warc` data source, which reads a directory of WARC files as one row per record."""

import gzip
import io
import operator
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.llm.warc.files import FileSplit, list_archives, resolve, split_archive
from tidemill.llm.warc.records import scan_records, split_http
from tidemill.operators.columns import select_once

SCHEMA = """
    file string, record_no bigint, record_type string, record_id string, date string,
    target_uri string, content_type string, payload_digest string, refers_to string,
    content_length bigint, headers map<string, string>,
    http_status int, http_headers map<string, string>, payload binary, problem string"""

# Columns populated directly from record headers.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_HEADER_COLUMN_PREFIX = "header_"
_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_BATCH_BYTES = 1 << 22
_BYTES_PER_ROW = 1024
_MAX_PARTITION_BYTES = 128 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    on_error: str = "raise",
) -> DataFrame:
    """Read records from a WARC file or all WARC files under a directory. See `WarcDataSource`.

    Spark does not prune columns for Python data sources, so pass `columns` explicitly. If none of
    them comes from the record block, payload decoding is skipped entirely.

    Only the `where` predicate is pushed down. Spark 4.1 caches the last filters pushed into a loaded
    Python source and applies them to its other uses too, so pushdown of later filters is blocked.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    schema = StructType.fromDDL(SCHEMA)
    for name in _map_columns_to_headers(columns or ()):
        schema.add(name, "string")
    read_schema = StructType([schema[name] for name in columns or schema.names])
    options = {
        "onError": on_error,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format("warc").schema(read_schema).load(path, **options).where(where)
    )
    return select_once(records, **{name: F.col(name) for name in records.columns})


class WarcDataSource(ds.DataSource):
    """Reads WARC 1.0 and 1.1 files, uncompressed or gzipped, into any subset of `SCHEMA`.

    Header names are lowercased, and any header can be read as its own string column: for example,
    `header_warc_ip_address` maps to WARC-IP-Address. `payload` is the body for HTTP messages and
    the whole block otherwise. Filters on header columns and on the columns before `headers` are
    pushed down to the record headers, so the blocks of non-matching records are skipped. Reload
    the source for each set of filters, or use `read_warc`.

    Options: `maxPartitionBytes` and `minPartitions` control partition size. Small files are packed
    together, and large files are split if they have an index, such as one from `archive_pages`.
    A corrupt file fails the read unless `onError` is 'report', which returns the records before the
    corruption followed by one row with only `file`, `record_no` and `problem` set.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)


@dataclass
class WarcPartition(ds.InputPartition):
    """The file splits read by a single task."""

    stretches: list[FileSplit]


class WarcReader(ds.DataSourceReader):
    """Plans partitions and reads records for a single WARC scan."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = schema
        self.path = options["path"]
        self.max_bytes = int(options.get("maxPartitionBytes", _MAX_PARTITION_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.on_error = options.get("onError", "raise")
        self.header_columns = _HEADER_COLUMNS | _map_columns_to_headers(schema.names)
        self.filters: list[ds.Filter] = []
        if self.on_error not in ("raise", "report"):
            raise ValueError(
                f"onError must be 'raise' or 'report', not {self.on_error!r}"
            )

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        pushdown_cols = {*self.header_columns, "file", "record_no", "content_length"}
        self.filters = [
            predicate
            for predicate in filters
            if _can_push_down(pushdown_cols, predicate)
        ]
        return [
            predicate
            for predicate in filters
            if not _can_push_down(pushdown_cols, predicate)
        ]

    def partitions(self) -> list[WarcPartition]:
        filesystem = resolve(self.path)[0]
        files = list_archives(self.path)
        target_bytes = min(
            self.max_bytes, sum(file.size for file in files) / self.min_partitions
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for file in files:
            for split in split_archive(filesystem, file, target_bytes):
                if current_bytes and current_bytes + split.n_bytes > target_bytes:
                    partitions.append(WarcPartition([]))
                    current_bytes = 0
                partitions[-1].stretches.append(split)
                current_bytes += split.n_bytes
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        buffer, n_bytes = [], 0
        for split in partition.stretches:
            for row in self._rows(split):
                buffer.append(row)
                n_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    def _rows(self, split: FileSplit) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        path = split.path
        header_columns = self.header_columns.items()
        location = {"file": path, "record_no": split.first_record}
        with io.BufferedReader(
            resolve(self.path)[0].open_input_file(path), 1 << 16
        ) as file:
            try:
                records = scan_records(file, split.offset)
                for headers, read_block in islice(records, split.n_records):
                    row = {column: headers.get(name) for column, name in header_columns}
                    size = int(headers["content-length"])
                    row.update(location, headers=headers, content_length=size)
                    if self._wants(row):
                        yield (
                            row | _parse_block_columns(row, read_block())
                            if needs_block
                            else row
                        )
                    location["record_no"] += 1
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                if self.on_error == "raise":
                    raise ValueError(
                        f"{path}, record {location['record_no']}: {error}"
                    ) from error
                if self._wants(location):
                    yield location | {"problem": str(error)}

    def _wants(self, row: dict) -> bool:
        return all(_evaluate_filter(predicate, row) for predicate in self.filters)


def _parse_block_columns(row: dict, block: bytes) -> dict:
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    return dict(zip(("http_status", "http_headers", "payload"), split_http(block)))


def _map_columns_to_headers(columns: Sequence[str]) -> dict[str, str]:
    """Map each `header_...` column to its WARC header name."""
    header_columns = (
        column for column in columns if column.startswith(_HEADER_COLUMN_PREFIX)
    )
    return {
        column: column.removeprefix(_HEADER_COLUMN_PREFIX).replace("_", "-").lower()
        for column in header_columns
    }


def _can_push_down(columns: Collection[str], predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _can_push_down(columns, predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, ds.In, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in columns
    )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
