"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.plans.banks.pages import BANK_HEADERS
from tidemill.session import ROWS_PER_TASK_KEY, session_settings
from tidemill.sources import SCHEMAS
from tidemill.storage.scratch import get_shared_folder

# Simulate large inputs by lowering the hot-key threshold and disabling AQE partition coalescing.
SMALL_TASK_CONF = {
    ROWS_PER_TASK_KEY: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Values that cannot be used as partition directory names without encoding.
UNSAFE_PARTITION_VALUES = [
    "é" * 300,
    "nul\x00byte",
    "__HIVE_DEFAULT_PARTITION__",
    "~" + "0" * 64,
]


def utc_datetime(*fields: int) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(*fields, tzinfo=UTC)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_landing_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with a landing table's schema, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_bank_page(page_id: int, *rows: str) -> dict:
    """Build a bank page record from rows of comma-separated cell values."""
    table_rows = [BANK_HEADERS, *(row.split(",") for row in rows)]
    return {
        "page_id": page_id,
        "html": "<table>"
        + "".join("<tr><td>" + "<td>".join(cells) for cells in table_rows),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each landing table as `<table_name>.parquet` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a landing table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(v is None, f"{v:.9f}" if isinstance(v, float) else v) for v in row]


def collect_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(function("value")).toArrow().column(0).to_pylist()


def list_data_files(directory: str | Path) -> list[Path]:
    """Recursively list the `part-*` data files under a directory."""
    return sorted(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def file_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the FileScan nodes of DataFrames collected or written to Parquet in this context."""
    df_class, scans = type(spark.range(0)), []
    original_collect = df_class.collect
    original_parquet = DataFrameWriter.parquet

    def record_scans(df: DataFrame) -> DataFrame:
        scans.extend(
            line for line in get_physical_plan(df).splitlines() if "FileScan" in line
        )
        return df

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_scans(writer._df)
        original_parquet(writer, *args, **kwargs)

    untruncated_paths_conf = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    )
    with untruncated_paths_conf, pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "collect", lambda df: original_collect(record_scans(df))
        )
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield scans


@contextmanager
def new_scratch_labels(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the sorted labels of new scratch tables that remain."""
    scratch_dir = Path(urlsplit(get_shared_folder(spark)).path)
    labels = []
    existing_paths = set(scratch_dir.glob("*/rows"))
    yield labels
    new_paths = set(scratch_dir.glob("*/rows")) - existing_paths
    labels += sorted(path.parent.name.rpartition("-")[0] for path in new_paths)
