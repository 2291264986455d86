"""Schemas and readers for the raw landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.operators.columns import require_columns
from tidemill.session import limit_codegen_method_size

_CLOSURE_ENTRIES_SCHEMA = """
    entry_id bigint, listed_at timestamp, bank_name string, city string, state string,
    cert bigint, acquirer string, closing_date string, fund bigint"""

SCHEMAS = {
    "flight_orders": """
        order_id bigint, ordered_at timestamp, received_at timestamp, departure_date string,
        country_code string, lanaguage_code string, flight_code string, destination_route string,
        departure_loc_code string, origin_loc_code string, ticket_class string, no_pax string,
        ticket_type string, departure_time string, return_date string, has_promo string,
        country_name string, acquisition_type string, acquisition_source string""",
    "order_lines": """
        line_id bigint, file_name string, line_no bigint, received_at timestamp, line string""",
    "packed_bookings": "message_id bigint, received_at timestamp, packed string",
    "user_payloads": """
        payload_id bigint, url string, fetched_at timestamp, http_status int, body string""",
    "user_records": """
        record_id bigint, fetched_at timestamp, email string, gender string,
        name struct<title: string, first: string, last: string>,
        location struct<street: string, city: string, state: string, zip: string>,
        phone string, registered bigint, username string, dob bigint""",
    "bank_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "bank_closures": _CLOSURE_ENTRIES_SCHEMA,
    "bank_register": _CLOSURE_ENTRIES_SCHEMA,
    "heartbeats": "received_at timestamp",
}

# Raw text tables compress so well that even a small split is expensive to process.
_TEXT_TABLES = ("order_lines", "user_payloads", "bank_pages")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named landing table from Parquet at `path`, raising if a column is missing.

    Text tables with too few partitions to use half the cores are repartitioned across all cores.
    """
    limit_codegen_method_size(spark)
    columns = StructType.fromDDL(SCHEMAS[name]).fieldNames()
    df = require_columns(spark.read.parquet(path), columns).select(*columns)
    if name in _TEXT_TABLES:
        n_cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < n_cores // 2:
            return df.repartition(n_cores, columns[0])
    return df


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table from `<data_dir>/<name>.parquet`."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)
