"""Poll live sources and ingest their responses into the landing tables that downstream jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators import require_non_null, with_row_index
from tidemill.session import small_python_batches
from tidemill.sources import (
    SCHEMAS,
    FetchPolicy,
    decode_responses,
    fetch_urls,
    report_problems,
)
from tidemill.storage.filesystem import Folder
from tidemill.storage.scratch import stage

USERS_PER_CALL = 1_000

# Maps each supported landing table to its (ID column, text column).
LANDED_COLUMNS = {
    "user_payloads": ("payload_id", "body"),
    "bank_pages": ("page_id", "html"),
}


def build_user_api_requests(
    spark: SparkSession,
    endpoint: str,
    n_calls: int,
    users_per_call: int = USERS_PER_CALL,
) -> DataFrame:
    """Build one `url` row for each of `n_calls` requests to the user API."""
    url = f"{endpoint}{'&' if '?' in endpoint else '?'}results={users_per_call}"
    return spark.range(n_calls).select(F.lit(url).alias("url"))


def land_responses(
    urls: DataFrame, data_dir: str, table: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch every `url`, append the responses to a landing table, and return the new rows.

    IDs continue from the table's maximum. A request with no response is stored with null text,
    so the validation jobs report the outage. Concurrent polls must not append to the same table.
    """
    spark = urls.sparkSession
    path = f"{data_dir}/{table}.parquet"
    id_column, _ = LANDED_COLUMNS[table]
    Folder(spark, path).create()
    existing = spark.read.schema(SCHEMAS[table]).parquet(path)
    first_id = (existing.agg(F.max(id_column)).first()[0] or 0) + 1
    # URLs may be skewed toward one endpoint; a second sort key spreads it across partitions.
    requests = urls.select("url", F.monotonically_increasing_id().alias("call"))
    new_id = (F.col("row_idx") + first_id).alias(id_column)
    indexed_requests = with_row_index(requests, ["url", "call"]).select(new_id, "url")
    responses = fetch_urls(indexed_requests, "url", policy)
    return land_fetched(responses, data_dir, table, f"from-{first_id}").select(
        *existing.columns
    )


def land_fetched(
    responses: DataFrame, data_dir: str, table: str, poll_id: str
) -> DataFrame:
    """Archive one poll's raw responses and append their decoded text to a landing table.

    `responses` has that table's other columns plus `content` and `content_type`. They are written
    to `<data_dir>/responses/<table>/poll=<poll_id>`. Those with an unknown charset or undecodable
    bytes are logged under `decoding_problems` with the same layout. Returns the appended rows with
    `n_bytes`, `charset` and `decided_by` (how the charset was determined).
    """
    spark = responses.sparkSession
    partition_path = f"{table}/poll={poll_id}"
    id_column, text_column = LANDED_COLUMNS[table]
    responses.write.parquet(f"{data_dir}/responses/{partition_path}", mode="overwrite")
    archived = spark.read.schema(responses.schema).parquet(
        f"{data_dir}/responses/{partition_path}"
    )
    with small_python_batches(spark):
        decoded = stage(
            decode_responses(archived, is_html=text_column == "html")
            .withColumnRenamed("text", text_column)
            .withColumn("n_bytes", F.length("content").cast("bigint"))
            .drop("content"),
            "decoded-responses",
        )
    problems = require_non_null(decoded, ["problem"]).select(id_column, "problem")
    report_problems(
        problems,
        f"{data_dir}/decoding_problems/{partition_path}",
        problems.columns,
        False,
    )
    rows = decoded.select(*StructType.fromDDL(SCHEMAS[table]).names)
    rows.write.parquet(f"{data_dir}/{table}.parquet", mode="append")
    return decoded
