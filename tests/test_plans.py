"""Test physical plan properties that running on small inputs would not reveal."""

import re

from tests.support import get_physical_plan
from tidemill.plans.banks import closures
from tidemill.plans.batches import split_by_quarter
from tidemill.plans.orders import cleaning, demand, feed
from tidemill.plans.users import accounts, publish, responses
from tidemill.session import session_settings
from tidemill.sources import load_table


def read_sample_table(spark, sample_dir: str, table_name: str):
    return spark.read.parquet(f"{sample_dir}/{table_name}.parquet")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_splits_each_line_once_without_shuffle_or_python_udf(
    spark, sample_dir
):
    # Use small input splits to simulate a table large enough to occupy every core.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines = load_table(spark, sample_dir, "order_lines")
        plan = get_physical_plan(cleaning.clean_lines(lines.select("line")))
    assert plan.count("split(") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_count_by_provider_parses_each_response_once_in_jvm(spark, sample_dir):
    users = responses.decode_users(
        read_sample_table(spark, sample_dir, "user_payloads")
    )
    plan = get_physical_plan(publish.count_by_provider(users))
    assert plan.count("parseJson") == 1
    assert count_shuffles(plan) == 1
    (python_node,) = [line for line in plan.splitlines() if "Python" in line]
    assert "CASE WHEN (isnull(_first_reading" in python_node
    assert "ReadSchema: struct<body:string>" in plan


def test_deduplication_uses_hash_aggregate_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        feed.deduplicate_orders(
            read_sample_table(spark, sample_dir, "flight_orders"), "country_code"
        )
    )
    assert re.search(r"Exchange .*\n.*HashAggregate", plan)
    assert "ReadSchema: struct<order_id:bigint,country_code:string>" in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    orders = read_sample_table(spark, sample_dir, "flight_orders")
    assert "PushedFilters: [IsNotNull(destination_route)]" in get_physical_plan(
        demand.cabin_mix(orders)
    )
    assert "GreaterThanOrEqual(received_at" in get_physical_plan(
        split_by_quarter(orders, "received_at")[0][1]
    )
    banks = closures.closed_banks(read_sample_table(spark, sample_dir, "bank_closures"))
    assert "PushedFilters: [IsNotNull(cert)]" in get_physical_plan(banks)


def test_address_history_windows_share_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        accounts.build_address_history(
            read_sample_table(spark, sample_dir, "user_records")
        )
    )
    assert plan.count("Window [") == 3
    assert len(re.findall(r"hashpartitioning\(username#\d+, \d+\)", plan)) == 1
