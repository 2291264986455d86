"""Check Spark query results against their DuckDB reference SQL, where it exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SMALL_TASK_CONF, assert_matches_sql
from tidemill.plans.banks import queries as banks
from tidemill.plans.banks import queries_sql as banks_sql
from tidemill.plans.orders import queries as orders
from tidemill.plans.orders import queries_sql as orders_sql
from tidemill.plans.steps import queries as steps
from tidemill.plans.steps import queries_sql as steps_sql
from tidemill.plans.users import queries as users
from tidemill.plans.users import queries_sql as users_sql
from tidemill.session import session_settings
from tidemill.streaming import queries as streams
from tidemill.streaming import queries_sql as streams_sql

MODULES = [
    (banks, banks_sql),
    (users, users_sql),
    (orders, orders_sql),
    (streams, streams_sql),
    (steps, steps_sql),
]
STATEMENTS = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
} | {
    steps.write_csv: steps_sql.ADDRESSES,
    steps.unwrap_struct: steps_sql.ADDRESSES,
    steps.write_partitioned_parquet: steps_sql.ADDRESSES_BY_STATE,
    steps.write_json_records: steps_sql.CLOSURE_ENTRIES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since each alone leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(query, tables: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs[tables]
        with session_settings(session, SMALL_TASK_CONF if tables == "odd" else {}):
            assert_matches_sql(query(session, data_dir), data_dir, STATEMENTS[query])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
