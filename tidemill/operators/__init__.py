"""Table operators: each takes DataFrames and returns a DataFrame."""

from tidemill.operators.aggregate import (
    count_by,
    distinct_sketch,
    latest_per_key,
    most_frequent,
    sum_or_zero,
    top_per_group,
)
from tidemill.operators.columns import (
    constant_rows,
    drop_columns,
    drop_positions,
    first_columns,
    name_positions,
    nan_to_null,
    rename_columns,
    require_columns,
    select_columns,
    select_nested,
    select_once,
    unwrap_struct,
)
from tidemill.operators.filters import (
    drop_where_equal,
    exclude_values,
    require_non_null,
)
from tidemill.operators.joins import lookup_join, null_safe_join, tiled_join
from tidemill.operators.ordering import (
    sort_order,
    sort_rows,
    stripe_rows,
    with_previous,
    with_row_index,
    with_running_maximum,
    with_running_total,
)
from tidemill.operators.skew import KeySkew, measure_skew, thin_out_copies

__all__ = [
    "KeySkew",
    "constant_rows",
    "count_by",
    "distinct_sketch",
    "drop_columns",
    "drop_positions",
    "drop_where_equal",
    "exclude_values",
    "first_columns",
    "latest_per_key",
    "lookup_join",
    "measure_skew",
    "most_frequent",
    "name_positions",
    "nan_to_null",
    "null_safe_join",
    "rename_columns",
    "require_columns",
    "require_non_null",
    "select_columns",
    "select_nested",
    "select_once",
    "sort_order",
    "sort_rows",
    "stripe_rows",
    "sum_or_zero",
    "thin_out_copies",
    "tiled_join",
    "top_per_group",
    "unwrap_struct",
    "with_previous",
    "with_row_index",
    "with_running_maximum",
    "with_running_total",
]
