"""Jobs grouped by domain: bank closures, users and flight orders.

Job modules take DataFrames and output folders. Each domain's `queries` module runs them on a
folder of landing tables, and its `queries_sql` module defines the equivalent DuckDB SQL queries.
"""
