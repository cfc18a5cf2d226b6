"""Helpers for comparing query results with their DuckDB reference SQL."""

import importlib
import inspect
import pkgutil

import duckdb
import numpy as np
import pyarrow as pa

from shelfscope import queries
from shelfscope.sources.library import SCHEMAS


def get_queries_with_sql():
    """Return ``{name: (query, sql)}`` for every query that has reference SQL of the same name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if name.upper() in statements:
                    queries_by_name[name] = query, statements[name.upper()]
    return queries_by_name


def run_reference_sql(sql, folder):
    """Run the SQL in DuckDB against a library folder and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(result, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_timestamp(
            field.type
        ), field.name
    assert len(actual) == len(expected)

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert row == expected_row
    for name in float_cols:
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-12)


def rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    collected = [tuple(row) for row in df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
