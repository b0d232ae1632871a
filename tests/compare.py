"""Helpers for comparing query results against reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns, types and rows match, ignoring row order. Only floats get a tolerance."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.cast(
        _make_nullable(actual.schema)
    ).sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def _get_column_types(table):
    def get_type_name(field):
        return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _make_nullable(schema):
    return pa.schema([field.with_nullable(True) for field in schema])
