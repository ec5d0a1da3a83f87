"""Helpers for comparing Spark and DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from recallhouse.sources.exports import TABLES


def run_duckdb(data_dir, sql):
    """Run a DuckDB query over the exports in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def _normalize_table(table):
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_columns = [name for name, dtype in fields if not pa.types.is_floating(dtype)]
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(row_index, 1).to_pylist()
                == expected.slice(row_index, 1).to_pylist()
            )


def rows(df, *columns):
    """Collect the given columns (default: all) as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
