"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def duckdb_table(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `duckdb_table` as a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in duckdb_table(sql, data_dir).columns))
    )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding differences cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the query, ignoring row order."""
    actual = _sort_for_comparison(df.toArrow())
    expected = _sort_for_comparison(duckdb_table(sql, data_dir))
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, arrow_type in actual_schema:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(arrow_type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-10, 1e-10, equal_nan=True
            )
        else:
            matches = pc.equal(left, right).fill_null(True).to_numpy()
        matches = matches & pc.equal(left.is_null(), right.is_null()).to_numpy()
        mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"
