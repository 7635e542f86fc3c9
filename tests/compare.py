"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from linkrank.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9

# These columns subtract nearly equal numbers, so they also need an absolute tolerance.
ABSOLUTE_TOLERANCES = {
    "total_change": 1e-12,
    "spam_mass": 1e-9,
    "gini": 1e-9,
    "spearman": 1e-12,
}


def run_sql(sql: str, data_dir: str):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_row(row: dict) -> dict:
    row = {
        name: str(value.timestamp()) if isinstance(value, datetime) else value
        for name, value in row.items()
    }
    if "report_line" in row:
        text, rank_str = row["report_line"].removesuffix(")").rsplit(", ", 1)
        row |= {
            "report_line": (text, "E" in rank_str),
            "reported_rank": float(rank_str),
        }
    return row


def _to_sorted_rows(table) -> list[dict]:
    def sort_key(row: dict):
        floats = [value for value in row.values() if isinstance(value, float)]
        return [
            repr(value) for value in row.values() if not isinstance(value, float)
        ], floats

    return sorted(map(_normalize_row, table.to_pylist()), key=sort_key)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the SQL result, ignoring row order and floating-point rounding."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    actual_rows = _to_sorted_rows(result_df.toArrow())
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                abs_tolerance = ABSOLUTE_TOLERANCES.get(name, 0.0)
                matches = math.isclose(
                    actual_row[name],
                    value,
                    rel_tol=RELATIVE_TOLERANCE,
                    abs_tol=abs_tolerance,
                )
            else:
                matches = actual_row[name] == value
            assert matches, f"{name}: got {actual_row}, expected {expected_row}"
