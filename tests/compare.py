"""Helpers for comparing job results with their reference SQL queries."""

import importlib
import math
import os

import duckdb
import pyarrow as pa

from vecspark.jobs.catalog import JOBS
from vecspark.jobs.tables import SCHEMAS


def _get_job_sql(name):
    try:
        return getattr(
            importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
        )
    except ModuleNotFoundError:
        return None


JOB_SQL = {name: sql for name in JOBS if (sql := _get_job_sql(name))}


def run_sql(folder, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = f"{folder}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return pa.table(connection.sql(sql).arrow())


def same_value(left, right, tolerance=1e-9) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same_value, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        # Angular distance needs a looser tolerance: its square root amplifies rounding error for cosines near 1.
        tolerances = {key: 1e-7 if key == "angular" else tolerance for key in left}
        return left.keys() == right.keys() and all(
            same_value(left[key], right[key], tolerances[key]) for key in left
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    sort_columns = [
        f.name
        for f in actual.schema
        if not pa.types.is_nested(f.type) and not pa.types.is_floating(f.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert same_value(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_type(data_type: pa.DataType):
    """Normalize a type for comparison, ignoring nullability, list element names and the time zone name."""
    if pa.types.is_timestamp(data_type):
        return "timestamp", data_type.unit, bool(data_type.tz)
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)
