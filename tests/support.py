"""Shared test helpers for data directories, DuckDB connections and DataFrame assertions."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stg_new",
    "stg_old",
    "stg_api",
    "sample_files",
    "registry_files",
    "api_responses",
    "stored_prestadores",
    "dim_prestador_stage",
    "fact_servicio_stage",
    "fact_calidad_stage",
    "cat_departamentos",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def load(data_dir, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables as Parquet with their standard schemas. Missing fields are null; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_report(report_dir: Path) -> list[dict]:
    (path,) = report_dir.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(f"{data_dir}/{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} is not {expected.columns} {types}"
        assert_rows_equal(df, expected.fetchall())
