"""Helpers for building small inputs and comparing results."""

import json
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.catalog import QUERIES
from seriesmill.sources.tables import SCHEMAS

# Reference DuckDB SQL for each query, or None if it has no SQL equivalent.
SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


class Interrupted(Exception):
    """Raised to simulate a killed job."""


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows whose values follow `schema`, a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def records(*pairs: tuple) -> list[dict]:
    return [{"data": day, "valor": value} for day, value in pairs]


def make_response_body(*pairs: tuple) -> str:
    """Serialize (date, value) pairs as JSON for an API response body or landing file."""
    return json.dumps(records(*pairs), indent=2)


def entry(series_key: str | None, *pairs: tuple) -> dict:
    return {"series_key": series_key, "records": records(*pairs)}


def to_decimal(value: float | str) -> Decimal:
    return Decimal(value if isinstance(value, str) else f"{value:.6f}")


def daily_series(series_code: int, start: date, values: Sequence) -> list[tuple]:
    return [
        (series_code, start + timedelta(days=n), to_decimal(value))
        for n, value in enumerate(values)
    ]


def nth_month(first_year: int, n: int) -> date:
    return date(first_year + n // 12, n % 12 + 1, 1)


def monthly_series(series_code: int, first_year: int, values: Sequence) -> list[tuple]:
    """Build one row per month from January of `first_year`, skipping months whose value is None."""
    non_null_values = (
        (n, value) for n, value in enumerate(values) if value is not None
    )
    return [
        (series_code, nth_month(first_year, n), to_decimal(value))
        for n, value in non_null_values
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.sort(*df.columns).collect()]


def put_files(root: Path, files: Mapping[str, str]) -> None:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)


def read_files_recursively(root: Path) -> dict[str, object]:
    """Return the parsed JSON of every file under `root`, keyed by relative path."""
    return {
        str(file.relative_to(root)): json.loads(file.read_text())
        for file in root.rglob("*")
        if file.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as select * from '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative or absolute `tolerance`."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in float_columns:
            nulls_match = left.is_null().to_numpy() == right.is_null().to_numpy()
            matches = nulls_match & np.isclose(
                left.fill_null(0.0), right.fill_null(0.0), tolerance, tolerance
            )
        else:
            matches = np.array(
                left.equals(right)
                or [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )
