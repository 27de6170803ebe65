"""Helpers for comparing results and building small test inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdigrid.sources.tables import SCHEMAS

NAN = float("nan")


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2015."""
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def create_df(spark, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def write_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | dict] | pa.Table
) -> str:
    """Append a Parquet file to an input table and return ``data_dir``. Columns omitted from a dict are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = _to_arrow_table(StructType.fromDDL(SCHEMAS[table_name]), rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert_rows_equal(table_to_rows(actual), table_to_rows(expected))


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(
            table_to_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} != {len(expected)} rows: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"array<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so rounding only affects the order of otherwise equal rows."""
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    rounded = [
        (i, round(value, 8)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact, rounded


def _is_close(one, other) -> bool:
    if one == other:
        return True
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return False
