"""Helpers for building small test tables and comparing results with DuckDB."""

import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from meterloom.sources import folders
from meterloom.sources.catalog import LINES_SCHEMA, SCHEMAS
from meterloom.sources.tables import READINGS_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(7,3)": pa.decimal128(7, 3),
    "decimal(18,3)": pa.decimal128(18, 3),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split(" ") for column in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from rows, where `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(directory: Path, **tables) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def to_decimal(value, scale: int = 6) -> Decimal:
    return Decimal(f"{value:.{scale}f}")


def make_raw_record(
    load_seq: int, meter: str, day: date, daypart: int, kwh, flag="A", received_at=None
) -> tuple:
    """Build a meter_readings row. `received_at` defaults to 06:00 the next day."""
    start, end = (
        f" {part // 4 % 24:02d}:{part % 4 * 15:02d}" for part in (daypart, daypart + 1)
    )
    received_at = received_at or datetime(day.year, day.month, day.day) + timedelta(
        hours=30
    )
    return (
        load_seq,
        received_at,
        meter,
        f"{day.month}/{day.day}/{day.year}",
        start,
        end,
        str(kwh),
        flag,
    )


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, LINES_SCHEMA, rows)


def make_readings_df(spark: SparkSession, curves: dict) -> DataFrame:
    """Build a readings DataFrame from {(meter, date): values by daypart}, where None is a missing interval."""
    rows = [
        (meter, day, daypart * 15, daypart * 15 + 15, to_decimal(kwh), "A")
        for (meter, day), curve in curves.items()
        for daypart, kwh in enumerate(curve)
        if kwh is not None
    ]
    return make_df(spark, READINGS_SCHEMA, rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scan_metrics(df: DataFrame, column: str) -> dict[str, int]:
    """Return metrics for the final-stage file scan that reads `column`. `df` must already have been collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    while leaves.head().nodeName() in ("AdaptiveSparkPlan", "ResultQueryStage"):
        node = leaves.head()
        leaves = (
            node.plan()
            if node.nodeName() == "ResultQueryStage"
            else node.executedPlan()
        ).collectLeaves()
    scan = next(
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if column in leaf.schema().fieldNames()
    )
    return {
        name: scan.metrics().apply(name).value()
        for name in ("numFiles", "numOutputRows")
    }


@contextmanager
def stopped_after_moves(fail_on_call: int, share: float = 1):
    """Interrupt `folders.move` on call number `fail_on_call`, after moving the fraction `share` of its directories."""
    original_move = folders.move
    call_counter = itertools.count(1)

    def move_with_failure(
        spark: SparkSession, directories: list[str], source: str, target: str
    ) -> None:
        should_fail = next(call_counter) == fail_on_call
        original_move(
            spark,
            (
                directories[: math.ceil(len(directories) * share)]
                if should_fail
                else directories
            ),
            source,
            target,
        )
        if should_fail:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_with_failure)
        yield


def run_sql(sql: str, directory: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, sql: str, directory: str, tolerance: float = 1e-9
) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, directory)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return zip(
        *table.sort_by([(field.name, "ascending") for field in sort_fields])
        .to_pydict()
        .values()
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
