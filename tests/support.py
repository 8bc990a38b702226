"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import larder
from larder.functions.times import as_utc
from larder.shop import tables
from larder.sources.files import InputTable

ALL_TABLES = [
    *(value for value in vars(tables).values() if isinstance(value, InputTable)),
    *tables.HISTORIES.values(),
]

REFERENCE_QUERIES = {
    path.stem: path.read_text() for path in Path(larder.__file__).parent.rglob("*.sql")
}

# A mean can hit a rounding tie at the fifth decimal place, where summation order affects the result.
JOBS_WITH_ROUNDED_MEANS = {
    "customer_features",
    "customer_features_with_inactive",
    "feature_backfill",
    "stream_feature_serving",
    "stream_trailing_features",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_sample_table(source: InputTable, scale: str = "sf0.001") -> pa.Table:
    """Read a sample table as an Arrow table."""
    return pq.read_table(source.path(data_dir(scale)))


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime."""
    return as_utc(datetime.fromisoformat(text))


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from tuples in column order or dicts (missing keys become null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a small DataFrame from in-memory rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_input_file(
    input_dir: Path, target: InputTable, rows: list | pa.Table
) -> None:
    """Append a Parquet part file to an input table in a data directory."""
    table_dir = Path(target.path(str(input_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(target.schema, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def make_feature_row(customer_id, event_time, spend, written=None, **overrides):
    """Build a customer feature history row with the given 30-day spend."""
    timestamps = {
        "event_timestamp": event_time,
        "created_timestamp": written or event_time,
    }
    return {
        "customer_id": customer_id,
        "total_spend_30d": spend,
        **timestamps,
        **overrides,
    }


def push(push_id, customer_id, event_time, spend, mode="ONLINE_AND_OFFLINE"):
    """Build a feature push row with the given 30-day spend."""
    return make_feature_row(
        customer_id, event_time, spend, push_id=push_id, push_mode=mode
    )


def make_transaction(transaction_number, customer_id, amount, event_time):
    """Build a transaction row with no ingestion delay."""
    return (
        f"T{transaction_number}",
        customer_id,
        "P00001",
        amount,
        "food",
        event_time,
        event_time,
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, or the final adaptive plan if already collected."""
    with redirect_stdout(StringIO()) as text:
        df.explain()
    return text.getvalue().split("== Initial Plan ==")[0]


def assert_matches_sql(df: DataFrame, job_name: str, input_dir: str | Path) -> None:
    """Assert that a job's result matches the reference SQL query of the same name."""
    assert_same_rows(
        df.toArrow(),
        run_duckdb_query(REFERENCE_QUERIES[job_name], str(input_dir)),
        job_name,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table, job_name: str = "") -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for column in actual.column_names:
        actual_col, expected_col = actual[column], expected[column]
        assert (
            actual_col.type == expected_col.type
        ), f"{column} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            atol = 1.0001e-4 if job_name in JOBS_WITH_ROUNDED_MEANS else 1e-7
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                atol,
                equal_nan=True,
            )
            matches &= pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{column} differs in {len(mismatch_indices)} rows, such as "
            f"{actual.take(mismatch_indices[:1]).to_pylist()} against {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    column_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in arrow_table.schema.types
    ]
    arrow_table = arrow_table.cast(
        pa.schema(zip(arrow_table.column_names, column_types))
    )
    scalar_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])
