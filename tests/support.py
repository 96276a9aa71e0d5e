"""Helpers for building small test inputs and comparing results."""

import io
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from repocensus.sources.tables import SCHEMAS

RECEIVED_AT = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def listing_rows(files: dict[str, list], timestamps: dict | None = None) -> list[tuple]:
    """Build ``listing_lines`` rows from a mapping of file path to lines."""
    return [
        (path, base_name(path), line, (timestamps or {}).get(path))
        for path, lines in files.items()
        for line in lines
    ]


def log_rows(files: dict[str, list], timestamps: dict | None = None) -> list[tuple]:
    """Build ``log_lines`` rows from a mapping of file path to lines."""
    return [
        (
            path,
            base_name(path),
            line_order,
            line,
            (timestamps or {}).get(path),
            RECEIVED_AT,
        )
        for path, lines in files.items()
        for line_order, line in enumerate(lines, 1)
    ]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write the input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes | list[str]]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else as_bytes(content)
        )


def as_bytes(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def read_report_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of the part files in ``folder``, which must exist."""
    parts = [part for part in Path(folder).iterdir() if part.name.startswith("part-")]
    return sorted(
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:5], missing[:5]) == ([], [])


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    result = connection.execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
