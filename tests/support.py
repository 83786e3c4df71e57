"""Test helpers for writing input tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tradetrail.definitions import load_sql_definition
from tradetrail.schemas import INPUT_TABLES, TRADES, Table
from tradetrail.session import settings
from tradetrail.store import Store

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def load(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by(key_col: str, df: DataFrame, value_col: str | None = None) -> dict:
    """Collect rows, or one column's values, into a dict keyed by a column that must be unique."""
    rows = collect_rows(df)
    lookup = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(lookup) == len(rows)
    return lookup


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_sql_definition(name))


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal column names and rows in any order, with floats to ten significant digits."""
    actual_counts = _to_row_multiset(actual)
    expected_counts = _to_row_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra
    ), f"{len(extra)} unexpected rows, such as {extra[:2]} for {missing[:2]}"
    assert not missing, f"{len(missing)} missing rows, such as {missing[:2]}"


def _to_row_multiset(data: DataFrame | list[dict]) -> Counter:
    def normalize(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    rows = collect_rows(data) if isinstance(data, DataFrame) else data
    return Counter(
        tuple((name, normalize(row[name])) for name in sorted(row)) for row in rows
    )


def assert_new_trades(
    actual_df: DataFrame, expected: list[dict], data_dir: str
) -> None:
    """Assert that the trades match and have unique IDs greater than any stored in ``data_dir``."""
    rows = collect_rows(actual_df)
    ids = {row.pop("id") for row in rows}
    assert len(ids) == len(rows)
    assert min(ids) > max((trade["id"] for trade in load(data_dir, TRADES)), default=0)
    assert_rows_equal(rows, expected)


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes a job reads from files in a local session.

    Vectored I/O is disabled because those reads would not be counted.
    """
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        job()
    return statistics.getLong("bytesRead") - bytes_before


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject and expect a crash at the nth commit, when rows are written but not yet published.

    If ``after`` is true, crash immediately after publishing instead.
    """
    original_publish = Store.publish
    call_counter = count(1)

    def publish_with_crash(store: Store, *args) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_publish(store, *args)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Store, "publish", publish_with_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
