"""Helpers for building test data and comparing results."""

import json
import math
import uuid
from datetime import UTC, date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake import settings
from meterlake.schemas import SENSOR_BRONZE_SCHEMA
from meterlake.sources.tables import INPUT_TABLES, input_path, create_small_df

# Force large-table code paths on small inputs: skew handling, narrow time slices and no broadcast joins.
LARGE_SCALE_SETTINGS = {
    settings.HEAVY_GROUP_ROWS: 25,
    settings.SLICE_SECONDS: 600,
    settings.BROADCAST_BYTES: 0,
}


class Task(NamedTuple):
    """Spark task metrics: shuffle records read and written, output records, and peak execution memory in bytes."""

    received: int
    shuffled: int
    written: int
    memory: int

    @classmethod
    def of(cls, metrics):
        return cls(
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Peak On Heap Execution Memory"],
        )


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(number):
    """Return the given day of March 2024. March 4 is a Monday."""
    return date(2024, 3, number)


def reading(time, value="1", entity="a_lamp_power", unit="W", kind="power", **others):
    """Build a bronze sensor record."""
    timestamp = parse_utc(time) if isinstance(time, str) else time
    return {
        "timestamp": timestamp,
        "date": timestamp and timestamp.date(),
        "entity_id": entity,
        "value": value,
        "measurement": unit,
        "device_class_str": kind,
    } | others


def make_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return create_small_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def make_bronze_df(spark, records):
    return make_df(spark, SENSOR_BRONZE_SCHEMA, records)


def write_parquet_file(directory, schema, records):
    """Add a Parquet file to a directory, simulating an external writer, and return its path."""
    path = Path(directory, f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)
    return path


def write_day_partitions(table_path, records, schema=SENSOR_BRONZE_SCHEMA):
    """Append the records as one Parquet file per date partition."""
    for partition_date in {record["date"] for record in records}:
        table = pa.Table.from_pylist(
            [r for r in records if r["date"] == partition_date], to_arrow_schema(schema)
        )
        path = Path(table_path, f"date={partition_date}", f"{uuid.uuid4().hex}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.drop_columns("date"), path)


def make_series_response(
    response_id, *series, fetched_at="2024-03-05T12:00", body=None
):
    payload = json.dumps({"series": series}) if series else body
    return {
        "response_id": response_id,
        "fetched_at": parse_utc(fetched_at),
        "site": "a",
        "body": payload,
    }


def make_power_series(*points, name="W", entity="a_lamp_power"):
    """Build a power series from ``(time, value)`` points."""
    columns = ["time", "value", "entity_id", "device_class_str"]
    return {
        "name": name,
        "columns": columns,
        "values": [[*p, entity, "power"] for p in points],
    }


def make_price_response(
    response_id, *bars, fetched_at="2024-03-05T12:00", coin="BTC", body=None
):
    payload = (
        json.dumps({"Response": "Success", "Data": {"Data": bars}}) if bars else body
    )
    metadata = {
        "response_id": response_id,
        "fetched_at": parse_utc(fetched_at),
        "fsym": coin,
        "tsym": "USD",
    }
    return metadata | {"body": payload}


def make_price_bar(number, close, offset_seconds=0):
    """Build a price bar for the given day of March 2024."""
    return {
        "time": int(parse_utc(f"2024-03-{number:02}").timestamp()) + offset_seconds,
        "close": close,
    }


def get_data_file_mtimes(directory):
    """Map each Parquet file's path to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def list_folder_names(directory):
    return sorted(path.name for path in Path(directory).iterdir() if path.is_dir())


def get_physical_plan(rows, capsys):
    """Return the formatted physical plan as a string."""
    rows.explain("formatted")
    return capsys.readouterr().out


def _sort_rows(rows, float_indices):
    """Sort by non-float columns first, so rounding errors in the float columns cannot reorder rows."""

    def float_sort_key(cell):
        return (
            (0, 0)
            if cell is None
            else (2, 0) if math.isnan(cell) else (1, float(f"{cell:.7g}"))
        )

    def row_sort_key(row):
        exact_keys = [
            (cell is None, str(cell))
            for index, cell in enumerate(row)
            if index not in float_indices
        ]
        return exact_keys, [float_sort_key(row[index]) for index in float_indices]

    return sorted(rows, key=row_sort_key)


def _to_tuples(rows):
    def to_python_values(column):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        return column.to_pylist()

    return list(zip(*map(to_python_values, rows.columns)))


def rows_of(rows, *columns):
    """Collect a DataFrame as a list of tuples, preserving Spark's row order."""
    return _to_tuples((rows.select(*columns) if columns else rows).toArrow())


def _cells_equal(found, expected):
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that two lists of tuples are equal within floating-point tolerance, ignoring row order."""
    assert len(found) == len(expected)
    float_indices = sorted(
        {i for row in found for i, cell in enumerate(row) if isinstance(cell, float)}
    )
    for row, expected_row in zip(
        _sort_rows(found, float_indices), _sort_rows(expected, float_indices)
    ):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_rows(rows, columns, expected):
    """Assert that a DataFrame's space-separated ``columns`` match the ``expected`` tuples, ignoring row order."""
    assert_same_rows(rows_of(rows, *columns.split()), expected)


def run_sql(query, data_dir):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(rows, query, data_dir):
    """Assert that a DataFrame's column names and rows match a query result, and return the row count."""
    expected = run_sql(query, data_dir)
    assert rows.columns == expected.column_names
    assert_same_rows(rows_of(rows), _to_tuples(expected))
    return expected.num_rows
