"""Parse raw responses from the sites' time-series databases.

A body looks like ``{"series": [{"name": ..., "tags": {}, "columns": [], "values": [[]]}]}``.
Each row of ``values`` is a point, and each series defines its own column names. Names are
therefore resolved to positions once per series, so each point only requires array lookups.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.payloads import with_payload
from meterlake.functions.times import parse_instant, utc_day
from meterlake.operators.columns import with_computed_once
from meterlake.operators.skew import repartition_small_scan
from meterlake.schemas import READINGS_SCHEMA
from meterlake.sources.column_names import resolve_name_collisions

# Candidate time column names, in order of preference.
TIME_COLUMNS = ("_time", "timestamp", "time")

# Metadata columns added by the database's query language, excluded from bronze.
QUERY_COLUMNS = ("result", "table", "_start", "_stop")

# Column that holds the series name, and the prefix for tag columns.
NAME_COLUMN = "measurement"
TAG_PREFIX = "tag_"

# Lineage of a point. In this order, the columns also form the sort key for selecting the latest point.
POINT_LINEAGE_COLUMNS = ("fetched_at", "response_id", "series_index", "row_index")
POINT_KEY = POINT_LINEAGE_COLUMNS[1:]

REJECTED_STATUSES = ("unreadable", "error", "no_time")

_RESPONSE_DDL = """
    error string,
    series array<struct<
        name string, tags map<string, {cell}>, columns array<string>, values array<array<{cell}>>
    >>
"""


def has_points(series: Column) -> Column:
    """Check whether a series has at least one row in ``values``."""
    return F.array_size(series["values"]) > 0


def parse_series_responses(
    responses_df: DataFrame, cell_type: str = "string"
) -> DataFrame:
    """Add each response's ``series``, ``time_column`` and ``status``.

    The status is unreadable, error, empty, no_time or ok. With a string ``cell_type``, JSON strings
    are unchanged and other values become compact JSON. With variant, cells keep their JSON types.
    """
    payload = F.col("payload")

    def has_column(name: str) -> Column:
        return F.exists(
            "series",
            lambda series: has_points(series) & F.array_contains(series.columns, name),
        )

    status = (
        F.when(payload.isNull(), "unreadable")
        .when(payload["error"].isNotNull(), "error")
        .when(F.col("time_column").isNotNull(), "ok")
        .when(F.exists("series", has_points), "no_time")
        .otherwise("empty")
    )
    return (
        with_payload(
            repartition_small_scan(responses_df, "response_id"),
            _RESPONSE_DDL.format(cell=cell_type),
        )
        .withColumn("series", payload["series"])
        .withColumn(
            "time_column",
            F.coalesce(*(F.when(has_column(name), name) for name in TIME_COLUMNS)),
        )
        .withColumn("status", status)
        .drop("payload")
    )


def _array_or_empty(array_col: Column) -> Column:
    return F.coalesce(array_col, F.array())


def _cell_names(series: Column) -> Column:
    """Return the series' column names, then ``NAME_COLUMN`` (null if unnamed), then one name per tag."""
    tag_names = F.transform(
        F.map_keys(series["tags"]), lambda tag: F.concat(F.lit(TAG_PREFIX), tag)
    )
    name_column = F.array(F.when(series["name"].isNotNull(), NAME_COLUMN))
    return F.concat(
        _array_or_empty(series["columns"]), name_column, _array_or_empty(tag_names)
    )


def _excluded_bronze_columns() -> Column:
    return F.array("time_column", *map(F.lit, (*QUERY_COLUMNS, "timestamp", "date")))


def bronze_column_names() -> Column:
    """Return the names of the bronze columns populated by a parsed response's points."""
    names = F.array_compact(
        F.flatten(F.transform(F.filter("series", has_points), _cell_names))
    )
    return F.when(
        F.col("time_column").isNotNull(),
        F.array_except(names, _excluded_bronze_columns()),
    )


def _explode_series(parsed_df: DataFrame) -> DataFrame:
    """Return one row per non-empty series, with its column ``names``.

    The first ``width`` names map to the cells of a ``values`` row, and the rest to ``constants``.
    """
    series = F.col("series")
    cell_type = (
        parsed_df.schema["series"].dataType.elementType["tags"].dataType.valueType
    )
    constants = F.concat(
        F.array(series["name"].cast(cell_type)),
        _array_or_empty(F.map_values(series["tags"])),
    )
    response_columns = ("response_id", "fetched_at", "time_column")
    return (
        parsed_df.select(
            *response_columns,
            F.posexplode_outer("series").alias("series_index", "series"),
        )
        .where(has_points(series))
        .select(
            *response_columns,
            "series_index",
            series["values"].alias("values"),
            _cell_names(series).alias("names"),
            F.size(_array_or_empty(series["columns"])).alias("width"),
            constants.alias("constants"),
        )
        .withColumn("names_backwards", F.reverse("names"))
        .withColumn("positions_backwards", F.sequence(F.size("names") - 1, F.lit(0)))
    )


def _position(name: Column | str) -> Column:
    """Return the index of the last occurrence of ``name`` in a series' names, or null if absent."""
    return F.get(
        "positions_backwards", F.array_position("names_backwards", name).cast("int") - 1
    )


def _explode_points(series: DataFrame) -> DataFrame:
    return series.select("*", F.posexplode_outer("values").alias("row_index", "row"))


def _cell_sql(position: str) -> str:
    """Build a cell lookup as a SQL string, so that thousands can be sent to Spark in one call."""
    return f"IF({position} < width, get(row, {position}), get(constants, {position} - width))"


def long_cells(parsed_df: DataFrame) -> DataFrame:
    """Return points in long format: one row per point and ``column_name``, with a nullable ``cell``."""
    last_occurrences = F.transform(
        "names", lambda name, index: F.when(_position(name) == index, name)
    )
    return (
        _explode_points(
            _explode_series(parsed_df).withColumn("last_uses", last_occurrences)
        )
        .select("*", F.posexplode_outer("last_uses").alias("position", "column_name"))
        .where(F.col("column_name").isNotNull())
        .select(
            *POINT_LINEAGE_COLUMNS,
            "column_name",
            F.expr(_cell_sql("position")).alias("cell"),
        )
    )


def _extract_timestamped_points(series: DataFrame) -> DataFrame:
    indexed_df = series.withColumn("time_position", _position(F.col("time_column")))
    points_df = _explode_points(indexed_df).withColumn(
        "time_text", F.get("row", "time_position")
    )
    return with_computed_once(points_df, "timestamp", parse_instant(F.col("time_text")))


def extract_point_times(parsed_df: DataFrame) -> DataFrame:
    """Return one row per point with its lineage, ``time_column``, ``time_text`` and ``timestamp``."""
    points_df = _extract_timestamped_points(_explode_series(parsed_df))
    return points_df.select(
        *POINT_LINEAGE_COLUMNS, "time_column", "time_text", "timestamp"
    )


def to_wide_points(parsed_df: DataFrame, names: Collection[str]) -> DataFrame:
    """Return one row per point: lineage, a string column per name (sorted), ``timestamp`` and ``date``.

    ``timestamp`` and ``date`` are null if the point's time is missing or invalid.
    """
    return _select_point_columns(_explode_series(parsed_df), names)


def to_fixed_width_points(parsed_df: DataFrame) -> DataFrame:
    """Like :func:`to_wide_points`, with the silver columns and all other cells as JSON in ``extra_cells``."""
    names = set(READINGS_SCHEMA.names) - {"timestamp", "date"}
    extra_names = F.array_except(
        F.array_compact("names"),
        F.concat(_excluded_bronze_columns(), F.lit(sorted(names))),
    )
    series = _explode_series(parsed_df).withColumn("others", extra_names)
    indexed_df = series.withColumn(
        "other_positions", F.transform("others", lambda name: _position(name))
    )
    extra_cells = F.map_from_arrays(
        "others", F.expr(f"transform(other_positions, place -> {_cell_sql('place')})")
    )
    return _select_point_columns(
        indexed_df, names, F.to_json(extra_cells).alias("extra_cells")
    )


def _select_point_columns(
    series: DataFrame, names: Collection[str], *extra_columns: Column
) -> DataFrame:
    names = sorted(names)
    stored_names = resolve_name_collisions(
        set(names) - set(READINGS_SCHEMA.names),
        [*READINGS_SCHEMA.names, *POINT_LINEAGE_COLUMNS],
    )
    positions = F.transform(
        F.lit(names).cast("array<string>"),
        lambda name: F.when(name != F.col("time_column"), _position(name)),
    )

    def build_lookup_sql(index: int, name: str) -> str:
        position = f"get(positions, {index})"
        may_be_constant = name == NAME_COLUMN or name.startswith(TAG_PREFIX)
        return _cell_sql(position) if may_be_constant else f"get(row, {position})"

    # Use a generator: with a projection, optimizer time is quadratic in the number of computed columns.
    generator = F.expr(
        f"inline(array(struct({', '.join(starmap(build_lookup_sql, enumerate(names)))})))"
    )
    cells = (
        [generator.alias(*(stored_names.get(name, name) for name in names))]
        if names
        else []
    )
    points_df = _extract_timestamped_points(series.withColumn("positions", positions))
    return points_df.select(
        *POINT_LINEAGE_COLUMNS,
        *cells,
        *extra_columns,
        "timestamp",
        utc_day("timestamp").alias("date"),
    )
