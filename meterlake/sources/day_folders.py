"""Read ``date=`` partitions with schema drift across files.

The Parquet reader cannot read a double column as a string. The read fails, and with
``ignoreCorruptFiles`` the whole file is silently dropped. Files are therefore grouped by footer
schema, each group is read with its own types, and the columns are cast afterwards.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from meterlake import storage
from meterlake.errors import UnreadableFilesError
from meterlake.functions.names import column_named
from meterlake.functions.numbers import to_number
from meterlake.functions.times import DATE_PATTERN
from meterlake.periods import ALL_DAYS, Days
from meterlake.schemas import DATE, DOUBLE, TEXT, build_schema
from meterlake.sources.column_names import original_name, resolve_name_collisions
from meterlake.sources.footers import inspect_files
from meterlake.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

DAY_PREFIX = "date="
_DAY_FOLDER = f"{DAY_PREFIX}({DATE_PATTERN})"

# Marks a date partition that was overwritten with zero rows.
EMPTIED_MARKER = "_EMPTIED"

# Verify checksums so that a corrupt page fails the read instead of returning wrong values.
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

Result = TypeVar("Result")


@dataclass(frozen=True)
class FileGroup:
    """Files in one date partition that share a schema (``layout``), which is None if they are unreadable.

    ``paths`` holds the partition directory if the group covers all of it, otherwise individual file paths.
    """

    day: date
    layout: StructType | None
    file_count: int
    row_count: int
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Scan:
    """The result of scanning date partitions: the rows read and the file groups found."""

    rows: DataFrame
    groups: tuple[FileGroup, ...] = ()

    @property
    def skipped_paths(self) -> tuple[str, ...]:
        """Paths of the unreadable files excluded from ``rows``."""
        return _unreadable_paths(self.groups)


def stored_days(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted partition dates, excluding emptied partitions."""
    return list(find_day_folders(spark, path))


def day_folder(path: str, day: date) -> str:
    """Return the partition path for a date."""
    return storage.join(path, f"{DAY_PREFIX}{day}")


def find_day_folders(
    spark: SparkSession, path: str, days: Days = ALL_DAYS
) -> dict[date, str]:
    """Map each date in ``days`` to its partition path, omitting missing and emptied partitions."""
    matches = (
        re.fullmatch(_DAY_FOLDER, name)
        for name in storage.list_children(spark, path, DAY_PREFIX)
    )
    partition_dates = (date.fromisoformat(match[1]) for match in matches if match)
    partition_paths = {
        day: day_folder(path, day) for day in partition_dates if day in days
    }
    return {
        day: directory
        for day, directory in partition_paths.items()
        if not _is_emptied(spark, directory)
    }


def _is_emptied(spark: SparkSession, partition_path: str) -> bool:
    """Check whether a partition is marked as emptied and holds at most its empty placeholder file."""
    has_marker = storage.exists(spark, storage.join(partition_path, EMPTIED_MARKER))
    return has_marker and len(storage.list_visible_children(spark, partition_path)) <= 1


def partition_date_from_path(path: Column | str) -> Column:
    """Extract the ``date=`` partition value from a file path."""
    # Without the anchor, the regex is retried at every character of a path that has no date partition.
    return F.regexp_extract(path, rf"\A.*/{_DAY_FOLDER}/", 1).try_cast("date")


def group_files(
    spark: SparkSession,
    partition_paths: Mapping[date, str],
    *,
    verify_pages: bool = False,
) -> tuple[FileGroup, ...]:
    """Group the files in each date partition by schema.

    Individual files are listed only for partitions with mixed schemas or corrupt files. Otherwise
    the result has one entry per partition, regardless of file count.
    """
    if not partition_paths:
        return ()
    metadata_df = inspect_files(
        spark, list(partition_paths.values()), verify_pages=verify_pages
    )
    day_window = Window.partitionBy("day")
    all_readable = F.count("problem").over(day_window) == 0
    is_uniform = all_readable & (
        F.min("layout").over(day_window) == F.max("layout").over(day_window)
    )
    summary_df = (
        metadata_df.withColumn("day", partition_date_from_path("path"))
        .withColumn("path", F.when(~is_uniform, F.col("path")))
        .groupBy("day", "layout")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.sort_array(F.collect_list("path")).alias("paths"),
        )
    )
    return tuple(
        FileGroup(
            day=row.day,
            layout=_parse_schema_json(row.layout),
            file_count=row.file_count,
            row_count=row.row_count or 0,
            paths=tuple(row.paths or [partition_paths[row.day]]),
        )
        for row in sorted(
            summary_df.collect(), key=lambda row: (row.day, row.layout or "")
        )
    )


def scan_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    days: Days = ALL_DAYS,
    **options: bool,
) -> Scan:
    """Read a table's partitions for ``days``, forwarding ``options`` to :func:`scan_folders`."""
    return scan_folders(
        spark, path, find_day_folders(spark, path, days), schema, **options
    )


def scan_folders(
    spark: SparkSession,
    path: str,
    partition_paths: Mapping[date, str],
    schema: StructType,
    *,
    keep_other_columns: bool = False,
    skip_unreadable: bool = False,
    verify_pages: bool = False,
) -> Scan:
    """Read date partitions of the table at ``path``, casting the stored types to ``schema``.

    Missing columns are filled with null. With ``keep_other_columns``, columns outside the schema
    are included, as strings if their types conflict across files. Unreadable files raise
    :class:`UnreadableFilesError` unless ``skip_unreadable`` is set.
    """
    groups = group_files(spark, partition_paths, verify_pages=verify_pages)
    unreadable_paths = _unreadable_paths(groups)
    if unreadable_paths and not skip_unreadable:
        raise UnreadableFilesError(
            f"{len(unreadable_paths)} unreadable files, such as {unreadable_paths[0]}"
        )
    readable_groups = _readable_groups(groups)
    if keep_other_columns:
        schema = _extend_schema(schema, (group.layout for group in readable_groups))
    result_df = create_empty_df(spark, schema)
    for plan in _plan_scans(readable_groups, schema):
        read_schema = build_schema(StructType(plan.fields), date=DATE)
        source_df = (
            spark.read.schema(read_schema)
            .options(basePath=path, **_READ_OPTIONS)
            .parquet(*plan.paths)
        )
        result_df = result_df.union(conform_to_schema(source_df, schema))
    return Scan(result_df, groups)


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    *,
    verify_pages: bool = False,
) -> Scan:
    """Read individual files and conform them to ``schema``, skipping and logging unreadable ones.

    ``date`` comes from the file's partition path, falling back to the row's own ``date`` column.
    """
    metadata_df = inspect_files(spark, paths, verify_pages=verify_pages).withColumn(
        "day", partition_date_from_path("path")
    )
    groups = tuple(
        FileGroup(
            file.day,
            _parse_schema_json(file.layout),
            1,
            file.row_count or 0,
            (file.path,),
        )
        for file in metadata_df.collect()
    )
    has_partitions = any(group.day for group in groups)
    date_col = (
        F.coalesce(partition_date_from_path("_metadata.file_path"), "date")
        if has_partitions
        else F.col("date")
    )
    result_df = create_empty_df(spark, schema)
    for plan in _plan_scans(_readable_groups(groups), schema):
        source_df = (
            spark.read.schema(StructType(plan.fields))
            .options(**_READ_OPTIONS)
            .parquet(*plan.paths)
        )
        result_df = result_df.union(
            conform_to_schema(source_df, schema).withColumn("date", date_col)
        )
    return Scan(result_df, groups)


def retry_with_page_verification(job: Callable[[bool], Result]) -> Result:
    """Run ``job`` with page verification off, retrying once with it on if Spark cannot decode a file.

    This avoids reading files twice when none are corrupt. The job must have no side effects on failure.
    """
    try:
        return job(False)
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    logger.warning(
        "A file could not be decoded, so the pages of all files are verified"
    )
    return job(True)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_fields = {original_name(column.name): column for column in df.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(original_name(target.name))
        if source is None:
            return F.lit(None).cast(target.dataType).alias(target.name)
        column = column_named(source.name)
        if (source.dataType, target.dataType) == (TEXT, DOUBLE):
            return to_number(column).alias(target.name)
        is_unchanged = (source.name, source.dataType) == (target.name, target.dataType)
        return (
            column if is_unchanged else column.cast(target.dataType).alias(target.name)
        )

    return df.select(*map(conform_column, schema))


@dataclass
class _ScanPlan:
    """Files that can be read in a single Parquet scan, and the union of their fields."""

    fields: list[StructField] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)

    def take(self, fields: Sequence[StructField], paths: Sequence[str]) -> bool:
        """Add the files unless their fields conflict with the plan's, and return whether they were added."""
        existing_fields = set(self.fields)
        merged_fields = self.fields + [
            column for column in fields if column not in existing_fields
        ]
        for normalize in (str.lower, original_name):
            if len({normalize(column.name) for column in merged_fields}) < len(
                merged_fields
            ):
                return False
        self.fields = merged_fields
        self.paths.extend(paths)
        return True


def _plan_scans(groups: Iterable[FileGroup], schema: StructType) -> list[_ScanPlan]:
    """Merge file groups into scans, starting a new scan only when a requested column conflicts."""
    requested_names = set(map(original_name, schema.names))
    plans: list[_ScanPlan] = []
    for group in groups:
        fields = [
            column
            for column in group.layout
            if original_name(column.name) in requested_names
        ]
        if not any(plan.take(fields, group.paths) for plan in plans):
            plans.append(_ScanPlan(fields, list(group.paths)))
    return plans


def _extend_schema(
    schema: StructType, file_schemas: Iterable[StructType]
) -> StructType:
    declared_names = set(map(original_name, schema.names))
    extra_types: dict[str, DataType] = {}
    for column in (column for file_schema in file_schemas for column in file_schema):
        name = original_name(column.name)
        if (
            name not in declared_names
            and extra_types.setdefault(name, column.dataType) != column.dataType
        ):
            extra_types[name] = TEXT
    stored_names = resolve_name_collisions(extra_types, taken=schema.names)
    return build_schema(
        schema,
        **{stored_names[name]: extra_types[name] for name in sorted(extra_types)},
    )


def _unreadable_paths(groups: Iterable[FileGroup]) -> tuple[str, ...]:
    return tuple(
        path for group in groups if group.layout is None for path in group.paths
    )


def _readable_groups(groups: Sequence[FileGroup]) -> list[FileGroup]:
    for skipped_path in _unreadable_paths(groups):
        logger.warning("Skipping unreadable file %s", skipped_path)
    return [group for group in groups if group.layout is not None]


def _parse_schema_json(schema_json: str | None) -> StructType | None:
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None
