"""Column expressions for entity IDs, device classes and column name quoting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import ELECTRICAL_CLASSES


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def site_of(entity_id: Column | str) -> Column:
    """Extract the site ID before the first underscore: ``h00012`` from ``h00012_hall_lamps_power``."""
    return F.substring_index(entity_id, "_", 1)


def device_of(entity_id: Column) -> Column:
    """Extract the device ID before the last underscore: ``h00012_hall_lamps`` from ``h00012_hall_lamps_power``."""
    suffix = F.substring_index(entity_id, "_", -1)
    device_id = F.left(entity_id, F.length(entity_id) - F.length(suffix) - 1)
    return F.when(entity_id.contains("_"), device_id).otherwise(entity_id)


def is_electrical(device_class: Column | str = "device_class_str") -> Column:
    """Check whether the device class exactly matches one of ``ELECTRICAL_CLASSES``."""
    column = F.col(device_class) if isinstance(device_class, str) else device_class
    return column.isin(*ELECTRICAL_CLASSES)


def tidy_class(device_class: Column | str) -> Column:
    """Normalize a device class by trimming spaces and lowercasing ASCII letters."""
    return F.translate(
        F.trim(device_class), string.ascii_uppercase, string.ascii_lowercase
    )
