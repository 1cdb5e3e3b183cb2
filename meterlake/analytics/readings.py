"""Parse raw bronze strings into clean numeric readings.

A sample is a row with an entity id and a finite numeric value. Overlapping fetches and corrections
can produce several samples per timestamp; these are deduplicated to one reading, the maximum value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite_number


@dataclass(frozen=True)
class Quantity:
    """A device class, its output column and the factors that convert each unit to the base unit."""

    device_class: str
    column: str
    units: Mapping[str, Fraction | int]

    def matches(self) -> Column:
        """Return whether a bronze row measures this quantity in a supported unit."""
        matches_class = F.col("device_class_str") == self.device_class
        return matches_class & F.col("measurement").isin(*self.units)

    def in_base_unit(self) -> Column:
        """Convert a matching sample's value to the base unit."""
        value = F.col("value").try_cast("double")
        conversions = (
            F.when(
                F.col("measurement") == unit,
                value * factor.numerator / factor.denominator,
            )
            for unit, factor in self.units.items()
        )
        return F.coalesce(*conversions)


POWER = Quantity("power", "watts", {"W": 1, "kW": 1000})
ENERGY = Quantity("energy", "counter_kwh", {"kWh": 1, "Wh": Fraction(1, 1000)})
VOLTAGE = Quantity("voltage", "volts", {"V": 1})
CURRENT = Quantity("current", "amps", {"A": 1, "mA": Fraction(1, 1000)})
TEMPERATURE = Quantity("temperature", "celsius", {"°C": 1})


def is_valid_sample() -> Column:
    """Return whether a bronze row has an entity id and a finite numeric value."""
    return F.col("entity_id").isNotNull() & is_finite_number(F.col("value"))


def extract_samples(bronze: DataFrame, quantity: Quantity) -> DataFrame:
    """Return the entity id, timestamp and base-unit value of every sample of a quantity."""
    value = quantity.in_base_unit().alias(quantity.column)
    return bronze.where(quantity.matches() & is_valid_sample()).select(
        "entity_id", "timestamp", value
    )


def extract_numeric_samples(bronze: DataFrame) -> DataFrame:
    """Return the entity id, unit, timestamp and unconverted value of every sample that has a unit."""
    samples = bronze.where(F.col("measurement").isNotNull() & is_valid_sample())
    value = F.col("value").try_cast("double").alias("value")
    return samples.select("entity_id", "measurement", "timestamp", value)


def one_per_instant(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by taking the maximum of the last column, grouped by all other columns."""
    *key_cols, value_col = samples.columns
    return samples.groupBy(*key_cols).agg(F.max(value_col).alias(value_col))


def extract_readings(bronze: DataFrame, quantity: Quantity) -> DataFrame:
    """Return one base-unit reading of a quantity per entity and timestamp."""
    return one_per_instant(extract_samples(bronze, quantity))
