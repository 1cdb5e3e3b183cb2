"""Schema definitions for the raw inputs and the data lake layers."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Merge ``base_schemas``, then ``field_types``. A repeated field keeps its first position and last type."""
    merged = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | field_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# Device classes that identify electrical readings (exact match).
ELECTRICAL_CLASSES = ("voltage", "power", "energy", "current")

# Composite key of a reading in bronze.
READING_KEY = ("date", "timestamp", "entity_id", "measurement")

# Sort order of the key columns. Clustering readings by entity gives the best compression.
READING_ORDER = ("date", "entity_id", "timestamp", "measurement")

# The twelve bronze columns retained in silver.
READINGS_SCHEMA = build_schema(
    timestamp=TIMESTAMP,
    device_class_str=TEXT,
    domain=TEXT,
    entity_id=TEXT,
    friendly_name_str=TEXT,
    friendly_name=TEXT,
    state_class_str=TEXT,
    value=TEXT,
    measurement=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    date=DATE,
)
ELECTRICITY_SILVER_SCHEMA = build_schema(READINGS_SCHEMA, value=DOUBLE)

SENSOR_BRONZE_SCHEMA = build_schema(
    READINGS_SCHEMA, state=TEXT, icon_str=TEXT, forecast_str=TEXT
)
SENSOR_REFETCH_SCHEMA = build_schema(SENSOR_BRONZE_SCHEMA, row_id=LONG)
SENSOR_LEGACY_SCHEMA = build_schema(
    timestamp=TIMESTAMP,
    device_class_str=TEXT,
    domain=TEXT,
    entity_id=TEXT,
    friendly_name_str=TEXT,
    friendly_name=DOUBLE,
    value=DOUBLE,
    measurement=TEXT,
    state=TEXT,
    date=DATE,
)

SERIES_RESPONSES_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, site=TEXT, body=TEXT
)
PRICE_RESPONSES_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, fsym=TEXT, tsym=TEXT, body=TEXT
)
RUN_REQUESTS_SCHEMA = build_schema(
    run_id=LONG,
    requested_at=TIMESTAMP,
    job=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    lookback=TEXT,
)

# The nine fields of a daily OHLCV bar, plus its UTC date partition column.
PRICE_BRONZE_SCHEMA = build_schema(
    time=LONG,
    close=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    open=DOUBLE,
    volumefrom=DOUBLE,
    volumeto=DOUBLE,
    conversionType=TEXT,
    conversionSymbol=TEXT,
    fecha=DATE,
)
PRICE_SILVER_SCHEMA = build_schema(
    fecha=DATE, precio_cierre=DOUBLE, maximo=DOUBLE, minimo=DOUBLE, volumen_btc=DOUBLE
)
ALL_PAIRS_SILVER_SCHEMA = build_schema(
    fsym=TEXT,
    tsym=TEXT,
    fecha=DATE,
    precio_cierre=DOUBLE,
    maximo=DOUBLE,
    minimo=DOUBLE,
    volumen=DOUBLE,
    response_id=LONG,
    fetched_at=TIMESTAMP,
)
