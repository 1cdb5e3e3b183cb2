"""Small synthetic input tables covering the edge cases that the schemas allow.

The data is skewed: one entity has a third of the readings. Timestamps fall on or just off a coarse
grid, so ties and exact hour, day and tolerance boundaries occur frequently.
"""

import json
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake.sources.tables import INPUT_TABLES
from tests.support import parse_utc, reading

MALFORMED_VALUES = [
    None,
    "",
    " ",
    "unavailable",
    "nan",
    "-inf",
    "1e999",
    "12,5",
    "230.1 V",
    "1d",
    "0x1p3",
    "\t5",
]
NAMES = [None, "", "Lamp", "lamp", "Lámpara", "灯", "Desk 2"]

# Maps each device class to its units and typical values.
SENSORS = {
    "power": (
        ["W", "W", "W", "kW"],
        ["0", "5", "5.0", "49.9", "50", " 60 ", "1.2e3", "-300"],
    ),
    "voltage": (["V"], ["230", "230", "230", "231", "207", "206.9", "253.1", "0"]),
    "current": (["A", "mA"], ["0", ".5", "2.", "+800"]),
    "energy": (["kWh", "Wh"], ["0", "1.5", "2.25", "7", "1000"]),
    "temperature": (["°C"], ["-3", "11.5", "20", "27"]),
}
DEVICES = ["a_lamp", "a_desk", "b_solar", "b_lamp_2", "Ä_fan"]


def _generate_timestamp(rng, first="2024-02-25", days=14):
    base_time = parse_utc(first) + timedelta(
        days=rng.randrange(days), hours=rng.choice([0, 0, 11])
    )
    offset = timedelta(minutes=10 * rng.randrange(-15, 15))
    return (
        base_time
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 1_000_000]))
    )


def generate_edge_case_readings(rng, min_rows, **date_range):
    rows = []
    while len(rows) < min_rows:
        device_class = rng.choice(list(SENSORS))
        entity_id = f"{rng.choice(DEVICES)}_{device_class}"
        if rng.random() < 1 / 3:
            device_class = "power"
            entity_id = "main_feed_power"
        units, values = SENSORS[device_class]
        is_stuck_sensor = entity_id == "a_desk_voltage"
        row = reading(
            _generate_timestamp(rng, **date_range),
            (
                "229"
                if is_stuck_sensor
                else rng.choice(MALFORMED_VALUES if rng.random() < 0.1 else values)
            ),
            rng.choices([entity_id, None, "", "plain"], [40, 1, 1, 1])[0],
            rng.choices([rng.choice(units), None, "", "km/h", "007"], [40, 1, 1, 1, 1])[
                0
            ],
            rng.choices(
                [device_class, None, "", device_class.title(), f"{device_class} "],
                [40, 1, 1, 1, 1],
            )[0],
            domain=rng.choice(["sensor", None]),
            friendly_name_str=rng.choices([entity_id, rng.choice(NAMES)], [60, 1])[0],
            latitude=rng.choice([None, "-0.5", "40.4", "91", "north"]),
            longitude=rng.choice([None, "-180", " 3.7"]),
        )
        rows.extend([row] * rng.choice([1, 1, 1, 1, 2]))
    return rows


def _generate_legacy_readings(rng):
    return [
        row
        | {"value": rng.choice([None, float("nan"), -230.1, 2.0]), "friendly_name": 2.0}
        for row in generate_edge_case_readings(rng, 150, first="2024-02-23", days=3)
    ]


def _generate_refetched_readings(rng, bronze_rows):
    refetched_rows = [
        row | {"value": rng.choice([row["value"], "9", None])}
        for row in bronze_rows[:150]
    ]
    overlapping_rows = [row for row in refetched_rows if row["date"].day in (29, 3)]
    null_time_rows = [reading(None, "3"), reading(None, "4", unit="Hz")]
    rows = (
        overlapping_rows * 2
        + generate_edge_case_readings(rng, 60, first="2024-03-11", days=1)
        + null_time_rows
    )
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _generate_series(rng):
    columns = [
        rng.choice(["time"] * 6 + ["_time", "timestamp", "when"]),
        "entity_id",
        "value",
    ]
    extra_columns = [
        "device_class_str",
        "value",
        "fw.build",
        "Señal (dBm)",
        "table",
        "date",
        "measurement",
    ]
    columns += rng.sample(extra_columns, 3)
    edge_case_times = [
        None,
        "",
        "soon",
        1709600000,
        "2024-02-30T00:00:00Z",
        "2024-03-05T01:00:00+02:00",
    ]

    def generate_row():
        valid_time = (
            f"{_generate_timestamp(rng, '2024-03-08', 2):%Y-%m-%dT%H:%M:%S.%f}999Z"
        )
        time = rng.choices([valid_time, rng.choice(edge_case_times)], [9, 1])[0]
        field_values = rng.choices(
            ["power", "power", 7, 7.5, None, True, ["a"], {"b": 1}, " 3"], k=5
        )
        cells = [
            time,
            rng.choice(["a_lamp_power", "main_feed_power", None]),
            *field_values,
        ]
        return cells[: rng.choice([6, 6, 6, 7, 2, 0])]

    return {
        "name": rng.choice(["W", "W", "V", None]),
        "tags": rng.choice([None, {}, {"phase": "L1"}, {"phase": None, "n": 2}]),
        "columns": columns,
        "values": [generate_row() for _ in range(rng.choice([0, 3, 12]))],
    }


def _generate_response_body(rng, payload, extra_invalid_bodies):
    body = json.dumps(payload)
    invalid_bodies = [
        None,
        "",
        body[: len(body) // 2],
        "<html>502</html>",
        "[]",
        f"{body} x",
        *extra_invalid_bodies,
    ]
    return rng.choices([body, rng.choice(invalid_bodies)], [3, 1])[0]


def _generate_series_responses(rng):
    invalid_bodies = ['{"error":"timeout"}', '{"error":null}', '{"series":null}', "{}"]
    return [
        {
            "response_id": response_id,
            "fetched_at": parse_utc("2024-03-08")
            + timedelta(hours=rng.randrange(0, 120, 5)),
            "site": rng.choice(["a", "b"]),
            "body": _generate_response_body(
                rng,
                {"series": [_generate_series(rng) for _ in range(3)]},
                invalid_bodies,
            ),
        }
        for response_id in range(50)
    ]


def _generate_price_bar(rng, day_start):
    def generate_amount():
        edge_case_values = [
            None,
            0,
            -1,
            "",
            "abc",
            " 12.5 ",
            "NaN",
            "-Infinity",
            True,
            [1],
            "1d",
        ]
        return rng.choices(
            [rng.randrange(95, 105) + 0.25, rng.choice(edge_case_values)], [15, 1]
        )[0]

    epoch_seconds = int(day_start.timestamp())
    edge_case_times = [
        epoch_seconds + 60.9,
        f" {epoch_seconds} ",
        f"{epoch_seconds}.5",
        None,
        True,
        10**15,
    ]
    ohlcv_fields = ("close", "high", "low", "open", "volumefrom", "volumeto")
    return {
        "time": rng.choices([epoch_seconds, rng.choice(edge_case_times)], [9, 1])[0],
        "conversionType": rng.choice(["direct", "", None, 3]),
    } | {name: generate_amount() for name in ohlcv_fields}


def _generate_price_responses(rng):
    invalid_bodies = [
        '{"Response":"Error","Message":" limit ","Data":{"Data":[{"time":1,"close":1}]}}',
        '{"Data":{"Data":null}}',
        '{"Data":{"Data":"oops"}}',
        '{"Data":[]}',
        '{"Data":{}}',
        '{"data":{"Data":[{"time":1}]}}',
    ]
    rows = []
    for response_id in range(150):
        fetch_day = parse_utc("2024-01-20") + timedelta(days=rng.randrange(55))
        bars = [
            _generate_price_bar(rng, fetch_day - timedelta(days=days_ago))
            for days_ago in (6, 5, 4, 3, 2, 1, 0, 1)
        ]
        bars += rng.choice([[], [], [], [None, 5]])
        rows.append(
            {
                "response_id": response_id,
                "fetched_at": fetch_day + timedelta(hours=rng.choice([1, 13])),
                "fsym": rng.choice(["BTC", "BTC", "btc"]),
                "tsym": "USD",
                "body": _generate_response_body(
                    rng, {"Data": {"Data": bars}}, invalid_bodies
                ),
            }
        )
    return rows


def _generate_run_requests(rng):
    dates = [
        None,
        "",
        " 2024-02-27 ",
        "2024-03-04",
        "2024-02-30",
        "4/3/2024",
        "0001-01-01",
    ]
    lookbacks = [
        None,
        "",
        " 10m ",
        "0h",
        "2w",
        "1000ms",
        "1.5h",
        "5H",
        "3000w",
        "9" * 30 + "s",
    ]
    return [
        {
            "run_id": run_id,
            "requested_at": _generate_timestamp(rng),
            "job": rng.choice(["bronze", "silver", "bronze", "silver", "Silver"]),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
            "lookback": rng.choice(lookbacks),
        }
        for run_id in range(80)
    ]


def write_tables(output_dir, records_by_table):
    """Write every input table as Parquet. Tables missing from ``records_by_table`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(
            records_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir, seed=7):
    rng = Random(seed)
    bronze_rows = generate_edge_case_readings(rng, 4000)
    records_by_table = {
        "sensor_bronze": bronze_rows,
        "sensor_legacy": _generate_legacy_readings(rng),
        "sensor_refetch": _generate_refetched_readings(rng, bronze_rows),
        "series_responses": _generate_series_responses(rng),
        "price_responses": _generate_price_responses(rng),
        "run_requests": _generate_run_requests(rng),
    }
    write_tables(output_dir, records_by_table)
