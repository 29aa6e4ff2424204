"""Small test datasets. All trips, locations, bases and malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.operators.frames import create_small_df
from tripflow.schemas import (
    AMOUNT_TYPE,
    FHV,
    FHVHV,
    GREEN,
    JSON_RIDE_SCHEMA,
    SERVICES,
    TIMESTAMP_TYPE,
    YELLOW,
    Service,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(12, 2),
}

TABLES = {
    **{
        service.table: {**service.columns, "file_month": "date"}
        for service in (GREEN, YELLOW, FHV)
    },
    FHVHV.table: FHVHV.columns,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "trip_files": schemas.TRIP_FILES_SCHEMA,
    "trip_file_lines": schemas.TRIP_FILE_LINES_SCHEMA,
    "ride_messages": schemas.MESSAGE_SCHEMA,
    "ride_json_messages": schemas.MESSAGE_SCHEMA,
}

ZONES = [
    dict(zip(schemas.ZONE_LOOKUP_SCHEMA, values))
    for values in [
        (1, "North", "Ossery Fields", "Boro Zone"),
        (2, "South", "Ossery Fields", "Outer Boro/Boro Ferry"),
        (3, "North", 'Old "Mill", East ', "Yellow Zone"),
        (4, "Île", None, "boro zone"),
        (5, "Unknown", "NA", "N/A"),
        (6, None, "", None),
        (7, "South", "ossery fields", "Airports"),
    ]
]
UNKNOWN_LOCATION_ID = 99
JANUARY = date(2019, 1, 1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    service: Service,
    pickup: str | None = "2019-01-15 08:00:00",
    minutes: float | None = 10,
    **overrides,
) -> dict:
    """Build a trip record for the service from defaults and ``overrides``. Amounts may be passed as strings."""
    start = at(pickup) if pickup else None
    end = start + timedelta(minutes=minutes) if start and minutes is not None else None
    defaults_by_type = {"bigint": 1, "int": 1, "string": "B1", AMOUNT_TYPE: "1.50"}
    row = {
        name: defaults_by_type.get(sql_type)
        for name, sql_type in service.columns.items()
    }
    row |= {
        service.pickup: start,
        service.dropoff: end,
        "dolocationid": 2,
        "file_month": JANUARY,
        **overrides,
    }
    amount_cols = [
        name
        for name, sql_type in service.columns.items()
        if sql_type == AMOUNT_TYPE and row[name] is not None
    ]
    return row | {name: Decimal(row[name]) for name in amount_cols}


def make_table_df(
    spark: SparkSession, table: str | Service, rows: Iterable[dict]
) -> DataFrame:
    schema = TABLES[table if isinstance(table, str) else table.table]
    return create_small_df(
        spark, ([row.get(name) for name in schema] for row in rows), schema
    )


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(directory: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet dataset to ``directory`` and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def to_csv_line(row: dict, columns: Iterable[str]) -> str:
    fields = (
        "" if row.get(name.lower()) is None else str(row[name.lower()])
        for name in columns
    )
    return ",".join(
        '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
        for text in fields
    )


def write_monthly_file(
    directory: str,
    service: Service,
    month: str,
    lines: Iterable[dict | str],
    columns=None,
    ending=".csv.gz",
    newline="\n",
) -> Path:
    """Write a monthly CSV file. Each line is either a trip record, serialised in header order, or literal text."""
    columns = list(columns or service.columns)
    csv_lines = [
        ",".join(columns),
        *(
            line if isinstance(line, str) else to_csv_line(line, columns)
            for line in lines
        ),
    ]
    content = "".join(text + newline for text in csv_lines).encode()
    path = Path(directory) / f"{service.table}_{month}{ending}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if ending.endswith(".gz") else content)
    return path


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each data file under ``directory``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory.removeprefix("file:")).rglob("part-*")
    }


def make_message(
    offset: int,
    value: str | bytes | None,
    arrival: str = "2019-01-15 09:00:00",
    topic="rides_green",
) -> dict:
    encoded = value.encode() if isinstance(value, str) else value
    return {
        "topic": topic,
        "msg_offset": offset,
        "msg_key": b"0",
        "msg_value": encoded,
        "msg_time": at(arrival),
    }


# Timestamps near midnight, at range boundaries, in a DST gap, and with extreme clock skew.
EDGE_CASE_TIMESTAMPS = [
    "2019-01-01 00:00:00",
    "2019-01-15 00:00:00",
    "2019-01-15 23:59:59",
    "2019-03-01 00:00:00",
    "2019-03-10 01:55:00",
    "2019-03-10 02:30:00",
    "2019-03-31 00:00:00",
    "2019-03-31 00:00:01",
    "2019-11-03 01:30:00",
    "2020-01-01 00:00:00",
    "2020-02-29 23:50:00",
    "2021-06-15 23:50:00",
    "2021-06-25 12:00:00",
    "1969-12-31 23:57:00",
    "2088-07-01 05:00:00",
]
EDGE_CASE_VALUES = {
    "bigint": [1, 1, 2, 2, 3, 4, 5, 6, 7, UNKNOWN_LOCATION_ID, 0, None],
    "int": [1, 1, 1, 2, 3, 0, 7, -1, None],
    "string": [
        "B1",
        "b1",
        " B1 ",
        "B2",
        "B3",
        "é4",
        "É4",
        'a,"b"\\',
        "NA",
        "#",
        " ",
        "",
        None,
    ],
    AMOUNT_TYPE: [
        "0",
        "0.50",
        "2.50",
        "10",
        "10",
        "-10",
        "52.35",
        "9999999999.99",
        None,
    ],
}
MALFORMED_NUMBERS = [
    " 1",
    "1.00",
    "1e2",
    "1.",
    "-",
    "٣",
    "1.005",
    "99999999999",
    "9" * 20,
]
MALFORMED_NUMBERS += ["2019-02-30 00:00:00", "2019-01-15"]


def _make_edge_case_trips(
    service: Service, count: int, rng: random.Random
) -> list[dict]:
    rows = []
    for _ in range(count):
        values = {
            name: rng.choice(EDGE_CASE_VALUES[sql_type])
            for name, sql_type in service.columns.items()
            if sql_type != TIMESTAMP_TYPE
        }
        pickup = rng.choice([*EDGE_CASE_TIMESTAMPS, None])
        minutes = rng.choice([10, 10, 35, 0, -5, 24 * 60, 24 * 60 + 1, None])
        month = rng.choice(
            [JANUARY, date(2019, 12, 1), date(2020, 1, 1), date(2020, 2, 1)]
        )
        rows.append(make_trip(service, pickup, minutes, file_month=month, **values))
    redelivered = [row | {"file_month": date(2020, 2, 1)} for row in rows[:10]]
    refunds = [
        row | {"total_amount": -row["total_amount"]}
        for row in rows[5:20]
        if row.get("total_amount")
    ]
    return rows + rows[:10] + redelivered + refunds


def _make_edge_case_lines(
    service: Service, columns: list[str], rng: random.Random
) -> list[str]:
    rows = _make_edge_case_trips(service, 12, rng)
    lines = [to_csv_line(row, columns) for row in rows]
    bad_value_lines = [
        to_csv_line(rows[0] | {rng.choice(columns).lower(): text}, columns)
        for text in MALFORMED_NUMBERS
    ]
    all_quoted = ",".join('""' for _ in columns)
    malformed_lines = [
        lines[0][:20],
        lines[1] + lines[2],
        f'"{lines[3]}',
        f'x"y{all_quoted[2:]}',
        '"x",' * 5000,
        "\0," * 3,
    ]
    return [
        *lines,
        *bad_value_lines,
        all_quoted,
        *malformed_lines,
        "",
        "   ",
        ",".join(columns),
    ]


def _make_edge_case_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    file_specs = [(FHVHV, date(2021, 6, 1), list(FHVHV.columns), "", ".csv")]
    for service in (GREEN, YELLOW, FHV):
        columns = list(service.columns)
        file_specs += [
            (service, JANUARY, [name.title() for name in columns], "\r", ".csv.gz"),
            (service, date(2019, 7, 1), columns[:0:-1], "", ".csv"),
            (
                service,
                date(2020, 1, 1),
                [*columns, "note", "PULocationID"],
                "",
                ".csv.gz",
            ),
            (service, date(2020, 2, 1), columns, "", ".csv.gz"),
        ]
    files, lines = [], []
    for file_id, (service, month, columns, line_end, extension) in enumerate(
        file_specs
    ):
        values = (
            file_id,
            f"delivery {file_id}{extension}",
            service.name,
            month,
            ",".join(columns) + line_end,
        )
        files.append(dict(zip(schemas.TRIP_FILES_SCHEMA, values)))
        for text in (
            []
            if month == date(2020, 2, 1)
            else _make_edge_case_lines(service, columns, rng)
        ):
            lines.append(
                {
                    "line_id": -3 * len(lines),
                    "file_id": file_id,
                    "line_text": text + line_end,
                }
            )
    files.append(
        dict(
            zip(
                schemas.TRIP_FILES_SCHEMA,
                (50, "bikes.csv", "bike", JANUARY, 'Dock,"a,b"'),
            )
        )
    )
    lines += [
        {"line_id": 1, "file_id": 50, "line_text": "1,"},
        {"line_id": 2, "file_id": 51, "line_text": "lost"},
    ]
    return files, lines


def _make_edge_case_messages(as_json: bool, rng: random.Random) -> list[dict]:
    payloads = [
        None,
        "",
        "null",
        "{}",
        "[{}]",
        '{"vendor_id": "1"',
        '{"vendor_id": "1"} x',
        "1, 2",
    ]
    messages = [
        make_message(-1 - offset, payload) for offset, payload in enumerate(payloads)
    ]
    for offset, row in enumerate(_make_edge_case_trips(YELLOW, 120, rng)):
        if row[YELLOW.pickup] and offset % 2:
            row = row | {
                YELLOW.pickup: row[YELLOW.pickup]
                + timedelta(seconds=rng.choice([300, 301, 600]))
            }
        arrival = (row[YELLOW.pickup] or at("2019-01-15")) + timedelta(
            seconds=rng.choice([0, 7200, 7200.001, -0.5])
        )
        # Taximeter timestamps can predate the Unix epoch, but broker timestamps cannot.
        arrival = max(arrival, at("1970-01-02"))
        fields = dict(zip(JSON_RIDE_SCHEMA, (row[name] for name in YELLOW.columns)))
        if offset % 3 == 1:
            fields[rng.choice(list(fields))] = rng.choice(MALFORMED_NUMBERS)
        if as_json:
            timestamps = {
                name: [fields[name]]
                for name, sql_type in JSON_RIDE_SCHEMA.items()
                if sql_type == TIMESTAMP_TYPE
            }
            payload = json.dumps(
                fields | timestamps | {"payment_type": str(fields["payment_type"])},
                default=str,
            )
        else:
            parts = (
                fields.get(name, row["pulocationid"])
                for name in schemas.DELIMITED_RIDE_SCHEMA
            )
            payload = ", ".join("" if part is None else str(part) for part in parts)
        topic = rng.choice(["rides_green", "rides_green", "rides_fhv", "other"])
        messages += [
            make_message(2 * offset + i, payload, str(arrival), topic)
            for i in range(1 + (offset % 7 == 0))
        ]
    return messages


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables from a small pool of extreme values so nulls, ties, duplicates and boundary cases are common."""
    rng = random.Random(7)
    files, lines = _make_edge_case_files(rng)
    return {
        **{
            service.table: _make_edge_case_trips(service, 300, rng)
            for service in SERVICES.values()
        },
        "zone_lookup": ZONES,
        "trip_files": files,
        "trip_file_lines": lines,
        "ride_messages": _make_edge_case_messages(False, rng),
        "ride_json_messages": _make_edge_case_messages(True, rng),
    }
