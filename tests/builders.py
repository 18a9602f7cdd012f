"""Test data builders with sensible defaults for fields that a test does not specify."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklens import schemas

MONDAY = datetime(2025, 4, 7, tzinfo=UTC)

CAPTURE_SCHEMAS = {
    "station_snapshots": schemas.CAPTURED_HISTORY_SCHEMA,
    "station_state": schemas.CAPTURED_STATE_SCHEMA,
    "station_readings": schemas.READINGS_SCHEMA,
    "station_messages": StructType(
        [
            schemas.MESSAGES_SCHEMA[name]
            for name in ["msg_offset", "msg_key", "msg_value", "received_at"]
        ]
    ),
    "feed_pages": schemas.PAGES_SCHEMA,
    "cycle_runs": schemas.CYCLE_RUNS_SCHEMA,
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from MONDAY (midnight UTC)."""
    return MONDAY + timedelta(minutes=minutes, **timedelta_kwargs)


def make_snapshot(
    code: str | None, time: datetime | None, bikes: int = 5, **fields
) -> dict:
    """Build a snapshot row, defaulting to an operational station with 20 docks."""
    capacity = fields.get("capacity", 20)
    return {
        "station_code": code,
        "station_name": f"Station {code}",
        "bikes_available": bikes,
        "mechanical_bikes": bikes,
        "electric_bikes": 0,
        "docks_available": max((capacity or 0) - bikes, 0),
        "capacity": capacity,
        "is_installed": True,
        "is_renting": True,
        "is_returning": True,
        "latitude": 44.0,
        "longitude": 1.0,
        "last_reported": time,
        "collected_at": time,
        **fields,
    }


def stored(row: dict, **fields) -> dict:
    """Convert a snapshot to a history row, with inserted_at defaulting to collected_at."""
    return {"snapshot_id": 0, "inserted_at": row["collected_at"], **row, **fields}


def make_reading(arrival_no: int, row: dict, **fields) -> dict:
    return {
        "arrival_no": arrival_no,
        "received_at": row["collected_at"] or MONDAY,
        **row,
        **fields,
    }


def encode(fields: dict) -> bytes:
    return json.dumps(fields, ensure_ascii=False, default=datetime.isoformat).encode()


def make_message(offset: int, value: dict | bytes | None, **fields) -> dict:
    is_dict = isinstance(value, dict)
    return {
        "msg_offset": offset,
        "msg_index": 0,
        "msg_partition": 0,
        "msg_key": str(value.get("station_code")).encode() if is_dict else None,
        "msg_value": encode(value) if is_dict else value,
        "received_at": MONDAY,
        **fields,
    }


def record(code: str | None, bikes=5, **overrides) -> dict:
    """Build a raw station API record."""
    return {
        "stationcode": code,
        "name": f"Station {code}",
        "numbikesavailable": bikes,
        "mechanical": 3,
        "ebike": 2,
        "numdocksavailable": 15,
        "capacity": 20,
        **dict.fromkeys(schemas.FLAG_FIELDS, "OUI"),
        "coordonnees_geo": {"lon": 1.5, "lat": 44.25},
        "duedate": "2025-04-07T01:59:00+02:00",
        **overrides,
    }


def page(
    page_id: int, body: list | str | None, time: datetime = MONDAY, offset: int = 0
) -> dict:
    text = json.dumps({"results": body}) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "collected_at": time,
        "page_offset": offset,
        "body": text,
    }


def arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, map(stored, rows), schemas.CAPTURED_HISTORY_SCHEMA)


def make_message_batch(
    spark: SparkSession, payloads: Iterable, first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame with one message per payload, at consecutive offsets."""
    indexed_payloads = enumerate(payloads, first_offset)
    return frame(
        spark,
        [make_message(offset, value) for offset, value in indexed_payloads],
        schemas.MESSAGES_SCHEMA,
    )


def write_stream_file(
    source_dir: Path, rows: Iterable[dict], schema: StructType
) -> None:
    """Add a Parquet file to a streaming source, with an mtime one second after the previous file."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.glob("*.parquet")))
    temp_path = source_dir / f".{file_index}"
    pq.write_table(arrow(rows, schema), temp_path)
    os.utime(temp_path, (MONDAY.timestamp() + file_index,) * 2)
    temp_path.rename(source_dir / f"{file_index}.parquet")


def write_capture(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a capture as Parquet and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in CAPTURE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
