"""Builders for small test DataFrames. Tests set the relevant columns, and the rest use defaults.

All people, addresses and card tokens here are synthetic test data.
"""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelworks.sources.schemas import COLUMNS, EXPORTED_TABLES, ddl

NOON = datetime(2024, 3, 30, 12)

DEFAULTS = {
    "country": "Aland",
    "lon": 10.0,
    "lat": 50.0,
    "first_language": "Alish",
    "film_id": "film",
    "title": "A film",
    "release_year": 2000,
    "origin_country": "Aland",
    "description": "text",
    "duration": 120,
    "is_exclusive": False,
    "is_preview": False,
    "rating": 5.0,
    "director_id": "director",
    "genres": ["drama"],
    "file_id": "file",
    "size_mb": 1000,
    "container_id": "box",
    "video_codec": "vc",
    "video_quality": 3,
    "resolution": "1080p",
    "audio_codec": "ac",
    "audio_quality": 3,
    "audio_languages": ["Alish"],
    "user_id": "user",
    "first_name": "First",
    "last_name": "Last",
    "email": "user@example.org",
    "default_card_id": "card",
    "card_id": "card",
    "expiry_year": 2030,
    "expiry_month": 6,
    "paid_on": date(2024, 1, 1),
    "amount": Decimal("12.50"),
    "plan_name": "halo",
    "score": 5.0,
    "upvotes": 1,
    "downvotes": 0,
    "device_id": "device",
    "ip": "192.0.2.1",
    "server_id": "edge",
} | dict.fromkeys(
    ["conn_ts", "view_ts", "logged_at", "event_ts", "received_at", "requested_at"], NOON
)


def minutes_after_noon(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after noon on the run date."""
    return NOON + timedelta(minutes=minutes)


def server(server_id: str = "edge", total: int = 1000, free: int = 500) -> dict:
    """Build one element of a country's ``servers`` array."""
    return {
        "server_id": server_id,
        "max_capacity": total,
        "total_bandwidth": total,
        "free_bandwidth": free,
    }


def cast(*actor_ids: str) -> list[dict]:
    """Build a film's ``actors`` array."""
    return [
        {"actor_id": actor_id, "first_name": "First", "last_name": "Last"}
        for actor_id in actor_ids
    ]


def make_award_wins(*awards: str, prefix: str = "win") -> list[dict]:
    """Build a film's ``wins`` array with one element per award."""
    return [
        {
            "win_id": f"{prefix}{i}",
            "won_on": date(2020, 1, 1),
            "award": award,
            "category": "film",
        }
        for i, award in enumerate(awards)
    ]


def table(name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame for an exported table or feed, using defaults for omitted columns."""
    return SparkSession.active().createDataFrame(
        _create_arrow_table(name, rows), _parse_schema(ddl(name))
    )


def create_df(schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    columns = _parse_schema(schema)
    records = [dict(zip(columns.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(columns)), columns
    )


class SampleExport:
    """A test export directory whose tables are populated by appending Parquet files."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._n_files = 0
        for name in COLUMNS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *rows: dict) -> None:
        """Append the rows to a table as a new Parquet file."""
        self.add_arrow(name, _create_arrow_table(name, rows))

    def complete(self) -> None:
        """Write an empty file for every exported table, because loading requires each table's schema."""
        for name in EXPORTED_TABLES:
            self.add(name)

    def add_arrow(self, name: str, arrow_table: pa.Table) -> None:
        """Write a Parquet file. Streams read files in mtime order, so each mtime is offset by one more second."""
        self._n_files += 1
        path = Path(self.path, f"{name}.parquet", f"part-{self._n_files}.parquet")
        pq.write_table(arrow_table, path)
        os.utime(path, (path.stat().st_mtime + self._n_files,) * 2)


@cache
def _parse_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def _create_arrow_table(name: str, rows: tuple[dict, ...]) -> pa.Table:
    columns = COLUMNS[name]
    defaults = {
        column: []
        for column, data_type in columns.items()
        if data_type.startswith("array")
    } | DEFAULTS
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(_parse_schema(ddl(name)))
    )
