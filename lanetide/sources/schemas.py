"""Schema definitions for input and output CSV files."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition: DataFrame column name, CSV header name, SQL type and whether a value is required."""

    name: str
    heading: str
    data_type: str
    required: bool = False


@dataclass(frozen=True)
class CsvLayout:
    """The ordered fields of a CSV file."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        return ",".join(field.heading for field in self.fields)

    @property
    def file_schema(self) -> str:
        return ", ".join(
            f"`{field.heading}` {field.data_type}" for field in self.fields
        )

    @property
    def table_schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def without(self, name: str) -> CsvLayout:
        return CsvLayout(tuple(field for field in self.fields if field.name != name))


_ID = Field("row_id", "Index", "bigint", required=True)
_CELL = Field("geohash", "geohash", "string", required=True)
_TIMESTAMP = Field("ts", "timestamp", "timestamp_ntz", required=True)

OBSERVATIONS = CsvLayout(
    (
        _ID,
        _CELL,
        Field("day", "day", "int", required=True),
        Field("clock", "timestamp", "string", required=True),
        Field("demand", "demand", "double", required=True),
        Field("road_type", "RoadType", "string"),
        Field("lanes", "NumberofLanes", "int"),
        Field("large_vehicles", "LargeVehicles", "string"),
        Field("landmarks", "Landmarks", "string"),
        Field("temperature", "Temperature", "double"),
        Field("weather", "Weather", "string"),
    )
)
REQUESTS = OBSERVATIONS.without("demand")

HOURLY_COUNTS = CsvLayout(
    (
        _ID,
        _CELL,
        _TIMESTAMP,
        Field("demand", "demand", "bigint", required=True),
        Field("weather", "weather", "string"),
        Field("temperature", "temperature", "double"),
        Field("road_type", "road_type", "string"),
        Field("num_lanes", "num_lanes", "int"),
    )
)
HOURLY_REQUESTS = HOURLY_COUNTS.without("demand")

TEMPLATE = CsvLayout((_ID, _CELL, _TIMESTAMP, Field("demand", "demand", "double")))
FILLED_TEMPLATE = TEMPLATE.without("row_id")
SUBMISSION = CsvLayout((_ID, Field("demand", "demand", "double")))

LANDMARKS = CsvLayout(
    (
        Field("landmark_order", "landmark_order", "bigint", required=True),
        Field("landmark_name", "landmark_name", "string", required=True),
        Field("lat", "lat", "double", required=True),
        Field("lon", "lon", "double", required=True),
        Field("landmark_type", "landmark_type", "string", required=True),
    )
)
