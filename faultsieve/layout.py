"""Layout of a wide sensor table, parsed from its header: the sensor columns and their stations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

# Production line, station, then a numbered reading (f) or timestamp (d).
SENSOR_NAME_PATTERN = re.compile(r"l[0-9]+_s[0-9]+_[fd][0-9]+")


@dataclass(frozen=True)
class Station:
    """A station and its columns, in header order."""

    name: str
    number: int
    columns: tuple[str, ...]

    @property
    def line(self) -> str:
        return self.name.partition("_")[0]


@dataclass(frozen=True)
class SensorLayout:
    """The sensor columns of a wide table in header order, excluding ``id`` and ``response``."""

    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("the table has no sensor columns")
        malformed = [
            name for name in self.columns if not SENSOR_NAME_PATTERN.fullmatch(name)
        ]
        if malformed:
            raise ValueError(
                f"not sensor column names (l<line>_s<station>_<f or d><number>): {malformed}"
            )
        duplicates = [
            name for name, count in Counter(self.columns).items() if count > 1
        ]
        if duplicates:
            raise ValueError(f"repeated sensor columns: {duplicates}")

    @classmethod
    def from_header(cls, header: Iterable[str]) -> SensorLayout:
        names = (name.lower() for name in header)
        return cls(tuple(name for name in names if name not in ("id", "response")))

    @classmethod
    def of(cls, wide_df: DataFrame) -> SensorLayout:
        return cls.from_header(wide_df.columns)

    @property
    def width(self) -> int:
        return len(self.columns)

    @cached_property
    def stations(self) -> tuple[Station, ...]:
        """Stations sorted by name length and then by name, so that ``l1_s9`` comes before ``l1_s10``."""
        columns_by_station: dict[str, list[str]] = {}
        for column in self.columns:
            columns_by_station.setdefault(get_station_name(column), []).append(column)
        names = sorted(columns_by_station, key=lambda name: (len(name), name))
        return tuple(
            Station(name, number, tuple(columns_by_station[name]))
            for number, name in enumerate(names)
        )

    @property
    def station_names(self) -> list[str]:
        return [station.name for station in self.stations]

    def schema(self, labelled: bool) -> StructType:
        """Build the explicit schema for a wide table with this layout."""
        sensor_fields = [StructField(name, DoubleType()) for name in self.columns]
        label_fields = [StructField("response", IntegerType())] if labelled else []
        return StructType(
            [StructField("id", LongType()), *sensor_fields, *label_fields]
        )

    def require_same(self, other: SensorLayout) -> None:
        """Raise ``ValueError`` if the layouts differ, since feature indexes would refer to different columns."""
        if other == self:
            return
        missing = sorted(set(self.columns) - set(other.columns))
        extra = sorted(set(other.columns) - set(self.columns))
        difference = (
            f"missing {missing}, unexpected {extra}"
            if missing or extra
            else "the order has changed"
        )
        raise ValueError(
            f"sensor columns differ from the training layout: {difference}"
        )


def get_station_name(column: str) -> str:
    return column.rpartition("_")[0]
