"""Declared model of the racing tables.

Every table is described once here: its columns and Spark types in load
order, the columns that must hold a value, its key, its text limits and the
references it makes to other tables.  Loading, integrity checks, profiling
and the reports all read these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()

# Default text limit of every string column, and the one narrower column.
TEXT_LIMIT = 255


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    key: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.required) for c, t in self.columns]
        )

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def limit_of(self, column: str) -> int:
        return self.text_limits.get(column, TEXT_LIMIT)

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _spec(name, columns, required, key, text_limits=None) -> TableSpec:
    return TableSpec(name, tuple(columns), tuple(required), tuple(key), text_limits or {})


TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec(
            "circuits",
            [("id", LONG), ("circuit_ref", STRING), ("name", STRING), ("location", STRING),
             ("country", STRING), ("lat", DOUBLE), ("lng", DOUBLE), ("alt", DOUBLE), ("url", STRING)],
            ["id", "circuit_ref", "name", "url"],
            ["id"],
        ),
        _spec(
            "constructors",
            [("id", LONG), ("constructor_ref", STRING), ("name", STRING), ("nationality", STRING),
             ("url", STRING)],
            ["id", "constructor_ref", "name", "url"],
            ["id"],
        ),
        _spec(
            "finish_status",
            [("status_id", LONG), ("status", STRING)],
            ["status_id", "status"],
            ["status_id"],
        ),
        _spec(
            "races",
            [("id", LONG), ("year", INT), ("round", INT), ("circuit_id", LONG), ("name", STRING),
             ("date", TIMESTAMP), ("time", STRING), ("url", STRING)],
            ["id", "year", "round", "circuit_id", "name", "date"],
            ["id"],
        ),
        _spec(
            "drivers",
            [("id", LONG), ("driver_ref", STRING), ("number", DOUBLE), ("code", STRING),
             ("forename", STRING), ("surname", STRING), ("dob", TIMESTAMP),
             ("nationality", STRING), ("url", STRING)],
            ["id", "driver_ref", "forename", "surname"],
            ["id"],
            {"code": 3},
        ),
        _spec(
            "results",
            [("id", LONG), ("race_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
             ("number", DOUBLE), ("grid", INT), ("position", DOUBLE), ("position_text", STRING),
             ("position_order", INT), ("points", DOUBLE), ("laps", INT), ("time", STRING),
             ("miliseconds", DOUBLE), ("fastest_lap", DOUBLE), ("rank", DOUBLE),
             ("fastest_lap_time", STRING), ("fastest_lap_speed", STRING), ("status_id", LONG)],
            ["id", "race_id", "driver_id", "constructor_id", "grid", "position_text",
             "position_order", "points", "laps", "status_id"],
            ["id"],
        ),
        _spec(
            "qualifying",
            [("id", LONG), ("race_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
             ("number", INT), ("position", DOUBLE), ("q1", STRING), ("q2", STRING), ("q3", STRING)],
            ["id", "race_id", "driver_id", "constructor_id", "number"],
            ["id"],
        ),
        _spec(
            "lap_times",
            [("race_id", LONG), ("driver_id", LONG), ("lap", INT), ("position", DOUBLE),
             ("time", STRING), ("miliseconds", INT)],
            ["race_id", "driver_id", "lap"],
            ["race_id", "driver_id", "lap"],
        ),
        _spec(
            "pit_stops",
            [("race_id", LONG), ("driver_id", LONG), ("stop", INT), ("lap", DOUBLE),
             ("time", STRING), ("duration", STRING), ("miliseconds", INT)],
            ["race_id", "driver_id", "stop"],
            ["race_id", "driver_id", "stop"],
        ),
        _spec(
            "driver_standings",
            [("id", LONG), ("race_id", LONG), ("driver_id", LONG), ("points", DOUBLE),
             ("position", INT), ("position_text", STRING), ("wins", INT)],
            ["id", "race_id", "driver_id", "points", "wins"],
            ["id"],
        ),
        _spec(
            "constructor_standings",
            [("id", LONG), ("race_id", LONG), ("constructor_id", LONG), ("points", DOUBLE),
             ("position", INT), ("position_text", STRING), ("wins", INT)],
            ["id", "race_id", "constructor_id", "points", "wins"],
            ["id"],
        ),
        _spec(
            "constructor_results",
            [("id", LONG), ("race_id", LONG), ("constructor_id", LONG), ("points", DOUBLE),
             ("status", STRING)],
            ["id", "race_id", "constructor_id"],
            ["id"],
        ),
        _spec(
            "seasons",
            [("year", INT), ("url", STRING)],
            ["year", "url"],
            ["year"],
        ),
    ]
}

# Source files that are named otherwise than their table.
FILE_TABLES = {"status": "finish_status"}

# The twelve tables a source archive normally carries (seasons is optional).
SOURCE_TABLES: list[str] = sorted(n for n in TABLES if n != "seasons")


@dataclass(frozen=True)
class Edge:
    child: str
    column: str
    parent: str
    parent_column: str = "id"


# The declared references.  results.status_id and
# constructor_results.constructor_id are natural references that the model
# does not declare, so they are not enforced.
EDGES: list[Edge] = [
    Edge("races", "circuit_id", "circuits"),
    Edge("constructor_results", "race_id", "races"),
    Edge("constructor_standings", "race_id", "races"),
    Edge("constructor_standings", "constructor_id", "constructors"),
    Edge("driver_standings", "race_id", "races"),
    Edge("driver_standings", "driver_id", "drivers"),
    Edge("lap_times", "race_id", "races"),
    Edge("lap_times", "driver_id", "drivers"),
    Edge("pit_stops", "race_id", "races"),
    Edge("pit_stops", "driver_id", "drivers"),
    Edge("qualifying", "race_id", "races"),
    Edge("qualifying", "driver_id", "drivers"),
    Edge("qualifying", "constructor_id", "constructors"),
    Edge("results", "race_id", "races"),
    Edge("results", "driver_id", "drivers"),
    Edge("results", "constructor_id", "constructors"),
]
