"""Fixed schemas of the eight raw racing datasets.

Every delivery of the feed is read with these schemas, never inferred, so a
mistyped field becomes NULL instead of changing the table's shape.  Ids are
BIGINT because the feed numbers rows with gaps and no upper bound.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_F = T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DRIVER_NAME = _struct(("forename", _S), ("surname", _S))

# Column layout of each dataset as the feed sends it (without the delivery date).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "circuits": _struct(
        ("circuitId", _L), ("circuitRef", _S), ("name", _S), ("location", _S),
        ("country", _S), ("lat", _D), ("lng", _D), ("alt", _D), ("url", _S),
    ),
    "races": _struct(
        ("raceId", _L), ("year", _I), ("round", _I), ("circuitId", _L), ("name", _S),
        ("date", T.DateType()), ("time", _S), ("url", _S),
    ),
    "constructors": _struct(
        ("constructorId", _L), ("constructorRef", _S), ("name", _S),
        ("nationality", _S), ("url", _S),
    ),
    "drivers": _struct(
        ("driverId", _L), ("driverRef", _S), ("number", _I), ("code", _S),
        ("name", DRIVER_NAME), ("dob", T.DateType()), ("nationality", _S), ("url", _S),
    ),
    "results": _struct(
        ("resultId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L),
        ("number", _I), ("grid", _I), ("position", _I), ("positionText", _S),
        ("positionOrder", _I), ("points", _F), ("laps", _I), ("time", _S),
        ("milliseconds", _I), ("fastestLap", _I), ("rank", _I), ("fastestLapTime", _S),
        ("fastestLapSpeed", _F), ("statusId", _I),
    ),
    "pit_stops": _struct(
        ("raceId", _L), ("driverId", _L), ("stop", _I), ("lap", _I), ("time", _S),
        ("duration", _S), ("milliseconds", _I),
    ),
    "lap_times": _struct(
        ("raceId", _L), ("driverId", _L), ("lap", _I), ("position", _I), ("time", _S),
        ("milliseconds", _I),
    ),
    "qualifying": _struct(
        ("qualifyId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L),
        ("number", _I), ("position", _I), ("q1", _S), ("q2", _S), ("q3", _S),
    ),
}

DATASETS: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def line_schema(dataset: str) -> T.StructType:
    """Source schema plus the ``file_date`` stamp each stored line carries."""
    return T.StructType(SOURCE_SCHEMAS[dataset].fields + [T.StructField("file_date", _S, True)])
