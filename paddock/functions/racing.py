"""Column expressions for racing data, all built from Spark's own functions.

They run inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap and session times are minutes, a colon, two-digit seconds, a dot and
# three-digit milliseconds, e.g. 1:23.456.
LAP_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})\z"
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RACE_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def race_timestamp(date: Column, time: Column) -> Column:
    """Race start as a timestamp; NULL (never an error) for a missing or junk time."""
    valid = time.rlike(RACE_TIME_PATTERN)
    text = F.concat(date.cast("string"), F.lit(" "), time)
    return F.when(valid, F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT)))


def position_points(position: Column, base: int = 11) -> Column:
    """Era-neutral score of a finishing position: ``base - position``."""
    return F.lit(base) - position


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` text, NULL when it has another form or too many digits."""
    minutes, seconds, millis = (F.regexp_extract(text, LAP_TIME_PATTERN, i).try_cast("long")
                                for i in (1, 2, 3))
    return F.try_add(F.try_multiply(minutes, F.lit(60_000)), seconds * 1000 + millis)


def truncate_to_int(value: Column) -> Column:
    """Cuts a number toward zero to an INT, as an implicit write cast does."""
    return F.when(value.isNotNull(), value.cast("double").cast("int"))
