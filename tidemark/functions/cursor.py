"""Version time and delete-flag expressions.

A landed cursor may arrive typed (a timestamp), as epoch milliseconds (a
number, or text of digits only) or as text ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction and either a space or ``T`` between date and time.  Any
other text is unreadable and yields NULL, which keeps the row out of history.
All results are ``TIMESTAMP_NTZ``: epoch values are read as UTC wall clock, so
no expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# End of an open version range.
OPEN_END = "9999-12-31 00:00:00"


def open_end() -> Column:
    """The open end of a version range as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{OPEN_END}'")

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch milliseconds of the first and last moment that a timestamp can hold: years 1 to 9999.
MIN_EPOCH_MS, MAX_EPOCH_MS = -62135596800000, 253402300799999
_DIGITS = r"^[0-9]+$"
_TEXT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Text values read as a set delete flag (after trimming, case ignored).
TRUE_FLAGS = ("true", "t", "1", "yes", "y")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds (a LONG) to UTC wall-clock ``TIMESTAMP_NTZ``; out of range gives NULL."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS),
                  F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH)))


def parse_text_cursor(c) -> Column:
    """Text cursor to ``TIMESTAMP_NTZ``: digits are epoch ms, else the fixed text layout."""
    c = _col(c)
    return (F.when(c.rlike(_DIGITS), epoch_millis_to_ntz(c.try_cast("bigint")))
            .when(c.rlike(_TEXT_TS),
                  F.regexp_replace(c, "T", " ").try_cast(T.TimestampNTZType())))


def ntz_epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` wall clock, with fraction.

    Computed from the date and time fields, so the result does not depend on
    the session time zone (a cast to an instant would shift across daylight
    saving changes).
    """
    c = _col(c)
    whole = (F.unix_date(F.to_date(c)).cast("double") * 86400.0
             + F.hour(c).cast("double") * 3600.0 + F.minute(c).cast("double") * 60.0)
    return whole + F.date_part(F.lit("SECOND"), c).cast("double")


def ntz_epoch_micros(c) -> Column:
    """Exact microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` wall clock (a LONG)."""
    c = _col(c)
    whole = (F.unix_date(F.to_date(c)).cast("long") * 86400
             + F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60)
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def version_time(df: DataFrame, cursor: str) -> Column:
    """Version time of each row from the cursor column, dispatching on its type."""
    dtype = df.schema[cursor].dataType
    c = F.col(cursor)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        # A zoned instant: keep the wall clock in UTC, independent of the session zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))
    if isinstance(dtype, T.DateType):
        return c.cast(T.TimestampNTZType())
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return epoch_millis_to_ntz(c.cast("bigint"))
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return epoch_millis_to_ntz(F.floor(c).cast("bigint"))
    if isinstance(dtype, T.StringType):
        return parse_text_cursor(c)
    raise TypeError(f"cursor column {cursor!r} has unsupported type {dtype.simpleString()}")


def soft_delete_flag(df: DataFrame, column: str | None = "is_deleted") -> Column:
    """Boolean tombstone flag; NULL, unknown text or a missing column mean not deleted."""
    if column is None or column not in df.columns:
        return F.lit(False)
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.lower(F.trim(c)).isin(*TRUE_FLAGS), F.lit(False))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c != 0, F.lit(False))
    raise TypeError(f"delete flag column {column!r} has unsupported type {dtype.simpleString()}")
