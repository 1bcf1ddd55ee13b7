"""Timestamp text handling as built-in Column expressions.

Point times arrive as ISO 8601 text that carries its own UTC offset. The
session summary needs both the instant (to order and split points) and the
original wall clock with its offset (to report it back unchanged), so the
text is parsed once into integer microseconds since the epoch plus a
normalised local rendering. Everything here is a JVM-side expression, so it
stays inside whole-stage code generation and never reaches a Python worker.

Accepted text: ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS``, an optional
fraction of 1 to 9 digits (truncated to microseconds), and an optional offset
``Z``, ``+HH:MM``/``-HH:MM`` or ``+HHMM``/``-HHMM``. Text without an offset is
read as UTC. The calendar date must exist, the clock must be in range
(hours to 23, no leap second), as must the offset (up to 23:59). Anything else is
invalid and parses to NULL.

Rendering never depends on the session time zone: UTC text is assembled from
integer arithmetic on the microseconds (a date from the day number and the
clock from the remainder), never through zone conversions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of a valid point time (date, separator, time, fraction, offset).
# ``\z`` anchors at the true end of input; ``$`` would also accept a final
# line terminator.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?\z"
)

MICROS_PER_SECOND = 1_000_000

# Fallback instant for unreadable payload times: 1979-02-04T00:00:00 UTC.
FALLBACK_TIME = _dt.datetime(1979, 2, 4, 0, 0, 0, tzinfo=_dt.timezone.utc)
FALLBACK_MICROS = int(FALLBACK_TIME.timestamp()) * MICROS_PER_SECOND
FALLBACK_TEXT = "1979-02-04T00:00:00"


def _is_sign(ch: Column) -> Column:
    return (ch == "+") | (ch == "-")


def point_offset(text: Column) -> Column:
    """The UTC offset at the end of point-time text: ``Z``, ``+HH:MM``, ``+HHMM`` or nothing."""
    length = F.length(text)
    return (
        F.when(F.substring(text, -1, 1) == "Z", F.lit("Z"))
        .when((length >= 25) & _is_sign(F.substring(text, -6, 1)), F.substring(text, -6, 6))
        .when((length >= 24) & _is_sign(F.substring(text, -5, 1)), F.substring(text, -5, 5))
        .otherwise(F.lit(""))
    )


def point_micros(text: Column, offset: Column | None = None) -> Column:
    """The instant of point-time text, NULL if it is invalid; ``offset`` is its :func:`point_offset`.

    One regular expression checks the shape. Spark's own string-to-timestamp cast checks the
    calendar date and the clock, read as UTC; the offset is then subtracted,
    since the cast itself refuses offsets beyond 18 hours.
    """
    offset = point_offset(text) if offset is None else offset
    shaped = F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))
    wall_clock = F.concat(F.substring(text, F.lit(1), F.length(text) - F.length(offset)), F.lit("Z"))
    ahead = F.when(
        F.length(offset) > 1,
        F.concat(F.substring(offset, 1, 1), F.lit("1")).cast("long")
        * (F.substring(offset, 2, 2).cast("long") * 60 + F.substring(offset, -2, 2).cast("long")),
    ).otherwise(F.lit(0))
    return F.when(
        shaped, F.unix_micros(wall_clock.try_cast("timestamp")) - ahead * (60 * MICROS_PER_SECOND)
    )


def point_local_text(text: Column, offset: Column) -> Column:
    """Valid point-time text in one form: the wall clock at its own offset, then that offset."""
    # Padding also cuts the fraction to microseconds.
    digits = F.rpad(F.substring(text, F.lit(21), F.length(text) - F.length(offset) - 20), 6, "0")
    offset_text = (
        F.when(offset == "", F.lit(""))
        .when(offset == "Z", F.lit("+00:00"))
        .otherwise(F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, -2, 2)))
    )
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.when(digits == "000000", F.lit("")).otherwise(F.concat(F.lit("."), digits)),
        offset_text,
    )


def with_point_time(
    df: DataFrame,
    text_col: str = "timestamp",
    micros_col: str = "event_micros",
    local_col: str = "local_text",
    valid_col: str = "time_ok",
) -> DataFrame:
    """Add ``micros_col`` (instant, microseconds), ``local_col`` and ``valid_col`` from ``text_col``.

    ``micros_col`` and ``local_col`` are NULL for NULL or invalid text.
    ``local_col`` is the wall clock at the text's own offset,
    ``yyyy-MM-ddTHH:mm:ss.ffffff`` with ``.000000`` dropped, then the offset
    as ``+HH:MM`` (``Z`` becomes ``+00:00``; no offset gives no suffix).
    ``valid_col`` is true exactly when the text is valid.

    The offset and the instant are found once a row: they leave through a one-row generator, so
    that neither the columns that use them nor filters on them repeat the parse.
    """
    keep = [F.col(c) for c in df.columns if c not in (micros_col, local_col, valid_col)]
    text, offset, micros = F.col(text_col), F.col("_offset"), F.col("_micros")
    found = df.select(*keep, point_offset(text).alias("_offset"))
    found = found.select(*keep, F.inline(F.array(F.struct(offset, point_micros(text, offset).alias("_micros")))))
    return found.select(
        *keep,
        micros.alias(micros_col),
        F.when(micros.isNotNull(), point_local_text(text, offset)).alias(local_col),
        micros.isNotNull().alias(valid_col),
    )


MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division by a positive constant, in integers."""
    return ((value - F.pmod(value, F.lit(divisor))) / divisor).cast("long")


def _pad(value: Column, width: int) -> Column:
    """Digits with leading zeros up to ``width``; longer numbers stay whole."""
    digits = value.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def utc_date(micros: Column) -> Column:
    """UTC calendar date of an instant (integer arithmetic, no session time zone)."""
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def _utc_render(micros: Column, separator: str, drop_zero_fraction: bool) -> Column:
    day = utc_date(micros)
    clock = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = _floor_div(clock, 3600 * MICROS_PER_SECOND)
    minutes = F.pmod(_floor_div(clock, 60 * MICROS_PER_SECOND), F.lit(60))
    seconds = F.pmod(_floor_div(clock, MICROS_PER_SECOND), F.lit(60))
    fraction = F.pmod(clock, F.lit(MICROS_PER_SECOND))
    fraction_text = F.concat(F.lit("."), _pad(fraction, 6))
    if drop_zero_fraction:
        fraction_text = F.when(fraction == 0, F.lit("")).otherwise(fraction_text)
    return F.concat(
        _pad(F.year(day), 4), F.lit("-"), _pad(F.month(day), 2), F.lit("-"), _pad(F.dayofmonth(day), 2),
        F.lit(separator),
        _pad(hours, 2), F.lit(":"), _pad(minutes, 2), F.lit(":"), _pad(seconds, 2),
        fraction_text,
    )


def micros_to_ntz(micros: Column) -> Column:
    """Microseconds since the epoch as a ``timestamp_ntz`` holding the UTC wall clock."""
    day = utc_date(micros)
    clock = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = (F.pmod(clock, F.lit(60 * MICROS_PER_SECOND)).cast("decimal(18,0)") / MICROS_PER_SECOND)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        _floor_div(clock, 3600 * MICROS_PER_SECOND).cast("int"),
        F.pmod(_floor_div(clock, 60 * MICROS_PER_SECOND), F.lit(60)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch as a ``timestamp`` (an instant)."""
    return F.timestamp_micros(micros)


def utc_text(micros: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, ``.000000`` dropped."""
    return F.concat(_utc_render(micros, "T", drop_zero_fraction=True), F.lit("Z"))


def utc_clock_text(micros: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.ffffff``, the UTC wall clock."""
    return _utc_render(micros, " ", drop_zero_fraction=False)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` wall clock read as UTC."""
    seconds = F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)")
    instant = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC")
    )
    return F.unix_micros(instant)
