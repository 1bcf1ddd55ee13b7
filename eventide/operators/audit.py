"""Audit of assigned event times and windows.

Inspecting what a job assigned to each element (its event time and window)
is the quickest way to find a pipeline that forgot to set times, set them in
the wrong unit, or placed elements in the global window. These expressions
flag such values against an expected range, by default the calendar year
2023 (2023-01-01T00:00:00Z to 2023-12-31T00:00:00Z, both bounds accepted),
and render the plausible ones.

Times are microseconds since the epoch. Unassigned times and the global
window carry extreme sentinel values, which fall outside any sensible range
and are therefore reported as suspicious.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timestamps import micros_to_timestamp, utc_clock_text, utc_text


def _micros(value: _dt.datetime) -> int:
    return int(value.replace(tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000


# Default audit range: midnight 2023-01-01 to midnight 2023-12-31, in UTC.
DEFAULT_MIN_MICROS = _micros(_dt.datetime(2023, 1, 1))
DEFAULT_MAX_MICROS = _micros(_dt.datetime(2023, 12, 31))

# Sentinels used for elements without a time and for the global window.
UNASSIGNED_MICROS = -9223372036854775000
GLOBAL_WINDOW_END_MICROS = 9223371950454775000


def _bounds(min_micros: int | None, max_micros: int | None) -> tuple[Column, Column]:
    lo = DEFAULT_MIN_MICROS if min_micros is None else int(min_micros)
    hi = DEFAULT_MAX_MICROS if max_micros is None else int(max_micros)
    if lo > hi:
        raise ValueError("audit range is empty: min is after max")
    return F.lit(lo), F.lit(hi)


def audit_instant(
    micros: Column, min_micros: int | None = None, max_micros: int | None = None
) -> dict[str, Column]:
    """Findings for one event time: ``missing``, ``suspicious``, ``rfc3339``, ``utc_time``.

    Suspicious means missing, or before ``min``, or after ``max``; the bounds
    themselves pass. The renderings are NULL for suspicious times.
    """
    lo, hi = _bounds(min_micros, max_micros)
    missing = micros.isNull()
    suspicious = missing | (micros < lo) | (micros > hi)
    plausible = ~suspicious
    return {
        "missing": missing,
        "suspicious": suspicious,
        "rfc3339": F.when(plausible, utc_text(micros)),
        "utc_time": F.when(plausible, micros_to_timestamp(micros)),
    }


def audit_window(
    start: Column,
    end: Column,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> dict[str, Column]:
    """Findings for one window ``[start, end)`` in microseconds.

    ``missing``: either bound is NULL. ``suspicious``: missing, start before
    ``min`` or end after ``max``. ``last_instant_micros`` is ``end - 1``.
    ``start_time``, ``end_time`` and ``last_instant_time`` are timestamps,
    each only when that value lies strictly between the bounds.
    """
    lo, hi = _bounds(min_micros, max_micros)
    missing = start.isNull() | end.isNull()
    suspicious = missing | (start < lo) | (end > hi)
    last = F.when(~missing, F.try_subtract(end, F.lit(1)))

    def inside(value: Column) -> Column:
        return F.when((value > lo) & (value < hi), micros_to_timestamp(value))

    return {
        "missing": missing,
        "suspicious": suspicious,
        "last_instant_micros": last,
        "start_time": inside(start),
        "end_time": inside(end),
        "last_instant_time": inside(last),
    }


def _word(flag: Column, yes: str, no: str) -> Column:
    return F.when(flag, F.lit(yes)).otherwise(F.lit(no))


def _utc_clock(micros: Column) -> Column:
    return utc_clock_text(micros)


def element_kind(element: Column) -> Column:
    """Kind of a tapped element from its JSON text: a point, a keyed point, or a keyed group."""
    # Possessive repeats keep the matcher's stack flat however long the key is.
    keyed = r'^\s*\[\s*("(?:[^"\\]++|\\.)*+"|null)\s*,\s*'
    return (
        F.when(element.rlike(r"^\s*\{"), F.lit("point object"))
        .when(element.rlike(keyed + r"\["), F.lit("key and list of points"))
        .when(element.rlike(keyed + r"\{"), F.lit("key and point"))
        .otherwise(F.lit("other JSON text"))
    )


def _line(label: str, value: Column) -> Column:
    # concat_ws skips NULL parts, so an absent value leaves no line.
    return F.concat(F.lit(label), value.cast("string"))


def audit_report(
    element: Column,
    stage: Column,
    event_micros: Column,
    window_start_micros: Column,
    window_end_micros: Column,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> Column:
    """One readable report: the element, its stage and kind, and all time and window findings."""
    t = audit_instant(event_micros, min_micros, max_micros)
    w = audit_window(window_start_micros, window_end_micros, min_micros, max_micros)
    w_missing = w["missing"]
    time_lines = F.when(
        t["missing"],
        F.lit("timestamp: no timestamp found\ntimestamp suspicious: yes"),
    ).otherwise(
        F.concat_ws(
            "\n",
            _line("timestamp micros: ", event_micros),
            F.lit("timestamp missing: no"),
            _word(
                t["suspicious"],
                "timestamp suspicious: yes (outside the expected range; was it assigned?)",
                "timestamp suspicious: no",
            ),
            _line("timestamp rfc3339: ", t["rfc3339"]),
            _line("timestamp utc time: ", _utc_clock(F.when(~t["suspicious"], event_micros))),
        )
    )
    window_lines = F.concat_ws(
        "\n",
        _line("window start micros: ", window_start_micros),
        _line("window end micros: ", window_end_micros),
        F.when(w_missing, F.lit("window: no window found")),
        _word(w_missing, "window missing: yes", "window missing: no"),
        _word(
            w["suspicious"],
            "window suspicious: yes (outside the expected range; was it assigned?)",
            "window suspicious: no",
        ),
        _line("window last instant micros: ", w["last_instant_micros"]),
        _line("window start utc time: ", _utc_clock(F.when(w["start_time"].isNotNull(), window_start_micros))),
        _line("window end utc time: ", _utc_clock(F.when(w["end_time"].isNotNull(), window_end_micros))),
        _line(
            "window last instant utc time: ",
            _utc_clock(F.when(w["last_instant_time"].isNotNull(), w["last_instant_micros"])),
        ),
    )
    return F.concat_ws(
        "\n",
        F.lit("#### element ####"),
        F.concat(F.lit("element: "), element),
        F.concat(F.lit("stage: "), stage),
        F.concat(F.lit("kind: "), element_kind(element)),
        F.lit("#### timestamp ####"),
        time_lines,
        F.lit("#### window ####"),
        window_lines,
        F.lit("#### end ####"),
    )
