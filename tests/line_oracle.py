"""Brute-force restatement of the ride-point line rules with Python's json module.

Used only by the tests, on small tables, as an independent check of the
Spark validation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

KEYS = ("ride_id", "point_idx", "latitude", "longitude", "timestamp",
        "meter_reading", "meter_increment", "ride_status", "passenger_count")
INT_KEYS = ("point_idx", "passenger_count")
NUM_KEYS = ("latitude", "longitude", "meter_reading", "meter_increment")
STR_KEYS = ("ride_id", "ride_status", "timestamp")

_TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:?[0-9]{2})?"
)


def parse_time(text):
    """(micros, local_text) or None."""
    if not isinstance(text, str):
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = (m.group(7) or "").ljust(9, "0")[:6]
    off = m.group(8) or ""
    try:
        day = dt.date(y, mo, d)
    except ValueError:
        return None
    if h > 23 or mi > 59 or s > 59:
        return None
    off_s = 0
    off_text = ""
    if off == "Z":
        off_text = "+00:00"
    elif off:
        digits = off[1:].replace(":", "")
        oh, om = int(digits[:2]), int(digits[2:])
        if om > 59 or oh > 23:
            return None
        off_s = (-1 if off[0] == "-" else 1) * (oh * 3600 + om * 60)
        off_text = f"{off[0]}{digits[:2]}:{digits[2:]}"
    days = (day - dt.date(1970, 1, 1)).days
    micros = (days * 86400 + h * 3600 + mi * 60 + s - off_s) * 1_000_000 + int(frac)
    local = f"{text[:10]}T{text[11:19]}" + ("" if frac == "000000" else "." + frac) + off_text
    return micros, local


def _reject_constant(name):
    raise ValueError(name)


def check(value: str):
    """(reason or None, point dict or None)."""
    if value is None or value.strip(" \t\r\n") == "":
        return "blank", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in KEYS):
        return "missing_key", None
    if any(k not in KEYS for k in obj):
        return "extra_key", None
    for k in INT_KEYS:
        v = obj[k]
        if v is not None and not (type(v) is int and -2**63 <= v < 2**63):
            return "bad_type", None
    for k in NUM_KEYS:
        v = obj[k]
        if v is not None and not (type(v) in (int, float)):
            return "bad_type", None
    for k in STR_KEYS:
        v = obj[k]
        if v is not None and not isinstance(v, str):
            return "bad_type", None
    parsed = parse_time(obj["timestamp"])
    if parsed is None:
        return "bad_timestamp", None
    point = {k: obj[k] for k in KEYS}
    for k in NUM_KEYS:
        if point[k] is not None:
            point[k] = float(point[k])
    point["event_micros"], point["local_text"] = parsed
    return None, point
