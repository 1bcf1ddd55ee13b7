"""Strict validation of ride-point JSON lines, as built-in Column expressions.

A line is valid when it is exactly one strict JSON object (double quotes, no
``NaN``/``Infinity``, no byte-order mark, only JSON white space around it)
whose key set is exactly the nine ride-point fields, with JSON integers or
null in the integer fields, numbers or null in the float fields, strings or
null in the text fields, and a timestamp string that parses (see
:mod:`eventide.functions.timestamps`). A key given twice counts with its last
value.

Parsing uses Spark's VARIANT parser, which is strict JSON but accepts text
after the first value. Exactly one value is enforced by parsing the line
twice, wrapped as ``[line]`` and as ``{"k": line}``: trailing text then has
to start with ``]`` or ``,`` for the first wrap and with ``}`` or ``,`` for
the second, and a ``,`` would add a second array element. So both parses
succeed, with one element, only when nothing follows the value.

The first failing rule gives the reason, in this order: ``blank``,
``malformed_json``, ``not_object``, ``missing_key``, ``extra_key``,
``bad_type``, ``bad_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The ride-point record: field names and types, in record order.
POINT_FIELDS = (
    ("ride_id", "string"),
    ("point_idx", "bigint"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "string"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "bigint"),
)
POINT_KEYS = tuple(name for name, _ in POINT_FIELDS)

# Rejection reasons, in the order they are tested.
REASONS = (
    "blank",
    "malformed_json",
    "not_object",
    "missing_key",
    "extra_key",
    "bad_type",
    "bad_timestamp",
)

# Spark conf that makes the JSON parser keep the last of repeated keys
# instead of rejecting the line. It is read when an expression is analysed.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_JSON_BLANK = r"^[ \t\r\n]*\z"


def _value_kind_ok(kind: Column, sql_type: str) -> Column:
    if sql_type == "bigint":
        return kind.isin("BIGINT", "VOID")
    if sql_type == "double":
        return kind.isin("BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL")
    return kind.isin("STRING", "VOID")


def parse_stage(value: Column) -> list[Column]:
    """First stage: blank test and the two strict parses (``_blank``, ``_array``, ``_member_ok``)."""
    return [
        (value.isNull() | value.rlike(_JSON_BLANK)).alias("_blank"),
        F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).alias("_array"),
        F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull().alias("_member_ok"),
    ]


def field_stage() -> list[Column]:
    """Second stage: exactly one value (``_single``) and its key/value map (``_fields``)."""
    arr = F.col("_array")
    return [
        F.col("_blank"),
        (
            arr.isNotNull()
            & F.try_variant_get(arr, "$[1]", "variant").isNull()
            & F.col("_member_ok")
        ).alias("_single"),
        F.try_variant_get(arr, "$[0]", "map<string,variant>").alias("_fields"),
    ]


def value_stage() -> list[Column]:
    """Third stage: key check, value kinds, typed values and the timestamp text."""
    fields = F.col("_fields")
    required = F.array(*[F.lit(k) for k in POINT_KEYS])
    keys = F.map_keys(fields)
    types_ok = None
    for name, sql_type in POINT_FIELDS:
        ok = F.coalesce(_value_kind_ok(F.schema_of_variant(fields[name]), sql_type), F.lit(False))
        types_ok = ok if types_ok is None else types_ok & ok
    return [
        F.col("_blank"),
        F.col("_single"),
        fields.isNotNull().alias("_object"),
        (F.size(F.array_except(required, keys)) > 0).alias("_missing"),
        (F.size(F.array_except(keys, required)) > 0).alias("_extra"),
        types_ok.alias("_types_ok"),
        *[
            F.try_variant_get(fields[name], "$", sql_type).alias(f"_v_{name}")
            for name, sql_type in POINT_FIELDS
        ],
    ]


def reason_stage() -> list[Column]:
    """Fourth stage, after the timestamp text is parsed: the first failing rule."""
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.coalesce(F.col("_single"), F.lit(False)), F.lit("malformed_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("_missing"), F.lit("missing_key"))
        .when(F.col("_extra"), F.lit("extra_key"))
        .when(~F.col("_types_ok"), F.lit("bad_type"))
        .when(F.col("_t_micros").isNull(), F.lit("bad_timestamp"))
    )
    return [reason.alias("reason")]


def output_columns() -> list[Column]:
    """Last stage: ``reason``, the nine point fields, ``event_micros`` and ``local_text``."""
    valid = F.col("reason").isNull()
    return [
        F.col("reason"),
        *[F.when(valid, F.col(f"_v_{name}")).alias(name) for name in POINT_KEYS],
        F.when(valid, F.col("_t_micros")).alias("event_micros"),
        F.when(valid, F.col("_t_local")).alias("local_text"),
    ]
