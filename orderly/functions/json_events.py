"""Parse JSON message bodies into typed events, with a reason for every reject.

A body is accepted when it is a JSON object in which each event field appears once,
spelled lowerCamelCase or snake_case (unknown fields are ignored):

- key (``msgKey`` / ``msg_key``): a non-empty JSON string, escapes decoded;
- value (``value``): absent (then 0), an integer number or a decimal-digit string
  within the ``int`` range;
- time (``eventTimestamp`` / ``event_timestamp``): such an integer or digit string,
  above 0 and not after the time the message was received;
- marker (``isLastMsg`` / ``is_last_msg``): true, false, null or absent (null).

A reject gets the first failing reason: ``malformed`` (null, empty, not JSON, not an
object), ``bad_field`` (repeated field, wrong type, out of range), ``no_key``,
``no_time`` (absent, null, 0 or below), ``future_time``.

Everything is built from Spark's JSON and VARIANT expressions (``json_object_keys``,
``from_json``, ``schema_of_variant``), so parsing stays in the JVM and in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.functions.events import not_after

MALFORMED = "malformed"
BAD_FIELD = "bad_field"
NO_KEY = "no_key"
NO_TIME = "no_time"
FUTURE_TIME = "future_time"
ACCEPTED = "accepted"

# Accepted spellings of each event field: lowerCamelCase and snake_case.
FIELD_NAMES = {
    "key": ("msgKey", "msg_key"),
    "value": ("value",),
    "time": ("eventTimestamp", "event_timestamp"),
    "marker": ("isLastMsg", "is_last_msg"),
}

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
# Only these fields are read from a body; whatever else it holds, repeated or not, is skipped.
_KNOWN_FIELDS = ", ".join(f"{name} variant" for names in FIELD_NAMES.values() for name in names)
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _occurrences(keys: Column, names: tuple[str, ...]) -> Column:
    return F.size(F.filter(keys, lambda k: k.isin(*names)))


def _field(v: Column, names: tuple[str, ...]) -> Column:
    """The field's value as a VARIANT, whichever spelling is present."""
    return F.coalesce(*[v[n] for n in names])


def _integer(field: Column, kind: Column, raw: Column) -> Column:
    """The field as decimal(38,0) when it is an integer number or a digit string.

    VARIANT stores ``1.0`` as a decimal of scale 0; such a number only counts as an
    integer when its JSON text (``raw``, read only in that case) has no point or
    exponent.
    """
    as_number = F.try_variant_get(field, "$", "decimal(38,0)")
    as_text = F.try_variant_get(field, "$", "string")
    whole = kind.startswith("DECIMAL(") & kind.endswith(",0)") & raw.rlike(r"^-?[0-9]+\z")
    is_int = kind.isin(*_INTEGER_TYPES) | whole
    is_digits = (kind == "STRING") & as_text.rlike(r"^[0-9]+\z")
    return F.when(is_int, as_number).when(is_digits, as_text.try_cast("decimal(38,0)"))


def _raw_text(body: Column, names: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.get_json_object(body, f"$.{n}") for n in names])


def parse_event_bodies(df: DataFrame, body: str = "body",
                       received: str = "received_ts") -> DataFrame:
    """Add the parsed fields ``msg_key``, ``value``, ``event_timestamp``,
    ``is_last_msg`` and ``reason`` (null for an accepted body) to ``df``.

    The work is staged in three projections so that each body is parsed once and
    each field is extracted once, however often the rules look at it.
    """
    stage = df.withColumn("_keys", F.json_object_keys(F.col(body))).withColumn(
        "_v", F.from_json(F.col(body), _KNOWN_FIELDS))
    stage = stage.select("*", *[
        _occurrences(F.col("_keys"), n).alias(f"_c_{f}") for f, n in FIELD_NAMES.items()], *[
        _field(F.col("_v"), n).alias(f"_f_{f}") for f, n in FIELD_NAMES.items()])
    stage = stage.select("*", *[F.coalesce(F.schema_of_variant(F.col(f"_f_{f}")), F.lit("VOID")).alias(f"_k_{f}")
                                for f in FIELD_NAMES])
    stage = stage.select(
        "*", _integer(F.col("_f_value"), F.col("_k_value"),
                      _raw_text(F.col(body), FIELD_NAMES["value"])).alias("_n_value"),
        _integer(F.col("_f_time"), F.col("_k_time"),
                 _raw_text(F.col(body), FIELD_NAMES["time"])).alias("_n_time"),
        F.try_variant_get(F.col("_f_key"), "$", "string").alias("_key"))
    count, kind = (lambda f: F.col(f"_c_{f}")), (lambda f: F.col(f"_k_{f}"))
    present = {f: count(f) >= 1 for f in FIELD_NAMES}
    absent_or_null = {f: ~present[f] | (kind(f) == "VOID") for f in FIELD_NAMES}
    repeated = F.greatest(*[count(f) for f in FIELD_NAMES]) > 1
    # Parsers stop at an object's closing brace. Text after it shows when the body stands
    # alone in a list, or as a field's value, and doesn't fit there.
    in_list = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]")))
    in_field = F.json_object_keys(F.concat(F.lit('{"body":'), F.col(body), F.lit("}")))
    alone = F.coalesce((in_list == 1) & (F.size(in_field) == 1), F.lit(False))
    malformed = F.col(body).isNull() | F.col("_keys").isNull() | ~alone
    key_bad = present["key"] & ~kind("key").isin("STRING", "VOID")
    value_num, time_num = F.col("_n_value"), F.col("_n_time")
    value_bad = present["value"] & (value_num.isNull() | ~value_num.between(INT_MIN, INT_MAX))
    time_bad = ~absent_or_null["time"] & (time_num.isNull()
                                          | ~time_num.between(LONG_MIN, LONG_MAX))
    marker_bad = ~absent_or_null["marker"] & (kind("marker") != "BOOLEAN")
    ts = time_num.try_cast("long")
    reason = (F.when(malformed, F.lit(MALFORMED))
              .when(repeated | key_bad | value_bad | time_bad | marker_bad, F.lit(BAD_FIELD))
              .when(absent_or_null["key"] | (F.col("_key") == ""), F.lit(NO_KEY))
              .when(absent_or_null["time"] | (ts <= 0), F.lit(NO_TIME))
              .when(~not_after(ts, F.col(received)), F.lit(FUTURE_TIME)))
    internal = [c for c in stage.columns if c.startswith("_") and c not in df.columns]
    return stage.select(
        "*", F.col("_key").alias("msg_key"),
        F.when(present["value"], value_num.try_cast("int")).otherwise(F.lit(0)).alias("value"),
        ts.alias("event_timestamp"),
        F.try_variant_get(F.col("_f_marker"), "$", "boolean").alias("is_last_msg"),
        reason.alias("reason")).drop(*internal)
