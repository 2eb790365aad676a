"""Typed access to JSON values held as VARIANT.

Payloads are parsed with ``from_json`` into VARIANT fields, which keep the
JSON type of every value.  The helpers here turn such a field into a typed
column under strict rules, entirely with built-in expressions (no Python UDF):
a JSON string is not a number, a boolean is not an id, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON reader options: strict JSON, except that bare NaN and +/-Infinity are
# accepted as numbers (sensors emit them).
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Whole-number text, optionally signed, inside optional white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal representation of an integral number: 17, 17.0, -3.00.
_INTEGRAL_NUMBER = r"^([+-]?[0-9]+)(\.0*)?$"
# Finite decimal number text: 4, -25, 2.5, .5, 3.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def variant_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: 'STRING', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)',
    'BOOLEAN', 'VOID' (JSON null), 'OBJECT<...>', 'ARRAY<...>', or null when absent."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def as_string(v: Column, t: Column | None = None) -> Column:
    """The decoded JSON string, or null when the value is absent or not a string.

    ``t`` is the value's :func:`variant_type` when already computed.
    """
    t = variant_type(v) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))


def as_integer_id(v: Column, t: Column | None = None) -> Column:
    """A JSON integer, an integral JSON number (17.0 gives 17) or text that,
    trimmed of white space, is a decimal integer; null for anything else."""
    t = variant_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")  # for the written forms with an exponent, such as 1e7
    number = F.when(F.abs(number) < 2.0**63, number)
    return (
        F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when(t == "STRING", F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("bigint"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
              F.coalesce(F.regexp_extract(text, _INTEGRAL_NUMBER, 1).try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint"))))
    )


def _numeric_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def as_temperature(v: Column, t: Column | None = None) -> Column:
    """Any JSON number (NaN and infinities included) or the exact text 'NaN'."""
    t = variant_type(v) if t is None else t
    return (
        F.when(_numeric_type(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & (F.try_variant_get(v, "$", "string") == "NaN"), F.lit(float("nan")))
    )


def as_finite_decimal(v: Column) -> Column:
    """A finite JSON number, or text that trimmed of white space is a finite
    decimal number; null for 'n/a', 'NaN', null, objects and other text."""
    t = variant_type(v)
    num = F.try_variant_get(v, "$", "double")
    text = F.trim(F.try_variant_get(v, "$", "string"), F.lit(" \t\n\r\f\u000b"))
    return (
        F.when(is_number(v) & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)
        .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    )


def as_timestamp_ntz(text: Column) -> Column:
    """Zone-less timestamp from text such as '2026-03-08 06:55:15.185066'; null if unparsable."""
    return text.try_cast("timestamp_ntz")
