"""Payload codecs as column expressions: UTF-8 JSON objects and base64 envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.json_fields import JSON_OPTIONS

_ARRAY_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

# Standard base64 (RFC 4648 alphabet) with correct '=' padding and no white space.
_STRICT_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def utf8_text(payload: Column) -> Column:
    """Text of a BINARY payload, or null when the bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column, ddl: str) -> Column:
    """Parse text as exactly one JSON object into a struct of ``ddl``.

    Null for anything else: arrays, scalars, broken or empty text, and text
    that goes on after the object.  The JSON reader itself stops at the end
    of the first value, so the text is read as the first element of an array
    that ends with a marker; only one complete value leaves the marker second.
    The marker is the text's own digest, which the text cannot hold.
    """
    marker = F.md5(text.cast("binary"))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), marker, F.lit('"}]')), f"array<struct<{_struct_fields(ddl)}, _end: STRING>>", _ARRAY_OPTIONS)
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & F.get(x, F.lit(1))["_end"].eqNullSafe(marker))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_json_object(parsed: Column) -> Column:
    """True when :func:`parse_object` read a JSON object."""
    return parsed.isNotNull()


def parse_array(text: Column) -> Column:
    """Parse text as exactly one JSON array of VARIANT elements; null for anything else."""
    marker = F.md5(text.cast("binary"))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')), "array<variant>", _ARRAY_OPTIONS)
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & F.try_variant_get(F.get(x, F.lit(1)), "$", "string").eqNullSafe(marker))
    return F.try_variant_get(F.get(F.get(whole, F.lit(0)), F.lit(0)), "$", "array<variant>")


def _struct_fields(ddl: str) -> str:
    """``a INT, b STRING`` as the fields of a struct type."""
    return ", ".join(": ".join(field.split(None, 1)) for field in ddl.split(","))


def strict_base64_decode(data: Column) -> Column:
    """Bytes of standard, correctly padded base64 text; null otherwise."""
    return F.when(data.rlike(_STRICT_BASE64), F.try_to_binary(data, F.lit("base64")))


def base64_text(data: Column) -> Column:
    """Standard base64 on one line; Spark itself breaks long lines."""
    return F.translate(F.base64(data), "\r\n", "")


def json_object_text(*cols: Column | str) -> Column:
    """One JSON object holding ``cols``, nulls written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


_JSON_SPACES = " \t\n\r"
# A JSON string, a punctuation mark, or any other value.
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'


def without_members(text: Column, names: list[str]) -> Column:
    """The JSON object ``text`` without the members called ``names``; all others are written as before."""
    opens, closes = lambda t: t.isin("{", "["), lambda t: t.isin("}", "]")

    def step(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(opens(token), 1).when(closes(token), -1).otherwise(0)
        outside = (state["depth"] == 0) | (depth == 0)
        ends = outside | ((depth == 1) & (token == ","))
        return F.struct(
            depth.alias("depth"), F.when(ends, "").otherwise(F.concat(state["member"], token)).alias("member"),
            F.when(ends & (state["member"] != ""), F.concat(state["members"], F.array(state["member"]))).otherwise(state["members"]).alias("members"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("member"), F.array().cast("array<string>").alias("members"))
    members = F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_TOKEN), F.lit(0)), start, step)["members"]
    key = lambda member: F.get(F.json_object_keys(F.concat(F.lit("{"), F.regexp_extract(member, _JSON_TOKEN, 0), F.lit(":0}"))), F.lit(0))
    return F.concat(F.lit("{"), F.array_join(F.filter(members, lambda m: ~key(m).isin(*names)), ","), F.lit("}"))


def with_members(text: Column, members: dict[str, Column]) -> Column:
    """The JSON object ``text`` with ``members`` set, in place of any of the same names.

    The other members keep their text, so that nested values, nulls, NaN and
    numbers of any size come through unchanged.
    """
    # Their names as such, or a key written with escapes, which may spell one.
    may_hold = text.rlike(f'"(?:{"|".join(members)})"\\s*:|\\\\[^"]*"\\s*:')
    other = F.when(may_hold, without_members(text, list(members))).otherwise(text)
    head = F.rtrim(F.regexp_replace(other, r"\}\s*$", ""), F.lit(_JSON_SPACES))
    added = F.substring(json_object_text(*[c.alias(name) for name, c in members.items()]), F.lit(2), F.lit(2**31 - 1))
    return F.concat(head, F.when(head.endswith("{"), "").otherwise(","), added)
