"""Parse raw reading payloads into typed rows, marking unusable ones.

A payload must be valid UTF-8 holding one JSON object.  Keys match
case-sensitively and extra keys are ignored.  The object is parsed once with
``from_json`` into VARIANT fields, so every field keeps its JSON type and the
strict typing rules below are plain SQL expressions:

* ``Product_id``: a JSON integer, an integral JSON number (17.0 is 17) or text
  that, trimmed, is a decimal integer; otherwise ``bad_product_id``.
* ``Temp_now``: any JSON number (NaN and infinities included) or the text
  'NaN'; otherwise ``bad_temperature``.
* ``Rfid_id``, ``Name``, ``Location``: JSON strings, else null.
* ``Measurement_time``, ``Trip_time``: the text read as a zone-less
  timestamp (null if unparsable); the text itself is kept alongside.

The first failing check, in the order malformed, bad_product_id,
bad_temperature, sets ``reject_reason``.  Usable fields are filled even on a
reject, so quarantined rows stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.codecs import is_json_object, parse_object, utf8_text
from frostline.functions.json_fields import (as_integer_id, as_string, as_temperature, as_timestamp_ntz,
                                             variant_type)

READING_KEYS = ["Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time", "Location"]
READING_DDL = ", ".join(f"{k} VARIANT" for k in READING_KEYS)

PARSED_COLUMNS = ["Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time",
                  "Location", "Measurement_time_text", "Trip_time_text"]

MALFORMED = "malformed"
BAD_PRODUCT_ID = "bad_product_id"
UNKNOWN_PRODUCT = "unknown_product"
BAD_LIMITS = "bad_limits"
BAD_TEMPERATURE = "bad_temperature"


def parse_payloads(messages: DataFrame, payload: str = "value") -> DataFrame:
    """Add the typed reading columns and ``reject_reason`` to each message row.

    Keeps every input column and row (repeats included).  Adds
    ``Measurement_time_text`` and ``Trip_time_text``: the times as received.
    """
    obj = parse_object(utf8_text(F.col(payload)), READING_DDL)
    staged = messages.withColumn("_obj", obj)
    # Each field's JSON type is computed once, in its own projection, and
    # shared by the typing rules below.
    staged = staged.select(
        *[F.col(c) for c in messages.columns],
        is_json_object(F.col("_obj")).alias("_ok"),
        *[F.col("_obj")[k].alias(f"_v_{k}") for k in READING_KEYS],
        *[variant_type(F.col("_obj")[k]).alias(f"_t_{k}") for k in READING_KEYS],
    )

    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    def when_object(c: Column) -> Column:
        return F.when(F.col("_ok"), c)

    mtext = when_object(as_string(v("Measurement_time"), t("Measurement_time")))
    ttext = when_object(as_string(v("Trip_time"), t("Trip_time")))
    out = staged.select(
        *[F.col(c) for c in messages.columns],
        when_object(as_string(v("Rfid_id"), t("Rfid_id"))).alias("Rfid_id"),
        when_object(as_integer_id(v("Product_id"), t("Product_id"))).alias("Product_id"),
        when_object(as_string(v("Name"), t("Name"))).alias("Name"),
        as_timestamp_ntz(mtext).alias("Measurement_time"),
        when_object(as_temperature(v("Temp_now"), t("Temp_now"))).alias("Temp_now"),
        as_timestamp_ntz(ttext).alias("Trip_time"),
        when_object(as_string(v("Location"), t("Location"))).alias("Location"),
        mtext.alias("Measurement_time_text"),
        ttext.alias("Trip_time_text"),
        F.col("_ok"),
    )
    reason = (F.when(~F.col("_ok"), F.lit(MALFORMED))
              .when(F.col("Product_id").isNull(), F.lit(BAD_PRODUCT_ID))
              .when(F.col("Temp_now").isNull(), F.lit(BAD_TEMPERATURE)))
    typed = out.withColumn("reject_reason", reason).drop("_ok")
    # The parsed fields leave through a one-row ``inline`` (a Generate).  The
    # optimizer does not push a filter on generated columns below it, so a
    # later filter such as ``reject_reason IS NULL`` runs on the parsed row;
    # pushed below, it would repeat ``from_json`` in its own condition and
    # parse every payload twice (and before any repartition of the input).
    fields = [c for c in typed.columns if c not in messages.columns]
    return typed.select(*messages.columns, F.inline(F.array(F.struct(*fields))))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``message_id``: broker redeliveries are identical copies.

    A single shuffle on the id.  Parse and project first so that the shuffle
    carries only the columns a job needs; producer retries keep their own ids
    and stay separate rows.
    """
    return df.dropDuplicates(["message_id"])


# DuckDB statement of the parsing rules over a ``tag_messages`` view (for
# tests); shared as a CTE by the classification statements.
PARSED_CTE = r"""
decoded AS (
    SELECT message_id, publish_time, TRY(decode(payload)) AS txt FROM tag_messages
),
valid_json AS (
    SELECT message_id, publish_time, CASE WHEN json_valid(txt) THEN txt END AS vj FROM decoded
),
objects AS (
    SELECT message_id, publish_time, coalesce(json_type(vj) = 'OBJECT', false) AS ok,
           CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS txt
    FROM valid_json
),
typed AS (
    SELECT message_id, publish_time, ok,
        CASE WHEN ok AND json_type(txt, '$.Rfid_id') = 'VARCHAR' THEN json_extract_string(txt, '$.Rfid_id') END AS Rfid_id,
        CASE WHEN NOT ok THEN NULL
             WHEN json_type(txt, '$.Product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.Product_id') AS BIGINT)
             WHEN json_type(txt, '$.Product_id') = 'DOUBLE'
                  AND CAST(json_extract(txt, '$.Product_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.Product_id') AS DOUBLE))
                  THEN TRY_CAST(CAST(json_extract(txt, '$.Product_id') AS DOUBLE) AS BIGINT)
             WHEN json_type(txt, '$.Product_id') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(txt, '$.Product_id'), '\s*[+-]?[0-9]+\s*')
                  THEN TRY_CAST(trim(json_extract_string(txt, '$.Product_id'), ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT)
        END AS Product_id,
        CASE WHEN ok AND json_type(txt, '$.Name') = 'VARCHAR' THEN json_extract_string(txt, '$.Name') END AS Name,
        CASE WHEN ok AND json_type(txt, '$.Measurement_time') = 'VARCHAR'
             THEN json_extract_string(txt, '$.Measurement_time') END AS mt,
        CASE WHEN NOT ok THEN NULL
             WHEN json_type(txt, '$.Temp_now') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.Temp_now') AS DOUBLE)
             WHEN json_type(txt, '$.Temp_now') = 'VARCHAR' AND json_extract_string(txt, '$.Temp_now') = 'NaN' THEN CAST('NaN' AS DOUBLE)
        END AS Temp_now,
        CASE WHEN ok AND json_type(txt, '$.Trip_time') = 'VARCHAR' THEN json_extract_string(txt, '$.Trip_time') END AS tt,
        CASE WHEN ok AND json_type(txt, '$.Location') = 'VARCHAR' THEN json_extract_string(txt, '$.Location') END AS Location
    FROM objects
),
parsed AS (
    SELECT message_id, publish_time, Rfid_id, Product_id, Name, TRY_CAST(mt AS TIMESTAMP) AS Measurement_time, Temp_now,
           TRY_CAST(tt AS TIMESTAMP) AS Trip_time, Location,
           CASE WHEN NOT ok THEN 'malformed' WHEN Product_id IS NULL THEN 'bad_product_id'
                WHEN Temp_now IS NULL THEN 'bad_temperature' END AS reject_reason
    FROM typed
)"""

PARSED_READINGS_SQL = "WITH" + PARSED_CTE + """
SELECT message_id, publish_time, Rfid_id, Product_id, Name, Measurement_time, Temp_now, Trip_time, Location, reject_reason
FROM parsed
"""
