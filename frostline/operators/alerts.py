"""Alerts: decode admin-topic envelopes, keep Warnings, render notices and log excursions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.codecs import is_json_object, parse_object, strict_base64_decode, utf8_text
from frostline.functions.json_fields import as_string, as_temperature
from frostline.functions.timetext import instant_to_utc_ntz

MALFORMED = "malformed"
ALERT_STATUS = "Warning"

_ENVELOPE_DDL = "status VARIANT, Rfid_id VARIANT, Temp_now VARIANT"


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Unwrap base64 ``data`` into the classified message it carries.

    ``payload`` is the decoded text when ``data`` is standard, correctly padded
    base64 of UTF-8 text holding one JSON object; otherwise ``decode_error`` is
    'malformed' and the decoded fields are null.  ``status`` keeps its case and
    white space.  Other input columns are kept.
    """
    text = utf8_text(strict_base64_decode(F.col("data")))
    obj = parse_object(text, _ENVELOPE_DDL)
    staged = envelopes.withColumn("_text", text).withColumn("_obj", obj)
    ok = F.col("_text").isNotNull() & is_json_object(F.col("_obj"))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return staged.select(
        *[F.col(c) for c in envelopes.columns],
        when_ok(F.col("_text")).alias("payload"),
        when_ok(as_string(F.col("_obj.status"))).alias("status"),
        when_ok(as_string(F.col("_obj.Rfid_id"))).alias("Rfid_id"),
        when_ok(as_temperature(F.col("_obj.Temp_now"))).alias("Temp_now"),
        F.when(~ok, F.lit(MALFORMED)).alias("decode_error"),
    )


def keep_alerts(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose status is exactly 'Warning' (case and spacing matter)."""
    return decoded.where(F.col("decode_error").isNull() & (F.col("status") == F.lit(ALERT_STATUS)))


def float_text(x: Column) -> Column:
    """A double in shortest round-trip decimal form with at least one fractional
    digit, as Python prints floats: 3.0, 12.45, -18.5, 0.0001, 1e+16, nan, inf.

    Spark's string form of a double is already round-trip; only the ranges
    where it switches to scientific notation at other thresholds are rewritten.
    """
    s = x.cast("string")
    m = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, m, 1)
    lead = F.regexp_extract(s, m, 2)
    digits = F.concat(lead, F.regexp_replace(F.regexp_extract(s, m, 3), "0+$", ""))
    exp = F.regexp_extract(s, m, 4).try_cast("int")
    ndig = F.length(digits)
    # 1e-4 <= |x| < 1e-3 prints plain: 0.00012
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # 1e7 <= |x| < 1e16 prints plain: 12345678.9, 10000000.0
    int_part = F.when(ndig <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig))) \
        .otherwise(F.substring(digits, F.lit(1), exp + 1))
    frac_part = F.when(ndig <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, F.lit(1000)))
    big = F.concat(sign, int_part, F.lit("."), frac_part)
    # elsewhere Python uses scientific notation: 1e+16, 1.5e-05
    mant = F.when(ndig == 1, digits).otherwise(
        F.concat(lead, F.lit("."), F.substring(digits, F.lit(2), F.lit(1000))))
    sci = F.concat(sign, mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exp).cast("string"), 2, "0"))
    rendered = (F.when(~s.rlike(m), s)
                .when((exp >= -4) & (exp < 0), small)
                .when((exp >= 7) & (exp < 16), big)
                .otherwise(sci))
    special = (F.when(F.isnan(x), F.lit("nan"))
               .when(x == F.lit(float("inf")), F.lit("inf"))
               .when(x == F.lit(float("-inf")), F.lit("-inf")))
    return F.coalesce(special, F.when(x.isNull(), F.lit("None")), rendered)


def with_alert_text(alerts: DataFrame) -> DataFrame:
    """Add ``alert_text``: the readable notice for one alert message."""
    text = F.concat(
        F.lit("Warning: Rfid "), F.coalesce(F.col("Rfid_id"), F.lit("None")),
        F.lit(" temperature is out of range. Value: "), float_text(F.col("Temp_now")),
        F.lit(" degrees."))
    return alerts.withColumn("alert_text", text)


def excursion_direction(temp: Column, lo: Column, hi: Column) -> Column:
    """'low' below the minimum, 'high' above the maximum, else 'invalid' (NaN)."""
    return (F.when(F.isnan(temp), F.lit("invalid"))
            .when(temp < lo, F.lit("low"))
            .when(temp > hi, F.lit("high"))
            .otherwise(F.lit("invalid")))


def excursion_rows(judged: DataFrame, clock: Column | None = None) -> DataFrame:
    """One log row per Warning: tag, violated range, value, direction and detection time."""
    detected = clock if clock is not None else instant_to_utc_ntz(F.current_timestamp())
    return judged.where(F.col("status") == F.lit(ALERT_STATUS)).select(
        "message_id", "Rfid_id", "Product_id", "min_temp", "max_temp", "Temp_now",
        excursion_direction(F.col("Temp_now"), F.col("min_temp"), F.col("max_temp")).alias("direction"),
        "Measurement_time",
        detected.alias("detected_at"),
    )


# DuckDB statements of envelope decoding and the alert filter (for tests).
ENVELOPES_CTE = """
env AS (
    SELECT message_id,
           CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN TRY(decode(from_base64(data))) END AS txt
    FROM admin_envelopes
),
env_valid AS (
    SELECT message_id, CASE WHEN json_valid(txt) THEN txt END AS vj FROM env
),
env_ok AS (
    SELECT message_id, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS txt,
           coalesce(json_type(vj) = 'OBJECT', false) AS ok
    FROM env_valid
),
env_decoded AS (
    SELECT message_id,
           CASE WHEN ok THEN txt END AS payload,
           CASE WHEN ok AND json_type(txt, '$.status') = 'VARCHAR' THEN json_extract_string(txt, '$.status') END AS status,
           CASE WHEN ok AND json_type(txt, '$.Rfid_id') = 'VARCHAR' THEN json_extract_string(txt, '$.Rfid_id') END AS Rfid_id,
           CASE WHEN NOT ok THEN NULL
                WHEN json_type(txt, '$.Temp_now') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.Temp_now') AS DOUBLE)
                WHEN json_type(txt, '$.Temp_now') = 'VARCHAR' AND json_extract_string(txt, '$.Temp_now') = 'NaN' THEN CAST('NaN' AS DOUBLE)
           END AS Temp_now,
           CASE WHEN NOT ok THEN 'malformed' END AS decode_error
    FROM env_ok
)"""

DECODED_ENVELOPES_SQL = "WITH" + ENVELOPES_CTE + """
SELECT message_id, payload, status, Rfid_id, Temp_now, decode_error FROM env_decoded
"""

ALERT_PAYLOADS_SQL = "WITH" + ENVELOPES_CTE + """
SELECT message_id, payload FROM env_decoded WHERE decode_error IS NULL AND status = 'Warning'
"""
