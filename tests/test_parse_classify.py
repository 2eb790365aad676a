"""Parsing, reject reasons and classification on hand-built messages.

All payloads and limits here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from frostline.operators.classify import judge
from frostline.operators.parse import parse_payloads
from frostline.sources.limits import current_limits
from tests.helpers import messages, snapshots

LIMITS_BODY = ('[{"min_temp": "2", "max_temp": "4"}, {"min_temp": 0, "max_temp": 1.5}, '
               '{"min_temp": "2", "max_temp": "n/a"}, {"min_temp": 5, "max_temp": 1}]')

# (payload, expected reject reason, expected status)
CASES = [
    ('{"Product_id": 1, "Temp_now": 2.0}', None, "Ok"),
    ('{"Product_id": 1, "Temp_now": 3}', None, "Ok"),
    ('{"Product_id": 1, "Temp_now": 4.0}', None, "Ok"),
    ('{"Product_id": 1, "Temp_now": 1.99}', None, "Warning"),
    ('{"Product_id": 1, "Temp_now": 4.01}', None, "Warning"),
    ('{"Product_id": 2, "Temp_now": 3.0}', None, "Warning"),
    ('{"Product_id": 4, "Temp_now": 3.0}', None, "Warning"),
    ('{"Product_id": "1", "Temp_now": 3.0}', None, "Ok"),
    ('{"Product_id": " 1 ", "Temp_now": 3.0}', None, "Ok"),
    ('{"Product_id": 1.0, "Temp_now": 3.0}', None, "Ok"),
    ('{"Product_id": 1, "Temp_now": NaN}', None, "Warning"),
    ('{"Product_id": 1, "Temp_now": "NaN"}', None, "Warning"),
    ('{"Product_id": 1, "Temp_now": Infinity}', None, "Warning"),
    ('{"Product_id": 1, "Temp_now": -Infinity}', None, "Warning"),
    ('{"Product_id": 1, "Temp_now": null}', "bad_temperature", None),
    ('{"Product_id": 1}', "bad_temperature", None),
    ('{"Product_id": 1, "Temp_now": "3.0"}', "bad_temperature", None),
    ('{"Product_id": 1, "Temp_now": "Infinity"}', "bad_temperature", None),
    ('{"Product_id": null, "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": "x", "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": 1.7, "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": true, "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": "1.0", "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": 5, "Temp_now": 3.0}', "unknown_product", None),
    ('{"Product_id": 0, "Temp_now": 3.0}', "unknown_product", None),
    ('{"Product_id": -1, "Temp_now": 3.0}', "unknown_product", None),
    ('{"Product_id": 3, "Temp_now": 3.0}', "bad_limits", None),
    ('{"Product_id": 3, "Temp_now": 1.0}', "bad_limits", None),
    ('{"Product_id": 3, "Temp_now": null}', "bad_limits", None),
    ('{"Product_id": 1, "Temp_now": 3.0, "Rfid_id": null}', None, "Ok"),
    ('{"Product_id": 1, "Temp_now": 9.0}', None, "Warning"),
    ('{"product_id": 1, "Temp_now": 3.0}', "bad_product_id", None),
    ('{"Product_id": 1, "Temp_now": 3.0, "battery": 88, "diag": {"a": [1, 2]}}', None, "Ok"),
    ("{bad", "malformed", None),
    ("[1]", "malformed", None),
    ("null", "malformed", None),
    ('"text"', "malformed", None),
    ("", "malformed", None),
    (b"\xff\xfe{", "malformed", None),
    ('{"Product_id": 1, "Temp_now": 3.1', "malformed", None),
    ("{'Product_id': 1, 'Temp_now': 3.0}", "malformed", None),
]


@pytest.fixture(scope="module")
def judged(spark):
    limits = current_limits(snapshots(spark, [(1, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), LIMITS_BODY)]))
    msgs = messages(spark, [c[0] for c in CASES])
    rows = judge(parse_payloads(msgs), limits).orderBy("message_id").collect()
    return rows


def test_every_case_gets_its_reason_and_status(judged):
    assert len(judged) == len(CASES)
    for row, (payload, reason, status) in zip(judged, CASES):
        assert (row["reject_reason"], row["status"]) == (reason, status), payload


def test_accepted_plus_rejected_equals_input(judged):
    accepted = [r for r in judged if r["reject_reason"] is None]
    rejected = [r for r in judged if r["reject_reason"] is not None]
    assert len(accepted) + len(rejected) == len(CASES)
    assert all(r["status"] in ("Ok", "Warning") for r in accepted)
    assert all(r["status"] is None for r in rejected)


def test_parsed_fields_keep_json_types(spark):
    msgs = messages(spark, [
        '{"Rfid_id": "tag-1", "Product_id": 17.0, "Name": "Salm\\u00f3n  ", "Measurement_time": '
        '"2024-01-01 08:00:05.120000", "Temp_now": 3.25, "Trip_time": "2024-01-01 08:00:00", "Location": "40.1,-3.1"}',
        '{"Rfid_id": 7, "Product_id": "17", "Name": null, "Measurement_time": "yesterday", "Temp_now": 1}',
        "[1]",
    ])
    rows = parse_payloads(msgs).orderBy("message_id").collect()
    first, second, third = rows
    assert first["Product_id"] == 17 and first["Name"] == "Salmón  " and first["Rfid_id"] == "tag-1"
    assert first["Measurement_time"] == dt.datetime(2024, 1, 1, 8, 0, 5, 120000)
    assert first["Measurement_time_text"] == "2024-01-01 08:00:05.120000"
    assert first["Trip_time"] == dt.datetime(2024, 1, 1, 8, 0, 0) and first["Location"] == "40.1,-3.1"
    assert second["Rfid_id"] is None and second["Product_id"] == 17 and second["Measurement_time"] is None
    assert second["reject_reason"] is None and second["Temp_now"] == 1.0
    assert third["reject_reason"] == "malformed" and third["Product_id"] is None and third["Name"] is None


def test_classification_uses_doubles_at_the_bounds(spark):
    body = '[{"min_temp": 4.3, "max_temp": "4.3"}]'
    limits = current_limits(snapshots(spark, [(1, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), body)]))
    msgs = messages(spark, ['{"Product_id": 1, "Temp_now": 4.3}'])
    (row,) = judge(parse_payloads(msgs), limits).collect()
    assert row["status"] == "Ok"
