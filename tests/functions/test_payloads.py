import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ferrybook.functions.payloads import contact_body, crm_fields, json_object
from tests.support import at, collect_values


def test_crm_payloads_distinguish_null_from_omitted_fields(frame):
    df = frame(
        "name string, phone string, account__r string, a__r_b__r string, day date, seen timestamp_ntz, n int",
        (
            '"Q"\n',
            "",
            "A1",
            "plain",
            date(2024, 1, 1),
            at("2024-01-01 00:00:07.179575"),
            0,
        ),
        {},
    )
    body = json_object(
        crm_fields(df.schema, ["PHONE"], {"Account__R": "Ext__c", "day": "ext__c"})
    )
    populated_payload, null_payload = map(json.loads, collect_values(df, body))
    assert populated_payload == {
        "name": '"Q"\n',
        "phone": "",
        "account__r": {"ext__c": "A1"},
        "a__r_b__r": "plain",
        "day": "2024-01-01",
        "seen": "2024-01-01T00:00:07.000Z",
        "n": 0,
    }
    assert null_payload == dict.fromkeys(
        ["name", "account__c", "a__r_b__c", "day", "seen", "n"]
    )


def test_protected_relationship_is_omitted_when_null(frame):
    df = frame("account__r string", {})
    assert collect_values(df, json_object(crm_fields(df.schema, ["account__r"]))) == [
        "{}"
    ]


def test_null_relationship_does_not_overwrite_explicit_id(frame):
    df = frame("account__r string, account__c string", (None, "001"))
    assert collect_values(df, json_object(crm_fields(df.schema))) == [
        '{"account__c":"001"}'
    ]


def test_serializes_decimals_without_precision_loss(frame):
    df = frame("balance decimal(18,2)", (Decimal("9999999999999999.99"),))
    assert collect_values(df, json_object(crm_fields(df.schema))) == [
        '{"balance":9999999999999999.99}'
    ]


def test_contact_body_preserves_nulls_types_and_order(frame):
    df = frame(
        "email string, won boolean, day date, note string",
        (None, False, date(2024, 1, 1), None),
    )
    [body] = collect_values(df, contact_body(F.col("email"), df.drop("email").schema))
    expected_properties = [("won", False), ("day", 1704067200000), ("note", None)]
    assert json.loads(body) == {
        "email": None,
        "properties": [{"property": k, "value": v} for k, v in expected_properties],
    }
