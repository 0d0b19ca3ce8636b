import json

from pyspark.sql import functions as F

from ferrybook.functions.documents import (
    JsonFormat,
    XmlFormat,
    field,
    item_count,
    json_type,
)
from tests.support import collect_values

XML_FORMAT = XmlFormat(["done"], "records", ["Id", "Name"])


def get_parseable_flags(frame, text_format, texts):
    return collect_values(
        frame("body string", *[(text,) for text in texts]),
        text_format.read(F.col("body")).isNotNull(),
    )


def test_json_requires_fully_well_formed_input(frame):
    assert all(
        get_parseable_flags(
            frame, JsonFormat(), ["{}", " [1]\n", "null", '{"a": 1, "a": 2}']
        )
    )
    # Synthetic malformed inputs.
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{}]",
        "1, 2",
        "{'a': 1}",
        "[1,]",
        "[NaN]",
        "<html/>",
    ]
    assert not any(get_parseable_flags(frame, JsonFormat(), malformed))


def test_xml_requires_fully_well_formed_input(frame):
    assert all(
        get_parseable_flags(
            frame,
            XML_FORMAT,
            [
                "<q/>",
                '<?xml version="1.0"?>\n<q a="1"><done/></q>\n',
                "<html>Oops</html>",
            ],
        )
    )
    # Synthetic malformed inputs.
    malformed = [
        None,
        "",
        "{}",
        "<q><done>",
        "<q></q",
        "<q></q>x",
        "<q></q><q></q>",
        "<q><a></b></q>",
        "<q>a&b</q>",
    ]
    assert not any(get_parseable_flags(frame, XML_FORMAT, malformed))


def test_xml_records_preserve_whitespace_and_decode_entities(frame):
    body = "<q><records><Id>1</Id><Name> a &amp; b&#39;s </Name></records><records><Id/></records></q>"
    records_df = frame("body string", (body,)).select(
        F.explode(XML_FORMAT.read(F.col("body"), "records", "array<variant>"))
    )
    assert collect_values(
        records_df, F.array(field("col", "Id"), field("col", "Name"))
    ) == [["1", " a & b's "], ["", None]]


def test_unwraps_soap_envelope_with_any_namespace_prefix_and_returns_null_for_fault(
    frame,
):
    result = '<a:result><a:records x:type="o:T"><o:Id x:type="id">1</o:Id><o:Name>a:b</o:Name></a:records></a:result>'
    response = f'<a:queryResponse xmlns:a="urn:a" xmlns:o="urn:o" xmlns:x="urn:x">{result}</a:queryResponse>'
    bodies = [
        response,
        response.replace("<a:", "<").replace("</a:", "</").replace("xmlns:a", "xmlns"),
        "<s:Fault/>",
    ]
    envelopes = [
        f'<s:Envelope xmlns:s="urn:s"><s:Header/><s:Body>{body}</s:Body></s:Envelope>'
        for body in bodies
    ]
    record = XML_FORMAT.read(
        F.col("body"), "records[0]", "struct<Id: string, Name: string>"
    )
    assert collect_values(frame("body string", *zip(envelopes)), record) == [
        ("1", "a:b"),
        ("1", "a:b"),
        None,
    ]
    assert get_parseable_flags(frame, XML_FORMAT, envelopes) == [True, True, False]


def test_type_mismatch_returns_null_or_zero_item_count(frame):
    values = ["[text]", 7, 7.5, True, [1, None], {"a": 1}, None]
    df = frame("text string", *[(json.dumps(value),) for value in values]).select(
        F.parse_json("text").alias("v")
    )
    assert collect_values(df, field("v")) == [
        "[text]",
        "7",
        "7.5",
        "true",
        None,
        None,
        None,
    ]
    assert collect_values(df, field("v", "", "bigint")) == [
        None,
        7,
        None,
        None,
        None,
        None,
        None,
    ]
    assert collect_values(df, item_count("v")) == [0, 0, 0, 0, 2, 0, 0]
    assert collect_values(df, json_type("v")) == [
        "string",
        "number",
        "number",
        "boolean",
        "array",
        "object",
        "null",
    ]
