import pytest
from pyspark.sql import functions as F

from ferrybook.functions import text
from tests.support import collect_values

VALUE = "value"


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (text.PASSTHROUGH, ["it's 50%: ok", "'" + "🌿" * 301, "'", None, None]),
        (text.STRICT, ["its 50 ok", "🌿" * 301, "", None, None]),
        (text.QUOTE_300, ["its 50%: ok", "🌿" * 300, "", None, None]),
    ],
)
def test_clean_text_nullifies_empty_then_removes_characters_then_truncates(
    frame, profile, expected
):
    df = frame(
        "value string", ("it's 50%: ok",), ("'" + "🌿" * 301,), ("'",), ("",), (None,)
    )
    assert collect_values(df, text.clean_text(F.col(VALUE), profile)) == expected


def test_strip_newlines_removes_only_lf_and_crlf(frame):
    df = frame("value string", ("a\r\nb\nc\rd",), ("\r\r\n\n",))
    assert collect_values(df, text.strip_newlines(F.col(VALUE))) == ["abc\rd", "\r"]


def test_lists_are_joined_without_escaping(frame):
    df = frame("value array<string>", (["a", "b,c"],), ([],), (None,))
    assert collect_values(df, text.join_list(F.col(VALUE))) == ["a,b,c", None, None]


def test_normalize_email_lowercases_and_trims_spaces_but_not_tabs(frame):
    df = frame("value string", (" Ä@B.example ",), ("\ta@b.example",), ("  ",))
    assert collect_values(df, text.normalize_email(F.col(VALUE))) == [
        "ä@b.example",
        "\ta@b.example",
        None,
    ]


def test_split_addresses_keeps_duplicates_and_drops_empty_entries(frame):
    df = frame("value string", (" a ;b,, ;a,",), ("",), (None,))
    assert collect_values(df, text.split_addresses(F.col(VALUE))) == [
        ["a", "b", "a"],
        [],
        [],
    ]


def test_encode_path_segment_prevents_path_traversal(frame):
    assert collect_values(
        frame("value string", ("../a b+c",)), text.encode_path_segment(F.col(VALUE))
    ) == ["..%2Fa%20b%2Bc"]
