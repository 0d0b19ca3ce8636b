import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferrybook.functions.delimited import split_fields, split_records
from tests.support import collect_values

FIELD_STRATEGY = st.text('ab ,|"\r\n\\é🌿', max_size=6)


def parse(frame, text, delimiter="|"):
    records_df = frame("text string", (text,)).select(
        F.explode(split_records(F.col("text"), delimiter))
    )
    return collect_values(records_df, split_fields(F.col("col"), delimiter))


@settings(max_examples=20, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=10),
    st.sampled_from(",|"),
)
def test_round_trips_csv_writer_output(frame, rows, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    assert parse(frame, buffer.getvalue(), delimiter) == rows


def test_handles_mixed_or_missing_line_endings_and_skips_blank_lines(frame):
    assert parse(frame, '\ufeffa|b\r\n\n\r\nc\rd|5" disk\n|\n"e"') == [
        ["a", "b"],
        ["c\rd", '5" disk'],
        ["", ""],
        ["e"],
    ]


def test_parses_long_field_without_truncation(frame):
    assert parse(frame, '1|"' + 'x""\n' * 200_000 + '"\n') == [["1", 'x"\n' * 200_000]]
