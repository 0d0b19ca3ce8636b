from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferrybook.functions import times
from ferrybook.functions.parsing import parse_as
from tests.support import at, make_frame


@pytest.fixture(params=["UTC", "America/New_York"])
def check(request, spark):
    """Return a helper that asserts a column function maps inputs to expected outputs in each session time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)

    def assert_cases(column_fn, type_name, cases):
        df = make_frame(session, f"value {type_name}", *[(value,) for value in cases])
        assert df.select(column_fn(F.col("value"))).toArrow().column(
            0
        ).to_pylist() == list(cases.values())

    return assert_cases


def test_iso_timestamps_are_converted_to_utc(check):
    cases = {
        "2024-05-06T07:08:09Z": at("2024-05-06 07:08:09"),
        "2024-05-06T07:08:09.250+05:30": at("2024-05-06 01:38:09.250"),
        "2024-11-03T01:30:00-0500": at("2024-11-03 06:30:00"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30:00"),
        "2024-03-10": at("2024-03-10"),
        **dict.fromkeys(["2024-02-30T00:00:00Z", "2024", "n/a", "now", "", None]),
    }
    check(times.parse_time, "string", cases)


def test_parse_wall_time_ignores_time_zone(check):
    valid_inputs = [
        "2018-07-01 10:00:00 EDT",
        "2018-07-01 10:00:00",
        "2018-07-01T10:00:00-04:00",
        "2018-07-01T10:00:00Z",
    ]
    invalid_inputs = [
        "2018-07-01 25:00:00 EDT",
        "2018-07-01 10:00:001",
        "last week",
        "",
        None,
    ]
    check(
        times.parse_wall_time,
        "string",
        dict.fromkeys(valid_inputs, at("2018-07-01 10:00"))
        | dict.fromkeys(invalid_inputs),
    )


def test_epoch_milliseconds_are_truncated_toward_zero(check):
    cases = {
        at("2024-01-01 00:00:07.179575"): 1704067207179,
        at("1969-12-31 23:59:59.999500"): 0,
        at("1969-12-31 23:59:58.998500"): -1001,
        at("9999-12-31 23:59:59.999999"): 253402300799999,
        None: None,
    }
    check(times.epoch_millis, "timestamp_ntz", cases)
    check(times.epoch_millis, "date", {date(2024, 1, 1): 1704067200000})


def test_formatting_and_truncation_drop_fractional_seconds(check):
    dst_gap_time = at("2024-03-10 02:30:07.900")
    pre_epoch_time = at("1969-12-31 23:59:59.700")
    format_cases = {
        dst_gap_time: "2024-03-10T02:30:07.000Z",
        pre_epoch_time: "1969-12-31T23:59:59.000Z",
    }
    check(times.iso_text, "timestamp_ntz", format_cases)
    check(
        times.whole_seconds,
        "timestamp_ntz",
        {timestamp: timestamp.replace(microsecond=0) for timestamp in format_cases},
    )


def test_out_of_range_expiry_time_is_null(check):
    cases = {
        -1: at("2024-12-31 23:59:59"),
        251_666_611_199: at("9999-12-31 23:59:59"),
        -63_871_286_400: at("0001-01-01"),
        **dict.fromkeys([251_666_611_200, -63_871_286_401, 2**63 - 1, -(2**63), None]),
    }
    check(
        lambda seconds: times.expiry_time(times.time_literal("2025-01-01"), seconds),
        "bigint",
        cases,
    )


def test_in_range_includes_start_and_excludes_end(check):
    cases = {
        at("2024-02-29 23:59:59.999999"): False,
        at("2024-03-01"): True,
        at("2024-09-01"): False,
    }
    check(
        lambda timestamp: times.in_range(
            timestamp, "2024-03-01", "2024-09-01T02:00+02:00"
        ),
        "timestamp_ntz",
        cases,
    )


@pytest.mark.parametrize(
    ("type_name", "fitting", "misfits"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7},
            [" 7", "7\n", "7.5", "1e3", "٧", "9" * 20, ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T00"],
        ),
        ("boolean", {"true": True, "FALSE": False}, ["y", "1"]),
        ("decimal(4,2)", {"0": Decimal(0), "-1.5": Decimal("-1.5")}, ["100", "many"]),
    ],
)
def test_parse_as_returns_null_for_invalid_values(check, type_name, fitting, misfits):
    check(
        lambda text: parse_as(text, type_name),
        "string",
        fitting | dict.fromkeys(misfits),
    )


def test_parse_wall_time_accepts_additional_formats(check):
    cases = {
        "03/10/2024 2:30 AM": at("2024-03-10 02:30"),
        "03/10/2024 2:30 PM EST": at("2024-03-10 14:30"),
        "10.03.2024 02:30 +0100": at("2024-03-10 02:30"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        **dict.fromkeys(["31.02.2024 02:30", "soon", None]),
    }
    check(
        lambda text: times.parse_wall_time(
            text, ["MM/dd/yyyy h:mm a", "dd.MM.yyyy HH:mm"]
        ),
        "string",
        cases,
    )
