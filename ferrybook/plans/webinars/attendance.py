"""Webinar attendance metrics: attendees per session, attendance time and peak concurrency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, items
from ferrybook.operators.intervals import merge_intervals, peak_overlap
from ferrybook.operators.joins import attach
from ferrybook.session import materialize
from ferrybook.sources.endpoints import ATTENDEES, REGISTRANTS, SESSIONS, WEBINARS
from ferrybook.sources.pages import RECORD_ORDER_COLUMNS, last_copy

_WEBINAR_KEYS = ["run_id", "webinarkey"]
_SESSION_KEYS = [*_WEBINAR_KEYS, "sessionkey"]
_ATTENDANCE_KEYS = ["sessionkey", "registrantkey"]


def build_attendance_table(pages: DataFrame) -> DataFrame:
    """Return one row per webinar, session and attendee, from the latest run that listed the webinar."""
    attendees = _extract_attendees(
        pages,
        field("record", "email").alias("email"),
        field("record", "attendanceTimeInSeconds", "bigint").alias("attendancetime"),
    )
    latest_attendees = last_copy(attendees, [*_SESSION_KEYS, "registrantkey"])
    return attach(
        latest_attendees,
        _get_latest_sessions(pages, _get_latest_webinars(pages)),
        _SESSION_KEYS,
        "inner",
    ).select(
        "webinarkey",
        *_ATTENDANCE_KEYS,
        "subject",
        "session_start",
        "email",
        "attendancetime",
    )


def compute_funnel(pages: DataFrame) -> DataFrame:
    """Count registrants, registered attendees, no-shows and unregistered walk-ins per webinar."""
    webinars = materialize(_get_latest_webinars(pages).select(*_WEBINAR_KEYS))
    registrants = REGISTRANTS.records(pages).select(
        "run_id",
        F.col("request_key").alias("webinarkey"),
        field("record", "registrantKey").alias("registrantkey"),
    )
    latest_registrants = attach(registrants, webinars, _WEBINAR_KEYS, "left_semi")
    attendees = attach(
        _extract_attendees(pages),
        _get_latest_sessions(pages, webinars),
        _SESSION_KEYS,
        "left_semi",
    )
    attendance_flags = (
        latest_registrants.selectExpr("webinarkey", "registrantkey", "false AS came")
        .union(attendees.selectExpr("webinarkey", "registrantkey", "true AS came"))
        .groupBy("webinarkey", "registrantkey")
        .agg(
            F.bool_or(~F.col("came")).alias("signed_up"),
            F.bool_or("came").alias("came"),
        )
    )
    metric_conditions = {
        "registered": "signed_up",
        "attended": "signed_up AND came",
        "no_shows": "signed_up AND NOT came",
        "walk_ins": "NOT signed_up",
    }
    counts = attendance_flags.groupBy("webinarkey").agg(
        *[
            F.count(F.when(F.expr(condition), F.col("registrantkey"))).alias(name)
            for name, condition in metric_conditions.items()
        ]
    )
    funnel = webinars.select("webinarkey").join(counts, "webinarkey", "left").fillna(0)
    return funnel.withColumn("attendance_rate", F.try_divide("attended", "registered"))


def stays(pages: DataFrame) -> DataFrame:
    """Merge attendance from all runs into continuous ``[joined, left)`` intervals per session and attendee."""
    entries = ATTENDEES.records(pages).select(
        field("record", "sessionKey").alias("sessionkey"),
        field("record", "registrantKey").alias("registrantkey"),
        items("record", "attendance").alias("entries"),
    )
    interval_bounds = F.transform(
        "entries",
        lambda entry: F.struct(
            field(entry, "joinTime", "timestamp_ntz").alias("joined"),
            field(entry, "leaveTime", "timestamp_ntz").alias("left"),
        ),
    )
    intervals = (
        entries.select(*_ATTENDANCE_KEYS, F.inline(interval_bounds))
        .dropna()
        .where(F.col("left") > F.col("joined"))
    )
    return merge_intervals(intervals, _ATTENDANCE_KEYS, "joined", "left")


def compute_attendance_time(pages: DataFrame) -> DataFrame:
    """Compute the merged interval count, total duration, first join and last leave per session and attendee."""
    return (
        stays(pages)
        .groupBy(*_ATTENDANCE_KEYS)
        .agg(
            F.count("*").alias("stays"),
            F.expr("sum(timestampdiff(MICROSECOND, joined, `left`)) DIV 1000000").alias(
                "seconds_present"
            ),
            F.min("joined").alias("first_join"),
            F.max("left").alias("last_leave"),
        )
    )


def compute_peak_attendance(pages: DataFrame) -> DataFrame:
    """Compute each session's distinct attendee count, peak concurrency and the time it first reached that peak."""
    intervals = materialize(stays(pages))
    attendee_counts = intervals.groupBy("sessionkey").agg(
        F.count_distinct("registrantkey").alias("people")
    )
    return attendee_counts.join(
        peak_overlap(intervals, ["sessionkey"], "joined", "left"), "sessionkey"
    )


def _get_latest_webinars(pages: DataFrame) -> DataFrame:
    versions = WEBINARS.records(pages).select(
        field("record", "webinarKey").alias("webinarkey"),
        field("record", "subject").alias("subject"),
        *RECORD_ORDER_COLUMNS,
    )
    return last_copy(versions, ["webinarkey"]).select(*_WEBINAR_KEYS, "subject")


def _get_latest_sessions(pages: DataFrame, webinars: DataFrame) -> DataFrame:
    versions = SESSIONS.records(pages).select(
        F.col("request_key").alias("webinarkey"),
        field("record", "sessionKey").alias("sessionkey"),
        field("record", "startTime", "timestamp_ntz").alias("session_start"),
        *RECORD_ORDER_COLUMNS,
    )
    return attach(
        last_copy(versions, _SESSION_KEYS).select(*_SESSION_KEYS, "session_start"),
        webinars,
        _WEBINAR_KEYS,
        "inner",
    )


def _extract_attendees(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Extract attendee records, taking the webinar and session keys from the page request."""
    return ATTENDEES.records(pages).select(
        F.col("request_key").alias("webinarkey"),
        F.col("session_key").alias("sessionkey"),
        field("record", "registrantKey").alias("registrantkey"),
        *extra_columns,
        *RECORD_ORDER_COLUMNS,
    )
