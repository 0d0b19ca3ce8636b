"""Entry points that run the webinar jobs on a directory of the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.documents import field
from ferrybook.functions.text import STRICT, STRICT_300
from ferrybook.operators.fields import union_by_name
from ferrybook.plans.webinars import attendance, registrations
from ferrybook.plans.webinars.refresh import (
    select_allowed_fields,
    extract_host_records,
    refresh_hosts,
)
from ferrybook.plans.webinars.sync import (
    ENTITIES,
    quarantine_invalid_records,
    sync_webinar_tables,
)
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.endpoints import (
    HOST_PARTICIPANTS,
    HOST_REGISTRANTS,
    HOST_WEBINARS,
)
from ferrybook.sources.pages import Endpoint, deduplicate_pages
from ferrybook.warehouse import Warehouse

WEBINAR_FIELDS = """
    uuid string, id bigint, host_id string, topic string, type int, start_time timestamp_ntz, duration int,
    timezone string, created_at timestamp_ntz, join_url string"""
REGISTRANT_FIELDS = """
    id string, email string, first_name string, last_name string, status string, create_time timestamp_ntz,
    comments string"""
PARTICIPANT_FIELDS = """
    id string, name string, user_email string, join_time timestamp_ntz, leave_time timestamp_ntz, duration bigint"""

_UNION_COLUMNS = """
    table_name run_id webinarkey webinarid subject sessionkey starttime endtime registrantsattended registrantkey
    firstname lastname email registrationdate status joinurl timezone attendancetime jointime leavetime"""


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir)["webinar_pages"]


def union_webinar_tables(warehouse: Warehouse) -> DataFrame:
    """Union the four webinar tables, tagging each row with its ``table_name``."""
    tables = (
        warehouse.table(name).read().withColumn("table_name", F.lit(name))
        for name in ENTITIES
    )
    return union_by_name(tables).select(*_UNION_COLUMNS.split())


def sync_webinars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load webinars from February through November 2024 and return the union of the four webinar tables."""
    warehouse = Warehouse.scratch(spark)
    sync_webinar_tables(
        read_pages(spark, sf_dir), "2024-02-01", "2024-12-01", warehouse, STRICT
    )
    return union_webinar_tables(warehouse)


def refresh_webinar_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return each host's latest snapshot of webinars."""
    return _refresh_host_table(spark, sf_dir, HOST_WEBINARS, WEBINAR_FIELDS)


def refresh_registrant_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return each host's latest snapshot of webinar registrants."""
    return _refresh_host_table(spark, sf_dir, HOST_REGISTRANTS, REGISTRANT_FIELDS)


def refresh_participant_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return each host's latest snapshot of webinar participants."""
    return _refresh_host_table(spark, sf_dir, HOST_PARTICIPANTS, PARTICIPANT_FIELDS)


def quarantine_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid webinar pages and records, and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    rejects = quarantine_invalid_records(
        read_pages(spark, sf_dir),
        warehouse.table("kept_records"),
        warehouse.table("rejects"),
    )
    return rejects.select("page_id", "record_no", "endpoint", "reason")


def keep_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the declared schema fields that are present in each host webinar record."""
    return select_allowed_fields(
        read_pages(spark, sf_dir), StructType.fromDDL(WEBINAR_FIELDS).names
    )


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the registrants from both webinar services."""
    return registrations.union_registrations(
        deduplicate_pages(read_pages(spark, sf_dir))
    )


def approx_audience_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct registrant counts."""
    return registrations.estimate_audience_reach(read_pages(spark, sf_dir))


def hierarchy_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join attendees to their sessions and webinars."""
    return attendance.build_attendance_table(read_pages(spark, sf_dir))


def webinar_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count registrants, attendees, no-shows and walk-ins per webinar."""
    return attendance.compute_funnel(read_pages(spark, sf_dir))


def attendance_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each attendee's total time in a session from their merged attendance intervals."""
    return attendance.compute_attendance_time(read_pages(spark, sf_dir))


def peak_attendance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent attendees per session."""
    return attendance.compute_peak_attendance(read_pages(spark, sf_dir))


def webinars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every ingested version of each webinar, with the start and end of its first time slot."""
    return ENTITIES["webinar"].read(read_pages(spark, sf_dir))


def webinar_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every ingested version of each session."""
    return ENTITIES["session"].read(read_pages(spark, sf_dir))


def webinar_registrants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every ingested version of each registrant, with its webinar key."""
    return ENTITIES["registrant"].read(read_pages(spark, sf_dir))


def webinar_attendees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every ingested version of each attendee, with the join and leave times of their first interval."""
    return ENTITIES["attendee"].read(read_pages(spark, sf_dir))


def attach_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the registrants from all runs, each with its parent webinar and host."""
    records = extract_host_records(read_pages(spark, sf_dir), HOST_REGISTRANTS)
    return records.withColumns(
        {name: field("record", name) for name in ("id", "email")}
    ).drop("record")


def _refresh_host_table(
    spark: SparkSession, sf_dir: str, endpoint: Endpoint, fields: str
) -> DataFrame:
    target = Warehouse.scratch(spark).table(endpoint.name)
    return refresh_hosts(
        read_pages(spark, sf_dir), endpoint, target, fields, profile=STRICT_300
    )
