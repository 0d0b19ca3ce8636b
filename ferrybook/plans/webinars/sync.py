"""Load webinars and their sessions, registrants and attendees into four keyed tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ferrybook.functions.documents import field, item_count
from ferrybook.functions.text import PASSTHROUGH, TextProfile, clean_text
from ferrybook.functions.times import Instant, in_range
from ferrybook.operators.fields import map_columns, union_by_name
from ferrybook.operators.joins import broadcast_if_small, keep_keys
from ferrybook.session import run_concurrently
from ferrybook.sinks.loads import append_new, upsert_batches
from ferrybook.sinks.table import Table
from ferrybook.sources.endpoints import ATTENDEES, REGISTRANTS, SESSIONS, WEBINARS
from ferrybook.sources.pages import (
    REJECT_KEY,
    Endpoint,
    ValidationResult,
    deduplicate_pages,
)
from ferrybook.warehouse import Warehouse

logger = logging.getLogger(__name__)

TEXT = "string"
NUMBER = "bigint"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Entity:
    """A webinar table definition: its key, each column's path and type, and any array that must be non-empty."""

    endpoint: Endpoint
    key: str
    columns: Mapping[str, tuple[str | None, str]]
    required_list: str | None = None

    def values(self) -> dict[str, Column]:
        """Return the expression for each column. Columns without a path use the page's ``request_key``."""
        return {
            name: field("record", path, type_name) if path else F.col("request_key")
            for name, (path, type_name) in self.columns.items()
        }

    def fault(self) -> Column | None:
        if self.required_list is None:
            return None
        return F.when(
            item_count("record", self.required_list) == 0, f"no_{self.required_list}"
        )

    def read(self, pages: DataFrame) -> DataFrame:
        """Return the valid records from all runs."""
        records = self.endpoint.records(deduplicate_pages(pages))
        valid_records = (
            records
            if self.required_list is None
            else records.where(self.fault().isNull())
        )
        return valid_records.withColumns(self.values()).select("run_id", *self.columns)

    def screen(
        self, pages: DataFrame, wanted: DataFrame | None = None
    ) -> ValidationResult:
        return self.endpoint.screen(
            pages, lambda df: df.withColumns(self.values()), self.fault(), wanted=wanted
        )

    def cleaned(self, records: DataFrame, profile: TextProfile) -> DataFrame:
        """Project validated records to the table schema and clean their string columns."""
        return map_columns(
            records.select(*self.columns, "run_id"),
            StringType,
            partial(clean_text, profile=profile),
        )


ENTITIES = {
    "webinar": Entity(
        WEBINARS,
        "webinarkey",
        {
            "webinarkey": ("webinarKey", TEXT),
            "starttime": ("times[0].startTime", TIME),
            "endtime": ("times[0].endTime", TIME),
            "webinarid": ("webinarId", TEXT),
            "subject": ("subject", TEXT),
        },
        required_list="times",
    ),
    "session": Entity(
        SESSIONS,
        "sessionkey",
        {
            "sessionkey": ("sessionKey", TEXT),
            "webinarkey": ("webinarKey", TEXT),
            "webinarid": ("webinarID", TEXT),
            "starttime": ("startTime", TIME),
            "endtime": ("endTime", TIME),
            "registrantsattended": ("registrantsAttended", NUMBER),
        },
    ),
    "registrant": Entity(
        REGISTRANTS,
        "registrantkey",
        {
            "registrantkey": ("registrantKey", TEXT),
            "webinarkey": (None, TEXT),
            "firstname": ("firstName", TEXT),
            "lastname": ("lastName", TEXT),
            "email": ("email", TEXT),
            "registrationdate": ("registrationDate", TIME),
            "status": ("status", TEXT),
            "joinurl": ("joinUrl", TEXT),
            "timezone": ("timeZone", TEXT),
        },
    ),
    "attendee": Entity(
        ATTENDEES,
        "registrantkey",
        {
            "registrantkey": ("registrantKey", TEXT),
            "sessionkey": ("sessionKey", TEXT),
            "firstname": ("firstName", TEXT),
            "lastname": ("lastName", TEXT),
            "email": ("email", TEXT),
            "attendancetime": ("attendanceTimeInSeconds", NUMBER),
            "jointime": ("attendance[0].joinTime", TIME),
            "leavetime": ("attendance[0].leaveTime", TIME),
        },
        required_list="attendance",
    ),
}


def sync_webinar_tables(
    pages: DataFrame,
    start: Instant,
    end: Instant,
    warehouse: Warehouse,
    profile: TextProfile = PASSTHROUGH,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, int]:
    """Upsert the webinars that start in ``[start, end)`` and their child records, in run order.

    The tables are named as in ``ENTITIES``. Invalid pages, error objects and skipped records go to
    ``webinar_rejects``. Returns the number of records loaded per table.

    Attendees are keyed by registrant alone, so a later run drops an attendee's other sessions. To keep
    those, override the table's key: ``keys={"attendee": ["registrantkey", "sessionkey"]}``.
    """
    spark = warehouse.spark
    parent, *children = ENTITIES.values()
    parent_result = parent.screen(pages)
    webinars = parent_result.records.where(in_range(F.col("starttime"), start, end))
    webinar_keys, _ = broadcast_if_small(
        webinars.selectExpr("run_id", "webinarkey AS request_key").distinct()
    )
    child_results = run_concurrently(
        spark, *[partial(child.screen, pages, webinar_keys) for child in children]
    )
    sessions, registrants, attendees = (result.records for result in child_results)
    batches = {
        "webinar": webinars,
        "session": sessions,
        "registrant": registrants,
        "attendee": _filter_children_by_parent(
            attendees, sessions, request_key="webinarkey", session_key="sessionkey"
        ),
    }
    rejects = union_by_name(
        result.rejects for result in (parent_result, *child_results)
    )

    def upsert_table(name: str) -> int:
        records = ENTITIES[name].cleaned(batches[name], profile)
        merge_keys = (keys or {}).get(name, [ENTITIES[name].key])
        return upsert_batches(warehouse.table(name), records, merge_keys, "run_id")

    *counts, _ = run_concurrently(
        spark,
        *[partial(upsert_table, name) for name in batches],
        partial(append_new, warehouse.table("webinar_rejects"), rejects, REJECT_KEY),
    )
    counts_by_table = dict(zip(batches, counts))
    logger.info("Loaded webinar records: %s", counts_by_table)
    return counts_by_table


def quarantine_invalid_records(
    pages: DataFrame, valid_table: Table, rejects_table: Table
) -> DataFrame:
    """Append the raw text of valid records to ``valid_table``, and rejects with their reasons to ``rejects_table``."""

    def validate(entity: Entity) -> ValidationResult:
        return entity.endpoint.screen(
            pages,
            lambda df: df.withColumn("raw_text", F.col("record_text")),
            entity.fault(),
            with_text=True,
        )

    results = run_concurrently(
        valid_table.spark, *[partial(validate, entity) for entity in ENTITIES.values()]
    )
    run_concurrently(
        valid_table.spark,
        partial(
            append_new,
            valid_table,
            union_by_name(result.records for result in results),
            REJECT_KEY,
        ),
        partial(
            append_new,
            rejects_table,
            union_by_name(result.rejects for result in results),
            REJECT_KEY,
        ),
    )
    return rejects_table.read()


def _filter_children_by_parent(
    children: DataFrame, parents: DataFrame, **links: str
) -> DataFrame:
    """Keep the child records whose request keys match a parent from the same run."""
    parent_keys = parents.select(
        "run_id",
        *[
            F.col(parent_col).alias(request_col)
            for request_col, parent_col in links.items()
        ],
    )
    return keep_keys(children, parent_keys, ["run_id", *links])
