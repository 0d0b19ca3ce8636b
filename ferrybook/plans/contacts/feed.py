"""Process the contact change feed, in which every row is a complete new version of a contact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import Instant, expiry_time, time_literal
from ferrybook.operators.joins import exclude_keys
from ferrybook.operators.latest import last_row_per_key
from ferrybook.operators.running import (
    OrderedGroups,
    lead_value,
    lag_value,
    preceding_count,
)
from ferrybook.session import materialize
from ferrybook.sinks.ledger import upsert_with_ledger
from ferrybook.sinks.loads import update, upsert_batches
from ferrybook.sinks.table import Table

CONTACT_KEY = ("contact_id",)
VERSION_ORDER = ("updated_at", "update_id")
TRACKED_FIELDS = ("email", "full_name", "phone", "account__r")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each contact, regardless of arrival order."""
    return last_row_per_key(
        updates.dropna(subset=CONTACT_KEY), CONTACT_KEY, VERSION_ORDER
    )


def get_latest_versions_with_counts(updates: DataFrame) -> DataFrame:
    """Return the same rows as ``get_latest_versions``, with each contact's count of distinct ``versions``."""
    distinct_updates = updates.dropna(subset=CONTACT_KEY).distinct()
    return last_row_per_key(
        distinct_updates, CONTACT_KEY, VERSION_ORDER, F.count("*").alias("versions")
    )


def build_validity_periods(
    updates: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of ``fields``. Each period ends when the next begins; the last is open-ended."""
    valid_updates = updates.dropna(subset=[*CONTACT_KEY, "updated_at"]).select(
        *CONTACT_KEY, *VERSION_ORDER, F.struct(*fields).alias("state")
    )
    versions = materialize(
        last_row_per_key(valid_updates, [*CONTACT_KEY, "updated_at"], ["update_id"])
    )
    periods = (
        OrderedGroups.of(versions, CONTACT_KEY, ["updated_at"])
        .with_running(former_state=lag_value(F.col("state")))
        .where(F.expr("state IS DISTINCT FROM former_state"))
        .with_running(
            earlier=preceding_count(), valid_to=lead_value(F.col("updated_at"))
        )
    )
    return periods.rows.selectExpr(
        *CONTACT_KEY,
        "earlier + 1 AS version",
        "updated_at AS valid_from",
        "valid_to",
        "state.*",
    )


def grant_access(
    target: Table, updates: DataFrame, fields: Sequence[str], run_time: Instant
) -> DataFrame:
    """Update ``fields`` of existing contacts from their latest version, including nulls, and return the target's rows.

    ``updated_at`` is set to the run time, and ``expires_at`` to the start of the run date plus the version's
    ``expires_in`` seconds. Unmatched contacts are not inserted.
    """
    run_timestamp = time_literal(run_time)
    assignments = {
        **{name: F.col(f"change.{name}") for name in fields},
        "updated_at": run_timestamp,
        "expires_at": expiry_time(
            run_timestamp.cast("date"), F.col("change.expires_in")
        ),
    }
    update(
        target,
        get_latest_versions(
            updates.select(*CONTACT_KEY, *VERSION_ORDER, *fields, "expires_in")
        ),
        CONTACT_KEY,
        assignments,
    )
    return target.read()


def replay_days(
    target: Table,
    updates: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill daily upserts over an inclusive range of load dates in one pass, and return the target's rows.

    The result is equivalent to loading the days sequentially. Days listed by ``get_applied_days`` are skipped.
    Each load writes its days to the ledger first, but they only count as applied once the load number is
    committed to the target, so an interruption at any point neither loses nor repeats a day.
    """
    daily_updates = updates.withColumn("load_date", F.col("landed_at").cast("date"))
    if first_day is not None:
        daily_updates = daily_updates.where(F.col("load_date") >= first_day)
    if last_day is not None:
        daily_updates = daily_updates.where(F.col("load_date") <= last_day)
    ledger = target.sibling("days")
    load_no = target.progress() + 1
    if ledger.exists():
        daily_updates = exclude_keys(
            daily_updates, get_applied_days(target), ["load_date"]
        )
    pending = materialize(daily_updates.distinct())
    ledger.put_partition(
        pending.groupBy("load_date").agg(F.count("*").alias("updates")),
        {"load_no": load_no},
    )
    upsert_batches(target, pending, CONTACT_KEY, "load_date", progress=load_no)
    return target.read()


def load_pending_days(target: Table, updates: DataFrame) -> DataFrame:
    """Upsert each day not yet in the target's ledger, as ``replay_days`` would, and return the ledger."""
    daily_updates = updates.distinct().withColumn(
        "load_date", F.col("landed_at").cast("date")
    )
    return upsert_with_ledger(target, daily_updates, CONTACT_KEY, "load_date")


def get_applied_days(target: Table) -> DataFrame:
    """Return the days that ``replay_days`` has applied to the target, with their update counts."""
    return target.sibling("days").read().where(F.col("load_no") <= target.progress())
