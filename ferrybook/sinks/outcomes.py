"""A persistent log of service requests and their delivery outcomes."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.joins import exclude_keys
from ferrybook.operators.latest import last_row_per_key
from ferrybook.sinks.table import Table

logger = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
DELETED = "deleted"


class Outcome(NamedTuple):
    """The delivery route, status and optional error message for one row."""

    route: str
    status: str
    error: str | None = None


def idempotency_key(*parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic key that lets the receiver detect duplicate requests."""
    return F.md5(
        F.to_json(
            F.array(
                *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
            )
        )
    )


@dataclass(frozen=True)
class OutcomeLog:
    """A table-backed log of delivery outcomes, scoped to one run.

    Reusing a ``run_id`` resumes that run: successful requests are skipped, and failed ones are retried
    only if ``resend_failures`` is set. Outcomes are committed as each task finishes. A task lost before
    its commit is retried, so delivery is at-least-once and requests carry idempotency keys.
    """

    table: Table
    run_id: str = ""
    resend_failures: bool = True

    def begin(self) -> "Attempt":
        return Attempt(self, time.time_ns(), resumed=self.table.exists())

    def history(self) -> DataFrame:
        """Return the outcomes from all attempts of this run."""
        return self.table.read().where(F.col("run_id") == self.run_id)


@dataclass(frozen=True)
class Attempt:
    """A single attempt to send a run's requests."""

    log: OutcomeLog
    started_ns: int
    resumed: bool

    def unsent(
        self, requests: DataFrame, key_column: str = "idempotency_key"
    ) -> DataFrame:
        """Return the requests not completed by earlier attempts, matched on the idempotency key in ``key_column``."""
        if not self.resumed:
            return requests
        completed_df = self.log.history()
        if self.log.resend_failures:
            completed_df = completed_df.where(F.col("status").isin(OK, DELETED))
        if completed_df.isEmpty():
            # Spark estimates size from all runs' outcomes and would otherwise shuffle every request for a no-op anti join.
            completed_df = completed_df.limit(0)
        return exclude_keys(
            requests,
            completed_df.select(F.col("idempotency_key").alias(key_column)),
            [key_column],
        )

    def record(self, outcomes_df: DataFrame) -> None:
        """Append the outcomes to the log. This evaluates ``outcomes_df``, which sends the requests."""
        audit_columns = {
            "run_id": F.lit(self.log.run_id),
            "attempt": F.lit(self.started_ns),
        }
        self.log.table.append(
            outcomes_df.withColumns(audit_columns), commit_each_task=True
        )

    def outcomes(self, keys: Sequence[str]) -> DataFrame:
        """Return the run's latest persisted outcome per key. Evaluating the result sends no requests."""
        history_df = self.log.history()
        return (
            last_row_per_key(history_df, keys, ["attempt"])
            if self.resumed
            else history_df
        )


def log_outcome_counts(
    outcomes_df: DataFrame, label: str
) -> dict[tuple[str, str], int]:
    """Log and return the number of outcomes per route and status."""
    counts = {
        (route, status): n
        for route, status, n in outcomes_df.groupBy("route", "status").count().collect()
    }
    for (route, status), count in sorted(counts.items()):
        logger.info("%s: %d %s by route %s", label, count, status, route)
    return counts
