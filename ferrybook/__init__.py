"""Sync, publish and reconcile business data with Spark."""

from ferrybook.service import Request, Response
from ferrybook.session import build_session, configure
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sinks.table import Table
from ferrybook.warehouse import Warehouse

__all__ = [
    "OutcomeLog",
    "Request",
    "Response",
    "Table",
    "Warehouse",
    "build_session",
    "configure",
]
