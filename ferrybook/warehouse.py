"""Storage locations for a job's tables and files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ferrybook.session import configure, get_shared_dir
from ferrybook.sinks.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A catalog database for tables, and a root directory for files, models and streaming checkpoints."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, folder: str) -> "Warehouse":
        """Open a warehouse backed by ``database``, creating the database under ``folder`` if it does not exist."""
        folder = folder.rstrip("/")
        configure(spark).sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            args={"database": database, "location": f"{folder}/tables"},
        )
        return cls(spark, database, folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory, for runs that must be isolated from existing tables."""
        name = f"ferrybook_{uuid.uuid4().hex}"
        return cls.open(spark, name, f"{get_shared_dir(spark)}/{name}")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.database}.{name}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"
