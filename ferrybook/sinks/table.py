"""Parquet tables in the Spark catalog, updated through a staging table.

New data is fully written to a new directory, registered as ``<name>__staging``, and marked as ready. The location
of the table, or of each affected partition, is then set to that directory, so no files are moved and readers are
never interrupted. A failure before the ready marker is set leaves the table unchanged; after that, the next access
completes the publish. Superseded directories are not deleted. Each table supports only one writer at a time.
"""

import json
import posixpath
import secrets
import time
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.text import empty_to_null
from ferrybook.operators.fields import conform, quoted
from ferrybook.operators.joins import Key
from ferrybook.operators.key_set import KeySet
from ferrybook.paths import resolve_arrow_path, qualify_path
from ferrybook.session import configure, run_with_metrics
from ferrybook.sinks.key_ranges import RANGE_SUFFIX, KeyRanges

Partition = Mapping[str, Any]

_VERSIONS_SUFFIX = "__versions"
_READY_PROPERTY = "ferrybook.ready"
_PROPERTY_PREFIX = "ferrybook."
_PROGRESS_KEY = "progress"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A table identified by its catalog name. It is created on first write unless its owner creates it earlier."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = configure(spark)
        self.name = name
        self._staging = f"{name}__staging"
        self._may_be_unpublished = True

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def sibling(self, suffix: str) -> "Table":
        """Return the companion table ``<name>_<suffix>``, used for this table's rejects, ledgers or logs."""
        return Table(self.spark, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        self._finish_publishing()
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current rows. Call again after a ``replace`` or ``merge``."""
        return _drop_range_column(self._stored())

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys``, pruning partitions if range-partitioned by that key."""
        table_df = self._stored()
        ranges = self._key_ranges(table_df)
        if ranges and ranges.key in keys.columns:
            table_df = table_df.where(
                F.col(ranges.column).isin(
                    _distinct_partition_values(keys, ranges.start())
                )
            )
        return _drop_range_column(table_df)

    def files(self) -> set[str]:
        """Return the names of the current data files, or an empty set if the table does not exist."""
        return (
            set(map(posixpath.basename, self.read().inputFiles()))
            if self.exists()
            else set()
        )

    def read_since(self, previous_files: set[str]) -> DataFrame:
        """Read the rows appended since ``files`` returned ``previous_files``. Only the new files are scanned."""
        table_df = self._stored()
        new_files = set(map(posixpath.basename, table_df.inputFiles())) - previous_files
        return _drop_range_column(
            table_df.where(F.col("_metadata.file_name").isin(new_files))
        )

    def schema(self) -> StructType:
        return self.read().schema

    def progress(self, counter: str = _PROGRESS_KEY) -> int:
        """Return the progress value last published with a ``replace`` or ``merge``, or -1 if there is none."""
        return int(self.noted(counter) or -1)

    def mark_progress(self, progress: int, counter: str = _PROGRESS_KEY) -> None:
        """Record ``progress`` for a step that changed no rows."""
        self.note(counter, f"{progress:d}")

    def note(self, name: str, value: str) -> None:
        """Set the table property ``ferrybook.<name>``."""
        self._alter(
            f"SET TBLPROPERTIES ('{_PROPERTY_PREFIX}{name}' = :value)", {"value": value}
        )

    def noted(self, name: str) -> str | None:
        properties = (
            self._describe(self.name).get("table_properties", {})
            if self.exists()
            else {}
        )
        return properties.get(_PROPERTY_PREFIX + name)

    def partition_columns(self) -> list[str]:
        return self._describe(self.name).get("partition_columns", [])

    def partitions(self) -> list[dict[str, str | None]]:
        """List the partitions registered in the catalog, with their values as strings."""
        return (
            list(self._partition_folders(self.name).values()) if self.exists() else []
        )

    def create(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            partition_ddl = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} {_table_definition_ddl(schema)} {partition_ddl}"
            )
        return self

    def create_keyed(self, columns: str, key: str) -> "Table":
        """Create an empty table, range-partitioned by its merge key, if it does not exist."""
        return self.create(
            f"{columns}, {key}{RANGE_SUFFIX} bigint", [key + RANGE_SUFFIX]
        )

    def lay_out(self, df: DataFrame, key: str) -> "Table":
        """Overwrite the table with ``df``, partitioned into evenly sized ranges of the merge key.

        A merge on that key then reads and rewrites only the ranges its batch affects. The table must be new or already
        range-partitioned by the key. Calling this again with the table's own rows rebalances the ranges.
        """
        ranges = KeyRanges.of(df, key)
        ranged_df = df.withColumn(ranges.column, ranges.start())
        if not self.exists():
            self.create(ranged_df.schema, [ranges.column])
            _rebalance_by_partition(ranged_df, [ranges.column]).write.insertInto(
                self.name
            )
        elif self.partition_columns() == [ranges.column]:
            self._replace_partitions(ranged_df, [ranges.column], None)
        else:
            raise ValueError(f"{self.name} exists and is not laid out by {key}")
        return self

    def replace(self, df: DataFrame, progress: int | None = None) -> "Table":
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.exists():
            self._create_from(df, progress)
        elif partition_cols := self.partition_columns():
            self._replace_partitions(
                _with_range_column(df, self._key_ranges(self._stored())),
                partition_cols,
                progress,
            )
        else:
            self._stage(df)
            self._publish(progress, emptied=[])
        return self

    def refill(self, df: DataFrame, allow_empty: bool = False) -> int:
        """Like ``replace``, but return the row count and skip the overwrite for empty input unless ``allow_empty``.

        ``df`` is evaluated once; the count is collected by the write job.
        """
        partition_cols = self.create(df.schema).partition_columns()
        balanced_df = _rebalance_by_partition(
            _with_range_column(df, self._key_ranges(self._stored())), partition_cols
        )
        _, metrics = run_with_metrics(balanced_df, self._stage, count=F.count("*"))
        if metrics["count"] or allow_empty:
            self._publish(None, self._unstaged_partitions() if partition_cols else [])
        return metrics["count"]

    def merge(
        self,
        df: DataFrame,
        on: Sequence[Key],
        deleting: DataFrame | KeySet | None = None,
        null_safe: bool = False,
        progress: int | None = None,
        counter: str = _PROGRESS_KEY,
    ) -> None:
        """Upsert by deleting the existing rows whose key is in ``deleting`` (default: ``df``) and inserting ``df``.

        ``deleting`` must include every key in ``df``. Unless it is already a ``KeySet``, its keys are profiled to
        build one. Retained rows are copied without a shuffle where the key set allows it.

        For a partitioned table, only partitions with deleted or inserted rows are rewritten. If it is range-partitioned
        by one of the merge keys, the other partitions are also pruned from the read, and oversized ranges are split.
        A new table is range-partitioned by its first integer or string key. Both DataFrames may be evaluated more
        than once.

        ``progress`` is published with the data. Using a different ``counter`` leaves the default counter unchanged.
        """
        key_columns = [key for key in on if isinstance(key, str)]
        if not self.exists():
            self._create_from(
                df, progress, KeyRanges.for_new_table(df.schema, key_columns), counter
            )
            return
        if not isinstance(deleting, KeySet):
            deleting = KeySet.of(df if deleting is None else deleting, on, null_safe)
        table_df = self._stored()
        ranges = self._key_ranges(table_df)
        partition_cols = [ranges.column] if ranges else self.partition_columns()
        df = _with_range_column(
            conform(df, _drop_range_column(table_df).schema, strict=True), ranges
        )
        if not partition_cols:
            self._stage(deleting.exclude_in_place(table_df).union(df))
            self._publish(progress, emptied=[], counter=counter)
            return
        if ranges and ranges.key in key_columns:
            range_starts = _distinct_partition_values(deleting.batch, ranges.start())
            is_affected = F.col(ranges.column).isin(range_starts)
            retained_df = deleting.exclude_in_place(table_df.where(is_affected))
            if splits := ranges.cuts_for(retained_df.union(df).where(is_affected)):
                retained_df, df = (
                    _with_range_column(frame, ranges.split_at(splits))
                    for frame in (retained_df, df)
                )
            affected = {(str(start),) for start in range_starts.union(splits)}
        else:
            spec_col = F.struct(
                *[
                    empty_to_null(F.col(name).cast("string")).alias(name)
                    for name in partition_cols
                ]
            )
            changed_df = deleting.keep(table_df).union(df)
            specs_by_json = dict(
                _distinct_partition_values(
                    changed_df, F.struct(F.to_json(spec_col), spec_col)
                )
            )
            retained_df = deleting.exclude_in_place(
                table_df.where(F.to_json(spec_col).isin(list(specs_by_json)))
            )
            affected = set(map(tuple, specs_by_json.values()))
        self._stage(retained_df.union(_rebalance_by_partition(df, partition_cols)))
        staged = {
            tuple(partition.values())
            for partition in self._partition_folders(self._staging).values()
        }
        if staged - affected:
            raise ValueError(
                f"Rows for {self.name} have keys that are not among those to delete"
            )
        self._publish(
            progress,
            [dict(zip(partition_cols, values)) for values in affected - staged],
            counter,
        )

    def append(self, df: DataFrame, commit_each_task: bool = False) -> None:
        """Append rows. They become visible when the job succeeds, or after each task if ``commit_each_task`` is set.

        Per-task commits are useful for the results of remote calls, which must survive a job failure.
        """
        self.create(df.schema)
        metadata = self._describe(self.name)
        table_df = self._stored()
        df = _align_columns(
            table_df, _with_range_column(df, self._key_ranges(table_df))
        )
        df = _rebalance_by_partition(df, metadata.get("partition_columns", []))
        if (
            metadata["provider"] != "parquet"
            or {"partition_columns", "num_buckets"} & metadata.keys()
        ):
            df.write.insertInto(self.name)
            return
        commit_options = {
            "mapreduce.fileoutputcommitter.algorithm.version": (
                2 if commit_each_task else 1
            ),
            # Use a unique attempt directory so this job never commits files left behind by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df.write.options(**commit_options).parquet(metadata["location"], mode="append")

    def put_partition(self, df: DataFrame, partition: Partition) -> None:
        """Overwrite a partition with ``df``, which has no partition columns. A new one appears only once complete."""
        partition_literals = {name: F.lit(value) for name, value in partition.items()}
        self.create(df.withColumns(partition_literals).schema, list(partition))
        df = _align_columns(self.read().drop(*partition), df)
        statement = f"INSERT OVERWRITE TABLE {self.name} {_partition_clause(partition)} SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, args=dict(partition), rows=df)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions and their data. Each is truncated first, so an interruption leaves no orphaned data."""
        for partition in partitions:
            self.spark.sql(
                f"TRUNCATE TABLE {self.name} {_partition_clause(partition)}",
                args=dict(partition),
            )
            self._alter(f"DROP {_partition_clause(partition)}", partition)

    def superseded_folders(self) -> list[str]:
        """List the directories whose files the table no longer references, so its owner can clean them up."""
        active_dirs = {
            posixpath.dirname(unquote(uri)) for uri in self.read().inputFiles()
        }
        fs, base = resolve_arrow_path(qualify_path(self.spark, self._home()))
        selectors = [
            FileSelector(root, allow_not_found=True, recursive=True)
            for root in (base, base + _VERSIONS_SUFFIX)
        ]
        files = (
            info.path
            for selector in selectors
            for info in fs.get_file_info(selector)
            if info.is_file
        )
        data_dirs = {
            posixpath.dirname(path)
            for path in files
            if posixpath.basename(path)[0] not in "._"
        }
        return sorted(
            data_dirs
            - {
                resolve_arrow_path(qualify_path(self.spark, path))[1]
                for path in active_dirs
            }
        )

    def _key_ranges(self, table_df: DataFrame) -> KeyRanges | None:
        column = table_df.columns[-1]
        if not column.endswith(RANGE_SUFFIX):
            return None
        key_field = table_df.schema[column.removesuffix(RANGE_SUFFIX)]
        range_starts = [
            int(partition[column])
            for partition in self._partition_folders(self.name).values()
        ]
        return KeyRanges(key_field.name, key_field.dataType, range_starts)

    def _replace_partitions(
        self, df: DataFrame, partition_cols: Sequence[str], progress: int | None
    ) -> None:
        self._stage(_rebalance_by_partition(df, partition_cols))
        self._publish(progress, self._unstaged_partitions())

    def _unstaged_partitions(self) -> list[Partition]:
        existing = self._partition_folders(self.name)
        staged = self._partition_folders(self._staging)
        return [existing[path] for path in existing.keys() - staged.keys()]

    def _create_from(
        self,
        df: DataFrame,
        progress: int | None,
        ranges: KeyRanges | None = None,
        counter: str = _PROGRESS_KEY,
    ) -> None:
        """Write the initial data before registering the table, so all its partitions become visible at once."""
        sql_args = {
            "folder": self._new_folder(),
            "progress": str(-1 if progress is None else progress),
        }
        table_clauses = f"LOCATION :folder TBLPROPERTIES ('{_PROPERTY_PREFIX}{counter}' = :progress)"
        if not ranges:
            df.write.parquet(sql_args["folder"])
            self.spark.sql(
                f"CREATE TABLE {self.name} {_table_definition_ddl(df.schema)} {table_clauses}",
                args=sql_args,
            )
            return
        splits = ranges.cuts_for(df)
        df = _rebalance_by_partition(
            _with_range_column(df, ranges.split_at(splits)),
            [ranges.column] if splits else [],
        )
        df.write.parquet(sql_args["folder"], partitionBy=ranges.column)
        self._drop_staging()
        definition = (
            f"{_table_definition_ddl(df.schema)} PARTITIONED BY ({ranges.column})"
        )
        self.spark.sql(
            f"CREATE TABLE {self._staging} {definition} {table_clauses}", args=sql_args
        )
        self.spark.sql(f"ALTER TABLE {self._staging} RECOVER PARTITIONS")
        # The table is external, so renaming it moves no files.
        self.spark.sql(
            f"ALTER TABLE {self._staging} RENAME TO {self.name.rpartition('.')[2]}"
        )

    def _drop_staging(self) -> None:
        """Drop any staging table left by an interrupted write. It is external, so no files are deleted."""
        if self.spark.catalog.tableExists(self._staging):
            self.spark.sql(f"DROP TABLE {self._staging}")

    def _stage(self, df: DataFrame) -> None:
        """Write ``df`` to a staging table in a new directory."""
        self._drop_staging()
        statement = f"CREATE TABLE {self._staging} LIKE {self.name} LOCATION :folder"
        self.spark.sql(statement, args={"folder": self._new_folder()})
        df.sparkSession.catalog.refreshTable(self._staging)
        _align_columns(self.spark.table(self.name), df).write.insertInto(self._staging)

    def _publish(
        self,
        progress: int | None,
        emptied: list[Partition],
        counter: str = _PROGRESS_KEY,
    ) -> None:
        self._may_be_unpublished = True
        marker = json.dumps(
            {"progress": progress, "emptied": emptied, "counter": counter}
        )
        self.spark.sql(
            f"ALTER TABLE {self._staging} SET TBLPROPERTIES ('{_READY_PROPERTY}' = :mark)",
            args={"mark": marker},
        )
        self._finish_publishing()

    def _finish_publishing(self) -> None:
        if self._may_be_unpublished and self.spark.catalog.tableExists(self._staging):
            metadata = self._describe(self._staging)
            if marker := metadata.get("table_properties", {}).get(_READY_PROPERTY):
                self._switch_to(metadata, **json.loads(marker))
                self.spark.sql(f"DROP TABLE {self._staging}")
        self._may_be_unpublished = False

    def _switch_to(
        self,
        metadata: Mapping[str, Any],
        progress: int | None,
        emptied: list[Partition],
        counter: str = _PROGRESS_KEY,
    ) -> None:
        """Point the table at the staged files. Every step is idempotent."""
        location = metadata["location"]
        if "partition_columns" not in metadata:
            self._alter("SET LOCATION :_folder", {"_folder": location})
        else:
            existing = self._partition_folders(self.name)
            staged = self._partition_folders(self._staging)
            self._add_partitions(
                {
                    f"{location}/{name}": staged[name]
                    for name in staged.keys() - existing.keys()
                }
            )
            for name, partition in existing.items():
                if name in staged:
                    self._point(partition, f"{location}/{name}")
                elif partition in emptied:
                    self._point(partition, f"{location}/_emptied")
                    self._alter(f"DROP {_partition_clause(partition)}", partition)
        if progress is not None:
            self.mark_progress(progress, counter)

    def _add_partitions(self, partitions: Mapping[str, Partition]) -> None:
        """Add partitions, keyed by location, in a single statement."""
        clauses, sql_args = [], {}
        for index, (location, partition) in enumerate(partitions.items()):
            clauses.append(
                f"{_partition_clause(partition, f'_{index}')} LOCATION :_folder_{index}"
            )
            sql_args |= {
                f"{name}_{index}": value
                for name, value in {**partition, "_folder": location}.items()
            }
        if clauses:
            self._alter(f"ADD {' '.join(clauses)}", sql_args)

    def _point(self, partition: Partition, location: str) -> None:
        self._alter(
            f"{_partition_clause(partition)} SET LOCATION :_folder",
            {**partition, "_folder": location},
        )

    def _alter(self, clause: str, sql_args: Mapping[str, Any]) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}", args=dict(sql_args))

    def _new_folder(self) -> str:
        return f"{self._home()}{_VERSIONS_SUFFIX}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{secrets.token_hex(4)}"

    def _home(self) -> str:
        """Return the table's base location. Later versions are stored in a sibling directory."""
        if self.exists():
            return self._describe(self.name)["location"].partition(
                f"{_VERSIONS_SUFFIX}/"
            )[0]
        database, _, name = self.name.rpartition(".")
        catalog = self.spark.catalog
        return f"{catalog.getDatabase(database or catalog.currentDatabase()).locationUri}/{name}"

    def _stored(self) -> DataFrame:
        self._finish_publishing()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _describe(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def _partition_folders(self, name: str) -> dict[str, dict[str, str | None]]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        return {
            path: dict(map(_parse_partition_segment, path.split("/")))
            for (path,) in partition_rows
        }


def _table_definition_ddl(schema: StructType | str) -> str:
    return f"({schema if isinstance(schema, str) else schema.toNullable().toDDL()}) USING parquet"


def _drop_range_column(table_df: DataFrame) -> DataFrame:
    last_column = table_df.columns[-1]
    return (
        table_df.drop(last_column) if last_column.endswith(RANGE_SUFFIX) else table_df
    )


def _with_range_column(df: DataFrame, ranges: KeyRanges | None) -> DataFrame:
    return df.withColumn(ranges.column, ranges.start()) if ranges else df


def _align_columns(table_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*map(quoted, table_df.columns))


def _rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Skewed partitions are still split."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def _distinct_partition_values(df: DataFrame, partition_expr: Column) -> set:
    """Collect one value per partition to the driver, which is no larger than the catalog's partition listing."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def _partition_clause(partition: Partition, suffix: str = "") -> str:
    return f"PARTITION ({', '.join(f'{name} = :{name}{suffix}' for name in partition)})"


def _parse_partition_segment(step: str) -> tuple[str, str | None]:
    name, _, value = step.partition("=")
    return unquote(name), None if value == _NULL_PARTITION else unquote(value)
