"""Run Spark SQL stored in UTF-8 files, with ``:name`` parameters."""

import ast
import json
import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ferrybook.session import configure

logger = logging.getLogger(__name__)

Parameters = Mapping[str, Any] | str | None

_LITERAL_OR_COMMENT = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""", re.DOTALL
)


class ScriptError(RuntimeError):
    """Raised when a statement in a SQL script fails. Earlier statements are not rolled back."""


@dataclass(frozen=True)
class StoredQuery:
    """A SQL query file and its parameters, given as a mapping or as a JSON or Python dict literal string.

    Parameters are bound as values and never interpolated into the SQL.
    """

    location: str | Path
    parameters: Parameters = None

    def run(
        self, spark: SparkSession, preprocess: Callable[[str], str] = str
    ) -> DataFrame:
        """Run the query and return its result. ``preprocess`` can expand macros in the SQL first."""
        return configure(spark).sql(
            preprocess(_read_text(spark, self.location)),
            args=_parse_parameters(self.parameters),
        )


RowSource = StoredQuery | DataFrame


def resolve_row_source(source: RowSource, spark: SparkSession) -> DataFrame:
    """Run ``source`` if it is a stored query; otherwise return the DataFrame unchanged."""
    return source.run(spark) if isinstance(source, StoredQuery) else source


def run_script(
    spark: SparkSession,
    location: str | Path,
    process_name: str,
    parameters: Parameters = None,
) -> None:
    """Run the semicolon-separated statements of a file in order, labelling their jobs with ``process_name``."""
    statements = _read_text(spark, location)
    if not _LITERAL_OR_COMMENT.sub(r"\1", statements).rstrip().endswith(";"):
        statements += "\n;"
    sc = configure(spark).sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(process_name)
    try:
        spark.sql(f"BEGIN {statements}\nEND", args=_parse_parameters(parameters))
    except PySparkException as error:
        raise ScriptError(f"{process_name} stopped in {location}: {error}") from error
    finally:
        sc.setJobDescription(previous_description)
    logger.info("%s ran %s", process_name, location)


def _read_text(spark: SparkSession, location: str | Path) -> str:
    """Read a plain path as a local file deployed with the job, or a URI through Spark."""
    if not urlparse(str(location)).scheme:
        return Path(location).read_text(encoding="utf-8-sig")
    row = spark.read.text(str(location), wholetext=True).first()
    return row.value.removeprefix("\ufeff") if row else ""


def _parse_parameters(parameters: Parameters) -> dict[str, Any]:
    if isinstance(parameters, str):
        try:
            parameters = json.loads(parameters)
        except ValueError:
            parameters = ast.literal_eval(parameters)
    if not isinstance(parameters, Mapping | None):
        raise ValueError(
            f"Parameters must be a mapping of names to values, not {parameters!r}"
        )
    return dict(parameters or {})
