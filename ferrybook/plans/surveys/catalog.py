"""Normalize survey definitions into survey, question and option tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, items
from ferrybook.session import run_concurrently, materialize
from ferrybook.sources.endpoints import QUESTIONS, SURVEY
from ferrybook.warehouse import Warehouse

STATISTICS = ("Partial", "Deleted", "Complete")


def survey_rows(documents: DataFrame) -> DataFrame:
    """Extract each survey's title and response counts. The API omits zero counts, so missing counts default to 0."""
    count_columns = [
        F.zeroifnull(field("document", f"data.statistics.{name}", "bigint")).alias(
            name.lower()
        )
        for name in STATISTICS
    ]
    return documents.select(
        "survey_id", field("document", "data.title").alias("title"), *count_columns
    )


def question_rows(documents: DataFrame) -> DataFrame:
    """Extract one row per question from the questions documents, excluding instructions and actions."""
    return _extract_questions(documents).select(
        "survey_id",
        "question_id",
        field("item", "title.English").alias("title"),
        F.lower(field("item", "type")).alias("type"),
    )


def option_rows(documents: DataFrame) -> DataFrame:
    """Extract one row per question option from the questions documents."""
    options = _extract_questions(documents).withColumn(
        "option", F.explode(items("item", "options"))
    )
    return options.select(
        "survey_id",
        "question_id",
        field("option", "id", "bigint").alias("option_id"),
        field("option", "value").alias("value"),
    )


def sync_catalog(pages: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace the ``survey``, ``question`` and ``option`` rows of every landed survey with its latest definition."""
    survey_documents, question_documents = run_concurrently(
        warehouse.spark,
        *[
            partial(materialize, endpoint.latest_documents(pages, ["survey_id"]))
            for endpoint in (SURVEY, QUESTIONS)
        ],
    )
    table_specs = {
        "survey": (survey_rows, survey_documents),
        "question": (question_rows, question_documents),
        "option": (option_rows, question_documents),
    }
    run_concurrently(
        warehouse.spark,
        *[
            partial(
                warehouse.table(name).merge,
                flatten(documents),
                ["survey_id"],
                deleting=documents,
            )
            for name, (flatten, documents) in table_specs.items()
        ],
    )
    return {name: warehouse.table(name).read() for name in table_specs}


def _extract_questions(documents: DataFrame) -> DataFrame:
    return (
        documents.select(
            "survey_id",
            F.explode(items("document", QUESTIONS.records_path)).alias("item"),
        )
        .where(field("item", "base_type") == "Question")
        .withColumn("question_id", field("item", "id", "bigint"))
    )
