"""Survey jobs that run on a directory of the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.operators.fields import union_by_name
from ferrybook.plans.surveys import answers, catalog, tallies
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.endpoints import QUESTIONS, SURVEY
from ferrybook.sources.pages import deduplicate_pages, last_copy
from ferrybook.warehouse import Warehouse

_UNION_COLUMNS = "table_name survey_id question_id option_id title type value partial deleted complete"


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir)["survey_pages"]


def sync_survey_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the survey, question and option tables and return their union."""
    tables = catalog.sync_catalog(read_pages(spark, sf_dir), Warehouse.scratch(spark))
    union_df = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return union_df.select(*_UNION_COLUMNS.split())


def sync_survey_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync and return the answers table, with one row per response, question and selected option."""
    return answers.sync_answers(
        read_pages(spark, sf_dir), Warehouse.scratch(spark).table("answers")
    )


def answer_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return colliding answer IDs that would cause a merge to overwrite a different answer."""
    return answers.find_key_collisions(read_pages(spark, sf_dir))


def survey_option_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each option's share of respondents, including unselected options and those missing from the catalog."""
    return tallies.compute_option_shares(read_pages(spark, sf_dir))


def survey_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the selected options for each pair of questions."""
    return tallies.compute_crosstab(read_pages(spark, sf_dir))


def survey_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest title and response counts for each survey."""
    return catalog.survey_rows(
        SURVEY.latest_documents(read_pages(spark, sf_dir), ["survey_id"])
    )


def survey_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current questions for each survey."""
    return catalog.question_rows(
        QUESTIONS.latest_documents(read_pages(spark, sf_dir), ["survey_id"])
    )


def survey_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current options for each question."""
    return catalog.option_rows(
        QUESTIONS.latest_documents(read_pages(spark, sf_dir), ["survey_id"])
    )


def survey_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the answers from all landed response versions, including superseded ones."""
    return answers.explode_answers(
        answers.parse_response_versions(deduplicate_pages(read_pages(spark, sf_dir)))
    )


def answer_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each current answer's ID to its collision-free key, for migrating a table to that key."""
    answers_df = answers.explode_answers(
        answers.get_latest_responses(read_pages(spark, sf_dir))
    )
    return answers_df.select("id", answers.build_answer_key("-").alias("safe_key"))


def parse_wall_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wall-clock submission time of the latest version of each response."""
    response_versions = answers.parse_response_versions(read_pages(spark, sf_dir)).drop(
        "entries"
    )
    return last_copy(response_versions, answers.RESPONSE_KEY).select(
        *answers.RESPONSE_KEY, "submitted_at"
    )
