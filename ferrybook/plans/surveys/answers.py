"""Flatten survey responses into answer rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, part
from ferrybook.functions.parsing import parse_as
from ferrybook.functions.times import parse_wall_time
from ferrybook.operators.filters import FieldFilter
from ferrybook.operators.joins import is_estimated_broadcastable
from ferrybook.session import materialize
from ferrybook.sinks.gathered import flush_buffered_loads
from ferrybook.sinks.table import Table
from ferrybook.sources.endpoints import RESPONSES
from ferrybook.sources.pages import RECORD_ORDER_COLUMNS, last_copy

# Entry type for a spreadsheet export, which is an action rather than an answer.
SPREADSHEET_ACTION = "GDATASPREADSHEET"

RESPONSE_KEY = ("survey_id", "response_id")

_ENTRIES_SCHEMA = "map<string, struct<id: string, type: string, answer: variant, options: map<string, struct<id: string>>>>"


def parse_response_versions(pages: DataFrame) -> DataFrame:
    """Parse all landed response versions, with ``entries`` of ``question_id``, ``answer`` and selected ``options``."""

    def parse_entry(entry: Column) -> Column:
        option_ids = F.transform(
            F.map_values(entry["options"]),
            lambda option: parse_as(option["id"], "bigint"),
        )
        return F.struct(
            parse_as(entry["id"], "bigint").alias("question_id"),
            field(entry["answer"]).alias("answer"),
            F.coalesce(option_ids, F.array()).alias("options"),
        )

    raw_entries = F.map_values(part("record", "survey_data", _ENTRIES_SCHEMA))
    answer_entries = F.filter(
        raw_entries, lambda entry: ~entry["type"].eqNullSafe(SPREADSHEET_ACTION)
    )
    return RESPONSES.records(pages).select(
        "survey_id",
        field("record", "id").alias("response_id"),
        parse_wall_time(field("record", "date_submitted")).alias("submitted_at"),
        F.transform(answer_entries, parse_entry).alias("entries"),
        *RECORD_ORDER_COLUMNS,
    )


def get_latest_responses(pages: DataFrame) -> DataFrame:
    """Return the latest version of each response, since respondents can edit their submissions."""
    return last_copy(parse_response_versions(pages), RESPONSE_KEY)


def build_answer_key(separator: str = "") -> Column:
    """Concatenate the response, survey, question and option IDs (0 for no option) into a composite key.

    Without a separator, keys can collide.
    """
    key_columns = ["response_id", "survey_id", "question_id", F.zeroifnull("option_id")]
    return F.when(
        F.isnotnull("response_id") & F.isnotnull("question_id"),
        F.concat_ws(separator, *key_columns),
    )


def explode_answers(responses: DataFrame) -> DataFrame:
    """Return one row per response, question and selected option, with a null option if none was selected."""
    entries = responses.select(*RESPONSE_KEY, "submitted_at", F.inline("entries"))
    return entries.withColumn("option_id", F.explode_outer("options")).select(
        build_answer_key().alias("id"),
        "response_id",
        "survey_id",
        "question_id",
        "option_id",
        F.col("answer").alias("answer_text"),
        "submitted_at",
    )


def sync_answers(
    pages: DataFrame,
    target: Table,
    surveys: Sequence[int] | None = None,
    response_filter: FieldFilter | None = None,
) -> DataFrame:
    """Replace the stored answers for every landed response and return the target table's contents.

    ``surveys`` defaults to all surveys. ``response_filter`` may filter on ``response_id`` or ``submitted_at``.
    The merge uses the response key rather than ``id``, so withdrawn answers are deleted and rows with
    colliding IDs are preserved.
    """
    responses = get_latest_responses(
        pages if surveys is None else pages.where(F.col("survey_id").isin(*surveys))
    )
    if response_filter is not None:
        responses = response_filter.apply(responses)
    if target.exists() or not is_estimated_broadcastable(responses):
        responses = materialize(responses)
    flush_buffered_loads(target)
    target.merge(explode_answers(responses), RESPONSE_KEY, deleting=responses)
    return target.read()


def find_key_collisions(pages: DataFrame) -> DataFrame:
    """Return IDs shared by distinct answers across all response versions, with their min and max delimited keys."""
    entries = parse_response_versions(pages).select(*RESPONSE_KEY, F.inline("entries"))
    answers = entries.withColumn(
        "option_id", F.expr("explode(IF(size(options) = 0, array(0L), options))")
    )
    keys = answers.dropna(subset=["question_id", "option_id"]).select(
        build_answer_key().alias("id"), build_answer_key("-").alias("safe_key")
    )
    key_counts = (
        keys.distinct()
        .groupBy("id")
        .agg(
            F.count("safe_key").alias("answers"),
            F.min("safe_key").alias("first_key"),
            F.max("safe_key").alias("last_key"),
        )
    )
    return key_counts.where("answers > 1")
