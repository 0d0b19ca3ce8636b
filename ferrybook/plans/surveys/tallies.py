"""Selection counts, shares and crosstabs for survey options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.joins import attach
from ferrybook.plans.surveys.answers import RESPONSE_KEY, parse_response_versions
from ferrybook.plans.surveys.catalog import option_rows
from ferrybook.session import materialize
from ferrybook.sources.endpoints import QUESTIONS
from ferrybook.sources.pages import RECORD_ORDER_COLUMNS, last_copy


def group_answers_by_question(pages: DataFrame) -> DataFrame:
    """Return the latest version of each response, with its entries merged into one reply per question.

    Each reply is a struct of ``question_id``, the selected ``options`` and a ``has_text`` flag.
    """

    def build_reply(question_id: Column) -> Column:
        question_entries = F.filter(
            "entries", lambda entry: entry["question_id"] == question_id
        )
        return F.struct(
            question_id.alias("question_id"),
            F.flatten(question_entries["options"]).alias("options"),
            (F.array_join(question_entries["answer"], "") != "").alias("has_text"),
        )

    latest_responses = last_copy(
        parse_response_versions(pages).drop("submitted_at"), RESPONSE_KEY
    )
    question_ids = F.sort_array(
        F.array_compact(F.array_distinct("entries.question_id"))
    )
    return latest_responses.select(
        *RESPONSE_KEY,
        *RECORD_ORDER_COLUMNS,
        F.transform(question_ids, build_reply).alias("replies")
    )


def compute_option_shares(pages: DataFrame) -> DataFrame:
    """For each catalog or selected option, compute the share of its question's respondents who selected it."""
    question_keys = ["survey_id", "question_id"]
    option_keys = ["survey_id", "question_id", "option_id"]
    replies = _get_selected_options(pages).select("survey_id", F.inline("choices"))
    counts = materialize(
        replies.withColumn("option_id", _options_with_total("options"))
        .groupBy(*option_keys)
        .count()
    )
    option_counts = counts.dropna(subset="option_id").withColumnRenamed(
        "count", "chosen"
    )
    respondent_counts = counts.where("option_id IS NULL").selectExpr(
        *question_keys, "count AS respondents"
    )

    catalog_options = (
        option_rows(QUESTIONS.latest_documents(pages, ["survey_id"]))
        .select(*option_keys)
        .distinct()
        .dropna()
    )
    options = catalog_options.withColumn("in_catalog", F.lit(True)).join(
        option_counts, option_keys, "full"
    )
    option_stats = attach(options, respondent_counts, question_keys).fillna(
        {"in_catalog": False, "chosen": 0, "respondents": 0}
    )
    return option_stats.withColumn("share", F.try_divide("chosen", "respondents"))


def compute_crosstab(pages: DataFrame) -> DataFrame:
    """Count co-occurrences of options from different questions, and their share of the first option's respondents.

    Pairs are generated within each response row, so the fan-out is bounded by the questionnaire size rather
    than the number of respondents. Counts are partially aggregated in each task before the shuffle.
    """
    group_keys = ["survey_id", "question_a", "option_a", "question_b"]
    pairs = (
        _get_selected_options(pages)
        .select("*", F.posexplode("choices").alias("place", "a"))
        .selectExpr(
            "survey_id", "a", "explode(slice(choices, place + 2, size(choices))) AS b"
        )
        .selectExpr(
            "survey_id",
            "b",
            "a.question_id AS question_a",
            "explode(a.options) AS option_a",
        )
        .withColumn("question_b", F.col("b.question_id"))
        .withColumn("option_b", _options_with_total("b.options"))
    )
    counts = materialize(
        pairs.groupBy(*group_keys, "option_b").agg(F.count("*").alias("responses"))
    )
    totals = counts.where("option_b IS NULL").selectExpr(
        *group_keys, "responses AS base"
    )
    cells = attach(counts.dropna(subset="option_b"), totals, group_keys)
    return cells.withColumn("share", F.col("responses") / F.col("base")).drop("base")


def _get_selected_options(pages: DataFrame) -> DataFrame:
    """For each response, list the questions with a selection in ascending order, with their distinct options."""

    def build_choice(reply: Column) -> Column:
        options = F.array_compact(F.array_distinct(reply["options"]))
        return F.struct(
            reply["question_id"].alias("question_id"), options.alias("options")
        )

    choices = F.filter(
        F.transform("replies", build_choice),
        lambda choice: F.array_size(choice["options"]) > 0,
    )
    return group_answers_by_question(pages).select(
        "survey_id", choices.alias("choices")
    )


def _options_with_total(options_col: str) -> Column:
    """Explode the options plus a null marker for the total, so one aggregation also yields the denominators."""
    return F.explode(F.array_append(options_col, F.lit(None)))
