import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ferrybook.llm.queries import (
    document_languages,
    in_fold,
    quality_scores,
    read_table,
    toxicity_scores,
)
from tests.llm.support import generate_words
from tests.support import row_multiset, collect_rows

INPUT_SCHEMA = "doc_id bigint, text string, lang string, score string, matches string, component_id string, stays string"
QUOTED_COLUMN_SCHEMA = "doc_id bigint, text string, `odd``name.x` string"


@pytest.fixture(scope="module")
def corpus(frame, tmp_path_factory) -> str:
    """Write synthetic tables: IDs 0-99 are clean, 100-129 toxic, 130-159 low quality, and 200+ injected edge cases."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [" ".join(generate_words(rng, 120)) for _ in range(165)]
    benchmark_item = " ".join(generate_words(rng, 24))
    docs = [
        *enumerate(texts[:100]),
        *[(n, f"{texts[n]} idiot") for n in range(100, 130)],
    ]
    docs += [(n, texts[n].replace(" ", " | ").upper()) for n in range(130, 160)]
    labels = [(n, int(n < 130), int(100 <= n < 130)) for n in range(160)]
    docs += [
        (200, texts[0]),
        (201, f"{texts[1]} ba"),
        (202, f"{texts[160]} {benchmark_item}"),
        (203, f"idiot {texts[161]}"),
    ]
    docs += [(207, f"{'ba ko mi ' * 100_000}idiot")]
    docs += [
        (204, None),
        (205, ""),
        (206, texts[162]),
        (206, texts[162]),
        (None, texts[163]),
    ]
    frame(
        INPUT_SCHEMA, *[(*doc, None, "a", "b", "c", "d") for doc in docs]
    ).write.parquet(f"{data_dir}/documents.parquet")
    frame("doc_id bigint, quality int, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", (1, benchmark_item)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_drops_injected_bad_documents_and_encodes_clean_ones(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus)
    assert collect_rows(encoded_df, "doc_id") == row_multiset(
        *[(n,) for n in [*range(100), 206, None]]
    )
    assert encoded_df.where("n_tokens < 120 OR length(ids) <> 4 * n_tokens").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_schema_on_empty_input(
    spark, frame, corpus, name, stage
):
    filtered_df = stage(spark, frame(INPUT_SCHEMA), corpus)
    assert filtered_df.isEmpty() and filtered_df.dtypes == frame(INPUT_SCHEMA).dtypes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_long_text_and_quoted_column_name(
    spark, frame, corpus, name, stage
):
    text = " ".join(generate_words(random.Random(1), 100_000))
    result_df = stage(spark, frame(QUOTED_COLUMN_SCHEMA, (1, text, "extra")), corpus)
    assert collect_rows(result_df, "doc_id") == row_multiset((1,)) and (
        "odd`name.x" in result_df.columns
    ) == (name != "tokens")


def test_empty_tables_produce_no_tokens(spark, frame, tmp_path):
    labels_schema = "doc_id bigint, quality int, toxic int"
    items_schema = "item_id bigint, text string"
    for name, schema in {
        "documents": INPUT_SCHEMA,
        "labels": labels_schema,
        "benchmark": items_schema,
    }.items():
        frame(schema).write.parquet(f"{tmp_path}/{name}.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns


@pytest.mark.parametrize(
    ("query", "table", "column", "fold"),
    [
        (quality_scores, "labels", "quality", (4, 2)),
        (toxicity_scores, "labels", "toxic", (5, 0)),
        (document_languages, "documents", "lang", (5, 0)),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, table, column, fold
):
    data_dir = str(data_root / "sf0.001")
    corrupted_label = F.lit("xx") if column == "lang" else 1 - F.col(column)
    for name in ("documents", "labels"):
        df = read_table(spark, data_dir, name).repartition(3)
        if name == table:
            df = df.withColumn(
                column, F.when(in_fold(*fold), corrupted_label).otherwise(F.col(column))
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_rows(query(spark, str(tmp_path))) == collect_rows(
        query(spark, data_dir)
    )
