"""Queries that run the corpus operators on the standard tables.

These are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.llm.bpe.codec import build_codec
from ferrybook.llm.conversations.repair import ConversationRepair, transcript_digests
from ferrybook.llm.decontamination import find_contamination
from ferrybook.llm.jaccard.join import JaccardJoin
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.llm.language import fit_languages
from ferrybook.llm.neighbours import nearest_neighbours
from ferrybook.llm.pieces.codec import load_piece_codec
from ferrybook.llm.quality import QualityModel, fit_quality
from ferrybook.llm.sharding import assign_shards
from ferrybook.llm.toxicity import ToxicityModel, fit_toxicity
from ferrybook.llm.urls import Rule, filter_urls
from ferrybook.operators.fields import union_by_name
from ferrybook.session import configure

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# When no rule matches, a URL is labelled as unwanted if its page declares a language outside this list.
WANTED_LANGUAGES = ("en",)

_HTML_LANG_PATTERN = r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from Parquet."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row belongs to ``fold``, based on the CRC-32 of ``doc_id``. Returns null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on three of the four label folds."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~in_fold(4, 2))
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on four of the five label folds."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~in_fold(5, 0))
        .selectExpr("doc_id", "toxic AS label")
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each text, returning ``doc_id``, ``n_tokens``, digests of both results and the packed ``ids``.

    Loads ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    codec = build_codec(docs, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.expr("length(coded.ids) DIV 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def multiprobe_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to its path template.

    The templates learn from page content which parts of a site are in unwanted languages. They also classify
    URLs whose page declares no language or has not been fetched.
    """
    language = F.nullif(
        F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
    )
    return filter_urls(
        read_table(spark, sf_dir, "pages"),
        URL_RULES,
        is_bad=~language.isin(*WANTED_LANGUAGES),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    score = quality_model(spark, sf_dir).score("text")
    return _predict_held_out(
        read_table(spark, sf_dir, "documents"), in_fold(4, 2), score, QUALITY_THRESHOLD
    )


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and stratified by source.

    Null text gets the size and checksum of an empty string. Duplicate texts may be assigned to different shards.
    """
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, sf_dir, "documents")
    summaries = docs.select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), "source"
    )
    return assign_shards(summaries, 16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. ``lang_accepted`` holds the same prediction unless its margin is too small."""
    docs = read_table(spark, sf_dir, "documents")
    prediction = fit_languages(docs.where(~in_fold(5, 0))).identify("text")
    return docs.select(
        "doc_id", in_fold(5, 0).alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.closest AS lang_pred",
        "found.score",
        "found.margin",
        "found.language AS lang_accepted",
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return round_trip(read_table(spark, sf_dir, "documents")).drop("ids")


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_table(spark, sf_dir, "documents"), JaccardSimilarity(words=4, percent=85)
    ).groups()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    score = toxicity_model(spark, sf_dir).score("text")
    return _predict_held_out(
        read_table(spark, sf_dir, "documents"), in_fold(5, 0), score, TOXICITY_THRESHOLD
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing up to a quarter of their words to differ."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, including EOS, with digests of the ids and the decoded text."""
    codec = load_piece_codec(spark, _tokenizer_file("piece_bpe_32k.model"))
    round_trip_col = codec.round_trip("text", add_end=True).alias("coded")
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", round_trip_col)
        .select(
            "doc_id",
            F.size("coded.ids").cast("bigint").alias("n_tokens"),
            F.sha2(
                F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256
            ).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def repair_summary(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the repair report for each ``conv_id`` in ``expected``, with a digest of its repaired transcript.

    A conversation without turns gets zero counts, an empty audit and the digest of an empty string.
    """
    repair = ConversationRepair(turns)
    report = repair.report()
    dfs = [expected.select("conv_id"), report, transcript_digests(repair.turns())]
    counts = [
        F.zeroifnull(F.max(name)).alias(name)
        for name in report.drop("conv_id", "audit").columns
    ]
    return (
        union_by_name(dfs)
        .groupBy("conv_id")
        .agg(
            *counts,
            F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
            F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
