"""Compression-based language identification.

Each language has a Zstandard dictionary made of raw text in that language. A text compresses best with the
dictionary of its own language; see Benedetto et al., "Language Trees and Zipping" (2002).
"""

import string
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrybook.llm.batches import (
    BatchFunction,
    make_batched_udf,
    broadcast_model,
    sanitize_text,
)
from ferrybook.llm.samples import draw

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "language string, closest string, margin double, score double"
# Compress in chunks, since a long text would soon back-reference itself rather than the dictionary.
_CHUNK_BYTES = 4096
_COMPRESSION_LEVEL = 6
_EXCERPT_CHARACTERS = 256
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


@dataclass(frozen=True)
class LanguageModel:
    """Broadcast compression dictionaries keyed by language, most frequent language first."""

    dictionaries: Callable[[], Mapping[str, bytes]]

    def identify(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Predict the language of the whole text and return the result as a struct column.

        ``closest`` is the language that compresses the text best; ties go to the most frequent language. ``margin`` is
        the fraction of bytes saved over the runner-up, or 1 if the model has only one language. ``language`` is
        ``closest``, or ``und`` if the margin is below ``min_margin``. ``score`` is the probability of ``closest``,
        assuming each extra compressed byte halves a language's likelihood. For null text, text without letters or an
        empty model, both labels are ``und`` and both numbers are zero.
        """
        return make_batched_udf(
            lambda: _build_classifier(self.dictionaries(), min_margin),
            _PREDICTION_SCHEMA,
        )(sanitize_text(text))


def fit_languages(
    docs: DataFrame, dictionary_bytes: int = 2**16, max_languages: int = 500
) -> LanguageModel:
    """Build a dictionary for each non-null ``lang`` from ``text`` excerpts of documents sampled by ``doc_id``.

    ``dictionary_bytes`` times ``max_languages`` bounds the data collected and broadcast; exceeding ``max_languages``
    raises ``ValueError``. Texts without letters are skipped, excerpts are deduplicated and other columns are ignored.
    Empty input produces a model with no languages.
    """
    labelled = docs.dropna(subset="lang").where(F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    max_excerpts = 2 * dictionary_bytes // _EXCERPT_CHARACTERS + 1
    counts_df = F.broadcast(
        docs.sparkSession.createDataFrame(counts, "lang string, documents bigint")
    )
    candidates = labelled.select("lang", "text", draw("doc_id").alias("draw")).join(
        counts_df, "lang"
    )
    length = (
        _EXCERPT_CHARACTERS * F.greatest(max_excerpts / F.col("documents"), F.lit(1))
    ).cast("int")
    start = (
        F.pmod(
            F.xxhash64("draw"), F.greatest(F.length("text") - length, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    sampled = candidates.where(F.col("draw") * F.col("documents") < 2 * max_excerpts)
    excerpts = sampled.select(
        "lang",
        "draw",
        sanitize_text(F.substring("text", start, length)).alias("excerpt"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    selected = (
        excerpts.distinct()
        .select("lang", rank.alias("place"), "excerpt")
        .where(F.col("place") <= max_excerpts)
    )

    content = defaultdict(list)
    for language, _, excerpt in sorted(selected.collect()):
        content[language].append(_normalize_text(excerpt))
    languages = [
        lang
        for lang, _ in sorted(counts, key=lambda row: (-row["count"], row.lang))
        if lang in content
    ]
    dictionaries = {
        lang: b" ".join(dict.fromkeys(content[lang]))[:dictionary_bytes]
        for lang in languages
    }
    return LanguageModel(broadcast_model(docs.sparkSession, dictionaries))


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(_WHITESPACE_TABLE, _DIGITS_AND_PUNCTUATION)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, source_size=_CHUNK_BYTES, dict_size=2**16
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> BatchFunction:
    labels = np.array([*dictionaries, UNDETERMINED], object)
    compressors = [_build_compressor(dictionaries[lang]) for lang in labels[:-1]]

    def compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
        return sum(
            len(compressor.compress(text[i : i + _CHUNK_BYTES]))
            for i in range(0, len(text), _CHUNK_BYTES)
        )

    def classify_batch(texts: pa.Array) -> pa.Array:
        closest = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if compressors and len(valid_idx):
            normalized = [
                _normalize_text(text) for text in texts.take(valid_idx).to_pylist()
            ]
            sizes = np.array(
                [
                    [compressed_size(comp, text) for text in normalized]
                    for comp in compressors
                ],
                float,
            )
            closest[valid_idx] = sizes.argmin(axis=0)
            sizes.sort(axis=0)
            margins[valid_idx] = 1 - sizes[0] / sizes[1] if len(compressors) > 1 else 1
            scores[valid_idx] = 1 / np.exp2(sizes[0] - sizes).sum(axis=0)
        predicted = np.where(margins < min_margin, -1, closest)
        columns = [labels[predicted], labels[closest], margins, scores]
        return pa.StructArray.from_arrays(
            columns, ["language", "closest", "margin", "score"]
        )

    return classify_batch
