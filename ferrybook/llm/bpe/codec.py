"""BPE encoding and decoding for text columns.

Spark computes word counts over the whole corpus. The most frequent words are encoded once and compiled into a
transducer (the lexicon), which every executor memory-maps. All other words are encoded on the fly, so the lexicon
only affects performance.
"""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import (
    binaries,
    get_bytes_and_offsets,
    lists,
    lengths_to_offsets,
    concat_ranges,
    unnest,
)
from ferrybook.llm.batches import (
    BatchFunction,
    make_batched_udf,
    bounded_slices,
    broadcast_model,
    sanitize_text,
)
from ferrybook.llm.bpe.splitting import PreTokenizer
from ferrybook.llm.bpe.transducer import Transducer, compile_transducer
from ferrybook.llm.bpe.vocabulary import SHORT_WORD_BYTES, Vocabulary
from ferrybook.operators.batch_apply import chunks
from ferrybook.paths import new_file, qualify_path
from ferrybook.session import materialize, make_temp_path

# Number of word count batches that a task pre-aggregates before emitting them to Spark.
_BATCHES_PER_COUNT = 16
_WORDS_PER_MERGE = 5_000


@dataclass(frozen=True)
class Codec:
    """A BPE codec holding a broadcast vocabulary and the name of a lexicon file distributed via ``SparkFiles``.

    All methods are deterministic, row-wise and depend only on the input column. Duplicate rows produce identical
    results, and an empty DataFrame produces an empty result.
    """

    vocabulary: Callable[[], Vocabulary]
    lexicon: str

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode the full text to token IDs, as an array or ``packed`` as little-endian unsigned 32-bit integers.

        Null and empty texts produce no tokens. Special tokens are never added, but any that appear in the text are
        encoded to their IDs.
        """
        return make_batched_udf(
            lambda: self._encoder(packed), "binary" if packed else "array<int>"
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed token IDs to text, including special tokens.

        Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return make_batched_udf(self._decoder, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of the packed ``ids`` and the text that they are ``decoded`` to, from a single Python worker."""

        def make_batch_fn() -> BatchFunction:
            encode = self._encoder(packed=True)
            decode = self._decoder()
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return make_batched_udf(make_batch_fn, "ids binary, decoded string")(
            sanitize_text(text)
        )

    def _encoder(self, packed: bool) -> BatchFunction:
        vocabulary = self.vocabulary()
        pre_tokenizer = PreTokenizer(vocabulary.special_ids)
        lexicon = Transducer.map_file(SparkFiles.get(self.lexicon))

        def encode(texts: pa.Array) -> pa.Array:
            words = pre_tokenizer.split(texts)
            lexicon_ids, offsets = lexicon.look_up(words.vocabulary)
            starts, counts = offsets[:-1], np.diff(offsets)
            miss_indices = np.flatnonzero(counts == 0)
            merged_ids, offsets = vocabulary.merge(words.vocabulary.take(miss_indices))
            starts[miss_indices], counts[miss_indices] = len(lexicon_ids) + offsets[
                :-1
            ], np.diff(offsets)

            counts = counts[words.ids]
            ids = np.append(lexicon_ids, merged_ids).astype("<i4")[
                concat_ranges(starts[words.ids], counts)
            ]
            return (binaries if packed else lists)(
                ids, lengths_to_offsets(counts)[words.offsets]
            )

        return encode

    def _decoder(self) -> BatchFunction:
        tokens = pa.concat_arrays([self.vocabulary().tokens, pa.array([b""])])

        def decode(encoded: pa.Array) -> pa.Array:
            if pa.types.is_nested(encoded.type):
                flat_ids, offsets = unnest(encoded)
                ids = flat_ids.fill_null(-1).to_numpy().astype(np.uint64)
            else:
                data, offsets = get_bytes_and_offsets(encoded)
                if (offsets % 4).any():
                    raise ValueError("Packed ids take four bytes each")
                ids, offsets = data.view("<u4"), offsets // 4
            data, token_offsets = get_bytes_and_offsets(
                tokens.take(np.minimum(ids, len(tokens) - 1))
            )
            return pa.array(
                [
                    raw.decode(errors="replace")
                    for raw in binaries(data, token_offsets[offsets]).to_pylist()
                ]
            )

        return decode


def build_codec(
    docs_df: DataFrame, tokenizer_file: str, lexicon_words: int = 150_000
) -> Codec:
    """Build a codec whose lexicon holds the top ``lexicon_words`` words occurring more than once in column ``text``.

    For any text, the token IDs match those from the tokenizers library with ``tokenizer_file``. Only lexicon words
    are collected to the driver, and each is at most ``SHORT_WORD_BYTES`` long.
    """
    spark = docs_df.sparkSession
    vocabulary = Vocabulary.read(tokenizer_file)
    load_vocabulary = broadcast_model(spark, vocabulary)
    words = _get_most_frequent_words(
        _count_words(docs_df, list(vocabulary.special_ids)), lexicon_words
    ).sort()
    batches = (
        words[start : start + _WORDS_PER_MERGE]
        for start in range(0, len(words), _WORDS_PER_MERGE)
    )
    entries = (
        entry
        for batch in batches
        for entry in zip(batch.to_pylist(), lists(*vocabulary.merge(batch)).to_pylist())
    )

    lexicon_path = qualify_path(spark, make_temp_path(spark, "lexicon"))
    with new_file(lexicon_path) as stream:
        stream.write(compile_transducer(entries).astype("<i8", copy=False).data)
    spark.sparkContext.addFile(lexicon_path)
    return Codec(load_vocabulary, posixpath.basename(lexicon_path))


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Array:
    """Return the ``limit`` most frequent words that occur more than once.

    Prefilters with a histogram-based frequency cutoff; otherwise every partition would send its own full top-k list.
    """
    repeated_df = materialize(
        counts_df.where("occurrences > 1").withColumn(
            "level", F.floor(4 * F.log2("occurrences"))
        )
    )
    min_level = num_words = 0
    for min_level, count in sorted(
        repeated_df.groupBy("level").count().collect(), reverse=True
    ):
        if (num_words := num_words + count) >= limit:
            break
    frequent_df = repeated_df.where(F.col("level") >= min_level).orderBy(
        F.desc("occurrences"), "word"
    )
    return frequent_df.limit(limit).toArrow()["word"].combine_chunks()


def _count_words(docs_df: DataFrame, special_tokens: list[bytes]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_tokens)
        word_batches = (
            pre_tokenizer.split(batch[0][batch_slice])
            for batch in batches
            for batch_slice in bounded_slices(batch[0])
        )
        batch_counts = (
            pa.table({"word": words.vocabulary, "occurrences": np.bincount(words.ids)})
            for words in word_batches
        )
        for chunk in chunks(batch_counts, _BATCHES_PER_COUNT):
            totals = (
                pa.concat_tables(chunk)
                .group_by("word", use_threads=False)
                .aggregate([("occurrences", "sum")])
            )
            yield from totals.rename_columns(
                {"occurrences_sum": "occurrences"}
            ).to_batches()

    partial_counts_df = docs_df.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "word binary, occurrences bigint"
    )
    short_words_df = partial_counts_df.where(F.length("word") <= SHORT_WORD_BYTES)
    return short_words_df.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
