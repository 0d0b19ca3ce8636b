import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferrybook.llm.arrays import lists
from ferrybook.llm.bpe.codec import build_codec
from ferrybook.llm.bpe.splitting import PreTokenizer
from ferrybook.llm.bpe.transducer import Transducer, compile_transducer
from ferrybook.llm.bpe.vocabulary import Vocabulary
from ferrybook.llm.queries import read_table, round_trip, token_digests
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_words
from tests.support import row_multiset, get_executed_plan, collect_rows, collect_values

EDGE_CASE_FRAGMENTS = [
    *" '\n\t\r\xa0\x1c\x85 sdmtaZ19²!.é語😀\0՘",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file) -> Vocabulary:
    return Vocabulary.read(tokenizer_file)


def test_pre_tokenization_and_merges_match_reference_tokenizer(vocabulary, library):
    pre_tokenizer = PreTokenizer(vocabulary.special_ids)
    edge_case_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
    ).map("".join)
    long_word_strategy = st.text("abe", min_size=45)

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            edge_case_strategy | long_word_strategy | st.text(), min_size=1, max_size=5
        )
    )
    def assert_matches_reference(texts):
        words = pre_tokenizer.split(pa.array(texts))
        tokens_by_word = lists(*vocabulary.merge(words.vocabulary)).to_pylist()
        for text, word_ids in zip(
            texts, lists(words.ids, words.offsets).to_pylist(), strict=True
        ):
            assert [
                token for word_id in word_ids for token in tokens_by_word[word_id]
            ] == library.encode(text).ids

    assert_matches_reference()


WORD_STRATEGY = st.lists(st.sampled_from(b"ab\0\xff"), max_size=6).map(bytes)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    lookup_result = Transducer(compile_transducer(sorted(lexicon.items()))).look_up(
        pa.array(words, pa.binary())
    )
    assert lists(*lookup_result).to_pylist() == [
        lexicon.get(word, []) for word in words
    ]


def test_transducer_shares_states_for_common_suffixes():
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 7, b"alking": 8}
    entries = [
        (prefix + suffix, [prefixes[prefix], suffixes[suffix]])
        for prefix in prefixes
        for suffix in suffixes
    ]
    # States: initial, one before each letter of "alk", the branch, one after "e", two within "ing", and final.
    assert Transducer(compile_transducer(sorted(entries))).states == 9
    with pytest.raises(ValueError, match="ascending"):
        compile_transducer([(b"ab", [1]), (b"b", [2]), (b"ac", [3])])


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_codec_matches_reference_and_round_trips_for_any_lexicon_size(
    frame, tokenizer_file, library, lexicon_words
):
    long_text = " ".join(generate_words(random.Random(1), 400_000))
    texts = [
        None,
        "",
        " ",
        "it's<|endoftext|> 's",
        "ab" * 30_000,
        long_text,
        "".join(EDGE_CASE_FRAGMENTS),
        "twice",
        "twice",
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, ids string",
        *[(doc_id, text, "unrelated") for doc_id, text in enumerate(texts)],
    )
    codec = build_codec(docs_df, tokenizer_file, lexicon_words)
    encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids"))
    results = collect_by_id(encoded_df.withColumn("decoded", codec.decode("ids")))
    for doc_id, text in enumerate(texts):
        assert results[doc_id] == (doc_id, library.encode(text or "").ids, text or "")


def test_decoding_edge_case_ids_matches_reference_tokenizer(
    frame, tokenizer_file, library
):
    sequences = [[], [50256, 15496], [447], [447, 247, 247], [99_999, 13]]
    codec = build_codec(frame(DOCS_SCHEMA), tokenizer_file)
    df = frame(
        "ids array<int>", *[(ids,) for ids in sequences], (None,), ([None, -1, 13],)
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_values(df, codec.decode("ids")) == [*expected, "", "."]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_handles_empty_input_and_null_text(frame):
    empty_digest = hashlib.sha256().hexdigest()
    assert round_trip(frame(DOCS_SCHEMA)).isEmpty()
    assert collect_rows(
        round_trip(frame(DOCS_SCHEMA, (None, None))).drop("ids")
    ) == row_multiset((None, 0, empty_digest, empty_digest))


def test_token_digests_match_reference_and_encode_documents_once(
    spark, data_root, library
):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for doc_id, text in (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(library.encode(text).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    digests_df = token_digests(spark, data_dir)
    assert collect_rows(digests_df) == row_multiset(*expected)
    assert get_executed_plan(digests_df).count("makeValid") == 1
