import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ferrybook.llm.pieces import codec as piece_codec
from ferrybook.llm.pieces.agenda import AgendaMerger
from ferrybook.llm.pieces.codec import (
    Decoder,
    Encoder,
    LibraryMismatchError,
    load_piece_codec,
)
from ferrybook.llm.pieces.model import PieceType, PieceModel
from ferrybook.llm.queries import piece_digests, read_table
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_words
from tests.support import row_multiset, get_executed_plan, collect_rows, collect_values

EDGE_CASE_FRAGMENTS = [
    *" ▁\n\t\r\xa0\0aehrst19.é語😀\ufffd\ufeff",
    "  ",
    " " * 17,
    "the",
    "ing",
]
EDGE_CASE_FRAGMENTS += ["<s>", "</s>", "<unk>", "<0x41>"]


def _encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. The field number must be below 2,048 and the value or its length below 128."""
    tag = field_number << 3 | 2 * isinstance(value, bytes)
    tag_bytes = bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    return tag_bytes + (
        bytes([len(value)]) + value if isinstance(value, bytes) else bytes([value])
    )


def _model(
    pieces: list[tuple[str, float, int]],
    model_type: int = 2,
    prefix: int = 1,
    squeeze: int = 0,
) -> bytes:
    """Serialize a synthetic SentencePiece model without byte-fallback pieces."""
    special_pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    entries = [
        _encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + _encode_protobuf_field(3, piece_type)
        for text, score, piece_type in special_pieces + pieces
    ]
    specs = _encode_protobuf_field(
        2, _encode_protobuf_field(3, model_type)
    ) + _encode_protobuf_field(
        3, _encode_protobuf_field(3, prefix) + _encode_protobuf_field(4, squeeze)
    )
    return b"".join(_encode_protobuf_field(1, entry) for entry in entries) + specs


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.parse(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def coders(model) -> tuple[Encoder, Decoder]:
    return Encoder(model, add_begin=True, add_end=True), Decoder(model)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_sentencepiece(coders, library, texts):
    assert coders[0](pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 229, 153, 132, 257, 258, 259, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decoder_matches_sentencepiece(coders, library, encoded):
    assert coders[1](pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in encoded
    ]


@pytest.mark.parametrize("seed", range(40))
def test_tied_scores_special_pieces_and_whitespace_handling_match_sentencepiece(seed):
    rng = random.Random(seed)
    multi_char_pieces = sorted(
        {"".join(rng.choices("ab▁c", k=rng.randint(2, 4))) for _ in range(60)}
    )
    piece_types = (
        [PieceType.NORMAL] * 12
        + [PieceType.UNUSED] * (seed % 2)
        + [PieceType.USER_DEFINED] * (seed % 3 == 0)
    )
    pieces = [
        (text, -rng.randrange(5), rng.choice(piece_types)) for text in multi_char_pieces
    ]
    serialized = _model(
        [(text, -9, PieceType.NORMAL) for text in "ab▁"] + pieces,
        prefix=seed % 5 > 0,
        squeeze=seed % 7 < 2,
    )
    model = PieceModel.parse(serialized)
    library = SentencePieceProcessor(model_proto=serialized)
    texts = ["".join(rng.choices("aabb  cxy", k=rng.randrange(25))) for _ in range(200)]
    encoded = Encoder(model)(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert Decoder(model)(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_incorrect_merge_raises_library_mismatch_error(model, monkeypatch):
    original_merge = AgendaMerger.merge
    monkeypatch.setattr(
        AgendaMerger,
        "merge",
        lambda self, chunk: original_merge(self, chunk.replace("later", "latter")),
    )
    encode = Encoder(model)
    encode(pa.array(["this one is right", "and this"]))
    with pytest.raises(LibraryMismatchError):
        encode(pa.array(["still right", "but a later one", "is not"]))


def test_check_every_text_detects_incorrect_chunking(model, monkeypatch):
    original_chunks = AgendaMerger.chunks
    monkeypatch.setattr(
        AgendaMerger,
        "chunks",
        lambda self, texts: original_chunks(
            self, pc.replace_substring(texts, "later", "late")
        ),
    )
    with pytest.raises(LibraryMismatchError, match="but a later one"):
        Encoder(model, check_every_text=True)(
            pa.array(["this one is right", "but a later one", "is not"])
        )


def test_chunk_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(piece_codec, "_REMEMBERED_CHUNKS", 5)
    encode = Encoder(model)
    texts = [" ".join(generate_words(random.Random(seed), 20)) for seed in range(6)]
    assert [encode(pa.array([text]))[0].as_py() for text in texts] == library.encode(
        texts
    )


@pytest.mark.parametrize(
    "serialized", [_model([], model_type=1), b"plain text, not a model"]
)
def test_rejects_unsupported_or_invalid_model_files(serialized):
    with pytest.raises(ValueError, match="SentencePiece model"):
        PieceModel.parse(serialized)


def test_encodes_and_decodes_edge_case_rows_without_shuffle(
    spark, frame, model_file, library
):
    long_text = " ".join(generate_words(random.Random(1), 400_000))
    texts = [
        None,
        "",
        " ",
        "ab" * 100_000,
        " " * 5_000,
        long_text,
        "".join(EDGE_CASE_FRAGMENTS),
        "twice",
        "twice",
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, ids string, coded string",
        *[(n or None, text, "x", "y") for n, text in enumerate(texts)],
    )
    codec = load_piece_codec(spark, model_file, check_every_text=True)
    encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids")).withColumn(
        "back", codec.decode("ids")
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    expected = [
        (n or None, library.encode(text or ""), (text or "").replace("▁", " "))
        for n, text in enumerate(texts)
    ]
    assert collect_rows(encoded_df) == row_multiset(*expected)
    assert collect_values(frame(DOCS_SCHEMA), codec.round_trip("text")) == []
    invalid_ids_df = frame(
        "ids array<bigint>", (None,), ([None, -1, 2**40, 272, 32_000, 272],)
    )
    assert collect_values(invalid_ids_df, codec.decode("ids")) == ["", "the the"]


def test_digests_match_sentencepiece_on_standard_dataset(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    digests = collect_by_id(piece_digests(spark, data_dir))
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = library.encode(doc.text or "", add_eos=True)
        expected_digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        ]
        assert digests.pop(doc.doc_id) == (doc.doc_id, len(ids), *expected_digests)
    assert not digests


def test_model_with_large_alphabet_encodes_in_bounded_memory():
    rng = random.Random(3)
    letters = [chr(0x20000 + offset) for offset in range(50_000)]
    pairs = sorted({letter + rng.choice(letters) for letter in letters})
    serialized = _model(
        [(piece, -rng.random(), PieceType.NORMAL) for piece in ["▁", *letters, *pairs]]
    )
    texts = ["".join(rng.choices(pairs, k=2_000)), "".join(letters)]
    model = PieceModel.parse(serialized)
    assert Encoder(model)(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)
    assert AgendaMerger(model)._may_join.nbytes <= 2**24
