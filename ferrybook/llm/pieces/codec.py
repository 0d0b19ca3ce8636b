"""Encoding and decoding columns of text with a SentencePiece model, under the eye of the sentencepiece library.

Texts are independent, so nothing is shuffled. The model is broadcast, and a task holds one bounded batch of texts
and the ids of a bounded number of chunks that it has met.

Every Arrow batch is checked against the library before it is handed back: each chunk that the agenda has merged, and,
to cover the cutting into chunks as well, the first whole text or if asked all of them. A difference fails the job.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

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
    broadcast_model,
    sanitize_text,
)
from ferrybook.llm.pieces.agenda import AgendaMerger
from ferrybook.llm.pieces.model import SPACE, PieceType, PieceModel

_IDS = pa.list_(pa.int32())

# Each task clears its chunk cache once it exceeds this many chunks or this many characters.
_REMEMBERED_CHUNKS = 500_000
_REMEMBERED_CHARACTERS = 2**23

# Decoding sentinels that never occur in valid UTF-8. The first replaces either byte; the second marks a control id.
_STRAY_BYTE, _NOTHING = 0xFE, 0xFF
_ESCAPED_BYTE = re.compile("[\udc80-\udcfe]")


class LibraryMismatchError(RuntimeError):
    """Raised when the encoder's token ids differ from those of the sentencepiece library."""


@dataclass(frozen=True)
class PieceCodec:
    """A broadcast SentencePiece model and its verification setting.

    All methods operate row by row on the input column alone, so duplicate rows produce duplicate results, empty input
    produces empty output, and other columns are ignored.
    """

    model: Callable[[], PieceModel]
    check_every_text: bool = False

    def encode(
        self, text: Column | str, add_begin: bool = False, add_end: bool = False
    ) -> Column:
        """Encode text as token ids, without truncation or sampling.

        Null and empty texts yield only the requested BOS/EOS ids. Pairs with equal scores merge leftmost first.
        A control token that appears literally in the input is treated as ordinary text.
        """
        options = add_begin, add_end, self.check_every_text
        return make_batched_udf(lambda: Encoder(self.model(), *options), "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null arrays and control, null or out-of-range ids decode to an empty string.

        Each byte piece that is not part of a valid UTF-8 character becomes U+FFFD.
        """
        return make_batched_udf(lambda: Decoder(self.model()), "string")(ids)

    def round_trip(
        self, text: Column | str, add_begin: bool = False, add_end: bool = False
    ) -> Column:
        """A struct of the ``ids`` and the text that they are ``decoded`` to, from a single Python worker."""

        def build_batch_fn() -> BatchFunction:
            model = self.model()
            encode = Encoder(model, add_begin, add_end, self.check_every_text)
            decode = Decoder(model)
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return make_batched_udf(build_batch_fn, "ids array<int>, decoded string")(
            sanitize_text(text)
        )


def load_piece_codec(
    spark: SparkSession, model_file: str, check_every_text: bool = False
) -> PieceCodec:
    """Load a codec from a local BPE model file. Enabling ``check_every_text`` adds about 50% to the runtime."""
    return PieceCodec(
        broadcast_model(spark, PieceModel.parse(Path(model_file).read_bytes())),
        check_every_text,
    )


class Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(
        self,
        model: PieceModel,
        add_begin: bool = False,
        add_end: bool = False,
        check_every_text: bool = False,
    ) -> None:
        self._model = model
        self._agenda = AgendaMerger(model)
        self._library = SentencePieceProcessor(model_proto=model.serialized)
        self._chunk_library = SentencePieceProcessor(
            model_proto=model.without_normalizer()
        )
        self._checked_texts = slice(None if check_every_text else 1)
        self._begin = self._library.bos_id() if add_begin else None
        self._end = self._library.eos_id() if add_end else None
        if -1 in (self._begin, self._end):
            raise ValueError("The model has no id to mark that end of a text with")
        self._remembered: dict[str, bytes] = {}
        self._remembered_characters = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = self._agenda.chunks(self._normalized(texts))
        data, starts = get_bytes_and_offsets(
            self._packed_ids(chunks.vocabulary.to_numpy(zero_copy_only=False).tolist())
        )
        counts = (np.diff(starts) // 4)[chunks.ids]
        ids = data.view(np.int32)[concat_ranges((starts // 4)[chunks.ids], counts)]
        ids, offsets = self._with_unknowns_joined(
            ids, lengths_to_offsets(counts)[chunks.offsets]
        )
        _verify_against_library(
            self._library,
            texts[self._checked_texts].to_pylist(),
            lists(ids, offsets)[self._checked_texts],
        )
        for special_id, side in ((self._begin, np.s_[:-1]), (self._end, np.s_[1:])):
            if special_id is not None:
                ids = np.insert(ids, offsets[side], special_id)
                offsets = offsets + np.arange(len(offsets))
        return lists(ids, offsets)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Normalize texts and escape their spaces. Only the library can apply a precompiled character map."""
        if self._model.maps_characters or self._model.removes_extra_spaces:
            return pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        prefix = SPACE if self._model.adds_prefix else ""
        return pa.array(
            [text and prefix + text.replace(" ", SPACE) for text in texts.to_pylist()],
            pa.string(),
        )

    def _packed_ids(self, chunks: list[str]) -> pa.Array:
        """Return each chunk's token ids packed as bytes. Cache misses are merged, verified and cached."""
        if (
            len(self._remembered) > _REMEMBERED_CHUNKS
            or self._remembered_characters > _REMEMBERED_CHARACTERS
        ):
            self._remembered, self._remembered_characters = {}, 0
        uncached = [chunk for chunk in chunks if chunk not in self._remembered]
        merged, offsets = unnest(pa.array(map(self._agenda.merge, uncached), _IDS))
        ids, offsets = self._with_unknowns_joined(merged.to_numpy(), offsets)
        _verify_against_library(self._chunk_library, uncached, lists(ids, offsets))
        self._remembered.update(
            zip(uncached, binaries(ids, offsets).to_numpy(zero_copy_only=False))
        )
        self._remembered_characters += sum(map(len, uncached))
        return pa.array(map(self._remembered.get, chunks), pa.binary())

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each list into a single id."""
        is_unknown = ids == self._agenda.unknown_id
        is_repeat = np.zeros(len(ids) + 1, bool)
        if not is_unknown.any():
            return ids, offsets
        is_repeat[1:-1] = is_unknown[1:] & is_unknown[:-1]
        is_repeat[offsets] = False
        return ids[~is_repeat[:-1]], lengths_to_offsets(~is_repeat[:-1])[offsets]


class Decoder:
    """Decodes a batch of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
        surfaces[model.kinds.index(PieceType.UNKNOWN)] = model.unknown_surface.encode()
        for byte, token_id in model.byte_ids().items():
            surfaces[token_id] = bytes([min(byte, _STRAY_BYTE)])
        for token_id in model.ids_of(PieceType.CONTROL).values():
            surfaces[token_id] = bytes([_NOTHING])
        surfaces.append(bytes([_NOTHING]))

        # Strip the leading space added by encoding from each piece up to and including a text's first visible one.
        strip_prefix = model.adds_prefix or model.removes_extra_spaces
        stripped = [
            raw[strip_prefix and piece.startswith(SPACE) :]
            for piece, raw in zip([*model.pieces, ""], surfaces)
        ]
        rendered = stripped if model.removes_extra_spaces else surfaces
        self._is_visible = np.array(
            [surface not in (b"", bytes([_NOTHING])) for surface in rendered]
        )
        self._surfaces = pa.array(surfaces + stripped, pa.large_binary())

    def __call__(self, encoded: pa.Array) -> pa.Array:
        flat_ids, offsets = unnest(encoded)
        num_surfaces = len(self._is_visible)
        ids = np.minimum(
            flat_ids.fill_null(-1).to_numpy().astype(np.uint64), num_surfaces - 1
        )
        visible_idx = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[
            concat_ranges(
                offsets[:-1], np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
            )
        ] += num_surfaces
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        return pa.array(
            [
                _decode_bytes(raw)
                for raw in binaries(data, byte_offsets[offsets]).to_pylist()
            ],
            pa.string(),
        )


def _decode_bytes(raw: bytes) -> str:
    try:
        return raw.strip(bytes([_NOTHING])).decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\ufffd",
            raw.decode(errors="surrogateescape").replace(chr(0xDC00 + _NOTHING), ""),
        )


def _verify_against_library(
    processor: SentencePieceProcessor, texts: list[str], encoded: pa.Array
) -> None:
    expected = pa.array(processor.encode(texts, num_threads=1), _IDS)
    if not expected.equals(encoded):
        text = next(
            text
            for text, reference, actual in zip(texts, expected, encoded)
            if reference != actual
        )
        raise LibraryMismatchError(
            f"The ids differ for the text that begins {text[:80]!r}"
        )
