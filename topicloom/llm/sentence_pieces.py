"""SentencePiece encoding and decoding for BPE models, as map-only transformations (no shuffle)."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from topicloom.llm.batches import map_texts
from topicloom.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 48

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``SPACE_MARK`` replaced by a plain space in each piece."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    leading_space: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` if this module cannot reproduce the model's token ids exactly.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    proto = ModelProto.FromString(file.read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    scores, ids, byte_ids, surfaces = {}, {}, {}, []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            scores[piece], ids[piece] = entry.score, token_id
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            value = int(entry.piece[1:-1], 16)
            byte_ids[value] = token_id
            surfaces.append(bytes([value]))
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(f"{file} has user-defined or unused pieces")

    requirements = {
        "BPE": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": len(byte_ids) == 256,
        "identity normalisation": not normalizer.precompiled_charsmap,
        "all spaces kept": not normalizer.remove_extra_whitespaces,
        "a piece for each character in use": set("".join(scores)) <= scores.keys(),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"{file} isn't a model with {', '.join(unmet)}")
    ordered_byte_ids = [byte_ids[value] for value in range(256)]
    return PieceModel(
        scores,
        ids,
        ordered_byte_ids,
        trainer.unk_id,
        surfaces,
        normalizer.add_dummy_prefix,
    )


def encode(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Replace the ``text`` column with ``ids``, its token ids without BOS or EOS tokens.

    Each row is encoded independently, without truncation, in time linear in its length, so
    duplicate rows are preserved. Null and empty texts produce no ids. Other columns pass through
    unchanged, including nulls, except that an existing ``ids`` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    unsplittable = _unsplittable_byte_pairs(model)
    return map_texts(
        df, text, "ids array<int>", lambda: _TextEncoder(model, unsplittable)
    )


def _unsplittable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that can occur inside a piece or a UTF-8 character."""
    unsplittable = np.zeros((256, 256), bool)
    vocab_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in model.scores), np.uint8
    )
    unsplittable[vocab_bytes[:-1], vocab_bytes[1:]] = True
    unsplittable[:, 0x80:0xC0] = True
    return unsplittable


class _TextEncoder:
    """Splits texts into words at boundaries no piece can span, and encodes each unique word once."""

    def __init__(self, model: PieceModel, unsplittable: np.ndarray) -> None:
        self._model, self._joined = model, unsplittable
        self._pack = _make_word_encoder(model)
        self._recall = lru_cache(WORD_CACHE_SIZE)(self._pack)

    def __call__(self, texts: list[bytes]) -> list[list[np.ndarray]]:
        normalized = [self._normalize(content) for content in texts]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        content = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._joined[content[:-1], content[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        encoded_words = [
            (
                self._recall(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._pack(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids_by_word = pa.array(encoded_words, pa.large_binary()).take(words.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), ids_by_word
        )
        packed = pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
        return [[np.frombuffer(ids, np.int32) for ids in packed.to_pylist()]]

    def _normalize(self, content: bytes) -> bytes:
        prefix = " " if content and self._model.leading_space else ""
        return (prefix + _decode_utf8(content).replace(SPACE_MARK, " ")).encode()


def _make_word_encoder(model: PieceModel) -> Callable[[bytes], bytes]:
    """Return a function that encodes a word as packed 32-bit token ids."""
    tokenize = PrefixTableEncoder(model.scores).cut
    packed_ids = {
        piece: array("i", [token_id]).tobytes() for piece, token_id in model.ids.items()
    }

    def byte_fallback(character: str) -> bytes:
        return array(
            "i", [model.byte_ids[value] for value in character.encode()]
        ).tobytes()

    return lambda word: b"".join(
        [
            packed_ids.get(piece) or byte_fallback(piece)
            for piece in tokenize(word.decode())
        ]
    )


def decode(
    df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the token ids of each row, adding or replacing the ``text`` column.

    Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and
    each invalid UTF-8 byte becomes U+FFFD. A null list decodes to null.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoder = _PieceDecoder(model)
        texts = (
            decoder(row.values.fill_null(-1).to_numpy()) if row.is_valid else None
            for row in id_lists
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    return df.withColumn(text, decode_batch(ids))


def round_trip(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, producing ``ids`` and ``decoded`` columns."""
    unsplittable = _unsplittable_byte_pairs(model)

    def init_task() -> Callable[[list[bytes]], list[list]]:
        encoder = _TextEncoder(model, unsplittable)
        decoder = _PieceDecoder(model)

        def encode_and_decode(texts: list[bytes]) -> list[list]:
            [id_lists] = encoder(texts)
            return [id_lists, list(map(decoder, id_lists))]

        return encode_and_decode

    return map_texts(df, text, "ids array<int>, decoded string", init_task)


class _PieceDecoder:
    """Decodes token ids to text, stripping the leading space added during encoding."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = np.array(model.surfaces, dtype=object)
        self._visible = self._surfaces.astype(bool)

    def __call__(self, ids: np.ndarray) -> str:
        model = self._model
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, model.unknown_id)
        ids = ids[self._visible[ids]]
        decoded = _decode_utf8(b"".join(self._surfaces[ids].tolist()))
        literal_space_ids = model.byte_ids[ord(" ")], model.unknown_id
        if decoded and model.leading_space and ids[0] not in literal_space_ids:
            return decoded.removeprefix(" ")
        return decoded


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8 as SentencePiece does, with one U+FFFD for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
