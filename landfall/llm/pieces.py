"""SentencePiece encoding and decoding, with source byte offsets for each encoded piece.

Texts are normalised here to track their alignment. SentencePiece then segments each distinct normalised word, and the
piece lengths are mapped back through the alignment to byte spans in the source. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from landfall.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    sliced_udf,
    to_struct_array,
)
from landfall.llm.frames import valid_text, with_struct_fields
from landfall.llm.normalisation import (
    SPACE,
    SPACE_MARK,
    AlignedTexts,
    CharacterMap,
    Normaliser,
)
from landfall.llm.vocabularies import WordCache, read_tokenizer_file

_WORDS_PER_CALL = 16


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. Ids and decoded texts match the library's output, without sampling or BOS/EOS ids."""

    serialised: bytes
    # The same model with normalisation disabled.
    segmenter: bytes
    normaliser: Normaliser
    # Indexed by id: its decoded bytes, and whether a text starting with it can be decoded by concatenation alone.
    surfaces: pa.Array
    plain: np.ndarray
    splits_at_words: bool
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> PieceModel:
        return cls.parse(read_tokenizer_file(spark, name, folder))

    @classmethod
    def parse(cls, serialised: bytes) -> PieceModel:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        spec = model.normalizer_spec
        trainer = model.trainer_spec
        piece_types = model.SentencePiece
        if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported"
            )
        if spec.precompiled_charsmap and any(
            piece.type == piece_types.USER_DEFINED for piece in model.pieces
        ):
            raise ValueError(
                "Models with both normalisation rules and user-defined pieces are not supported"
            )
        rules = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        normaliser = Normaliser(
            rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces
        )
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)

        def decode_piece(piece) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            special_surfaces = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: trainer.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(SPACE_MARK, " ")
            ).encode()

        plain = np.array(
            [
                piece.type == piece_types.NORMAL and piece.piece != SPACE_MARK
                for piece in model.pieces
            ]
        )
        plain &= not model.denormalizer_spec.precompiled_charsmap
        has_multiword_pieces = any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        )
        splits_at_words = trainer.model_type == trainer.BPE and not has_multiword_pieces
        surfaces = pa.array(map(decode_piece, model.pieces), pa.large_binary())
        return cls(
            serialised,
            model.SerializeToString(),
            normaliser,
            surfaces,
            plain,
            splits_at_words,
            trainer.eos_id,
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that can hold every id."""
        return np.dtype("<u2" if len(self.surfaces) <= 2**16 else "<u4")

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Encode each ``text`` in full, adding its ``ids`` and each piece's UTF-8 byte span (``starts``, ``ends``).

        Spans are contiguous. A piece with no source text of its own, such as the added leading space or a non-final
        byte of a character, has an empty span. ``round_trip`` also adds the ``decoded`` text in the same pass. A null
        or empty text has no pieces, invalid UTF-8 is first replaced with U+FFFD, and every input row is returned
        exactly once, regardless of its other columns.
        """
        schema = (
            "ids array<int>, starts array<int>, ends array<int>"
            + ", decoded string" * round_trip
        )

        def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
            encoder, decoder = _Encoder(self), _Decoder(self)

            def encode_batch(texts: pa.Array) -> pa.Array:
                fields = encoder.with_spans(texts)
                return (
                    to_struct_array(**fields, decoded=decoder(fields["ids"]))
                    if round_trip
                    else to_struct_array(**fields)
                )

            return encode_batch

        return with_struct_fields(
            docs, sliced_udf(make_batch_encoder, schema, valid_text())
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text. Returns null if the array is null or contains a null or out-of-range id."""
        return sliced_udf(lambda: _Decoder(self), "string", ids.cast("array<long>"))

    def packed_ids(self) -> Column:
        """Pack the ids of ``text`` and a trailing EOS id as ``id_type`` bytes. A text with no pieces yields no bytes."""
        if self.end_id < 0:
            raise ValueError("The model has no end id to separate documents with")
        return sliced_udf(lambda: _Encoder(self).packed, "binary", valid_text())


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = SentencePieceProcessor(model_proto=model.segmenter)
        self._widths = pc.binary_length(model.surfaces).to_numpy().astype(np.int32)
        self._memo = WordCache(self._segment)

    def with_spans(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, source_offsets = to_byte_buffer(texts)
        aligned = self._model.normaliser.normalise(data, source_offsets)
        codes, offsets = self._codes(aligned)
        counts = np.diff(offsets)
        starts = aligned.origins[self._bounds(codes)[:-1]] - np.repeat(
            source_offsets[:-1].astype(np.int32), counts
        )
        ends = np.roll(starts, -1)
        ends[offsets[1:][counts > 0] - 1] = (aligned.ends - source_offsets[:-1])[
            counts > 0
        ]
        fields = {"ids": self._ids(codes), "starts": starts, "ends": ends}
        return {name: to_list_array(values, offsets) for name, values in fields.items()}

    def packed(self, texts: pa.Array) -> pa.Array:
        codes, offsets = self._codes(
            self._model.normaliser.normalise(*to_byte_buffer(texts))
        )
        non_empty = np.diff(offsets) > 0
        ids = np.insert(
            self._ids(codes).astype(self._model.id_type),
            offsets[1:][non_empty],
            self._model.end_id,
        )
        return to_binary_array(
            ids, (offsets + lengths_to_offsets(non_empty)) * ids.itemsize
        ).cast(pa.binary())

    def _codes(self, texts: AlignedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece codes and each text's offset into them.

        A code is a piece id, or the negated byte length of an unknown piece.
        """
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._model.splits_at_words:
            is_boundary[1:-1] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, offsets = to_byte_buffer(
            self._memo(to_binary_array(texts.data, boundaries))
        )
        return (
            codes.view(np.int32),
            offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes < 0, self._segmenter.unk_id(), codes)

    def _bounds(self, codes: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in the normalised text."""
        return lengths_to_offsets(
            np.where(codes < 0, -codes, self._widths.take(codes, mode="clip"))
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return each word's codes as bytes. Words are batched for SentencePiece where no piece can span them."""
        data, offsets = to_byte_buffer(words)
        can_concat = (
            (data[offsets[1:-1]] == SPACE)
            & (data[offsets[1:-1] - 1] != SPACE)
            & self._model.splits_at_words
        )
        can_concat[::_WORDS_PER_CALL] = False
        phrases = to_binary_array(
            data, np.delete(offsets, np.flatnonzero(can_concat) + 1)
        ).to_pylist()
        unk_id = self._segmenter.unk_id()
        segmented = self._segmenter.encode(phrases, num_threads=1)
        for phrase, ids in zip(phrases, segmented):
            if unk_id in ids:
                pieces = self._segmenter.encode_as_pieces(phrase.decode())
                widths = [
                    len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces
                ]
                ids[:] = [
                    -width if piece_id == unk_id else piece_id
                    for piece_id, width in zip(ids, widths)
                ]
        codes = np.fromiter(chain.from_iterable(segmented), np.int32)
        return to_binary_array(codes, 4 * np.searchsorted(self._bounds(codes), offsets))


class _Decoder:
    """Decodes ids by concatenating the bytes of their pieces.

    Falls back to SentencePiece for the rare texts whose first piece or bytes need special handling.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._library = SentencePieceProcessor(model_proto=model.serialised)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        model = self._model
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        clipped_ids = ids.clip(0, len(model.surfaces) - 1)
        valid_mask = id_lists.is_valid().to_numpy(zero_copy_only=False)
        valid_mask[
            np.searchsorted(offsets, np.flatnonzero(clipped_ids != ids), "right") - 1
        ] = False
        data, piece_offsets = to_byte_buffer(model.surfaces.take(clipped_ids))
        raw_texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        rows = zip(valid_mask, raw_texts, np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                self._text(raw, row_ids) if is_valid else None
                for is_valid, raw, row_ids in rows
            ],
            pa.string(),
        )

    def _text(self, raw: bytes, ids: np.ndarray) -> str:
        normaliser = self._model.normaliser
        text = raw.decode(errors="replace")
        if len(ids) and (not self._model.plain[ids[0]] or "�" in text):
            return self._library.decode(ids.tolist())
        return (
            text.removeprefix(" ")
            if normaliser.adds_leading_space or normaliser.trims_spaces
            else text
        )
