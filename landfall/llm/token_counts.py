"""Exact token counts for a byte-level BPE tokenizer, computed from independently processed chunks.

Texts are split into fixed-size byte chunks, ignoring character, word and special token boundaries. Each chunk is
reduced to a *state map*, which gives its output and exit state for any entry state. The transducers stop depending on
the entry state at the first *sync point*, a pre-token boundary that holds whatever the neighbouring chunks contain.
A map therefore has three small parts: ``head``, the bytes before that point, whose effect depends on the entry state;
``tokens``, the token count from there on; and ``tail``, the bytes after the last sync point, which represent the exit
state. Maps compose associatively by tokenising one map's tail together with the next map's head, so a prefix scan
gives the running token count of a text. Only the maps are shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from landfall.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    sliced_udf,
    to_struct_array,
)
from landfall.llm.frames import valid_text
from landfall.llm.transducers import Kind, Merger, Splitter, State, prefix_scan
from landfall.llm.vocabularies import WordCache, read_tokenizer_file

_MAX_UTF8_BYTES = 4
_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)
# Sentinel that terminates each text in a batch. This byte never occurs in valid UTF-8.
_TEXT_END = 0xFF


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens like the ``tokenizers`` library, without adding special tokens. Those in a text count as one each."""

    merges: list[tuple[bytes, bytes]]
    specials: list[bytes]
    kind_of_code_point: np.ndarray
    splitter: Splitter

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> TokenCounter:
        return cls.compile(json.loads(read_tokenizer_file(spark, name, folder)))

    @classmethod
    def compile(cls, tokenizer: dict) -> TokenCounter:
        """Build a counter from parsed tokenizer JSON. Raises ``ValueError`` unless it is plain byte-level BPE."""
        _check_supported(tokenizer)
        # The file encodes each byte as a printable character: itself if printable, else the next code point from 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        merges = [
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
            for pair in pairs
        ]
        special_tokens = [
            token["content"].encode() for token in tokenizer["added_tokens"]
        ]
        return cls(merges, special_tokens, _classify_code_points(), Splitter())

    def count(
        self,
        docs: DataFrame,
        chunk_bytes: int = 4096,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``running_tokens`` for each row of ``docs``.

        ``running_tokens`` holds the cumulative number of tokens finalised by the end of each chunk. ``num_partitions``
        repartitions the chunks, which is worth a shuffle if the data is skewed by a few very large texts. Null text is
        treated as empty and invalid UTF-8 as U+FFFD. Duplicate rows and rows with a null id are preserved.
        """
        if chunk_bytes < 1:
            raise ValueError(f"chunk_bytes must be at least 1, not {chunk_bytes}")
        texts = docs.select("doc_id", valid_text().cast("binary").alias("bytes"))
        n_bytes = F.length("bytes")
        starts = F.sequence(
            F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(chunk_bytes)
        )
        exploded_chunks = F.posexplode(
            F.transform(
                starts,
                lambda start: F.col("bytes").substr(start + 1, F.lit(chunk_bytes)),
            )
        )
        texts = texts.withColumns(
            {"n_bytes": n_bytes.cast("long"), "version": F.xxhash64("bytes")}
        )
        chunks = texts.select(
            "doc_id", "version", "n_bytes", exploded_chunks.alias("place", "chunk")
        )
        if num_partitions:
            chunks = chunks.repartition(num_partitions, "doc_id", "place")

        is_first = F.col("place") == 0
        is_last = (F.col("place").cast("long") + 1) * chunk_bytes >= F.col("n_bytes")
        schema = "head binary, tokens long, tail binary"
        state_map = sliced_udf(
            lambda: _TransducerPipeline(self).state_maps,
            schema,
            F.col("chunk"),
            is_first,
            is_last,
        )
        chunk_maps = chunks.withColumn("map", state_map).select(
            "doc_id", "version", "n_bytes", "place", "map.*"
        )
        doc_maps = chunk_maps.groupBy("doc_id", "version", "n_bytes").agg(
            F.array_sort(
                F.collect_set(F.struct("place", "head", "tokens", "tail"))
            ).alias("maps"),
            F.count_if(is_first).alias("rows"),
        )
        running_tokens = sliced_udf(
            lambda: _TransducerPipeline(self).running_tokens,
            "array<long>",
            F.col("maps"),
        )
        counts = doc_maps.withColumn("running_tokens", running_tokens).selectExpr(
            "*", "explode(sequence(1, rows))"
        )
        return counts.selectExpr(
            "doc_id",
            "n_bytes",
            "element_at(running_tokens, -1) AS n_tokens",
            "running_tokens",
        )


class _TransducerPipeline:
    """Runs the pre-tokenizer and BPE merge transducers within a single task."""

    def __init__(self, counter: TokenCounter) -> None:
        self._counter = counter
        self._memo = WordCache(self._count_pre_tokens)
        # A sync point must be at either end of a text, or at least this many bytes from the neighbouring chunks.
        self._margin = (counter.splitter.memory + 1) * _MAX_UTF8_BYTES + max(
            map(len, counter.specials), default=0
        )

    def state_maps(
        self, chunks: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        """Compute each chunk's state map. Without a sync point, the head is the whole chunk and the tail is null."""
        data, offsets, boundaries, can_restart, token_offsets = self._run(
            *to_byte_buffer(chunks)
        )
        ends = offsets[1:] - 1
        safe_starts = np.minimum(
            offsets[:-1] + self._margin * ~is_first.to_numpy(zero_copy_only=False), ends
        )
        safe_ends = np.maximum(
            ends - self._margin * ~is_last.to_numpy(zero_copy_only=False), offsets[:-1]
        )
        boundaries = boundaries[can_restart]
        token_offsets = token_offsets[can_restart]
        first = np.searchsorted(boundaries, safe_starts)
        last = np.searchsorted(boundaries, safe_ends, "right") - 1
        has_sync = first <= last
        first, last = first * has_sync, last * has_sync
        head_ends = np.where(has_sync, boundaries[first], ends)
        tail_starts = np.where(has_sync, boundaries[last], ends)
        return to_struct_array(
            head=_gather_byte_ranges(data, offsets[:-1], head_ends),
            tokens=token_offsets[last] - token_offsets[first],
            tail=pc.if_else(
                has_sync, _gather_byte_ranges(data, tail_starts, ends), None
            ),
        )

    def running_tokens(self, maps: pa.Array) -> pa.Array:
        """Prefix-scan the state maps of all texts at once. Texts start and end at sync points, so they never interact."""
        _, heads, tokens, tails = maps.flatten().flatten()
        interleaved_indices = np.arange(2 * len(heads)).reshape(2, -1).T.ravel()
        data, bounds = to_byte_buffer(
            pa.concat_arrays([heads, tails]).take(interleaved_indices)
        )

        def compose(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            composed = np.where(left["has_cut"], left, right)
            both_synced = left["has_cut"] & right["has_cut"]
            boundary_tokens = self._count(
                _gather_byte_ranges(
                    data,
                    left["tail_start"][both_synced],
                    right["head_end"][both_synced],
                )
            )
            composed["tokens"][both_synced] += (
                boundary_tokens + right["tokens"][both_synced]
            )
            composed["tail_start"][both_synced] = right["tail_start"][both_synced]
            return composed

        fields = [
            tails.is_valid().to_numpy(zero_copy_only=False),
            bounds[1::2],
            tokens.to_numpy(),
            bounds[1::2],
        ]
        totals = prefix_scan(
            np.rec.fromarrays(fields, names="has_cut,head_end,tokens,tail_start"),
            compose,
        )["tokens"]
        offsets = lengths_to_offsets(pc.list_value_length(maps).to_numpy())
        return to_list_array(
            totals - np.repeat(np.append(0, totals)[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        _, offsets, boundaries, _, token_offsets = self._run(*to_byte_buffer(texts))
        return (
            token_offsets[np.searchsorted(boundaries, offsets[1:] - 1)]
            - token_offsets[np.searchsorted(boundaries, offsets[:-1])]
        )

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run both transducers over a buffer of concatenated texts.

        Returns the buffer with a sentinel after each text, the updated text offsets, the pre-token boundaries and, for
        each boundary, whether tokenisation can safely stop and restart there and the number of preceding tokens.
        """
        data = np.insert(data, offsets[1:], _TEXT_END)
        states, is_boundary = self._counter.splitter.run(self._kinds(data))
        boundaries = np.flatnonzero(is_boundary)
        counts = self._memo(
            to_binary_array(data, np.append(boundaries, len(data)))
        ).to_numpy()
        # Whitespace is split differently at the end of a text than before a word.
        can_restart = (states[boundaries] < int(State.SPACE)) | (
            data[boundaries] == _TEXT_END
        )
        return (
            data,
            offsets + np.arange(len(offsets)),
            boundaries,
            can_restart,
            lengths_to_offsets(counts)[:-1],
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        kind_lookup = self._counter.kind_of_code_point
        kinds = np.concatenate(
            [kind_lookup[:128], np.array([Kind.INSIDE] * 127 + [Kind.STOP], np.uint8)]
        ).take(data)
        lead_indices = np.flatnonzero((data >= 0xC0) & (data != _TEXT_END))
        n_continuation = 1 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
        code_points = data[lead_indices] & (0x3F >> n_continuation)
        for i in range(1, _MAX_UTF8_BYTES):
            code_points = np.where(
                n_continuation >= i,
                code_points << 6 | data.take(lead_indices + i, mode="clip") & 0x3F,
                code_points,
            )
        kinds[lead_indices] = kind_lookup.take(code_points, mode="clip")
        for special_token in self._counter.specials:
            starts = np.flatnonzero(data == special_token[0])
            for i, byte in enumerate(special_token):
                starts = starts[data.take(starts + i, mode="clip") == byte]
            kinds[concat_ranges(starts, np.full(len(starts), len(special_token)))] = (
                Kind.INSIDE
            )
            kinds[starts] = Kind.STOP
        return kinds

    @cached_property
    def _merger(self) -> Merger:
        return Merger(self._counter.merges)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        fixed_counts = {bytes([_TEXT_END]): 0} | dict.fromkeys(
            self._counter.specials, 1
        )
        texts = pre_tokens.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                fixed_counts[text] if text in fixed_counts else self._merger.count(text)
                for text in texts
            ],
            pa.int32(),
        )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    ).cast(pa.binary())


def _classify_code_points() -> np.ndarray:
    """Map each code point to its ``Kind``, using the ``tokenizers`` regex engine so that the Unicode versions match."""
    kinds = np.full(_CODE_POINTS, Kind.OTHER, np.uint8)
    for start in range(0, _CODE_POINTS, 2**16):
        plane = "".join(
            chr(code_point)
            for code_point in range(start, start + 2**16)
            if code_point not in _SURROGATES
        )
        plane = normalizers.Replace(Regex(r"[^\s\p{L}\p{N}]+"), "").normalize_str(plane)
        for kind, exclude_pattern in (
            (Kind.LETTER, r"\P{L}+"),
            (Kind.DIGIT, r"\P{N}+"),
            (Kind.BLANK, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                plane
            )
            kinds[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    overrides = {
        Kind.STMD: b"stmd",
        Kind.RV: b"rv",
        Kind.E: b"e",
        Kind.L: b"l",
        Kind.QUOTE: b"'",
        Kind.SPACE: b" ",
    }
    for kind, characters in overrides.items():
        kinds[list(characters)] = kind
    return kinds


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or tokenizer.get("normalizer")
    ):
        raise ValueError("Only plain BPE models without a normaliser can be compiled")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only the byte-level pre-tokenizer with its own pattern and no prefix space can be compiled"
        )
    if any(
        token.get(flag)
        for token in tokenizer["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            "Special tokens that look at the text around them cannot be compiled"
        )
    for left, right in product(
        [token["content"] for token in tokenizer["added_tokens"]], repeat=2
    ):
        if (left != right and left in right) or any(
            right.startswith(left[start:]) for start in range(1, len(left))
        ):
            raise ValueError(f"The special tokens {left} and {right} can overlap")
