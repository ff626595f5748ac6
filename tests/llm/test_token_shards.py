"""Tests for the Feistel permutation and for round-tripping documents through token shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from landfall.llm import frames
from landfall.llm.feistel import permute
from landfall.llm.pieces import PieceModel
from landfall.llm.queries import PIECE_MODEL
from landfall.llm.token_shards import read_sequences, write_token_shards
from tests.llm import made_up

SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 50}


def corpus() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(made_up.words(rng, rng.choice([1, 5, 40]))))
        for doc_id in range(80)
    ]
    return [
        *rows,
        rows[0],
        (None, "no id"),
        (100, None),
        (101, ""),
        (102, " ".join(made_up.words(rng, 2000))),
    ]


def read_shard_bytes(folder: Path) -> dict[str, bytes]:
    return {
        shard.name: shard.read_bytes() for shard in sorted(folder.glob("shard-*.bin"))
    }


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel.load(spark, PIECE_MODEL)


@pytest.fixture(scope="module")
def written(spark, model, tmp_path_factory) -> tuple[Path, list]:
    folder = tmp_path_factory.mktemp("shards") / "with space"
    return folder, sorted(
        write_token_shards(
            made_up.documents(spark, corpus()), model, str(folder), **SHARD_OPTIONS
        ).collect()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permuted = permute(np.arange(size), size, key=5)
    assert sorted(permuted) == list(range(size))
    assert permute(permuted, size, key=5, inverse=True).tolist() == list(range(size))


def test_permutation_is_uncorrelated_key_dependent_and_supports_large_domains():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, len(indices), key) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.04
    )
    assert np.array_equal(
        permute(permute(indices, 10**17, -3), 10**17, -3, inverse=True), indices
    )


def test_token_stream_round_trips_all_non_empty_documents(written, model):
    folder, index = written
    sequences = list(read_sequences(str(folder)))
    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence for row in index]
    )
    sorted_index = sorted(index, key=lambda row: row.sequence)
    tokens = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    reference = SentencePieceProcessor(model_proto=model.serialised)
    texts = [
        reference.decode(ids.tolist())
        for ids in np.split(tokens, np.flatnonzero(tokens == model.end_id)[:-1] + 1)
    ]

    doc_ids, is_continuation = [], False
    for row in sorted_index:
        doc_ids += row.doc_ids[is_continuation:]
        is_continuation = bool(sequences[row.slot][-1] != model.end_id)
    assert Counter(zip(doc_ids, texts, strict=True)) == Counter(
        row for row in corpus() if row[1]
    )


def test_slots_have_fixed_stride_and_reads_resume_from_any_slot(written):
    folder, index = written
    shards = list(read_shard_bytes(folder).values())
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {50 * 128}
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:128]) == row.crc32
        for row in index
    )
    for slot in (49, 50, len(index) - 1, len(index)):
        assert list(map(zlib.crc32, read_sequences(str(folder), slot))) == [
            row.crc32 for row in index[slot:]
        ]


def test_interrupted_write_resumes_and_output_is_independent_of_partitioning(
    spark, model, written, tmp_path, monkeypatch
):
    docs_df = made_up.documents(spark, corpus()[::-1]).repartition(3)
    original_settle = frames.settle
    checkpoints = []

    def interrupt_second_checkpoint(df, path):
        checkpoints.append(Path(path))
        if len(checkpoints) == 2:
            checkpoints[1].mkdir(parents=True)
            (checkpoints[1] / "part-0.parquet").write_text(
                "half a file, made up for the test"
            )
            raise KeyboardInterrupt
        return original_settle(df, path)

    monkeypatch.setattr(frames, "settle", interrupt_second_checkpoint)
    with pytest.raises(KeyboardInterrupt):
        write_token_shards(docs_df, model, str(tmp_path), **SHARD_OPTIONS)
    assert (
        sorted(
            write_token_shards(docs_df, model, str(tmp_path), **SHARD_OPTIONS).collect()
        )
        == written[1]
    )
    assert [path.parent for path in checkpoints[1:]] == [
        checkpoints[1].parent
    ] * 2 and (checkpoints[1] / "part-0.parquet").exists()
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, model, str(tmp_path), key=1, **SHARD_OPTIONS)


def test_empty_input_writes_no_shards(spark, model, tmp_path):
    assert (
        write_token_shards(made_up.documents(spark, []), model, str(tmp_path)).collect()
        == []
    )
    assert (
        list(read_sequences(str(tmp_path))) == [] and read_shard_bytes(tmp_path) == {}
    )
