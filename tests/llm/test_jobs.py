"""CLI tests for the corpus jobs, using synthetic documents, labels and vectors."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from landfall.llm import jobs
from landfall.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from landfall.llm.token_shards import read_sequences
from tests.llm import made_up

FIRST, SECOND, THIRD = (made_up.words(random.Random(seed), 40) for seed in range(3))
TEXTS = [
    " ".join(words)
    for words in (
        FIRST,
        FIRST,
        SECOND[:30] + FIRST[:10],
        THIRD[:10] + ["IDIOT!!!"] * 30,
    )
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "documents": {
            "doc_id": [0, 1, 2, 3],
            "text": TEXTS,
            "source": ["books", "web", "web", "forum"],
        },
        "labels": {
            "doc_id": [0, 1, 2, 3],
            "toxic": [0, 0, 0, 1],
            "quality": [1, 1, 1, 0],
        },
        "embeddings": {
            "vec_id": [0, 1, 2],
            "embedding": [[1.0, 0.0], [1.0, 0.5], [0.0, 1.0]],
            "label": [1, 1, 1],
        },
        "probes": {"vec_id": [2], "embedding": [[0.0, 2.0]]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return path


def run(folder, output, command: str) -> int:
    return jobs.main(
        [*command.split(), "--input", str(folder), "--output", str(output)]
    )


def read_output_column(output, column: str) -> list:
    table = pq.read_table(output)
    return table.sort_by(table.column_names[0])[column].to_pylist()


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("score-toxicity", "kept", [True, True, True, False]),
        ("score-quality --prior 0.75", "kept", [True, True, True, False]),
        ("drop-near-duplicates --threshold 0.9", "doc_id", [0, 2, 3]),
        ("cut-repeats --window 10", "n_removed", [0, 40, 10, 0]),
        ("mix-sources --weights books=2,forum=1 --share 0.75", "doc_id", [0, 0, 3]),
        ("group-embeddings --threshold 0.8", "component_id", [0, 0, 2]),
        ("search-embeddings --k 1", "vec_id", [1, 0, 1]),
        ("search-embeddings --k 1 --queries probes", "vec_id", [2]),
    ],
)
def test_job_writes_expected_output(folder, tmp_path, command, column, expected):
    assert run(folder, tmp_path / "result", command) == 0
    assert read_output_column(tmp_path / "result", column) == expected


@pytest.mark.parametrize(
    ("kind", "options", "other"),
    [("toxicity", "", "quality"), ("quality", "--prior 0.75", "toxicity")],
)
def test_saved_model_scores_unlabeled_corpus(
    folder, tmp_path, capsys, kind, options, other
):
    # With this number of folds, only the first document is held out.
    model_dir = tmp_path / "model"
    unlabeled_dir = tmp_path / "later"
    num_folds = zlib.crc32(b"0")
    assert run(folder, model_dir, f"fit-{kind} --folds {num_folds} {options}") == 0
    assert read_output_column(model_dir / "report", "documents") == [1] * 9
    unlabeled_dir.mkdir()
    (unlabeled_dir / "documents.parquet").symlink_to(folder / "documents.parquet")
    assert (
        run(unlabeled_dir, tmp_path / "scores", f"score-{kind} --model {model_dir}")
        == 0
    )
    assert read_output_column(tmp_path / "scores", "kept") == [True, True, True, False]
    assert (
        run(unlabeled_dir, tmp_path / "wrong", f"score-{other} --model {model_dir}")
        == 1
    )
    assert f"no {other.title()}Model" in capsys.readouterr().err


def test_tokenization_jobs_match_reference_tokenizers(folder, tmp_path):
    for command in (
        "encode-pieces",
        "count-tokens",
        "write-shards --sequence-length 16",
    ):
        assert run(folder, tmp_path / command.split()[0], command) == 0
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(made_up.tokenizer_path(PIECE_MODEL))
    )
    tokenizer = Tokenizer.from_file(str(made_up.tokenizer_path(BYTE_TOKENIZER)))
    assert read_output_column(tmp_path / "encode-pieces", "ids") == sp_processor.encode(
        TEXTS
    )
    assert read_output_column(tmp_path / "count-tokens", "n_tokens") == [
        len(tokenizer.encode(text)) for text in TEXTS
    ]
    token_counts = Counter(
        token
        for sequence in read_sequences(str(tmp_path / "write-shards"))
        for token in sequence.tolist()
    )
    del token_counts[sp_processor.eos_id()]
    assert token_counts == Counter(
        token for sequence in sp_processor.encode(TEXTS) for token in sequence
    )


def test_reports_existing_output_and_missing_input_table(folder, tmp_path, capsys):
    assert (
        run(folder, folder, "cut-repeats") == 1 and "exists" in capsys.readouterr().err
    )
    assert (
        run(tmp_path, tmp_path / "result", "cut-repeats") == 1
        and "no table documents" in capsys.readouterr().err
    )
