"""Tests for token counting with compiled transducers against the tokenizers library."""

from __future__ import annotations

import json
import operator
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries, transducers
from landfall.llm.token_counts import TokenCounter
from tests.compare import collect_tuples
from tests.llm import made_up


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter.load(spark, queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def sizes():
    reference = Tokenizer.from_file(str(made_up.tokenizer_path(queries.BYTE_TOKENIZER)))
    return lambda text: (
        len((text or "").encode()),
        len(reference.encode(text or "", add_special_tokens=False)),
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 33])
def test_prefix_scan_preserves_order(length):
    items = np.array([f"{i}," for i in range(length)], object)
    assert transducers.prefix_scan(items, operator.add).tolist() == list(
        accumulate(items)
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "partitions"), [(7, None), (83, 3), (4096, None)]
)
def test_counts_match_reference_regardless_of_chunk_boundaries(
    spark, counter, sizes, chunk_bytes, partitions
):
    rng = random.Random(chunk_bytes)
    long_runs = [
        "a" * 9001,
        "-" * 700,
        " " * 500 + "x",
        "\n" * 501,
        "語" * 900,
        "<|endoftext|>" * 40,
        "'re" * 99,
    ]
    long_runs.append("".join(rng.choices("etaoinshr", k=6000)))
    rows = list(
        enumerate(
            [None, "", *long_runs, *made_up.make_edge_case_texts(300, 400, chunk_bytes)]
        )
    )
    rows += [
        rows[20],
        (20, "another text under the same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    actual = counter.count(
        made_up.documents(spark, rows).coalesce(2), chunk_bytes, partitions
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, *sizes(text)) for doc_id, text in rows
    )
    for row in actual:
        assert row.running_tokens == sorted(row.running_tokens)
        assert len(row.running_tokens) == max(1, -(-row.n_bytes // chunk_bytes))


def test_counts_match_reference_for_character_class_sequences_and_rare_characters(
    spark, counter, sizes, monkeypatch
):
    monkeypatch.setattr(transducers, "MOST_TRANSITIONS", 500)
    code_points = [cp for cp in range(0, 0x32000, 37) if not 0xD800 <= cp < 0xE000]
    texts = [
        *map("".join, product("xsrel1!' \n", repeat=4)),
        *(f"{chr(cp)}'s  {chr(cp)}" for cp in code_points),
    ]
    counts_df = counter.count(made_up.documents(spark, enumerate(texts)).coalesce(2))
    assert [row[1:3] for row in sorted(collect_tuples(counts_df))] == list(
        map(sizes, texts)
    )


def test_empty_input_returns_no_rows(spark, counter):
    assert counter.count(made_up.documents(spark, [])).collect() == []


def test_compile_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="compiled"):
        TokenCounter.compile(
            json.loads(made_up.tokenizer_path("word_bpe_49k.json").read_text())
        )


def test_query_counts_tokens_for_every_document(spark, sample_folder, sizes):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    expected = sorted(
        (doc["doc_id"], *sizes(doc["text"]), sizes(doc["text"])[1] > 512)
        for doc in docs
    )
    assert (
        sorted(collect_tuples(queries.token_counts(spark, sample_folder))) == expected
    )
