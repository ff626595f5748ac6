"""Tests for SentencePiece encoding, byte spans and decoding against the sentencepiece library."""

from __future__ import annotations

import random
from importlib.resources import files

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from landfall.llm import batches, vocabularies
from landfall.llm.pieces import PieceModel
from landfall.llm.queries import PIECE_MODEL
from landfall.runtime import create_local_dataframe
from tests.compare import collect_tuples
from tests.llm import made_up


def make_model_variant(
    rules: str = "",
    trims: bool = False,
    leading_space: bool = True,
    byte_fallback: bool = True,
) -> bytes:
    """Serialise the public model with custom normalisation settings, using sentencepiece's precompiled rules."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        made_up.tokenizer_path(PIECE_MODEL).read_bytes()
    )
    spec = model.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = trims, leading_space
    if rules:
        spec.precompiled_charsmap = (
            files("sentencepiece") / "package_data" / f"{rules}.bin"
        ).read_bytes()
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


VARIANTS = [
    {},
    {"rules": "nmt_nfkc", "trims": True},
    {"rules": "nfkc_cf"},
    {"rules": "nmt_nfkc_cf", "leading_space": False},
    {"trims": True, "leading_space": False, "byte_fallback": False},
]


@pytest.mark.parametrize("settings", VARIANTS)
def test_ids_spans_and_decoding_match_sentencepiece(spark, monkeypatch, settings):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 30_000)
    reference = SentencePieceProcessor(model_proto=make_model_variant(**settings))
    texts = [
        None,
        "",
        " ",
        "▁",
        " " * 100,
        "x" * 5000,
        "many words, " * 10_000,
        *made_up.make_edge_case_texts(800),
    ]
    docs_df = made_up.documents(spark, enumerate(texts)).coalesce(2)
    encoded_df = PieceModel.parse(make_model_variant(**settings)).encode(
        docs_df, round_trip=True
    )
    actual = sorted(encoded_df.collect())
    assert len(actual) == len(texts) and made_up.preserves_input_columns(
        encoded_df, actual
    )
    for row in actual:
        pieces = reference.encode_as_proto(row.text or "").pieces
        assert row.ids == [
            piece.id for piece in pieces
        ] and row.decoded == reference.decode(row.ids)
        assert [*zip(row.starts, row.ends)] == [
            (piece.begin, piece.end) for piece in pieces
        ], row.text


def test_byte_spans_refer_to_text_before_normalisation(spark):
    model = PieceModel.parse(make_model_variant("nmt_nfkc_cf", trims=True))
    text = "  The \t ﬁrst Ｗord "
    (row,) = model.encode(
        made_up.documents(spark, [(1, text)]), round_trip=True
    ).collect()
    assert row.decoded == "the first word"
    assert [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ] == ["The", " \t ﬁrst", " Ｗord"]


@pytest.mark.parametrize("settings", [VARIANTS[0], VARIANTS[1], VARIANTS[3]])
def test_decoding_arbitrary_ids_matches_sentencepiece(spark, settings):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=make_model_variant(**settings))
    token_ids = [0, 1, 2, 35, 132, 153, 229, 259, 260, 264, 272, 28705, 28726, 31999]
    sequences = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(2000)]
    df = create_local_dataframe(
        spark,
        enumerate([*sequences, None, [None], [5, -1], [32_000]]),
        "no int, ids array<int>",
    )
    decoded_df = df.select(
        "no", PieceModel.parse(make_model_variant(**settings)).decode(F.col("ids"))
    )
    assert [text for _, text in sorted(collect_tuples(decoded_df))] == [
        *map(reference.decode, sequences),
        None,
        None,
        None,
        None,
    ]


def test_encode_handles_malformed_rows_and_empty_input(spark):
    model = PieceModel.load(spark, PIECE_MODEL)
    # Deliberately corrupt text: the second byte is invalid UTF-8.
    docs_df = spark.range(2).selectExpr(
        "CAST(NULL AS long) AS doc_id", "CAST(X'61FF' AS string) AS text", "1 AS ids"
    )
    assert [
        row.decoded for row in model.encode(docs_df, round_trip=True).collect()
    ] == ["a�"] * 2
    assert model.encode(made_up.documents(spark, [])).collect() == []
