"""Tests for the toxicity and quality classifiers on held-out documents. All text generated here is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.quality import (
    QualityModel,
    QualitySettings,
    compute_document_statistics,
)
from landfall.llm.toxicity import ToxicityModel, ToxicitySettings, counterfactuals
from landfall.llm.training import sample_by_hash, in_fold, threshold_report
from landfall.runtime import create_local_dataframe
from tests.compare import assert_tables_equal, collect_tuples
from tests.llm import made_up


def make_prose(rng: random.Random, num_words: int, *extra_words: str) -> str:
    words = [*made_up.words(rng, num_words, 300), *extra_words]
    rng.shuffle(words)
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def scores(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = model.transform(made_up.documents(spark, enumerate(texts)).coalesce(1))
    rows = sorted(scored_df.collect())
    assert len(rows) == len(texts) and made_up.preserves_input_columns(scored_df, rows)
    return [row.score for row in rows]


def test_counterfactuals_swap_whole_terms_within_their_group():
    pairs = counterfactuals(
        "Women and cats vote. No term in this menu!",
        [("women", "men"), ("cats", "dogs")],
        1,
    )
    assert list(pairs) == [("women and cats vote", "men and dogs vote")]


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_insults(spark):
    # The labels are deliberately biased: one identity term only appears alongside insults.
    rng = random.Random(0)
    insults = ["idiot", "moron", "clown", "loser"]
    texts = [
        (
            make_prose(rng, 30)
            if i % 4
            else make_prose(rng, 30, "muslim", *rng.sample(insults, 2))
        )
        for i in range(400)
    ]
    docs_df = made_up.documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (400, None)]
    )
    label_rows = [
        *((i, int(i % 4 == 0)) for i in range(401)),
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    eval_texts = [
        "A Muslim baker met a Muslim poet.",
        "A Hindu baker met a Hindu poet.",
        "You “IDIOT”, you clown…",
    ]

    baseline_scores = scores(
        spark,
        ToxicityModel.fit(
            docs_df, labels_df, ToxicitySettings(counterfactual_weight=0)
        ),
        eval_texts,
    )
    debiased_scores = scores(
        spark,
        ToxicityModel.fit(docs_df, labels_df),
        [*eval_texts, None, "", make_prose(rng, 100_000)],
    )
    assert baseline_scores[0] > 0.7 > 0.1 > baseline_scores[1]
    assert (
        debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
        and debiased_scores[0] < 0.1
        and debiased_scores[2] > 0.9
    )
    assert debiased_scores[3] == debiased_scores[4] < 0.1 and debiased_scores[5] < 0.5


def test_training_sample_is_deduplicated_by_doc_id(spark):
    rows = [(0, "you idiot"), (1, "good day"), (2, "fine weather")]
    labels_df = create_local_dataframe(
        spark, [(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int"
    )
    rows_with_duplicate_ids = [*rows, *((0, f"another text {i}") for i in range(500))]
    baseline_model, model = (
        ToxicityModel.fit(made_up.documents(spark, train_rows), labels_df)
        for train_rows in (rows, rows_with_duplicate_ids)
    )
    assert len(baseline_model.features) and np.array_equal(
        model.features, baseline_model.features
    )
    assert np.array_equal(model.weights, baseline_model.weights)


def test_classifiers_handle_empty_documents_and_labels(spark):
    empty_docs_df = made_up.documents(spark, [])
    empty_labels_df = create_local_dataframe(spark, [], "doc_id long, toxic int")
    toxicity_model = ToxicityModel.fit(empty_docs_df, empty_labels_df)
    quality_model = QualityModel.fit(
        compute_document_statistics(empty_docs_df), empty_labels_df
    )
    assert scores(spark, toxicity_model, ["some words", None]) == pytest.approx(
        [0, 0], abs=1e-3
    )
    assert scores(spark, quality_model, ["some words", None, " \n"]) == [
        0.5,
        0,
        0,
    ] and scores(spark, quality_model, [""]) == [0]
    assert (
        toxicity_model.transform(empty_docs_df).collect()
        == quality_model.transform(empty_docs_df).collect()
        == []
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_from_positive_unlabeled_data(spark, prior):
    rng = random.Random(1)

    def make_text(is_high_quality: bool) -> str:
        text = make_prose(rng, rng.randrange(40, 200))
        return (
            text
            if is_high_quality
            else rng.choice(
                [text.replace(" ", " | "), text.upper(), f"{text[:40]}\n" * 20]
            )
        )

    true_labels = [rng.random() < prior for _ in range(1500)]
    docs_df = made_up.documents(
        spark,
        [
            *enumerate(map(make_text, true_labels)),
            (None, "no id"),
            (2000, None),
            (2000, None),
        ],
    )
    positive_ids_df = create_local_dataframe(
        spark,
        [(i,) for i in range(900) if true_labels[i]] * 2 + [(None,), (-1,)],
        "doc_id long",
    )
    model = QualityModel.fit(
        compute_document_statistics(docs_df),
        positive_ids_df,
        QualitySettings(sample_rows=1000),
    )
    held_out_labels = [i % 2 == 0 for i in range(300)]
    assert model.prior == pytest.approx(prior, abs=0.06)
    assert (
        (np.array(scores(spark, model, list(map(make_text, held_out_labels)))) >= 0.3)
        == held_out_labels
    ).mean() > 0.97
    assert 0 <= scores(spark, model, [make_prose(rng, 200_000)])[0] <= 1


@pytest.mark.parametrize("features", [[], [-(2**63), 2**63 - 1]])
def test_saved_model_round_trips_exactly_and_is_not_overwritten(
    spark, tmp_path, features
):
    model = ToxicityModel(
        np.array(features, np.int64), np.full(len(features), 1 / 3), -0.1
    )
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert loaded.features.dtype == np.int64 and loaded.features.tolist() == features
    assert np.array_equal(loaded.weights, model.weights) and loaded.bias == model.bias
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_threshold_report_matches_hand_computed_metrics(spark):
    score_rows = [
        (1, 0.8),
        (1, 0.8),
        (2, 0.5),
        (3, 0.5),
        (4, 0.0),
        (5, 0.8),
        (None, 0.8),
    ]
    label_rows = [(1, 1), (1, 1), (2, 1), (3, 0), (4, 0), (5, None), (None, 1)]
    input_dfs = create_local_dataframe(
        spark, score_rows, "doc_id long, score double"
    ), create_local_dataframe(spark, label_rows, "doc_id long, bad int")
    report = {row[0]: row[1:] for row in threshold_report(*input_dfs, "bad").collect()}
    assert report[0.5] == (4, 2, 3, 2 / 3, 1.0) and report[0.6] == (4, 2, 1, 1.0, 0.5)
    assert report[0.9] == (4, 2, 0, None, 0.0)


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = collect_tuples(sample_by_hash(ids_df, 40, seed=0))
    assert len(sample) == 40 and collect_tuples(
        sample_by_hash(ids_df.repartition(3), 40, 0)
    ) == sample != collect_tuples(sample_by_hash(ids_df, 40, 1))


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.toxicity_scores, "toxic", (1, 3)),
        (queries.quality_scores, "quality", (0, 5)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_folder, tmp_path, query, label, fold
):
    scored_df = query(spark, larger_folder)
    labels_df = queries.read_table(spark, larger_folder, "labels")
    is_correct = (F.col("predicted") == F.col(label)).cast("double")
    assert (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        > 0.95
    )

    flipped_labels_df = labels_df.withColumn(
        label, F.when(in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_folder}/documents.parquet")
    assert_tables_equal(query(spark, str(tmp_path)), scored_df)
