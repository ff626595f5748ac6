"""Tests for source mixing against hand-computed targets and sequential Sainte-Lague apportionment."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.mixing import Mix, cyclic_weights, named_weights
from tests.compare import collect_tuples
from tests.llm import made_up

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, words long"
# Sorted by code point with nulls last, these sources get the weights 3, 1, 2, 3, 1, 2.
SOURCE_WORD_COUNTS = {
    "B": 300,
    "a": 4000,
    "b": 1500,
    "hollow": 0,
    "é": 1200,
    None: 1000,
}
# The budget is 150% of 8,000 words. B, the null source, b and é reach their caps in turn; source a gets the remainder.
TARGET_WORD_COUNTS = {
    "B": 600,
    "a": 4000,
    "b": 3000,
    "hollow": 0,
    "é": 2400,
    None: 2000,
}
BLOCK, SHARD_BLOCKS = 35, 16


def make_document_size_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for source, total in SOURCE_WORD_COUNTS.items():
        boundaries = [0, *sorted(rng.choices(range(total + 1), k=total // 50)), total]
        rows += [
            (source, end - start) for start, end in zip(boundaries, boundaries[1:])
        ]
    return [(doc_id, *row) for doc_id, row in enumerate([*rows, ("a", None)])]


def plan(docs_df, seed: int = 0) -> Mix:
    size_options = {"block_size": BLOCK, "shard_blocks": SHARD_BLOCKS}
    return Mix.plan(
        docs_df,
        F.col("words"),
        cyclic_weights([3, 1, 2]),
        share=1.5,
        seed=seed,
        **size_options,
    )


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    return plan(
        made_up.documents(spark, make_document_size_rows(), DOCUMENT_SIZE_SCHEMA)
    )


def test_targets_are_capped_and_excess_is_redistributed(mix):
    assert dict(
        collect_tuples(mix.sources.select("source", "target"))
    ) == pytest.approx(TARGET_WORD_COUNTS)


def test_blocks_are_allocated_sequentially_by_highest_quotient(mix):
    block_counts, expected_order = Counter(), []
    for _ in range(round(sum(TARGET_WORD_COUNTS.values()) / BLOCK)):
        eligible_sources = [
            source
            for source, size in SOURCE_WORD_COUNTS.items()
            if block_counts[source] * BLOCK < 2 * size
        ]
        expected_order.append(
            min(
                eligible_sources,
                key=lambda source: (
                    -TARGET_WORD_COUNTS[source] / (2 * block_counts[source] + 1),
                    source or "",
                ),
            )
        )
        block_counts[expected_order[-1]] += 1
    assert [
        source
        for _, source in collect_tuples(
            mix.blocks.select("position", "source"), "position"
        )
    ] == expected_order
    quotas = {
        (shard, source): blocks
        for shard, source, blocks in mix.shard_quotas().collect()
    }
    assert quotas == Counter(
        (position // SHARD_BLOCKS, source)
        for position, source in enumerate(expected_order)
    )


def test_pieces_fill_blocks_and_sum_to_sampled_sizes(mix):
    block_lengths = Counter()
    sampled_sizes = Counter()
    for piece in mix.pieces().orderBy("position", "block_offset").collect():
        assert piece.block_offset == block_lengths[piece.position]
        block_lengths[piece.position] += piece.length
        sampled_sizes[piece.doc_id] += piece.length
    assert block_lengths == dict(
        collect_tuples(mix.blocks.select("position", "length"))
    )

    documents = mix.documents().collect()
    epochs_by_source = defaultdict(list)
    assert sorted(row.doc_id for row in documents) == [
        row[0] for row in make_document_size_rows()
    ]
    for row in documents:
        assert row.taken == sampled_sizes[row.doc_id] <= 2 * row.size
        epochs_by_source[row.source] += [row.taken / row.size] if row.size else []
    for source, doc_epochs in epochs_by_source.items():
        assert sum(
            row.taken for row in documents if row.source == source
        ) == pytest.approx(TARGET_WORD_COUNTS[source], abs=BLOCK)
        assert (
            max(doc_epochs, default=0) - min(doc_epochs, default=0) <= 1
            and sum(epochs % 1 > 0 for epochs in doc_epochs) <= 1
        )


def test_rows_are_repeated_by_rounded_epoch_count(mix):
    rows = mix.rows().collect()
    expected_counts = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.documents().collect()
        if row.size
    }
    assert Counter(row.doc_id for row in rows) == Counter(
        expected_counts
    ) and made_up.preserves_input_columns(mix.rows(), rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix):
    def collect_sampled_sizes(planned_mix: Mix) -> list[tuple]:
        return collect_tuples(
            planned_mix.documents().select("doc_id", "taken"), "doc_id"
        )

    docs_df = made_up.documents(
        spark, make_document_size_rows()[::-1], DOCUMENT_SIZE_SCHEMA
    ).repartition(3)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        assert (
            collect_sampled_sizes(plan(docs_df))
            == collect_sampled_sizes(mix)
            != collect_sampled_sizes(plan(docs_df, seed=1))
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_skips_unweighted_sources_and_samples_duplicate_and_null_ids(spark):
    rows = [
        (1, "kept", 10),
        (1, "kept", 10),
        (None, "kept", 10),
        (2, "kept", -4),
        (3, "other", 70),
    ]
    docs_df = made_up.documents(spark, rows, DOCUMENT_SIZE_SCHEMA)
    actual = (
        Mix.plan(docs_df, F.col("words"), named_weights({"kept": 1.0, "absent": 5.0}))
        .documents()
        .collect()
    )
    assert Counter((row.doc_id, row.taken) for row in actual) == {
        (1, 20): 2,
        (None, 20): 1,
        (2, 0): 1,
        (3, 0): 1,
    }


@pytest.mark.parametrize(
    ("weigh", "expected"),
    [
        (cyclic_weights([1, 3]), [20, 60]),
        (named_weights({"web": 1, None: 3}), [20, 60]),
        (named_weights({}), [0, 0]),
    ],
)
def test_planning_does_not_serialize_dataframes_through_python(
    spark, monkeypatch, weigh, expected
):
    docs_df = made_up.documents(
        spark, [(1, "web", 40), (2, None, 40)], DOCUMENT_SIZE_SCHEMA
    )
    for method in ("toArrow", "toPandas", "mapInArrow", "rdd"):
        monkeypatch.setattr(type(docs_df), method, None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    mixed_df = Mix.plan(docs_df, F.col("words"), weigh).documents()
    assert [row.taken for row in mixed_df.orderBy("doc_id").collect()] == expected


def test_empty_input_produces_empty_mix(spark):
    empty_mix = plan(made_up.documents(spark, [], DOCUMENT_SIZE_SCHEMA))
    assert empty_mix.documents().collect() == empty_mix.pieces().collect() == []


def test_source_mix_meets_targets_without_python_udfs(spark, sample_folder, capsys):
    mixed_df = queries.source_mix(spark, sample_folder)
    source_totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert all(abs(row.taken - row.target) <= 1 for row in source_totals)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
