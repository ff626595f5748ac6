"""Stage-by-stage tests for the corpus pipeline. The injected documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.frames import settle
from landfall.llm.queries import read_table
from tests.llm import made_up

INPUT_SCHEMA = (
    f"{made_up.DOCUMENTS_SCHEMA}, source string, n_chars long, n_words string"
)


def test_each_stage_processes_previous_stage_output(spark, larger_folder):
    rng = random.Random(0)
    first, second, third = (made_up.words(rng, 200) for _ in range(3))
    texts = {
        "original": first,
        "toxic": [*second[:30], "idiot", "moron", "scum", "trash"],
        "copy": first,
        "near copy": [*first[:-1], "changed"],
        "quoting": second + first[20:90],
        "only a quote": first[100:160],
        "clean": third,
    }
    rows = [
        (doc_id, " ".join(words), "web", len(" ".join(words)), "own")
        for doc_id, words in enumerate(texts.values())
    ]
    rows += [
        rows[-1],
        (7, None, None, None, "own"),
        (8, "", "web", 0, "own"),
        (None, "no id", "web", 5, "own"),
    ]
    docs_df = made_up.documents(spark, rows, INPUT_SCHEMA)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = settle(stage(spark, docs_df, larger_folder))
        assert result_df.dtypes[: len(docs_df.dtypes)] == docs_df.dtypes
        assert name == "sentencepiece" or result_df.columns == docs_df.columns
        docs_df, rows_by_stage[name] = result_df, result_df.collect()
        assert made_up.preserves_input_columns(docs_df, rows_by_stage[name])

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert id_counts["toxicity"] == Counter([0, 2, 3, 4, 5, 6, 6, 7, 8, None])
    assert id_counts["near_dedup"] == Counter([0, 4, 5, 6, 7, 8, None])
    assert id_counts["substring_dedup"] == Counter([0, 4, 6, 7, 8, None])
    (quoting_row,) = [
        row for row in rows_by_stage["substring_dedup"] if row.doc_id == 4
    ]
    assert quoting_row.text.split() == second and quoting_row.n_chars == len(
        quoting_row.text
    )
    assert id_counts["source_mixing"].keys() == {0, 4, 6, None} and set(
        id_counts["source_mixing"].values()
    ) == {1, 2}
    assert id_counts["sentencepiece"] == id_counts["source_mixing"]
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 0
        for row in rows_by_stage["sentencepiece"]
    )


def test_empty_tables_produce_empty_corpus(spark, sample_folder, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_folder, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_restart_skips_checkpointed_stages_unless_inputs_change(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    started_stages = []
    for table in ("documents", "labels"):
        spark.range(4).toDF("doc_id").write.parquet(f"{input_dir}/{table}.parquet")

    def run_pipeline(**conditions) -> list[int]:
        def make_stage(name):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_with_checkpoints(
                spark, input_dir, output_dir
            ).collect()
        )

    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline(
            first="doc_id > 0",
            second=F.assert_true(F.col("doc_id") < 0, "stopped for the test").isNull(),
        )
    assert (
        run_pipeline(first="doc_id > 0", second="doc_id != 3")
        == run_pipeline(first="doc_id > 0", second="doc_id != 3")
        == [1, 2]
    )
    assert started_stages == ["first", "second", "second"]

    spark.range(4, 5).toDF("doc_id").write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline(first="doc_id > 0", second="doc_id != 3") == [1, 2, 4]
