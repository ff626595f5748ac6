"""Tests for incremental jobs: order-independent merges and recovery after a failure."""

from __future__ import annotations

from pathlib import Path

import pytest

from landfall.plans import deliveries, deliveries_sql, profile_merge, profile_merge_sql
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import KeyedTable
from tests import made_up
from tests.compare import assert_tables_equal, run_sql


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def make_inputs_from_file_subset(
    spark,
    folder: str,
    table: str,
    suffixes: tuple[str, ...],
    path: Path,
    default_folder: str,
) -> Inputs:
    lines = [
        line
        for line in made_up.read_table(folder, table)
        if line["file_name"].endswith(suffixes)
    ]
    made_up.write_table(path, table, lines)
    return Inputs(spark, default_folder, paths={table: str(path)})


def test_user_upsert_is_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path
):
    batches = [("header.csv",), ("_a.csv", "no_header.csv"), ("_B.csv", "_a.csv")]
    for batch_id, suffixes in enumerate(batches):
        default_folder = str(tmp_path / "nowhere") if batch_id else awkward_folder
        inputs = make_inputs_from_file_subset(
            spark,
            awkward_folder,
            "user_csv_lines",
            suffixes,
            tmp_path / f"{batch_id}.parquet",
            default_folder,
        )
        merged_df = deliveries.run_user_table_upsert(inputs, str(tmp_path / "output"))
    assert_tables_equal(
        merged_df, run_sql(deliveries_sql.USER_TABLE_UPSERT, awkward_folder)
    )


def test_log_files_are_merged_exactly_once_across_replays_and_failure(
    spark, awkward_folder, tmp_path
):
    def merge_batch(
        name: str,
        suffixes: tuple[str, ...],
        default_folder: str = str(tmp_path / "nowhere"),
    ):
        inputs = make_inputs_from_file_subset(
            spark,
            awkward_folder,
            "session_csv_lines",
            suffixes,
            tmp_path / f"{name}.parquet",
            default_folder,
        )
        return profile_merge.run_session_profile_merge(inputs, str(tmp_path / "output"))

    before = merge_batch("first", ("no_header.csv",), awkward_folder).toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(KeyedTable, "upsert", stop)
        merge_batch("stopped", ("_a.csv",))
    assert_tables_equal(merge_batch("repeated", ("no_header.csv",)), before)
    merge_batch("second", ("_B.csv", "no_header.csv"))
    assert_tables_equal(
        merge_batch("everything", (".csv",)),
        run_sql(profile_merge_sql.SESSION_PROFILE_MERGE, awkward_folder),
    )


def test_late_arriving_lines_of_ingested_file_are_merged_exactly_once(
    spark, awkward_folder, tmp_path
):
    lines = made_up.read_table(awkward_folder, "session_csv_lines")
    for batch_id, batch_lines in enumerate([lines[::3], lines[::2], lines]):
        made_up.write_table(
            tmp_path / f"{batch_id}.parquet", "session_csv_lines", batch_lines
        )
        inputs = Inputs(
            spark,
            awkward_folder,
            paths={"session_csv_lines": str(tmp_path / f"{batch_id}.parquet")},
        )
        merged_df = profile_merge.run_session_profile_merge(
            inputs, str(tmp_path / "output")
        )
    assert_tables_equal(
        merged_df, run_sql(profile_merge_sql.SESSION_PROFILE_MERGE, awkward_folder)
    )


def test_restart_reuses_completed_stages_until_inputs_change(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    output = tmp_path / "output"
    inputs = Inputs(spark, made_up.write_tables(tmp_path / "tables", tables))

    def list_part_files() -> dict[str, set[str]]:
        return {
            stage.name: {part.name for part in stage.glob("part-*")}
            for stage in output.iterdir()
        }

    def run_and_get_rewritten_stages() -> set[str]:
        before = list_part_files()
        ranked_df = deliveries.run_files_to_top5(inputs, str(output))
        assert_tables_equal(
            ranked_df, run_sql(deliveries_sql.FILES_TO_TOP5, inputs.folder)
        )
        return {
            stage
            for stage, part_files in list_part_files().items()
            if part_files != before.get(stage)
        }

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(deliveries, "save_naive_bayes", stop)
        deliveries.run_files_to_top5(inputs, str(output))
    assert list_part_files().keys() == {"accepted", "quarantine", "users"}
    assert run_and_get_rewritten_stages() == {"model", "ranked", "submission"}
    assert run_and_get_rewritten_stages() == set()
    made_up.write_table(
        tmp_path / "tables" / "test_users.parquet",
        "test_users",
        tables["test_users"][:20],
    )
    assert run_and_get_rewritten_stages() == {"ranked", "submission"}
