"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.operators import joins
from landfall.operators.columns import MissingColumnsError
from landfall.plans import attribute_models_sql
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import AppendTable, KeyedTable
from landfall.streaming import log_streams, streams_sql, user_streams
from landfall.streaming.runner import Pace
from tests import made_up
from tests.compare import assert_tables_equal, run_sql, collect_tuples

STREAMS = [
    (
        log_streams.run_stream_session_files,
        "session_csv_lines",
        streams_sql.SESSION_FILES,
    ),
    (log_streams.run_stream_action_counts, "session_log", streams_sql.ACTION_COUNTS),
    (log_streams.run_stream_duration_stats, "session_log", streams_sql.DURATION_STATS),
    (
        log_streams.run_stream_destination_activity,
        "session_log",
        streams_sql.DESTINATION_ACTIVITY,
    ),
    (
        user_streams.run_stream_daily_new_users,
        "train_users",
        streams_sql.DAILY_NEW_USERS,
    ),
    (
        user_streams.run_stream_score_new_users,
        "test_users",
        attribute_models_sql.NAIVE_BAYES_TOP5,
    ),
]


def inject_failure_after_step_one(patch: pytest.MonkeyPatch) -> None:
    """Fail after batch 1 is written to the sink but before Spark commits it, so it is replayed on restart."""

    def wrap_with_failure(write):
        def write_then_fail(table, df, step):
            write(table, df, step)
            if step == 1:
                raise RuntimeError("stopped for the test")

        return write_then_fail

    patch.setattr(KeyedTable, "upsert", wrap_with_failure(KeyedTable.upsert))
    patch.setattr(AppendTable, "append", wrap_with_failure(AppendTable.append))


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_rows_are_processed_exactly_once_across_restart(
    spark, awkward_folder, tmp_path, job, table, sql
):
    rows = made_up.read_table(awkward_folder, table)
    source_dir = tmp_path / "arrivals"
    output = str(tmp_path / "output")
    inputs = Inputs(spark, awkward_folder, paths={table: str(source_dir)})
    trigger = Pace(files_per_batch=1)
    for part in (0, 1):
        made_up.write_table(source_dir / f"{part}.parquet", table, rows[part::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_after_step_one(patch)
        job(inputs, output, pace=trigger)
    made_up.write_table(source_dir / "2.parquet", table, rows[2::3])
    assert_tables_equal(job(inputs, output, pace=trigger), run_sql(sql, awkward_folder))


def test_action_counts_handle_hot_keys_without_state_store(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    counts_df = log_streams.run_stream_action_counts(
        Inputs(spark, awkward_folder), str(tmp_path)
    )
    assert_tables_equal(counts_df, run_sql(streams_sql.ACTION_COUNTS, awkward_folder))
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_stream_recovers_after_starting_with_empty_source(
    spark, awkward_folder, tmp_path
):
    source_dir = tmp_path / "arrivals"
    output = str(tmp_path / "output")
    source_dir.mkdir()
    inputs = Inputs(spark, awkward_folder, paths={"session_log": str(source_dir)})
    with pytest.raises(FileNotFoundError, match="No input file has arrived"):
        log_streams.run_stream_duration_stats(inputs, output)
    made_up.write_table(
        source_dir / "0.parquet",
        "session_log",
        made_up.read_table(awkward_folder, "session_log"),
    )
    stats_df = log_streams.run_stream_duration_stats(inputs, output)
    assert_tables_equal(stats_df, run_sql(streams_sql.DURATION_STATS, awkward_folder))


def test_missing_column_fails_stream_before_writing(spark, awkward_folder, tmp_path):
    path = str(tmp_path / "log")
    output = tmp_path / "output"
    Inputs(spark, awkward_folder).read("session_log").drop(
        "secs_elapsed"
    ).write.parquet(path)
    with pytest.raises(MissingColumnsError, match="secs_elapsed"):
        log_streams.run_stream_duration_stats(
            Inputs(spark, awkward_folder, paths={"session_log": path}), str(output)
        )
    assert not output.exists()


@pytest.mark.parametrize(
    ("job", "table", "sql", "column"),
    [
        (*STREAMS[0], "line_no"),
        (*STREAMS[1], "user_id"),
        (*STREAMS[2], "secs_elapsed"),
        (*STREAMS[4], "date_first_booking"),
    ],
    ids=["bigint", "string", "double", "date"],
)
def test_missing_column_in_later_file_fails_stream_until_fixed(
    spark, awkward_folder, tmp_path, job, table, sql, column
):
    rows = made_up.read_table(awkward_folder, table)
    source_dir = tmp_path / "arrivals"
    output = str(tmp_path / "output")
    inputs = Inputs(spark, awkward_folder, paths={table: str(source_dir)})
    later_file = source_dir / "1.parquet"
    made_up.write_table(source_dir / "0.parquet", table, rows[::2])
    made_up.write_table(later_file, table, rows[1::2])
    original_table = pq.read_table(later_file)
    pq.write_table(original_table.drop_columns(column), later_file)
    with pytest.raises(
        StreamingQueryException, match=f"1.parquet lacks the column {column}"
    ):
        job(inputs, output)
    pq.write_table(original_table, later_file)
    assert_tables_equal(job(inputs, output), run_sql(sql, awkward_folder))


def test_restart_reuses_model_from_first_run(spark, awkward_folder, tmp_path):
    users = made_up.read_table(awkward_folder, "test_users")
    source_dir = tmp_path / "new"
    output = str(tmp_path / "out")
    made_up.write_table(source_dir / "0.parquet", "test_users", users[:10])
    user_streams.run_stream_score_new_users(
        Inputs(spark, awkward_folder, paths={"test_users": str(source_dir)}), output
    )
    made_up.write_table(source_dir / "1.parquet", "test_users", users[10:])
    inputs_without_training_users = Inputs(
        spark, str(tmp_path / "nowhere"), paths={"test_users": str(source_dir)}
    )
    scored_df = user_streams.run_stream_score_new_users(
        inputs_without_training_users, output
    )
    assert_tables_equal(
        scored_df, run_sql(attribute_models_sql.NAIVE_BAYES_TOP5, awkward_folder)
    )


def test_users_without_valid_first_activity_timestamp_are_quarantined(
    spark, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    valid_count = sum(
        day.users
        for day in user_streams.run_stream_daily_new_users(
            inputs, str(tmp_path)
        ).collect()
    )
    quarantine_df = AppendTable(spark, str(tmp_path / "quarantine")).read()
    assert valid_count + quarantine_df.count() == inputs.read("train_users").count()
    assert collect_tuples(quarantine_df.select("reason").distinct(), "reason") == [
        ("impossible_time",),
        ("missing_time",),
    ]
