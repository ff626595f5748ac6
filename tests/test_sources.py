"""Tests for CSV files, submissions, file ingestion and stored tables. All file contents are synthetic."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.columns import MissingColumnsError
from landfall.runtime import (
    create_local_dataframe,
    new_scratch_path,
    get_checkpoint_dir,
    write_table,
)
from landfall.sources import files
from landfall.sources.csv_files import read_csv, read_lines
from landfall.sources.deliveries import SESSION_FILES, USER_FILES, load_files
from landfall.sources.inputs import Inputs
from landfall.sources.stored_tables import AppendTable, KeyedTable
from tests import made_up
from tests.compare import assert_tables_equal, collect_tuples


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('n,x,day,text,nothing\n1,2,2014-01-05,7,\nNA,2.5,,"a,""b""",NULL\n')
    df = read_csv(spark, str(path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert collect_tuples(df, "x") == [
        (1, 2, datetime.date(2014, 1, 5), "7", None),
        (None, 2.5, None, 'a,"b"', None),
    ]


def test_explicit_schema_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('extra, b, a\nx,  "y, z", 1\n')
    schema = StructType.fromDDL("a int, b string")
    assert collect_tuples(read_csv(spark, str(path), schema, skip_spaces=True)) == [
        (1, "y, z")
    ]
    with pytest.raises(MissingColumnsError, match="a, b"):
        read_csv(spark, str(path), schema)
    with pytest.raises(NumberFormatException):
        read_csv(
            spark, str(path), StructType.fromDDL("extra int"), skip_spaces=True
        ).collect()


def test_records_and_lines_are_numbered_in_file_order_across_splits(
    spark, tmp_path, tiny_splits
):
    for name, numbers in {"b.csv": range(300, 500), "a.csv": range(300)}.items():
        (tmp_path / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    records_df = read_csv(spark, str(tmp_path), order_column="row_no")
    assert collect_tuples(records_df, "n") == [(n, n + 1) for n in range(500)]
    lines_df = (
        read_lines(spark, str(tmp_path)).filter("file_name = 'b.csv'").drop("file_name")
    )
    assert collect_tuples(lines_df, "line_no") == list(
        enumerate(["n", *map(str, range(300, 500))], start=1)
    )


@pytest.mark.parametrize("pattern", ["", "/*/log.csv", "/*"])
def test_files_with_same_name_in_different_folders_are_distinct(
    spark, tmp_path, pattern
):
    for folder in ("a", "b+c 5%"):
        (tmp_path / "in put" / folder).mkdir(parents=True)
        (tmp_path / "in put" / folder / "log.csv").write_text(
            f"{SESSION_FILES.header}\nu,a,t,d,P,1\nu,a,t,d,P,2\n"
        )
    result = load_files(
        read_lines(spark, f"{tmp_path}/in put{pattern}"),
        SESSION_FILES,
        str(tmp_path / "output"),
    )
    assert (
        sorted(row.file_name for row in result.accepted.collect())
        == ["a/log.csv"] * 2 + ["b+c 5%/log.csv"] * 2
    )
    assert (
        read_lines(spark, f"{tmp_path}/in put/a/log.csv").first().file_name == "log.csv"
    )


@pytest.mark.parametrize(
    "record", ['u1,"two\nlines",t,d,P,5', "u1,a,t,d,P,5,extra", "u1,a,t"]
)
def test_read_fails_on_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "session_log.csv").write_text(f"{SESSION_FILES.header}\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Inputs(spark, str(tmp_path), "csv").read("session_log", ["user_id", "action"])


def test_multi_line_option_reads_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "session_log.csv").write_text(
        f'{SESSION_FILES.header}\nu1,"two\nlines",t,d,P,5\n'
    )
    log_df = Inputs(spark, str(tmp_path), "csv", multi_line=True).read("session_log")
    assert collect_tuples(log_df) == [(1, "u1", "two\nlines", "t", "d", "P", 5)]


@pytest.mark.parametrize(
    ("table", "layout"),
    [("user_csv_lines", USER_FILES), ("session_csv_lines", SESSION_FILES)],
)
def test_every_data_line_is_accepted_or_quarantined_once(
    spark, awkward_folder, tmp_path, table, layout
):
    lines_df = Inputs(spark, awkward_folder).read(table)
    load_files(lines_df.limit(20), layout, str(tmp_path))
    accepted_df, rejected_df = load_files(lines_df, layout, str(tmp_path))
    data_lines_df = lines_df.distinct().filter("line_no != 1 AND line_text != ''")
    keys = ["file_name", "line_no"]
    assert_tables_equal(
        accepted_df.select(*keys).union(rejected_df.select(*keys)),
        data_lines_df.select(*keys),
    )
    assert rejected_df.join(data_lines_df, [*keys, "line_text"], "anti").isEmpty()


def test_quarantine_records_rejection_reason_and_field(spark, tmp_path):
    lines_df = create_local_dataframe(
        spark,
        [
            ("f", line_no, text)
            for line_no, text in enumerate(made_up.EDGE_CASE_USER_LINES, start=2)
        ],
        "file_name string, line_no long, line_text string",
    )
    rejected_rows = load_files(lines_df, USER_FILES, str(tmp_path)).rejected.collect()
    errors_by_id = {
        row.line_text.split(",")[0]: (row.reason, row.faulty_field)
        for row in rejected_rows
    }
    assert errors_by_id["short"] == errors_by_id["n9"] == ("wrong_width", None)
    assert errors_by_id[""] == errors_by_id['"NULL"'] == ("missing_value", "id")
    assert errors_by_id["n1"] == ("bad_value", "date_account_created")
    assert errors_by_id["n7"] == ("bad_value", "signup_flow")


def test_upsert_table_returns_latest_row_across_deltas_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    assert table.read() is None
    for step in range(5):
        changes = {step: "new", step // 2: None if step == 2 else f"step {step}"}
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value string"),
            step,
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert [Path(folder).name[-9:] for folder in table.superseded()] == [
        "-snapshot",
        "1-changes",
        "2-changes",
    ]


def test_small_deltas_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    table.upsert(spark.range(20_000).selectExpr("id AS key", "0 AS value"), 0)
    for step in range(1, 7):
        table.upsert(
            create_local_dataframe(
                spark, [(0, step), (step, step)], "key long, value int"
            ).coalesce(1),
            step,
        )
    assert dict(table.read().filter("value > 0").collect()) == {0: 6} | {
        step: step for step in range(1, 7)
    }
    assert (
        table.read().count() == 20_000 and len(list(tmp_path.glob("*-snapshot"))) == 1
    )


def test_appended_batches_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), fan_in=2)
    for step in (0, 1, 2, 3, 2, 3, 4):
        table.append(spark.range(step, step + 1, numPartitions=1), step)
    assert collect_tuples(table.read(), "id") == [(step,) for step in range(5)]
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) == 2


def test_uncommitted_batches_are_invisible_and_replays_are_idempotent(spark, tmp_path):
    def make_count_df(value: int):
        return create_local_dataframe(spark, [("a", value)], "key string, n long")

    totals = KeyedTable(spark, str(tmp_path / "totals"), ["key"])
    log = AppendTable(spark, str(tmp_path / "log"))

    def write_batch(value: int, step: int) -> tuple[list, list]:
        totals.accumulate(make_count_df(value), step, {"n": F.sum})
        log.append(make_count_df(value), step)
        return collect_tuples(totals.read()), collect_tuples(log.read(), "n")

    first_result = write_batch(1, 0)
    write_batch(999, 1)
    for success_marker in tmp_path.glob("*/step-0000000001*/_SUCCESS"):
        success_marker.unlink()
    assert write_batch(1, 0) == first_result
    assert write_batch(2, 1) == write_batch(2, 1) == ([("a", 3)], [("a", 1), ("a", 2)])


def test_batches_commit_when_cluster_disables_success_marker(spark, tmp_path):
    config_key = files.SUCCESS_MARKER_KEY
    table = AppendTable(spark, str(tmp_path))
    spark.conf.set(config_key, "false")
    try:
        table.append(spark.range(3), 0)
    finally:
        spark.conf.unset(config_key)
    assert table.read().count() == 3


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    write_table(spark.range(5), str(tmp_path))
    assert write_table(spark.range(2), str(tmp_path)).count() == 2
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("not a table")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="not part of a written table"):
            write_table(spark.range(3), str(path))
    assert notes_path.read_text() == "not a table"


@pytest.mark.parametrize("partition_by", [None, "side"])
def test_table_written_by_another_job_is_not_overwritten(spark, tmp_path, partition_by):
    df = spark.range(5).withColumn("side", F.lit("train"))
    own_path = str(tmp_path / "a")
    other_job_path = str(tmp_path / "b")
    write_table(df, own_path, partition_by)
    assert write_table(df.filter("id < 2"), own_path, partition_by).count() == 2
    df.write.parquet(other_job_path, partitionBy=partition_by)
    with pytest.raises(FileExistsError):
        write_table(df.filter("id < 2"), other_job_path, partition_by)
    assert spark.read.parquet(other_job_path).count() == 5


def test_fingerprint_changes_when_input_files_change(spark, tmp_path):
    inputs = Inputs(spark, made_up.write_tables(tmp_path, {}))
    before = inputs.fingerprint("train_users", "test_users")
    assert inputs.fingerprint("train_users", "test_users") == before
    made_up.write_table(
        tmp_path / "test_users.parquet", "test_users", [{"id": "t", "row_no": 1}]
    )
    assert inputs.fingerprint("train_users", "test_users") != before


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "a.json")
    files.write_json_atomic(spark, path, {"é": [0.1, None]})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, path, {})
    assert files.read_json(spark, path) == {"é": [0.1, None]}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and not files.exists(spark, first_path)
    assert second_path.startswith(get_checkpoint_dir(spark))
