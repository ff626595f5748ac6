"""Jobs for raw CSV deliveries: ingestion, validation, upserts into stored tables, and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.models.naive_bayes import NaiveBayes
from landfall.plans.attribute_models import (
    AttributeModel,
    load_naive_bayes,
    save_naive_bayes,
    read_test_users,
)
from landfall.plans.submissions import rank_destinations
from landfall.runtime import new_scratch_path, write_table
from landfall.schemas import LABEL, ROW_NO, USER_FIELDS
from landfall.sources import files
from landfall.sources.deliveries import (
    LINE_KEY,
    SESSION_FILES,
    USER_FILES,
    build_file_report,
    infer_file_types,
    load_files,
)
from landfall.sources.inputs import Inputs
from landfall.sources.stages import StageRunner
from landfall.sources.stored_tables import KeyedTable
from landfall.sources.submission import write_submission


def get_latest_user_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each id. Uses an aggregation instead of a window to keep skewed ids cheap."""
    fields = [name for name in records.columns if name not in ("id", *LINE_KEY)]
    return (
        records.groupBy("id")
        .agg(F.max(F.struct(*LINE_KEY, *fields)).alias("latest"))
        .select("id", "latest.*")
    )


def run_load_user_files(inputs: Inputs, output: str) -> DataFrame:
    """Load the user files into the typed table ``accepted`` and write invalid lines to ``quarantine``."""
    return load_files(inputs.read("user_csv_lines"), USER_FILES, output).accepted


def run_load_session_files(inputs: Inputs, output: str) -> DataFrame:
    """Load the session log files into the typed table ``accepted`` and write invalid lines to ``quarantine``."""
    return load_files(inputs.read("session_csv_lines"), SESSION_FILES, output).accepted


def upsert_users(table: KeyedTable, records: DataFrame) -> None:
    """Upsert accepted user records into the target table in a single step.

    Each row tracks its source file and line number and is overwritten only by a later record, so the upsert is
    idempotent and files may be applied in any order.
    """
    existing = table.read().select(
        "id", F.col("outcome").alias("before"), F.struct(*LINE_KEY).alias("stored_line")
    )
    changes = (
        get_latest_user_records(records)
        .join(existing, "id", "left")
        .filter(
            F.col("stored_line.file_name").isNull()
            | (F.struct(*LINE_KEY) > F.col("stored_line"))
        )
        .withColumn(
            "outcome",
            F.when(F.col("before").isin("kept", "updated"), "updated").otherwise(
                "inserted"
            ),
        )
    )
    table.upsert(changes.select(*USER_FIELDS, "outcome", *LINE_KEY), table.next_step())


def run_user_table_upsert(inputs: Inputs, output: str) -> DataFrame:
    """Upsert the user files into the ``users`` table, initializing it from the training users on the first run."""
    table = KeyedTable(inputs.spark, files.join(output, "users"), ["id"])
    if table.next_step() == 0:
        null_line_key = [
            "CAST(NULL AS STRING) AS file_name",
            "CAST(NULL AS BIGINT) AS line_no",
        ]
        table.upsert(
            inputs.read("train_users", USER_FIELDS).selectExpr(
                "*", "'kept' AS outcome", *null_line_key
            ),
            0,
        )
    delivery_path = files.join(
        output, "deliveries", inputs.fingerprint("user_csv_lines")
    )
    upsert_users(table, run_load_user_files(inputs, delivery_path))
    return table.read().drop(*LINE_KEY)


def run_files_to_top5(
    inputs: Inputs, output: str, *, single_file: bool = False
) -> DataFrame:
    """Build a naive Bayes ``submission`` from the raw user files. A restart reuses completed stages."""
    spark = inputs.spark
    test_users = read_test_users(inputs)
    training = StageRunner(spark, output, inputs.fingerprint("user_csv_lines"))
    scoring = StageRunner(
        spark,
        output,
        f"{training.fingerprint}-{inputs.fingerprint('test_users')}-{single_file:d}",
    )

    def write_labeled_users(path: str) -> None:
        latest = get_latest_user_records(spark.read.parquet(accepted_path))
        write_table(latest.filter(F.col(LABEL).isNotNull()), path)

    def fit_and_save_model(path: str) -> None:
        save_naive_bayes(
            AttributeModel.fit(spark.read.parquet(users_path), NaiveBayes), path
        )

    def write_rankings(path: str) -> None:
        write_table(
            rank_destinations(
                load_naive_bayes(spark, model_path), test_users, ["id", ROW_NO]
            ),
            path,
        )

    accepted_path = training.once(
        "accepted", lambda _: run_load_user_files(inputs, output)
    )
    users_path = training.once("users", write_labeled_users)
    model_path = training.once("model", fit_and_save_model)
    ranked = spark.read.parquet(scoring.once("ranked", write_rankings))
    scoring.once("submission", lambda path: write_submission(ranked, path, single_file))
    return ranked.drop(ROW_NO)


def load_user_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed records for all valid lines in the user files."""
    return run_load_user_files(
        Inputs(spark, folder), new_scratch_path(spark, "load_user_files")
    )


def load_session_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed records for all valid lines in the session log files."""
    return run_load_session_files(
        Inputs(spark, folder), new_scratch_path(spark, "load_session_files")
    )


def session_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each session log file's line counts by validation outcome and whether it has the expected header."""
    report = build_file_report(
        Inputs(spark, folder).read("session_csv_lines"), SESSION_FILES
    )
    # Log records have no required fields, and their only non-string field is numeric.
    renames = {
        "header": "header_lines",
        "empty": "empty_lines",
        "bad_value": "bad_number",
    }
    return report.drop("missing_value").withColumnsRenamed(renames)


def infer_user_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each user file. A numeric column inferred as 'string' indicates a malformed value."""
    return infer_file_types(
        Inputs(spark, folder).read("user_csv_lines"), USER_FILES.skip_spaces
    )


def user_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training users after upserting all user files, with each row marked kept, updated or inserted."""
    return run_user_table_upsert(
        Inputs(spark, folder), new_scratch_path(spark, "user_table_upsert")
    )


def files_to_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test user's top five destinations with a naive Bayes model trained only on the raw user files."""
    return run_files_to_top5(
        Inputs(spark, folder), new_scratch_path(spark, "files_to_top5")
    )
