"""Run a job: ``python -m landfall JOB --input FOLDER --output FOLDER [options]``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.columns import MissingColumnsError
from landfall.options import add_jobs, job_options
from landfall.plans import (
    attribute_models,
    boosted,
    clustering,
    deliveries,
    encodings,
    evaluation,
    features,
    profile_merge,
    sessions,
    stored_models,
    submissions,
    support_vectors,
    tuning,
    user_actions,
)
from landfall.runtime import MemoryBudgetExceededError, build_session
from landfall.schemas import TABLE_SCHEMAS
from landfall.sources.inputs import FORMATS, Inputs
from landfall.streaming import log_streams, user_streams

JOBS: tuple[Callable[..., DataFrame], ...] = (
    deliveries.run_load_user_files,
    deliveries.run_load_session_files,
    deliveries.run_user_table_upsert,
    profile_merge.run_session_profile_merge,
    sessions.run_session_features,
    sessions.run_session_wide_table,
    features.run_user_features,
    features.run_user_feature_vectors,
    user_actions.run_user_action_matrix,
    user_actions.run_random_holdout,
    encodings.run_align_encoded_columns,
    boosted.run_boosted_top5,
    attribute_models.run_tree_top5,
    attribute_models.run_naive_bayes_top5,
    attribute_models.run_logistic_top5,
    attribute_models.run_fit_naive_bayes,
    boosted.run_fit_boosted,
    stored_models.run_score_saved_model,
    deliveries.run_files_to_top5,
    submissions.run_submission_export,
    support_vectors.run_svm_holdout,
    support_vectors.run_svm_refit_and_score,
    boosted.run_boosted_loss_curve,
    evaluation.run_model_comparison,
    evaluation.run_model_class_reports,
    tuning.run_logistic_grid_search,
    tuning.run_boosted_random_search,
    clustering.run_cluster_users,
    clustering.run_cluster_columns,
    clustering.run_cluster_destination_mix,
    log_streams.run_stream_session_files,
    log_streams.run_stream_action_counts,
    log_streams.run_stream_duration_stats,
    log_streams.run_stream_destination_activity,
    user_streams.run_stream_score_new_users,
    user_streams.run_stream_daily_new_users,
)


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with a table among {', '.join(TABLE_SCHEMAS)}"
        )
    return table, path


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder with the tables as <table>.<format>"
    )
    common.add_argument(
        "--output", required=True, help="folder under which the job writes"
    )
    common.add_argument(
        "--format", choices=FORMATS, default=FORMATS[0], help="default: %(default)s"
    )
    common.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    common.add_argument(
        "--table",
        type=_parse_table_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a table elsewhere",
    )
    parser = argparse.ArgumentParser(
        prog="landfall", description="Destination prediction jobs on Spark."
    )
    add_jobs(parser, JOBS, common)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    options = job_options(args)
    spark = SparkSession.getActiveSession() or build_session()
    inputs = Inputs(spark, args.input, args.format, dict(args.table), args.multi_line)
    try:
        args.job(inputs, args.output, **options).show()
    except (
        MissingColumnsError,
        MemoryBudgetExceededError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1
    return 0
