"""Compare each query with its DuckDB reference SQL, if any, on sample, edge-case, single-row and empty tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import landfall.plans
from landfall.plans import attribute_models_sql
from landfall.streaming import log_streams, streams_sql, user_streams
from tests.compare import assert_tables_equal, run_sql


def _discover_statements() -> Iterator[tuple[Callable, str]]:
    """Yield (query, reference SQL) pairs, matching batch queries by uppercase name in the sibling ``_sql`` module."""
    for module_info in pkgutil.walk_packages(
        landfall.plans.__path__, "landfall.plans."
    ):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "common_sql"
        ):
            sql_module, module = map(
                importlib.import_module,
                (module_info.name, module_info.name.removesuffix("_sql")),
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_query = list(inspect.signature(function).parameters) == [
                    "spark",
                    "folder",
                ]
                if (
                    is_query
                    and function.__module__ == module.__name__
                    and hasattr(sql_module, name.upper())
                ):
                    yield function, getattr(sql_module, name.upper())
    yield log_streams.stream_session_files, streams_sql.SESSION_FILES
    yield log_streams.stream_action_counts, streams_sql.ACTION_COUNTS
    yield log_streams.stream_duration_stats, streams_sql.DURATION_STATS
    yield log_streams.stream_destination_activity, streams_sql.DESTINATION_ACTIVITY
    yield user_streams.stream_daily_new_users, streams_sql.DAILY_NEW_USERS
    yield user_streams.stream_score_new_users, attribute_models_sql.NAIVE_BAYES_TOP5


STATEMENTS = {
    function.__name__: (function, sql) for function, sql in _discover_statements()
}


def check(spark, name: str, folder: str) -> None:
    function, sql = STATEMENTS[name]
    assert_tables_equal(function(spark, folder), run_sql(sql, folder))


@pytest.fixture(
    scope="module",
    params=["sample_folder", "awkward_folder", "lone_user_folder", "empty_folder"],
)
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, since each alone leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        names = [
            params["name"]
            for params in selected_params
            if params["checks"] == request.param
        ]
        yield {name: pool.submit(check, spark, name, folder) for name in names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(checks, name):
    checks[name].result()
