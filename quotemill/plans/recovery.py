"""Run the daily job with retries and per-task status logging, and recover from failing builds.

A run is marked complete only after the build and all its tests have passed. If bad data prevents
that, `recover_build` moves the invalid rows out and resumes at the build step without refetching.
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.plans.build import NODE_COLUMNS, BuildOptions, BuildResult, build
from quotemill.plans.companies import load_profiles, load_statements
from quotemill.plans.daily import DAILY_STEP, Providers
from quotemill.plans.prices import finish_interrupted_load, load_prices
from quotemill.plans.screening import set_aside_failing_rows
from quotemill.run import Run
from quotemill.session import create_small_df
from quotemill.warehouse import layout
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.run_log import RunLog

logger = logging.getLogger(__name__)

TASK_COLUMNS = {
    "run_no": "int",
    "task": "string",
    "status": "string",
    "attempts": "int",
    "failed_tests": "int",
    "n_rows": "bigint",
}
TASK_LOG = layout.TableSpec("audit", "task_log", {**TASK_COLUMNS, "run_date": "date"})
TASK_TESTS = layout.TableSpec(
    "audit", "task_tests", {"run_no": "int", "attempt": "int", **NODE_COLUMNS}
)


@dataclass(frozen=True)
class Retries:
    """Maximum attempts per task, including the first, and the delay between attempts."""

    attempts: int = 2
    wait_seconds: float = 300


class _Task(NamedTuple):
    """A task's action and the table whose row count is logged on success."""

    action: Callable[[], object]
    table: layout.TableSpec


def run_with_retries(
    warehouse: Warehouse,
    providers: Providers,
    tickers: DataFrame,
    run: Run,
    options: BuildOptions = BuildOptions(),
    retries: Retries = Retries(),
) -> bool:
    """Run the daily job's tasks, log each one in `TASK_LOG`, and return whether all succeeded."""
    loaders = {
        "profiles": (load_profiles, providers.profiles, layout.RAW_COMPANY_PROFILES),
        "prices": (load_prices, providers.prices, layout.RAW_STOCK_PRICES),
        "statements": (
            load_statements,
            providers.statements,
            layout.RAW_FINANCIAL_STATEMENTS,
        ),
    }
    tasks = {
        name: _Task(partial(loader, warehouse, provider, tickers, run), table)
        for name, (loader, provider, table) in loaders.items()
        if provider
    }
    tasks |= _build_tasks(warehouse, tickers, run, options)
    return _run_tasks(warehouse, tasks, run, retries)


def recover_build(
    warehouse: Warehouse, tickers: DataFrame, run: Run, retries: Retries = Retries()
) -> bool:
    """Set aside raw rows that would fail a test, run a full refresh, and return True on success."""
    finish_interrupted_load(warehouse)
    set_aside_failing_rows(warehouse, tickers)
    tasks = _build_tasks(warehouse, tickers, run, BuildOptions(full_refresh=True))
    return _run_tasks(warehouse, tasks, run, retries)


def _build_tasks(
    warehouse: Warehouse, tickers: DataFrame, run: Run, options: BuildOptions
) -> dict[str, _Task]:
    actions = {
        "models": partial(build, warehouse, tickers, run, replace(options, gate=True)),
        "complete": partial(RunLog(warehouse).completed, DAILY_STEP, run),
    }
    return {
        name: _Task(action, layout.FCT_STOCK_PRICES) for name, action in actions.items()
    }


def _run_tasks(
    warehouse: Warehouse, tasks: Mapping[str, _Task], run: Run, retries: Retries
) -> bool:
    task_log = warehouse.table(TASK_LOG)
    run_no = 1 + (task_log.read().agg(F.max("run_no")).first()[0] or 0)
    status = "success"
    for name, task in tasks.items():
        if status == "success":
            status, attempts, failed_tests = _run_task_with_retries(
                warehouse, task, run_no, retries
            )
        else:
            status = "skipped"
            attempts = 0
            failed_tests = None
        n_rows = (
            warehouse.table(task.table).read().count() if status == "success" else None
        )
        entry = (run_no, name, status, attempts, failed_tests, n_rows)
        task_log.append(
            run.dated(create_small_df(warehouse.spark, [entry], TASK_COLUMNS))
        )
    if status != "success":
        RunLog(warehouse).failed(DAILY_STEP, run)
    return status == "success"


def _run_task_with_retries(
    warehouse: Warehouse, task: _Task, run_no: int, retries: Retries
) -> tuple[str, int, int | None]:
    """Run a task and return its status, attempt count and, for a build, last failed test count."""
    failed_tests = None
    for attempt in range(1, retries.attempts + 1):
        if attempt > 1:
            time.sleep(retries.wait_seconds)
        failed_tests = None
        try:
            result = task.action()
        except Exception:
            logger.exception("try %d of a task failed", attempt)
            continue
        if isinstance(result, BuildResult):
            node_rows = [(run_no, attempt, *node) for node in result.nodes]
            results_df = create_small_df(warehouse.spark, node_rows, TASK_TESTS.columns)
            warehouse.table(TASK_TESTS).append(results_df)
            failed_tests = len(result.failed_tests)
        if not failed_tests:
            return "success", attempt, failed_tests
    return "failed", retries.attempts, failed_tests
