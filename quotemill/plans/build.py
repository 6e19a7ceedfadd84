"""Build the models: publish and test the staging views, then write and test the eligible marts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.models.marts import build_company_dimension, build_price_fact
from quotemill.models.staging import (
    STG_COMPANY_PROFILES,
    STG_STOCK_PRICES,
    StagingModel,
)
from quotemill.plans.facts import update_fact
from quotemill.plans.screening import (
    quarantine_invalid_prices,
    quarantine_invalid_profiles,
)
from quotemill.quality.rules import RowRule, Rule, count_failures
from quotemill.quality.suite import Suite, standard_suite
from quotemill.run import Run
from quotemill.session import run_concurrently, create_small_df
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    RUN_DATE_PARTITION,
    DIM_COMPANY,
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
    TableSpec,
)

logger = logging.getLogger(__name__)

NODE_COLUMNS = {"node": "string", "status": "string", "n": "bigint"}
BUILD_RESULTS = TableSpec(
    "audit",
    "build_results",
    {**NODE_COLUMNS, "run_date": "date"},
    RUN_DATE_PARTITION,
    rebalance=False,
)

# Counts a model's rows in the same scan as its tests.
_ROW_COUNT_RULE = RowRule("row_count", "*", "true")


@dataclass(frozen=True)
class BuildOptions:
    """Options for a model build.

    `gate` skips a mart when an upstream staging test fails. `quarantine` first filters out the raw
    rows that would fail those tests. For `full_refresh` and `lookback_days`, see `update_fact`.
    """

    gate: bool = True
    quarantine: bool = False
    full_refresh: bool = False
    lookback_days: int = 0


class NodeResult(NamedTuple):
    """Result of a model ('built', with a row count) or test ('pass'/'fail', with a failure count).

    Either can be 'skipped', in which case `n` is None.
    """

    node: str
    status: str
    n: int | None = None


@dataclass(frozen=True)
class BuildResult:
    """Results of all models and tests in a build."""

    nodes: Sequence[NodeResult]

    @property
    def failed_tests(self) -> list[NodeResult]:
        """The tests that found violations."""
        return [node for node in self.nodes if node.status == "fail"]

    @property
    def passed(self) -> bool:
        """Whether no test failed."""
        return not self.failed_tests


def build(
    warehouse: Warehouse,
    tickers: DataFrame,
    run: Run,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Build and test all four models, and write the results to the run date's partition.

    A failed mart test fails the build but does not roll back that mart.
    """
    spark = warehouse.spark
    suite = standard_suite(tickers)
    price_source, profile_source, quarantine_nodes = _prepare_sources(
        warehouse, tickers, options
    )
    prices = _publish_view(warehouse, STG_STOCK_PRICES, price_source)
    profiles = _publish_view(warehouse, STG_COMPANY_PROFILES, profile_source)

    def build_mart(
        name: str, write: Callable[[], DataFrame], upstream: Sequence[NodeResult]
    ) -> list[NodeResult]:
        if options.gate and not BuildResult(upstream).passed:
            return _mark_skipped(name, suite)
        return _run_model_tests(name, write(), suite)

    def write_dimension() -> DataFrame:
        return warehouse.replace(DIM_COMPANY, build_company_dimension(profiles))

    def write_fact() -> DataFrame:
        return update_fact(
            warehouse,
            spark.table(price_source),
            lambda raw_df: build_price_fact(STG_STOCK_PRICES.apply(raw_df), profiles),
            run,
            lookback_days=options.lookback_days,
            full_refresh=options.full_refresh,
        )

    price_nodes, profile_nodes = run_concurrently(
        spark,
        lambda: _run_model_tests(STG_STOCK_PRICES.name, prices, suite),
        lambda: _run_model_tests(STG_COMPANY_PROFILES.name, profiles, suite),
    )
    dim_nodes, fact_nodes = run_concurrently(
        spark,
        lambda: build_mart(DIM_COMPANY.name, write_dimension, upstream=profile_nodes),
        lambda: build_mart(
            FCT_STOCK_PRICES.name, write_fact, upstream=price_nodes + profile_nodes
        ),
    )
    result = BuildResult(
        quarantine_nodes + price_nodes + profile_nodes + dim_nodes + fact_nodes
    )
    _record(warehouse, result, run)
    return result


def _record(warehouse: Warehouse, result: BuildResult, run: Run) -> None:
    """Log the build result and overwrite the run date's partition in the audit table."""
    results_df = run.dated(create_small_df(warehouse.spark, result.nodes, NODE_COLUMNS))
    warehouse.table(BUILD_RESULTS).replace_partitions(results_df)
    for node in result.nodes:
        logger.log(
            logging.WARNING if node.status == "fail" else logging.INFO,
            "%s: %s (%s)",
            *node,
        )
    if not result.passed:
        logger.error("the build failed %d tests", len(result.failed_tests))


def _prepare_sources(
    warehouse: Warehouse, tickers: DataFrame, options: BuildOptions
) -> tuple[str, str, list[NodeResult]]:
    """Apply quarantine if enabled; return the source names and a result per quarantine table."""
    if not options.quarantine:
        raw_tables = (
            warehouse.table(spec).name
            for spec in (RAW_STOCK_PRICES, RAW_COMPANY_PROFILES)
        )
        return *raw_tables, []
    prices, profiles = run_concurrently(
        warehouse.spark,
        lambda: quarantine_invalid_prices(warehouse, tickers),
        lambda: quarantine_invalid_profiles(warehouse),
    )
    nodes = [
        NodeResult(result.quarantine, "built", result.n_rows)
        for result in (prices, profiles)
    ]
    return prices.view, profiles.view, nodes


def _publish_view(warehouse: Warehouse, model: StagingModel, source: str) -> DataFrame:
    view = warehouse.publish_view("staging", model.name, model.query(source))
    return warehouse.spark.table(view)


def _test_name(model: str, rule: Rule) -> str:
    return f"{model}.{rule.column}.{rule.test}"


def _run_model_tests(model: str, df: DataFrame, suite: Suite) -> list[NodeResult]:
    counts = count_failures(df, [_ROW_COUNT_RULE, *suite[model]]).collect()
    counts_by_rule = {(row.test, row.column_name): row.failures for row in counts}
    nodes = [
        NodeResult(
            model, "built", counts_by_rule[_ROW_COUNT_RULE.test, _ROW_COUNT_RULE.column]
        )
    ]
    for rule in suite[model]:
        failures = counts_by_rule[rule.test, rule.column]
        nodes.append(
            NodeResult(
                _test_name(model, rule), "fail" if failures else "pass", failures
            )
        )
    return nodes


def _mark_skipped(model: str, suite: Suite) -> list[NodeResult]:
    tests = [_test_name(model, rule) for rule in suite[model]]
    return [NodeResult(name, "skipped") for name in (model, *tests)]
