"""Load company profiles and income statements: fetch with retries, validate, archive and merge.

If a ticker's request fails, or its response is empty or exceeds a column's length limit, its
existing rows are preserved. The ticker is listed in the load report and does not block the others.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from quotemill.functions.text import first_overlong_column
from quotemill.operators.merges import Merge, replace_groups, upsert
from quotemill.plans.load_report import write_load_report
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.archive import Archive
from quotemill.sources.documents import COMPANY_PROFILES, FINANCIAL_STATEMENTS, Dataset
from quotemill.sources.payloads import (
    PROFILE_PAYLOAD,
    STATEMENT_PAYLOAD,
    MAX_STATEMENTS,
    keep_latest_statements,
)
from quotemill.sources.providers import FAILURE_REASON, JsonProvider, fetch
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    RAW_COMPANY_PROFILES,
    RAW_FINANCIAL_STATEMENTS,
    TableSpec,
)
from quotemill.warehouse.run_log import RunLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompanyLoad:
    """Summary of a load. Tickers with an empty or rejected response count as skipped."""

    per_ticker: DataFrame
    tickers_loaded: int
    tickers_skipped: int
    tickers_failed: int
    rows_loaded: int


def load_profiles(
    warehouse: Warehouse, provider: JsonProvider, tickers: DataFrame, run: Run
) -> CompanyLoad:
    """Upsert each ticker's profile. Updates preserve the original `_extracted_at` and `_source`."""
    responses = fetch(provider, run.dated(tickers), PROFILE_PAYLOAD)
    merge_fn = partial(
        upsert, keys=["ticker"], insert_only=["_extracted_at", "_source"]
    )
    return _store_responses(
        warehouse, responses, COMPANY_PROFILES, RAW_COMPANY_PROFILES, merge_fn, run
    )


def load_statements(
    warehouse: Warehouse,
    provider: JsonProvider,
    tickers: DataFrame,
    run: Run,
    limit: int = MAX_STATEMENTS,
) -> CompanyLoad:
    """Replace stored statements with the latest `limit` for each ticker with a valid response."""
    responses = keep_latest_statements(
        fetch(provider, run.dated(tickers), STATEMENT_PAYLOAD), limit
    )
    merge_fn = partial(replace_groups, keys=["ticker"])
    return _store_responses(
        warehouse,
        responses,
        FINANCIAL_STATEMENTS,
        RAW_FINANCIAL_STATEMENTS,
        merge_fn,
        run,
    )


def _validate_responses(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the load report entry and records for each response.

    The whole response is rejected if any value exceeds its column's length limit.
    """
    overlong_per_record = f"transform(records, record -> {first_overlong_column(dataset.layout.columns, 'record')})"
    overlong_col = f"coalesce({first_overlong_column(['ticker'])}, array_min({overlong_per_record}))"
    return (
        responses.withColumn(
            "reason", expr(f"if(outcome = 'ok', {overlong_col} || '_too_long', NULL)")
        )
        .withColumn(
            "status",
            expr("if(outcome = 'ok', nvl2(reason, 'rejected', 'loaded'), outcome)"),
        )
        .selectExpr(
            "ticker",
            "status",
            f"if(status = 'failed', {FAILURE_REASON}, reason) AS reason",
            "bigint(if(status = 'loaded', size(records), 0)) AS rows_loaded",
            "bigint(if(status = 'rejected', size(records), 0)) AS rows_rejected",
            "records",
        )
    )


def _store_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    dataset: Dataset,
    spec: TableSpec,
    merge_fn: Merge,
    run: Run,
) -> CompanyLoad:
    table = warehouse.table(spec)
    validated = checkpoint(_validate_responses(responses, dataset))
    records = validated.filter("status = 'loaded'").select("ticker", inline("records"))
    totals = validated.selectExpr(
        "count_if(status = 'loaded')",
        "count_if(status IN ('empty', 'rejected'))",
        "count_if(status = 'failed')",
        "coalesce(sum(rows_loaded), 0)",
    )
    counts, _ = run_concurrently(
        warehouse.spark,
        totals.first,
        lambda: Archive(warehouse, dataset).write(records, run),
    )
    table.merge(run.stamp(records), merge_fn)

    logger.info(
        "%s: %d tickers loaded, %d skipped, %d failed; %d rows", dataset.name, *counts
    )
    load = CompanyLoad(validated.drop("records"), *counts)
    run_concurrently(
        warehouse.spark,
        lambda: write_load_report(warehouse, dataset, load.per_ticker, run),
        lambda: RunLog(warehouse).completed(
            f"load_{dataset.name}", run, load.rows_loaded
        ),
    )
    return load
