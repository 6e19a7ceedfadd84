"""Audit table of per-ticker outcomes for each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quotemill.run import Run
from quotemill.sources.documents import Dataset
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import RUN_DATE_PARTITION, TableSpec
from quotemill.warehouse.table import Table

# `status` is 'loaded', 'rejected' (no valid rows; see `reason`), 'empty' or 'failed'.
# The window columns are set only for price requests. `window_end` is exclusive.
LOAD_REPORT = TableSpec(
    "audit",
    "load_report",
    {
        "dataset": "string",
        "ticker": "string",
        "status": "string",
        "reason": "string",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "window_start": "date",
        "window_end": "date",
        "logged_at": "timestamp",
        "run_date": "date",
    },
    partition_by=RUN_DATE_PARTITION,
    defaults={
        "logged_at": "current_timestamp()",
        **dict.fromkeys(("window_start", "window_end"), "CAST(NULL AS date)"),
    },
    rebalance=False,
)


def _get_report_table(warehouse: Warehouse) -> Table:
    """Return the report table, adding the window columns if it was created without them."""
    table = warehouse.table(LOAD_REPORT)
    table.sync_schema(LOAD_REPORT.columns)
    return table


def write_load_report(
    warehouse: Warehouse, dataset: Dataset, outcomes: DataFrame, run: Run
) -> None:
    """Append a load's per-ticker outcomes to the environment's report table."""
    entries = run.dated(outcomes).withColumn("dataset", lit(dataset.name))
    _get_report_table(warehouse).append(entries)


def get_pending_retry_windows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Return each `ticker` that needs a retry, with its earliest pending start as `owed_start`.

    A failed window is pending until a subsequent successful request fully covers it.
    """
    reports = _get_report_table(warehouse).read().filter(col("dataset") == dataset.name)
    covers_failed_window = expr(
        """failed.ticker = answered.ticker AND answered.logged_at >= failed.logged_at
        AND answered.window_start <= failed.window_start
        AND answered.window_end >= failed.window_end"""
    )
    return (
        reports.filter("status = 'failed'")
        .alias("failed")
        .join(
            reports.filter("status != 'failed'").alias("answered"),
            covers_failed_window,
            "left_anti",
        )
        .groupBy("ticker")
        .agg(F.min("window_start").alias("owed_start"))
    )
