"""Audit log of job steps, used by retries to detect interrupted writes.

Loads and incremental builds resume from the latest stored date. After a partial write, that date
is too late for some tickers and would leave a permanent gap in their data. Each step therefore
logs its start before writing and its completion afterwards.
"""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, lit

from quotemill.functions.text import date_literal
from quotemill.run import Run
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import TableSpec

RUN_LOG = TableSpec(
    "audit",
    "run_log",
    {
        "step": "string",
        "event": "string",
        "run_at": "timestamp_ntz",
        "watermark": "date",
        "n_rows": "bigint",
        "logged_at": "timestamp",
    },
    defaults={"logged_at": "current_timestamp()"},
)


class RunLog:
    """Run log for one environment. Grows by a few rows per run, regardless of data volume."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(RUN_LOG)

    def entries(self) -> DataFrame:
        """Return all logged events."""
        return self._table.read()

    def started(self, step: str, run: Run, watermark: date | None = None) -> None:
        """Log that the step is about to write, resuming after `watermark`."""
        self._append(step, "started", run, watermark=watermark)

    def completed(self, step: str, run: Run, n_rows: int | None = None) -> None:
        """Log that all of the step's writes have been committed."""
        self._append(step, "completed", run, n_rows=n_rows)

    def failed(self, step: str, run: Run) -> None:
        """Log that the step failed."""
        self._append(step, "failed", run)

    def unfinished(self, step: str) -> Row | None:
        """Return the step's latest event, with `run_at` and `watermark`, only if it is a start."""
        events_df = (
            self.entries().filter(col("step") == step).orderBy(desc("logged_at"))
        )
        latest = events_df.select("event", "run_at", "watermark").first()
        return latest if latest and latest.event == "started" else None

    def _append(
        self,
        step: str,
        event: str,
        run: Run,
        watermark: date | None = None,
        n_rows: int | None = None,
    ) -> None:
        entry_df = self._table.spark.range(1, numPartitions=1).select(
            lit(step).alias("step"),
            lit(event).alias("event"),
            run.timestamp.alias("run_at"),
            date_literal(watermark).alias("watermark"),
            lit(n_rows).cast("bigint").alias("n_rows"),
        )
        self._table.append(entry_df)
