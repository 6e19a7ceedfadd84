"""Rebuild raw data from archived records, which are rows with a `ticker` and a `run_date`.

Replaying loads sequentially would take one pass per run. These functions instead directly select
the records that would remain after all loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quotemill.operators.joins import lookup_join
from quotemill.run import Run
from quotemill.session import checkpoint
from quotemill.sources.documents import (
    COMPANY_PROFILES,
    FINANCIAL_STATEMENTS,
    STOCK_PRICES,
    Dataset,
    explode_documents,
    parse_documents,
    get_unreadable_documents,
)
from quotemill.warehouse import layout
from quotemill.warehouse.environment import Warehouse

UNREADABLE_OBJECTS = layout.TableSpec(
    "quarantine",
    "unreadable_objects",
    {"object_key": "string", "modified_at": "timestamp_ntz", "reason": "string"},
    partition_by={"modified_year": layout.year_of("modified_at")},
)


def quarantine_unreadable(warehouse: Warehouse, documents: DataFrame) -> None:
    """Merge the keys of unreadable documents into the quarantine table, dropping duplicates."""
    warehouse.table(UNREADABLE_OBJECTS).merge(
        get_unreadable_documents(documents),
        lambda existing, new: existing.unionByName(new).distinct(),
    )


def read_documents(
    warehouse: Warehouse, objects: DataFrame, dataset: Dataset
) -> DataFrame:
    """Parse a dataset's documents into records and quarantine unreadable objects."""
    documents = checkpoint(parse_documents(objects, dataset))
    quarantine_unreadable(warehouse, documents)
    return explode_documents(documents)


def mark_latest(records: DataFrame) -> DataFrame:
    """Add an `is_latest` flag that is true for records from each ticker's latest run."""
    latest_runs = records.groupBy("ticker").agg(F.max("run_date").alias("newest_run"))
    return lookup_join(
        records, latest_runs, ["ticker"], "inner", spread_by=records.columns
    ).select(
        *records.columns, (col("run_date") == col("newest_run")).alias("is_latest")
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Return the records of each ticker's latest run, as per-ticker overwrites would leave them."""
    return mark_latest(records).filter("is_latest").drop("is_latest")


def replayed_bars(records: DataFrame) -> DataFrame:
    """Return the bars left by date-range overwrites: those dated before every later run's range."""
    bars = records.filter("trade_date IS NOT NULL")
    run_window = Window.partitionBy("ticker").orderBy(desc("run_date"))
    cutoffs = (
        bars.groupBy("ticker", "run_date")
        .agg(F.min("trade_date").alias("first_date"))
        .select(
            "ticker",
            "run_date",
            F.min("first_date")
            .over(run_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("replaced_from"),
        )
    )
    return (
        lookup_join(
            bars, cutoffs, ["ticker", "run_date"], "inner", spread_by=["trade_date"]
        )
        .filter("replaced_from IS NULL OR trade_date < replaced_from")
        .select(*records.columns)
    )


_RESTORE_STRATEGIES = {
    STOCK_PRICES.name: (replayed_bars, layout.RAW_STOCK_PRICES),
    COMPANY_PROFILES.name: (newest_records, layout.RAW_COMPANY_PROFILES),
    FINANCIAL_STATEMENTS.name: (newest_records, layout.RAW_FINANCIAL_STATEMENTS),
}


def replay_loads(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the records that would remain after replaying all of the dataset's loads."""
    strategy, _ = _RESTORE_STRATEGIES[dataset.name]
    return strategy(records)


def restore(warehouse: Warehouse, records: DataFrame, dataset: Dataset) -> DataFrame:
    """Write the replayed records to the `restored` layer for inspection before promotion."""
    lineage_columns = {"ticker": "string", "run_date": "date", "item_no": "int"}
    spec = layout.ticker_table(
        "restored",
        dataset.name,
        {**lineage_columns, **dataset.layout.columns},
        defaults={"item_no": "CAST(NULL AS int)"},
    )
    return warehouse.replace(spec, replay_loads(records, dataset))


def promote(
    warehouse: Warehouse,
    restored: DataFrame,
    dataset: Dataset,
    run: Run,
    force: bool = False,
) -> DataFrame:
    """Overwrite the dataset's entire raw table with the restored records.

    An archive may hold far less data than the table, for example after an import. Unless `force`
    is set, this raises `ValueError` if any existing ticker or (ticker, date) key would be lost.
    """
    _, raw_table = _RESTORE_STRATEGIES[dataset.name]
    if restored.isEmpty():
        raise ValueError(f"nothing was restored, so {raw_table.name} is left as it is")
    keys = [
        name
        for name in ("ticker", "trade_date", "fiscal_date")
        if name in raw_table.columns
    ]
    existing = warehouse.table(raw_table).read()
    if not force and (
        n_missing := existing.select(*keys).subtract(restored.select(*keys)).count()
    ):
        raise ValueError(
            f"the restore lacks {n_missing} keys of {raw_table.name}; force drops them"
        )
    return warehouse.replace(raw_table, run.stamp(restored))
