"""Move the rows of tickers that are no longer on the watchlist to the `retired` layer.

Otherwise their bars would fail the accepted-ticker test and block every daily fact table build.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quotemill.models.staging import STG_STOCK_PRICES
from quotemill.operators.joins import lookup_join
from quotemill.plans.moves import companion_table_spec, move_rows
from quotemill.plans.prices import finish_interrupted_load
from quotemill.quality.rules import accepted_values, count_failures
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.archive import archive_table
from quotemill.sources.documents import (
    DATASETS,
    GAP_FILLS,
    OBJECT_STORE,
    TICKER_FROM_KEY,
)
from quotemill.warehouse import layout
from quotemill.warehouse.environment import Warehouse

RETIRED_LAYER = "retired"

# Include the archives so that a restore does not reintroduce retired tickers.
TABLES_WITH_TICKERS = (
    *layout.RAW_TABLES.values(),
    layout.DIM_COMPANY,
    layout.FCT_STOCK_PRICES,
    OBJECT_STORE,
    *map(archive_table, (*DATASETS.values(), GAP_FILLS)),
)

RETIREMENT_TESTS = layout.TableSpec(
    "audit",
    "retirement_tests",
    {
        "test": "string",
        "column_name": "string",
        "failures": "bigint",
        "run_date": "date",
    },
    partition_by=layout.RUN_DATE_PARTITION,
)


def _with_ticker(df: DataFrame) -> DataFrame:
    return (
        df if "ticker" in df.columns else df.withColumn("ticker", expr(TICKER_FROM_KEY))
    )


def retire_unwatched(
    warehouse: Warehouse,
    tickers: DataFrame,
    run: Run,
    tables: Sequence[layout.TableSpec] = TABLES_WITH_TICKERS,
) -> DataFrame:
    """Move all rows whose ticker is not in `tickers` to the `retired` layer.

    Rows with a null ticker are kept. An empty watchlist is assumed to be a mistake and retires
    nothing. The accepted-ticker test runs afterwards and its result is stored. Returns `rows_kept`
    (source table) and `rows_moved` (retired table) for each `table_name` and `ticker`.
    """

    def flag_unwatched(df: DataFrame) -> DataFrame:
        # Joining on the unwatched tickers instead of the full watchlist usually avoids a shuffle.
        df = _with_ticker(df)
        unwatched = (
            df.select("ticker").dropna().distinct().join(tickers, "ticker", "left_anti")
        )
        reasons = checkpoint(unwatched.withColumn("reason", lit("unwatched")))
        return lookup_join(df, reasons, ["ticker"], "left", df.columns)

    def retire_rows(spec: layout.TableSpec) -> None:
        key = "ticker" if "ticker" in spec.columns else "object_key"
        move_rows(warehouse, spec, RETIRED_LAYER, flag_unwatched, [key])

    finish_interrupted_load(warehouse)
    if not tickers.isEmpty():
        run_concurrently(
            warehouse.spark, *(partial(retire_rows, spec) for spec in tables)
        )
    staged = STG_STOCK_PRICES.apply(warehouse.table(layout.RAW_STOCK_PRICES).read())
    test_result = count_failures(staged, [accepted_values("ticker", tickers)])
    warehouse.table(RETIREMENT_TESTS).replace_partitions(run.dated(test_result))

    labeled_dfs = (
        _with_ticker(warehouse.table(table).read()).select(
            lit(spec.name).alias("table_name"),
            "ticker",
            lit(table is spec).alias("kept"),
        )
        for spec in tables
        for table in (spec, companion_table_spec(spec, RETIRED_LAYER))
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name", "ticker")
        .agg(
            expr("count_if(kept) AS rows_kept"),
            expr("count_if(NOT kept) AS rows_moved"),
        )
    )
