"""Incremental builds of the price fact table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quotemill.functions.market import HAS_KEY
from quotemill.functions.text import date_literal
from quotemill.operators.merges import replace_groups
from quotemill.run import Run
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import BAR_KEY, FCT_STOCK_PRICES, filter_traded_since
from quotemill.warehouse.run_log import RunLog
from quotemill.warehouse.table import Table

BUILD_STEP = "build_fact"

# Transforms raw price rows into fact rows. Receives only the raw rows that the build needs.
FactModel = Callable[[DataFrame], DataFrame]


def update_fact(
    warehouse: Warehouse,
    raw_prices: DataFrame,
    model: FactModel,
    run: Run,
    *,
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> DataFrame:
    """Sync the fact table's schema, load new rows and return the updated table.

    By default, only dates after the watermark are appended, so late-arriving bars and corrections
    are skipped and existing rows keep their original sector and tier. A table with no trade dates
    is fully rebuilt. With `lookback_days`, bars from that many earlier days are also upserted by
    ticker and date; rows with a null merge key are dropped.
    """
    table = warehouse.table(FCT_STOCK_PRICES)
    run_log = RunLog(warehouse)
    table.sync_schema(dict(model(raw_prices.limit(0)).dtypes))
    watermark = None if full_refresh else _get_watermark(table, run_log)

    run_log.started(BUILD_STEP, run, watermark)
    if lookback_days and not full_refresh:
        recent_prices = raw_prices.filter(HAS_KEY)
        if watermark:
            recent_prices = filter_traded_since(
                recent_prices, date_literal(watermark, 1 - lookback_days)
            )
        table.merge(model(recent_prices), partial(replace_groups, keys=BAR_KEY))
    elif watermark:
        start = date_literal(watermark, 1)
        _upsert_from_date(table, start, model(filter_traded_since(raw_prices, start)))
    else:
        table.overwrite(model(raw_prices))
    run_log.completed(BUILD_STEP, run)
    return table.read()


def _get_watermark(table: Table, run_log: RunLog) -> date | None:
    """Return the watermark of an interrupted build, if any, or else the latest trade date."""
    if interrupted_build := run_log.unfinished(BUILD_STEP):
        table.discover_partitions()
        return interrupted_build.watermark
    return table.latest("trade_date")


def _upsert_from_date(table: Table, start: Column, updates: DataFrame) -> None:
    """Upsert rows dated on or after `start`.

    After a successful build, no existing ticker and date can match, so this is a plain append.
    Only an interrupted build leaves rows in that range, and those are replaced.
    """

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.filter(col("trade_date") < start).unionByName(incoming)

    table.supersede(filter_traded_since(table.scan(), start), updates, merge_rows)
