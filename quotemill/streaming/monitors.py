"""Running counts of data quality issues and provider errors.

These are stateful aggregations without a watermark, so late rows are always counted; the state is
one row per day or five-minute window. Each batch emits new totals for the groups it changed. Totals
never decrease, so upserting the maximum gives exactly-once results.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, window

from quotemill.functions.market import (
    DAILY_RETURN_PCT,
    HAS_KEY,
    HAS_USABLE_CLOSE,
    is_plausible_return,
)
from quotemill.operators.joins import lookup_join
from quotemill.session import checkpoint
from quotemill.streaming.runner import process_available_batches, upsert_max_by
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import TableSpec, year_of

_QUALITY_CONDITIONS = {
    "n_rows": "true",
    "null_keys": f"NOT {HAS_KEY}",
    "unwatched": "ticker IS NOT NULL AND is_watched IS NULL",
    "bad_closes": f"{HAS_USABLE_CLOSE} IS NOT TRUE",
    "bad_volumes": "(volume > 0) IS NOT TRUE",
    "bad_returns": f"{HAS_USABLE_CLOSE} AND {is_plausible_return(DAILY_RETURN_PCT)} IS NOT TRUE",
}

_RESPONSE_CONDITIONS = {
    "n_responses": "true",
    "n_ok": "http_status = 200",
    "n_throttled": "http_status = 429",
    "n_refused": "http_status IN (401, 403, 404)",
    "n_timeouts": "http_status IS NULL",
    "n_other": "http_status NOT IN (200, 429, 401, 403, 404)",
}

LOAD_FAULTS = TableSpec(
    "audit",
    "load_faults",
    {"load_date": "date", **dict.fromkeys(_QUALITY_CONDITIONS, "bigint")},
    partition_by={"load_year": year_of("load_date")},
)
FETCH_HEALTH = TableSpec(
    "audit",
    "fetch_health",
    {
        "provider": "string",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(_RESPONSE_CONDITIONS, "bigint"),
        "degraded": "boolean",
    },
    partition_by={"window_year": year_of("window_start")},
)


def count_faults(
    warehouse: Warehouse, raw_prices: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Update the count of incoming bars that fail each data quality check, per load date."""
    watchlist = tickers.withColumn("is_watched", lit(True))
    totals = (
        lookup_join(
            raw_prices,
            watchlist,
            ["ticker"],
            "left",
            spread_by=["trade_date", "volume"],
        )
        .groupBy(col("_loaded_at").cast("date").alias("load_date"))
        .agg(*_counts(_QUALITY_CONDITIONS))
    )
    return _upsert_totals(warehouse, totals, LOAD_FAULTS, ["load_date"], "n_rows")


def monitor_providers(
    warehouse: Warehouse, responses: Mapping[str, DataFrame]
) -> DataFrame:
    """Update each provider's response counts by status category in five-minute windows.

    A window is `degraded` when fewer than 80% of its responses have status 200.
    """
    logs = (
        log.select(lit(provider).alias("provider"), "fetched_at", "http_status")
        for provider, log in responses.items()
    )
    totals = (
        reduce(DataFrame.unionByName, logs)
        .groupBy("provider", window("fetched_at", "5 minutes"))
        .agg(*_counts(_RESPONSE_CONDITIONS))
        .selectExpr(
            "*",
            "window.start AS window_start",
            "5 * n_ok < 4 * n_responses AS degraded",
        )
    )
    keys = ["provider", "window_start"]
    return _upsert_totals(warehouse, totals, FETCH_HEALTH, keys, "n_responses")


def _counts(conditions: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def _upsert_totals(
    warehouse: Warehouse,
    totals: DataFrame,
    spec: TableSpec,
    keys: Sequence[str],
    total_col: str,
) -> DataFrame:
    upsert = upsert_max_by(keys, [total_col])
    # Checkpoint the batch: the upsert reads it twice, which would otherwise update the state twice.
    return process_available_batches(
        warehouse, totals, spec, lambda table, batch: upsert(table, checkpoint(batch))
    )
