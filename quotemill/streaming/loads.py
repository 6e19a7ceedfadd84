"""Streaming versions of the price, profile and statement loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_millis

from quotemill import schemas
from quotemill.operators.versions import deduplicate_by_key
from quotemill.plans.restore import quarantine_unreadable
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.archive import Archive
from quotemill.sources.documents import STOCK_PRICES, explode_documents, parse_documents
from quotemill.sources.payloads import (
    PROFILE_PAYLOAD,
    STATEMENT_PAYLOAD,
    keep_latest_statements,
    explode_records,
)
from quotemill.streaming.runner import process_available_batches, upsert_max_by
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import BAR_KEY, bucketed_bar_table, ticker_table
from quotemill.warehouse.table import Table

# The last column of each table is a version tiebreaker that readers do not need.
STREAMED_BARS = bucketed_bar_table(
    "raw",
    "streamed_stock_prices",
    {
        "ticker": "string",
        **schemas.BAR_VALUE_COLUMNS,
        "run_date": "date",
        "sequence_no": "bigint",
    },
)
STREAMED_PROFILES = ticker_table(
    "raw",
    "streamed_company_profiles",
    {**schemas.RAW_COMPANY_PROFILES, "response_id": "bigint"},
)
STREAMED_STATEMENTS = ticker_table(
    "raw",
    "streamed_financial_statements",
    {
        "ticker": "string",
        "recency": "int",
        **schemas.STATEMENT_VALUE_COLUMNS,
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
    },
)


def _merge_bars(table: Table, bars: DataFrame) -> None:
    upsert = upsert_max_by(BAR_KEY, ["run_date", "sequence_no"])
    upsert(table, bars.filter("trade_date IS NOT NULL"))


def load_price_documents(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Upsert bars from archive objects, keeping the latest run's last bar per ticker and date."""

    def process_batch(table: Table, batch: DataFrame) -> None:
        documents = checkpoint(parse_documents(batch, STOCK_PRICES))
        bars = explode_documents(documents).withColumnRenamed("item_no", "sequence_no")
        run_concurrently(
            warehouse.spark,
            lambda: _merge_bars(table, bars),
            lambda: quarantine_unreadable(warehouse, documents),
        )

    return process_available_batches(
        warehouse, objects, STREAMED_BARS, process_batch, "documents"
    ).drop("sequence_no")


def load_prices_from_archive(warehouse: Warehouse, archive: Archive) -> DataFrame:
    """Upsert bars into `STREAMED_BARS` from the price archive of any environment."""
    bars = archive.stream().withColumn("sequence_no", unix_millis("filed_at"))
    return process_available_batches(
        warehouse, bars, STREAMED_BARS, _merge_bars, "archive"
    ).drop("sequence_no")


def upsert_profiles(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the latest valid profile per ticker, preserving the earliest fetch time."""
    profiles = PROFILE_PAYLOAD.items(responses).withColumns(
        {
            "_extracted_at": col("fetched_at"),
            "_loaded_at": col("fetched_at"),
            "_source": lit(schemas.PROFILE_SOURCE),
        }
    )

    def get_latest_profiles(df: DataFrame) -> DataFrame:
        version = struct(
            "_loaded_at", "response_id", "_source", *schemas.PROFILE_VALUE_COLUMNS
        )
        return (
            df.groupBy("ticker")
            .agg(
                F.max(version).alias("latest"),
                F.min("_extracted_at").alias("_extracted_at"),
            )
            .select("ticker", "latest.*", "_extracted_at")
        )

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_profiles(existing.unionByName(updates))

    def process_batch(table: Table, batch: DataFrame) -> None:
        table.merge_keys(checkpoint(get_latest_profiles(batch)), ["ticker"], merge_rows)

    return process_available_batches(
        warehouse, profiles, STREAMED_PROFILES, process_batch
    ).drop("response_id")


def replace_statements(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Replace each ticker's statements with the most recent ones from its latest valid response."""
    version_cols = ["fetched_at", "response_id"]
    valid_responses = STATEMENT_PAYLOAD.usable(responses)
    statement_sets = keep_latest_statements(
        valid_responses.select("ticker", *version_cols, "records")
    )

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Each ticker has at most two small statement sets, which are identical on a batch replay.
        latest_version = F.max(struct(*version_cols)).over(Window.partitionBy("ticker"))
        combined = existing.unionByName(updates).withColumn(
            "is_latest", struct(*version_cols) == latest_version
        )
        return combined.filter("is_latest").distinct()

    def process_batch(table: Table, batch: DataFrame) -> None:
        latest_responses = deduplicate_by_key(batch, ["ticker"], version_cols)
        table.merge(
            checkpoint(explode_records(latest_responses, "recency")), merge_rows
        )

    return process_available_batches(
        warehouse, statement_sets, STREAMED_STATEMENTS, process_batch
    ).drop("response_id")
