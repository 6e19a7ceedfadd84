"""Object stores that hold one JSON document per `<dataset>/<ticker>/<run date>.json`.

A store is passed as a DataFrame of `object_key`, `modified_at` and `body`: either an inventory
table, or a folder read by `folders.read_folder_objects`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, when

from quotemill import schemas
from quotemill.functions.json_records import JsonRecordSchema
from quotemill.functions.text import parse_iso_date
from quotemill.sources.payloads import explode_records
from quotemill.warehouse.layout import TableSpec, bucket_of

# SQL that extracts the segment between a key's first two slashes; null if it has fewer.
TICKER_FROM_KEY = "if(object_key LIKE '%/%/%', split_part(object_key, '/', 2), NULL)"

# Warehouse table of a store's objects, used by the jobs that move them.
OBJECT_STORE = TableSpec(
    "archive",
    "archive_objects",
    schemas.ARCHIVE_OBJECTS,
    partition_by={"ticker_bucket": bucket_of(TICKER_FROM_KEY)},
    sort_by=("object_key",),
)


@dataclass(frozen=True)
class Dataset:
    """A top-level archive folder and the schema of its documents."""

    name: str
    layout: JsonRecordSchema


STOCK_PRICES = Dataset(
    "stock_prices",
    JsonRecordSchema(schemas.BAR_VALUE_COLUMNS, is_array=True, keep_nan=True),
)
COMPANY_PROFILES = Dataset(
    "company_profiles", JsonRecordSchema(schemas.PROFILE_VALUE_COLUMNS, is_array=False)
)
FINANCIAL_STATEMENTS = Dataset(
    "financial_statements",
    JsonRecordSchema(schemas.STATEMENT_VALUE_COLUMNS, is_array=True),
)
DATASETS = {
    ds.name: ds for ds in (STOCK_PRICES, COMPANY_PROFILES, FINANCIAL_STATEMENTS)
}

# Gap fills are archived separately: replaying them as a daily load would delete all later bars.
GAP_FILLS = Dataset("stock_price_gaps", STOCK_PRICES.layout)


def _parse_object_keys(objects_df: DataFrame, prefix: str) -> DataFrame:
    """Parse `ticker` and `run_date` from keys under `prefix`; both are null for malformed keys."""
    pattern = r"^[^/]+/([^/]+)/([^/]+)\.json\z"
    return (
        objects_df.filter(col("object_key").startswith(prefix))
        .withColumn("run_date", regexp_extract("object_key", pattern, 2))
        .withColumn("run_date", expr(parse_iso_date("run_date")))
        .withColumn(
            "ticker",
            when(col("run_date").isNotNull(), regexp_extract("object_key", pattern, 1)),
        )
    )


def list_objects(objects_df: DataFrame, prefix: str) -> DataFrame:
    """List objects under `prefix` with parsed keys and sizes, without opening a folder's files."""
    size_expr = (
        "size_bytes"
        if "size_bytes" in objects_df.columns
        else "bigint(octet_length(body))"
    )
    return _parse_object_keys(objects_df, prefix).selectExpr(
        "object_key", "ticker", "run_date", f"{size_expr} AS size_bytes", "modified_at"
    )


def parse_documents(objects_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each of the dataset's objects into `records`; null if the key or body is malformed."""
    records = when(col("run_date").isNotNull(), dataset.layout.records())
    return _parse_object_keys(objects_df, f"{dataset.name}/").select(
        "object_key", "modified_at", "ticker", "run_date", records.alias("records")
    )


def explode_documents(documents_df: DataFrame) -> DataFrame:
    """Explode readable documents into one row per record, with a 1-based `item_no`."""
    return explode_records(documents_df.drop("object_key", "modified_at"))


def get_unreadable_documents(documents_df: DataFrame) -> DataFrame:
    """Return the keys of the objects that failed to parse, each with a `reason`."""
    return documents_df.filter("records IS NULL").selectExpr(
        "object_key",
        "modified_at",
        "if(run_date IS NULL, 'stray_key', 'broken_body') AS reason",
    )
