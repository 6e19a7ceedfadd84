"""A folder of Parquet exports: the raw tables, the watchlist and recorded provider responses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.run import Run
from quotemill.sources.watchlist import watched_tickers

# Default run for snapshot queries.
DEFAULT_RUN = Run(date(2026, 3, 10))

TABLES = {
    "watchlist": schemas.WATCHLIST,
    "price_feed": schemas.PRICE_FEED,
    "profile_responses": schemas.RESPONSES,
    "statement_responses": schemas.RESPONSES,
    "archive_objects": schemas.ARCHIVE_OBJECTS,
    "raw_stock_prices": schemas.RAW_STOCK_PRICES,
    "raw_company_profiles": schemas.RAW_COMPANY_PROFILES,
    "raw_financial_statements": schemas.RAW_FINANCIAL_STATEMENTS,
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to `<folder>/<table>.parquet` with explicit schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table listed in `TABLES`."""
        reader = self.spark.read.schema(schemas.to_ddl(TABLES[table]))
        return reader.parquet(f"{self.folder}/{table}.parquet")

    @property
    def tickers(self) -> DataFrame:
        """The distinct tickers in the watchlist."""
        return watched_tickers(self.read("watchlist"))

    @property
    def prices(self) -> DataFrame:
        """The raw price bars."""
        return self.read("raw_stock_prices")

    @property
    def profiles(self) -> DataFrame:
        """The raw company profiles."""
        return self.read("raw_company_profiles")

    @property
    def statements(self) -> DataFrame:
        """The raw income statements."""
        return self.read("raw_financial_statements")
