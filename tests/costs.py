"""Shuffle size measurement, and synthetic price histories large enough to make it meaningful."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import PRICE_COLUMNS


def measure_shuffle_bytes(action: Callable[[], object]) -> int:
    """Run `action` and return the total size of the shuffle files that it leaves on disk."""
    block_manager = (
        SparkSession.active()._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    action()
    return sum(map(get_file_size, list_shuffle_files() - existing_files))


def random_bars(tickers: int, days: int) -> DataFrame:
    """Generate raw bars for T0, T1, ... starting on 2025-01-01, about 50 shuffle bytes per row."""
    return (
        SparkSession.active()
        .range(tickers * days)
        .selectExpr(
            f"'T' || id DIV {days} AS ticker",
            f"date_add(DATE '2025-01-01', int(id % {days})) AS trade_date",
            *(f"100 + xxhash64(id, '{col}') / 1e18 AS {col}" for col in PRICE_COLUMNS),
            "100L AS volume",
            *(
                f"TIMESTAMP_NTZ '2026-03-03 19:00' AS {col}"
                for col in ("_extracted_at", "_loaded_at")
            ),
            "'yfinance' AS _source",
        )
    )
