"""The watchlist of tickers to fetch and accept, stored as lists labelled by sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _explode_watchlist(watchlist: DataFrame) -> DataFrame:
    return watchlist.selectExpr("sector", "explode(tickers) AS ticker").filter(
        "ticker IS NOT NULL"
    )


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Return the distinct `ticker` values in the watchlist."""
    return _explode_watchlist(watchlist).select("ticker").distinct()


def get_tickers_with_sector(watchlist: DataFrame) -> DataFrame:
    """Return each ticker with its lexicographically first sector as `watch_sector`."""
    return (
        _explode_watchlist(watchlist)
        .groupBy("ticker")
        .agg(F.min("sector").alias("watch_sector"))
    )
