"""Staging models: row-level cleaning of raw data, with no deduplication or text normalization."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.market import daily_return_pct, market_cap_tier
from quotemill.functions.numbers import round_half_up
from quotemill.schemas import PRICE_COLUMNS


def bar_metric_exprs(prefix: str = "") -> dict[str, str]:
    """Build SQL expressions for a bar's published metrics from raw columns with the given `prefix`.

    The daily return is computed before the prices are rounded.
    """
    daily_return = daily_return_pct(f"{prefix}open_price", f"{prefix}close_price")
    return {
        **{
            price_col: round_half_up(prefix + price_col, 2)
            for price_col in PRICE_COLUMNS
        },
        "volume": f"{prefix}volume",
        "daily_return_pct": round_half_up(daily_return, 4),
    }


BAR_METRIC_EXPRS = tuple(f"{sql} AS {name}" for name, sql in bar_metric_exprs().items())

_LINEAGE_EXPRS = (
    "_source AS source_system",
    "_extracted_at AS extracted_at",
    "_loaded_at AS loaded_at",
)


@dataclass(frozen=True)
class StagingModel:
    """A filter and a single projection, so that every expression uses the unrounded raw values."""

    name: str
    where: str
    select: tuple[str, ...]

    def apply(self, raw: DataFrame) -> DataFrame:
        """Apply the filter and projection to a DataFrame."""
        return raw.filter(self.where).selectExpr(*self.select)

    def query(self, source: str) -> str:
        """Return the model's SQL over a table or view, for use as a persistent view definition."""
        return f"SELECT {', '.join(self.select)} FROM {source} WHERE {self.where}"


STG_STOCK_PRICES = StagingModel(
    "stg_stock_prices",
    where="close_price > 0",
    select=("ticker", "trade_date", *BAR_METRIC_EXPRS, *_LINEAGE_EXPRS),
)

STG_COMPANY_PROFILES = StagingModel(
    "stg_company_profiles",
    where="ticker IS NOT NULL",
    select=(
        "ticker",
        "company_name",
        "sector",
        "exchange",
        "country",
        "currency",
        "ipo_date",
        f"{round_half_up('market_cap', 2)} AS market_cap_millions",
        f"{market_cap_tier('market_cap')} AS market_cap_tier",
        *_LINEAGE_EXPRS,
    ),
)
