"""The current version of each bar, profile and statement.

Raw tables contain duplicates, corrections and intraday polls. Analyses start from these DataFrames,
which are deduplicated by key, so a ticker has at most one row per day and cannot cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.market import (
    DAILY_RETURN_PCT,
    HAS_KEY,
    HAS_USABLE_CLOSE,
    is_plausible_return,
    market_cap_tier,
)
from quotemill.functions.numbers import is_finite_positive
from quotemill.operators.versions import deduplicate_by_key
from quotemill.warehouse.layout import BAR_KEY

# The latest load takes precedence. The other columns are only deterministic tie-breakers.
CLOSE_PRECEDENCE = ("_loaded_at", "close_price")
BAR_PRECEDENCE = (*CLOSE_PRECEDENCE, "volume", "open_price", "high_price", "low_price")
PROFILE_PRECEDENCE = ("_loaded_at", "market_cap", "sector")

IS_USABLE_BAR = f"{HAS_KEY} AND {HAS_USABLE_CLOSE}"


def _current(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    return deduplicate_by_key(df.select(*keys, *precedence), keys, precedence)


def get_current_bars(
    raw_prices: DataFrame, through: str = BAR_PRECEDENCE[-1]
) -> DataFrame:
    """Return the latest bar per ticker and date, ignoring rows with an invalid close.

    Columns after `through` in `BAR_PRECEDENCE` cannot affect earlier ones, so they are pruned.
    """
    precedence = BAR_PRECEDENCE[: BAR_PRECEDENCE.index(through) + 1]
    return _current(raw_prices.filter(IS_USABLE_BAR), BAR_KEY, precedence)


def get_current_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the unrounded `close_price` for each ticker and date."""
    return get_current_bars(raw_prices, through="close_price").drop("_loaded_at")


def get_traded_volumes(raw_prices: DataFrame) -> DataFrame:
    """Return the `volume` of each current bar, keeping only positive volumes."""
    return (
        get_current_bars(raw_prices, through="volume")
        .filter("volume > 0")
        .select(*BAR_KEY, "volume")
    )


def get_bars_with_returns(raw_prices: DataFrame) -> DataFrame:
    """Return each current bar's close, volume and unrounded `return_pct` (null if implausible)."""
    return get_current_bars(raw_prices, through="open_price").selectExpr(
        *BAR_KEY,
        "close_price",
        "volume",
        f"if({is_plausible_return(DAILY_RETURN_PCT)}, {DAILY_RETURN_PCT}, NULL) AS return_pct",
    )


def get_valid_returns(raw_prices: DataFrame) -> DataFrame:
    """Return the current bars that have a plausible `return_pct`."""
    return get_bars_with_returns(raw_prices).filter("return_pct IS NOT NULL")


def get_current_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Return the latest `sector`, `market_cap` and `market_cap_tier` for each ticker."""
    profiles = _current(
        raw_profiles.filter("ticker IS NOT NULL"), ["ticker"], PROFILE_PRECEDENCE
    )
    return profiles.selectExpr(
        "ticker",
        "sector",
        "market_cap",
        f"{market_cap_tier('market_cap')} AS market_cap_tier",
    )


def with_sector(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `sector` from the current profiles to deduplicated rows; null if no profile matches."""
    return df.join(profiles.select("ticker", "sector"), "ticker", "left")


def get_index_members(profiles: DataFrame) -> DataFrame:
    """Return the current profiles with a sector and a finite, positive market cap to weight by."""
    members = profiles.filter(
        f"sector IS NOT NULL AND {is_finite_positive('market_cap')}"
    )
    return members.select("ticker", "sector", "market_cap")


def get_current_statements(
    raw_statements: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Return the latest amounts per ticker, fiscal date and period; `amount_cols` break ties in order."""
    valid_statements = raw_statements.filter(
        "ticker IS NOT NULL AND fiscal_date IS NOT NULL"
    )
    keys = ["ticker", "fiscal_date", "period"]
    return _current(valid_statements, keys, ["_loaded_at", *amount_cols]).drop(
        "_loaded_at"
    )


def get_annual_statements(
    raw_statements: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Return the current full-year statement for each ticker and fiscal date."""
    return get_current_statements(
        raw_statements.filter("period = 'FY'"), amount_cols
    ).drop("period")
