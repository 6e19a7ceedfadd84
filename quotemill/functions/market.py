"""Business definitions shared by all models, as Spark SQL expressions."""

from quotemill.functions.numbers import is_finite_positive

# Minimum market capitalisation of each size tier, in millions.
TIER_MIN_MARKET_CAPS = {
    "Mega Cap": 200_000,
    "Large Cap": 10_000,
    "Mid Cap": 2_000,
    "Small Cap": 300,
}
SMALLEST_TIER = "Micro Cap"
TIERS = (*TIER_MIN_MARKET_CAPS, SMALLEST_TIER)

# An absolute open-to-close return above this percentage is treated as bad data.
RETURN_LIMIT_PCT = 75

HAS_KEY = "(ticker IS NOT NULL AND trade_date IS NOT NULL)"
HAS_USABLE_CLOSE = is_finite_positive("close_price")


def market_cap_tier(market_cap: str) -> str:
    """Map a market cap in millions to its size tier. Null maps to the smallest tier."""
    when_clauses = " ".join(
        f"WHEN {market_cap} >= {min_cap} THEN '{tier}'"
        for tier, min_cap in TIER_MIN_MARKET_CAPS.items()
    )
    return f"CASE {when_clauses} ELSE '{SMALLEST_TIER}' END"


def daily_return_pct(open_price: str, close_price: str) -> str:
    """Compute the unrounded open-to-close return in percent; null if the open is zero or null."""
    return f"try_divide({close_price} - {open_price}, {open_price}) * 100"


DAILY_RETURN_PCT = daily_return_pct("open_price", "close_price")


def is_plausible_return(return_pct: str) -> str:
    """Check that a daily return is within the limit (inclusive). False for NaN, null for null."""
    return f"(abs({return_pct}) <= {RETURN_LIMIT_PCT})"


def change_pct(value: str, base: str) -> str:
    """Compute the percentage change from `base` to `value`."""
    return f"100 * (try_divide({value}, {base}) - 1)"
