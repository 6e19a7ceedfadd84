"""Spark SQL aggregate expressions that return null for a constant series."""


def varies(value: str) -> str:
    """Check that a series is not constant. Rounding error makes variance unreliable for this."""
    return f"(min({value}) < max({value}))"


def correlation(left: str, right: str) -> str:
    """Compute the Pearson correlation. Spark's `corr` raises on a constant series in ANSI mode."""
    ratio = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return f"if({varies(left)} AND {varies(right)}, {ratio}, NULL)"
