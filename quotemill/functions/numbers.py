"""Rounding and range checks on doubles.

These take and return Spark SQL strings, so that DataFrames and stored views share one definition.
The range checks rely on Spark ordering NaN above every number, including infinity.
"""


def _round_with(round_fn: str, value: str, places: int) -> str:
    # Spark's rounding functions convert each double to a decimal via a string. Only values near
    # a tie need that; for all others plain arithmetic gives the same double several times faster.
    # Adding zero normalises -0.0 to 0.0, matching the decimal conversion.
    scaled = f"({value}) * 1e{places}"
    return (
        f"CASE WHEN abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499D"
        f" THEN rint({scaled}) / 1e{places} + 0D"
        f" ELSE {round_fn}({value}, {places}) END"
    )


def round_half_up(value: str, places: int) -> str:
    """Round with ties away from zero (1.005 gives 1.01), preserving null, NaN and infinities."""
    return _round_with("round", value, places)


def round_half_even(value: str, places: int) -> str:
    """Round with ties to even (banker's rounding), preserving null, NaN and infinities."""
    return _round_with("bround", value, places)


def is_finite(value: str) -> str:
    """Check that the value is finite. False for NaN and infinities, null for null."""
    return f"(abs({value}) < double('Infinity'))"


def is_finite_positive(value: str) -> str:
    """Check that the value is finite and positive. Supports Parquet predicate pushdown."""
    return f"({value} > 0 AND {value} < double('Infinity'))"


def truncate_to_long(value: str) -> str:
    """Truncate a double toward zero; null for NaN and values outside the signed 64-bit range."""
    return f"CASE WHEN {value} >= -pow(2, 63) AND {value} < pow(2, 63) THEN bigint({value}) END"
