"""Strict date parsing, date arithmetic and string length validation for loads."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit

from quotemill.schemas import LENGTH_LIMITS


def parse_iso_date(text: str) -> str:
    """Return SQL that parses `text` as yyyy-MM-dd, or null if invalid. Stricter than a cast."""
    pattern = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS date) END"


def date_literal(day: date | None, plus_days: int = 0) -> Column:
    """Build a date literal offset by `plus_days`. Unlike Python, Spark allows years past 9999."""
    return date_add(lit(day and day.isoformat()).cast("date"), plus_days)


def first_overlong_column(
    columns: Iterable[str], struct_name: str | None = None
) -> str:
    """Return SQL for the name of the first column exceeding its length limit, or null if none do.

    If `struct_name` is given, the columns are resolved as fields of that struct.
    """
    prefix = f"{struct_name}." if struct_name else ""
    when_clauses = " ".join(
        f"WHEN length({prefix}`{name}`) > {LENGTH_LIMITS[name]} THEN '{name}'"
        for name in columns
        if name in LENGTH_LIMITS
    )
    return f"CASE {when_clauses} END"
