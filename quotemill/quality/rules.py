"""Data quality rules. A rule passes when it finds no violations; nulls fail only `not_null`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, grouping, lit


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. `violated` is a SQL predicate that is true for failing rows."""

    test: str
    column: str
    violated: str

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.filter(self.violated)


@dataclass(frozen=True)
class ValueRule:
    """A rule on a column's distinct values, aggregated first so that a hot key is a single row.

    `judge` takes the values with their `n_records`, and the name of the violation flag to add.
    """

    test: str
    column: str
    judge: Callable[[DataFrame, str], DataFrame]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each failing value with its row count as `n_records`."""
        non_null_df = df.filter(col(self.column).isNotNull())
        counts_df = non_null_df.groupBy(self.column).agg(count("*").alias("n_records"))
        return self.judge(counts_df, "offends").filter("offends").drop("offends")


Rule = RowRule | ValueRule


def not_null(*columns: str) -> list[RowRule]:
    """Require each column to be non-null. Empty strings and NaN pass."""
    return [RowRule("not_null", column, f"`{column}` IS NULL") for column in columns]


def positive(column: str) -> RowRule:
    """Require the column to be greater than zero."""
    return RowRule("positive", column, f"`{column}` <= 0")


def within_bounds(column: str, low: float, high: float) -> RowRule:
    """Require the column to be within the inclusive bounds. NaN exceeds any bound."""
    return RowRule(
        "within_bounds", column, f"`{column}` < {low} OR `{column}` > {high}"
    )


def unique(column: str) -> ValueRule:
    """Require the column to have no duplicate values."""
    is_duplicate = col("n_records") > 1
    return ValueRule(
        "unique", column, lambda df, flag_col: df.withColumn(flag_col, is_duplicate)
    )


def accepted_values(column: str, accepted: Sequence[str] | DataFrame) -> ValueRule:
    """Require values to be in a short list, or the same-named column of a DataFrame of any size."""

    def flag_violations(counts_df: DataFrame, flag_col: str) -> DataFrame:
        if isinstance(accepted, DataFrame):
            lookup_df = (
                accepted.select(column).distinct().withColumn(flag_col, lit(False))
            )
            return counts_df.join(lookup_df, column, "left").fillna(True, flag_col)
        return counts_df.withColumn(flag_col, ~col(column).isin(list(accepted)))

    return ValueRule("accepted_values", column, flag_violations)


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `test`, `column_name` and `failures` for each rule, scanning the input once.

    Value counts use one grouping set per tested column. Row rule failures are computed in the
    same aggregation and summed from the first grouping set only.
    """
    named_rules = {f"rule_{i}": rule for i, rule in enumerate(rules)}
    row_rules = {
        name: rule for name, rule in named_rules.items() if isinstance(rule, RowRule)
    }
    value_rules = {
        name: rule for name, rule in named_rules.items() if name not in row_rules
    }
    failures = {name: f"count_if({rule.violated})" for name, rule in row_rules.items()}
    if value_rules:
        columns = list(dict.fromkeys(rule.column for rule in value_rules.values()))
        df = df.groupingSets([[column] for column in columns], *columns).agg(
            count("*").alias("n_records"),
            (grouping(columns[0]) == 0).alias("is_first_set"),
            *(expr(count_expr).alias(name) for name, count_expr in failures.items()),
        )
        failures = {
            n: f"coalesce(sum({n}) FILTER (WHERE is_first_set), 0)" for n in row_rules
        }
    for name, rule in value_rules.items():
        df = rule.judge(df, name)
        failures[name] = f"count_if({name} AND `{rule.column}` IS NOT NULL)"

    result_structs = ", ".join(
        f"struct('{rule.test}' AS test, '{rule.column}' AS column_name, {failures[n]} AS failures)"
        for n, rule in named_rules.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )
