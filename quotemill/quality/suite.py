"""The 26 data quality tests for the four models, and their reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemill.functions.market import RETURN_LIMIT_PCT, TIERS
from quotemill.operators.merges import conform_to_schema
from quotemill.quality.rules import (
    RowRule,
    Rule,
    accepted_values,
    count_failures,
    not_null,
    positive,
    unique,
    within_bounds,
)

Models = Mapping[str, DataFrame]
Suite = Mapping[str, Sequence[Rule]]

FACT_RULES = {
    "close_positive": positive("close_price"),
    "volume_positive": positive("volume"),
    "return_within_bounds": within_bounds(
        "daily_return_pct", -RETURN_LIMIT_PCT, RETURN_LIMIT_PCT
    ),
}


def standard_suite(tickers: DataFrame) -> Suite:
    """Return the rules for each model. `tickers` holds the accepted tickers for price rows."""
    return {
        "stg_stock_prices": [
            *not_null(
                "ticker", "trade_date", "close_price", "volume", "daily_return_pct"
            ),
            accepted_values("ticker", tickers),
        ],
        "stg_company_profiles": [
            *not_null("ticker", "company_name", "market_cap_tier"),
            unique("ticker"),
            accepted_values("market_cap_tier", TIERS),
        ],
        "dim_company": [
            *not_null("ticker", "company_name", "sector", "market_cap_tier"),
            unique("ticker"),
            accepted_values("market_cap_tier", TIERS),
        ],
        # Every profile has a tier, so a null tier means the bar has no matching profile.
        "fct_stock_prices": [
            *not_null("ticker", "trade_date", "close_price", "daily_return_pct"),
            *not_null("sector", "market_cap_tier"),
            *FACT_RULES.values(),
        ],
    }


def _union_model_results(
    models: Models, get_results: Callable[[str, DataFrame], list[DataFrame]]
) -> DataFrame:
    """Union the results of all models, prepending a `model` column."""
    labelled_dfs = [
        result_df.select(lit(name).alias("model"), "*")
        for name, df in models.items()
        for result_df in get_results(name, df)
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def build_test_report(models: Models, suite: Suite) -> DataFrame:
    """Return one row per test of the given models, with its `failures` count and `passed` flag."""
    counts_df = _union_model_results(
        models, lambda name, df: [count_failures(df, suite[name])]
    )
    return counts_df.withColumn("passed", col("failures") == 0)


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, RowRule], label_col: str
) -> DataFrame:
    """Return each row once per rule it violates, prepending the rule's key as `label_col`."""
    label_exprs = ", ".join(
        f"if({rule.violated}, '{key}', NULL)" for key, rule in rules.items()
    )
    any_violated = " OR ".join(f"({rule.violated})" for rule in rules.values())
    return df.filter(any_violated).selectExpr(
        f"explode(array_compact(array({label_exprs}))) AS {label_col}", "*"
    )


def find_null_violations(models: Models, suite: Suite) -> DataFrame:
    """Return the column name, ticker and trade date of each not-null violation."""

    def find_model_nulls(name: str, df: DataFrame) -> list[DataFrame]:
        rules = {rule.column: rule for rule in suite[name] if rule.test == "not_null"}
        schema = {"column_name": "string", "ticker": "string", "trade_date": "date"}
        return (
            [conform_to_schema(find_rule_violations(df, rules, "column_name"), schema)]
            if rules
            else []
        )

    return _union_model_results(models, find_model_nulls)


def find_value_violations(models: Models, suite: Suite, test: str) -> DataFrame:
    """Return the values that fail the 'unique' or 'accepted_values' tests, with row counts."""

    def find_model_violations(name: str, df: DataFrame) -> list[DataFrame]:
        return [
            rule.violations(df).selectExpr(
                f"'{rule.column}' AS column_name",
                f"`{rule.column}` AS bad_value",
                "n_records",
            )
            for rule in suite[name]
            if rule.test == test
        ]

    return _union_model_results(models, find_model_violations)
