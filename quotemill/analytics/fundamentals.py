"""Fundamental metrics derived from income statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc,
    expr,
    lag,
    row_number,
    when,
)

from quotemill.functions.numbers import is_finite, is_finite_positive
from quotemill.models.current import get_annual_statements, get_current_statements
from quotemill.operators.joins import asof_join
from quotemill.operators.timeseries import ticker_date_window
from quotemill.sources.payloads import MAX_STATEMENTS

# Fiscal years are consecutive if the gap between their end dates falls in this range.
YOY_GAP_DAYS = (330, 400)

_MARGINS = {
    "gross_profit": "gross_margin",
    "operating_income": "operating_margin",
    "net_income": "net_margin",
}


def get_latest_statements(
    raw_statements: DataFrame, limit: int = MAX_STATEMENTS
) -> DataFrame:
    """Return the latest `limit` statements per ticker, ranked by `recency` (1 is the latest)."""
    amount_cols = ["revenue", "net_income", "eps"]
    recency_window = Window.partitionBy("ticker").orderBy(
        desc("fiscal_date"), asc_nulls_last("period")
    )
    return (
        get_current_statements(raw_statements, amount_cols)
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= limit)
        .select("ticker", "recency", "fiscal_date", "period", *amount_cols)
    )


def compute_financial_ratios(raw_statements: DataFrame) -> DataFrame:
    """Compute margins and year-over-year revenue growth for each annual statement."""
    amount_cols = ["revenue", *_MARGINS]
    statements = get_annual_statements(raw_statements, amount_cols).withColumns(
        {name: expr(f"if({is_finite(name)}, {name}, NULL)") for name in amount_cols}
    )
    window = ticker_date_window("fiscal_date")
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    gap_days = datediff("fiscal_date", lag("fiscal_date").over(window))
    growth = col("revenue") / lag(positive_revenue).over(window) - 1
    return statements.select(
        "ticker",
        "fiscal_date",
        "revenue",
        *(
            (col(amount) / positive_revenue).alias(margin)
            for amount, margin in _MARGINS.items()
        ),
        when(gap_days.between(*YOY_GAP_DAYS), growth).alias("revenue_growth"),
    )


def compute_pe_ratios(closes: DataFrame, raw_statements: DataFrame) -> DataFrame:
    """Compute P/E ratios using EPS from the latest fiscal year ending before each trade date."""
    earnings = get_annual_statements(raw_statements, ["eps"])
    return asof_join(
        closes, earnings, "ticker", "trade_date", "fiscal_date", same_day=False
    ).withColumn(
        "pe_ratio", expr(f"close_price / if({is_finite_positive('eps')}, eps, NULL)")
    )
