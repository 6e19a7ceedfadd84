"""Provider response schemas, and parsing of responses into raw table rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    posexplode_outer,
    size,
    when,
)

from quotemill import schemas
from quotemill.functions.json_records import JsonRecordSchema, is_empty_object
from quotemill.functions.numbers import round_half_even, truncate_to_long
from quotemill.functions.text import first_overlong_column

PRICE_PLACES = 6
MAX_STATEMENTS = 5

# The columns of a price response. Their letter case varies by provider.
BAR_HEADERS = ("date", "open", "high", "low", "close", "volume")


@dataclass(frozen=True)
class PayloadSpec:
    """A provider's JSON schema, and the rule that classifies a response as final or retryable.

    `outcome` is SQL over `http_status`, `body` and the parsed `records`. It evaluates to 'ok',
    'empty' or 'failed' for a final response, and to null for a retryable one.
    """

    layout: JsonRecordSchema
    outcome: str

    def assess(self, df: DataFrame) -> DataFrame:
        """Add `records` (null unless the status is 200) and `outcome` to each response."""
        records = when(col("http_status") == 200, self.layout.records())
        return df.withColumn("records", records).withColumn(
            "outcome", expr(self.outcome)
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Return responses with at least one record, replacing status and body with `records`."""
        # A filter on the parsed column would be pushed down and parse every body a second time.
        non_empty = F.filter(
            array(self.layout.records()), lambda records: size(records) > 0
        )
        parsed_df = df.filter("http_status = 200").withColumn(
            "records", explode(non_empty)
        )
        return parsed_df.drop("http_status", "body")

    def items(self, df: DataFrame) -> DataFrame:
        """Explode usable responses into one row per record, with a 1-based `item_no`."""
        return explode_records(self.usable(df))


_OUTCOME_BY_CONTENT = "WHEN records IS NOT NULL THEN CASE WHEN size(records) > 0 THEN 'ok' ELSE 'empty' END"

# `field_names` maps raw table columns to the provider's JSON field names.
PROFILE_PAYLOAD = PayloadSpec(
    JsonRecordSchema(
        schemas.PROFILE_VALUE_COLUMNS,
        is_array=False,
        field_names={
            "company_name": "name",
            "sector": "finnhubIndustry",
            "market_cap": "marketCapitalization",
            "logo_url": "logo",
            "ipo_date": "ipo",
        },
    ),
    outcome=f"CASE {_OUTCOME_BY_CONTENT} END",
)

# Status 403 means the subscription does not cover the ticker, so it is not treated as an error.
STATEMENT_PAYLOAD = PayloadSpec(
    JsonRecordSchema(
        schemas.STATEMENT_VALUE_COLUMNS,
        is_array=True,
        field_names={
            "fiscal_date": "date",
            "fiscal_year": "calendarYear",
            "gross_profit": "grossProfit",
            "operating_income": "operatingIncome",
            "net_income": "netIncome",
        },
    ),
    outcome=f"""CASE {_OUTCOME_BY_CONTENT}
        WHEN http_status = 403 OR http_status = 200 AND {is_empty_object("body")} THEN 'empty'
        WHEN http_status IN (401, 404) THEN 'failed' END""",
)

PRICE_PAYLOAD = PayloadSpec(
    JsonRecordSchema(
        {**dict.fromkeys(BAR_HEADERS, "double"), "date": "string"},
        is_array=True,
        keep_nan=True,
    ),
    outcome=f"CASE {_OUTCOME_BY_CONTENT} WHEN http_status = 404 THEN 'empty' END",
)


def explode_records(df: DataFrame, position_col: str = "item_no") -> DataFrame:
    """Explode the `records` array into one row per record, with a 1-based `position_col`."""
    other_cols = [name for name in df.columns if name != "records"]
    # For an inner explode Spark adds a filter on the array, which would parse each body again.
    exploded_df = df.select(
        *other_cols, posexplode_outer("records").alias("_index", "_record")
    )
    return exploded_df.filter("_index IS NOT NULL").select(
        *other_cols, (col("_index") + 1).alias(position_col), "_record.*"
    )


def keep_latest_statements(df: DataFrame, limit: int = MAX_STATEMENTS) -> DataFrame:
    """Keep each response's latest `limit` records. Null dates sort last; ties keep source order."""
    sortable_records = (
        "transform(records, (record, index) ->"
        " named_struct('fiscal_date', record.fiscal_date, 'earliness', -index, 'record', record))"
    )
    return df.withColumn(
        "records",
        expr(f"slice(sort_array({sortable_records}, false), 1, {limit}).record"),
    )


def normalize_bars(df: DataFrame) -> DataFrame:
    """Convert provider bars to the raw table's columns, passing other columns through.

    The trade date comes from the bar's local timestamp. Invalid bars get a rejection `reason`.
    """
    bars_df = df.toDF(*(name.lower() for name in df.columns))
    missing_cols = [
        name for name in ("ticker", *BAR_HEADERS) if name not in bars_df.columns
    ]
    if missing_cols:
        raise ValueError(f"the price provider sent no {', '.join(missing_cols)} column")
    price_exprs = (
        f"{round_half_even(f'double({name})', PRICE_PLACES)} AS {name}_price"
        for name in ("open", "high", "low", "close")
    )
    return bars_df.selectExpr(
        *(f"`{name}`" for name in bars_df.columns if name not in BAR_HEADERS),
        "date(`date`) AS trade_date",
        *price_exprs,
        f"{truncate_to_long('volume')} AS volume",
    ).selectExpr(
        "*",
        f"coalesce({first_overlong_column(['ticker'])} || '_too_long',"
        " if(volume IS NULL, 'unusable_volume', NULL)) AS reason",
    )
