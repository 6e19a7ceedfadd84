"""DuckDB SQL reference implementations of this package's queries, for comparison in tests."""


def _decimal(value: str) -> str:
    return f"try_cast(({value})::VARCHAR AS DECIMAL(38, 20))"


def round_half_up(value: str, places: int) -> str:
    """Return SQL that rounds the shortest decimal form; DuckDB's `round` uses the binary value."""
    return f"coalesce(round({_decimal(value)}, {places})::VARCHAR::DOUBLE, {value})"


def round_half_even(value: str) -> str:
    """Return SQL that rounds to six decimal places, with ties to even."""
    truncated = f"trunc({_decimal(value)}, 6)"
    is_even_tie = f"abs({_decimal(value)} - {truncated}) = 0.0000005 AND {truncated} % 0.000002 = 0"
    return f"if({is_even_tie}, {truncated}::VARCHAR::DOUBLE, {round_half_up(value, 6)})"


def _iso_date(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def _text_field(field: str) -> str:
    is_nested = f"json_type(item, '$.{field}') IN ('OBJECT', 'ARRAY')"
    return f"if({is_nested}, NULL, item ->> '$.{field}')"


def _date_field(field: str) -> str:
    return _iso_date(_text_field(field))


def _number_field(field: str) -> str:
    is_number = f"json_type(item, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast({_text_field(field)} AS DOUBLE), NULL)"


def _with_json_shape(relation: str) -> str:
    """Return SQL that adds the parsed `doc` and its `shape` to a relation with a `body` column."""
    return f"""(
        SELECT *, CASE
            WHEN json_type(doc) = 'OBJECT' THEN if(len(json_keys(doc)) = 0, '{{}}', 'object')
            WHEN json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0 THEN '[]'
            WHEN json_type(doc) = 'ARRAY' AND list_distinct(json_type(doc, '$[*]')) = ['OBJECT']
                THEN 'objects'
            ELSE 'other' END AS shape
        FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM {relation}))"""


def unnest_items(relation: str) -> str:
    """Return SQL that unnests each `doc` that is an array of objects into one row per `item`."""
    return f"""(
        SELECT * EXCLUDE (doc, body, items),
            unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
        FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM {relation} WHERE shape = 'objects'))"""


PROFILE_FIELDS = f"""
    {_text_field("name")} AS company_name, {_text_field("finnhubIndustry")} AS sector,
    {_text_field("exchange")} AS exchange, {_number_field("marketCapitalization")} AS market_cap,
    {_text_field("country")} AS country, {_text_field("currency")} AS currency, {_text_field("logo")} AS logo_url,
    {_date_field("ipo")} AS ipo_date, {_text_field("weburl")} AS weburl"""

STATEMENT_FIELDS = f"""
    {_date_field("date")} AS fiscal_date, {_text_field("calendarYear")} AS fiscal_year,
    {_text_field("period")} AS period, {_number_field("revenue")} AS revenue,
    {_number_field("grossProfit")} AS gross_profit, {_number_field("operatingIncome")} AS operating_income,
    {_number_field("netIncome")} AS net_income, {_number_field("eps")} AS eps, {_number_field("ebitda")} AS ebitda"""

TICKER_UNIVERSE = """
    SELECT ticker, min(sector) AS watch_sector
    FROM (SELECT sector, unnest(tickers) AS ticker FROM watchlist)
    WHERE ticker IS NOT NULL GROUP BY ticker"""

WATCHED_TICKERS = f"(SELECT ticker FROM ({TICKER_UNIVERSE}))"


def _select_final_responses(responses_table: str, outcome_expr: str) -> str:
    """Return SQL for each request's final response, with its `outcome` and `attempts` count."""
    return f"""(
        SELECT * EXCLUDE (verdict), coalesce(verdict, 'failed') AS outcome
        FROM (
            SELECT *, {outcome_expr} AS verdict, row_number() OVER (
                PARTITION BY ticker, run_date ORDER BY response_id)::INT AS attempts
            FROM {_with_json_shape(responses_table)})
        WHERE attempts <= 3
        WINDOW request AS (PARTITION BY ticker, run_date)
        QUALIFY attempts = coalesce(
            min(attempts) FILTER (verdict IS NOT NULL) OVER request, max(attempts) OVER request))"""


FINAL_PROFILE_RESPONSES = _select_final_responses(
    "profile_responses",
    "if(http_status = 200, CASE shape WHEN 'object' THEN 'ok' WHEN '{}' THEN 'empty' END, NULL)",
)
FINAL_STATEMENT_RESPONSES = _select_final_responses(
    "statement_responses",
    """CASE WHEN http_status = 403 OR http_status = 200 AND shape IN ('[]', '{}') THEN 'empty'
        WHEN http_status IN (401, 404) THEN 'failed'
        WHEN http_status = 200 AND shape = 'objects' THEN 'ok' END""",
)

FETCH_PROFILES = f"""
    SELECT ticker, run_date, outcome, attempts, {PROFILE_FIELDS}
    FROM (SELECT *, if(outcome = 'ok', doc, NULL) AS item FROM {FINAL_PROFILE_RESPONSES})"""

FETCH_FINANCIALS = f"""
    SELECT ticker, run_date, outcome, attempts, http_status AS last_status,
        if(outcome = 'ok', json_array_length(doc), 0)::INT AS n_statements
    FROM {FINAL_STATEMENT_RESPONSES}"""

NORMALIZE_PRICES = f"""
    SELECT ticker, bar_time::DATE AS trade_date,
        {round_half_even("bar_open")} AS open_price, {round_half_even("bar_high")} AS high_price,
        {round_half_even("bar_low")} AS low_price, {round_half_even("bar_close")} AS close_price,
        try_cast(trunc(bar_volume) AS BIGINT) AS volume,
        CASE WHEN length(ticker) > 10 THEN 'ticker_too_long'
            WHEN volume IS NULL THEN 'unusable_volume' END AS reason
    FROM price_feed"""

USABLE_PROFILES = f"""(
    SELECT response_id, ticker, run_date, fetched_at, {PROFILE_FIELDS}
    FROM (SELECT *, doc AS item FROM {_with_json_shape("profile_responses")})
    WHERE http_status = 200 AND shape = 'object')"""

USABLE_STATEMENTS = f"""(
    SELECT response_id, item_no, ticker, run_date, fetched_at, {STATEMENT_FIELDS}
    FROM {unnest_items(_with_json_shape("statement_responses"))} WHERE http_status = 200)"""

NORMALIZE_PROFILES = f"SELECT * EXCLUDE (fetched_at) FROM {USABLE_PROFILES}"
NORMALIZE_FINANCIALS = f"SELECT * EXCLUDE (fetched_at) FROM {USABLE_STATEMENTS}"


def _select_objects(dataset: str) -> str:
    key_part = f"regexp_extract(object_key, '^{dataset}/([^/]+)/([^/]+)[.]json$', {{}})"
    return f"""(
        SELECT *, {_iso_date(key_part.format(2))} AS run_date,
            if(run_date IS NULL, NULL, {key_part.format(1)}) AS ticker
        FROM archive_objects WHERE starts_with(object_key, '{dataset}/'))"""


def select_documents(dataset: str) -> str:
    """Return SQL for a dataset's objects with valid keys, each with the `shape` of its body."""
    return f"(FROM {_with_json_shape(_select_objects(dataset))} WHERE run_date IS NOT NULL)"


LIST_ARCHIVE = f"""
    SELECT object_key, ticker, run_date, strlen(body) AS size_bytes, modified_at
    FROM {_select_objects("stock_prices")}"""

ARCHIVED_BARS = f"""(
    SELECT ticker, run_date, item_no, {_date_field("trade_date")} AS trade_date,
        {_number_field("open_price")} AS open_price, {_number_field("high_price")} AS high_price,
        {_number_field("low_price")} AS low_price, {_number_field("close_price")} AS close_price,
        if(json_type(item, '$.volume') IN ('BIGINT', 'UBIGINT'),
            try_cast({_text_field("volume")} AS BIGINT), NULL) AS volume
    FROM {unnest_items(_with_json_shape(_select_objects("stock_prices")))} WHERE run_date IS NOT NULL)"""

ARCHIVED_PROFILES = f"""(
    SELECT ticker, run_date, {_text_field("company_name")} AS company_name, {_text_field("sector")} AS sector,
        {_text_field("exchange")} AS exchange, {_number_field("market_cap")} AS market_cap,
        {_text_field("country")} AS country, {_text_field("currency")} AS currency,
        {_text_field("logo_url")} AS logo_url, {_date_field("ipo_date")} AS ipo_date,
        {_text_field("weburl")} AS weburl
    FROM (SELECT *, doc AS item FROM {_with_json_shape(_select_objects("company_profiles"))})
    WHERE run_date IS NOT NULL AND shape = 'object')"""

ARCHIVED_STATEMENTS = f"""(
    SELECT ticker, item_no, run_date, {_date_field("fiscal_date")} AS fiscal_date,
        {_text_field("fiscal_year")} AS fiscal_year, {_text_field("period")} AS period,
        {_number_field("revenue")} AS revenue, {_number_field("gross_profit")} AS gross_profit,
        {_number_field("operating_income")} AS operating_income, {_number_field("net_income")} AS net_income,
        {_number_field("eps")} AS eps, {_number_field("ebitda")} AS ebitda
    FROM {unnest_items(_with_json_shape(_select_objects("financial_statements")))} WHERE run_date IS NOT NULL)"""

ARCHIVE_ROUND_TRIP = """
    SELECT DATE '2026-03-10' AS run_date, * EXCLUDE (_extracted_at, _loaded_at, _source)
    FROM raw_stock_prices WHERE ticker <> ''"""
