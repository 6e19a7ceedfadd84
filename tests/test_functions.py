"""Tests for scalar expressions and JSON parsing."""

import math
import random
from datetime import date

import pytest

from quotemill.functions.json_records import JsonRecordSchema
from quotemill.functions.market import market_cap_tier
from quotemill.functions.numbers import round_half_even, round_half_up, truncate_to_long
from quotemill.functions.statistics import correlation
from quotemill.functions.text import first_overlong_column, parse_iso_date
from tests.rows import INF, NAN, make_df


def evaluate(sql: str, values, sql_type: str = "double") -> list:
    df = make_df(f"x {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(sql).collect()]


def parse(schema: JsonRecordSchema, *bodies: str | None) -> list:
    parsed_df = make_df("body string", [(body,) for body in bodies]).select(
        schema.records()
    )
    return [
        row[0] and [tuple(record) for record in row[0]] for row in parsed_df.collect()
    ]


@pytest.mark.parametrize(
    ("fast", "builtin", "places"),
    [
        (round_half_up, "round", 2),
        (round_half_up, "round", 4),
        (round_half_even, "bround", 6),
    ],
)
def test_fast_rounding_matches_spark_builtins(fast, builtin, places):
    rng = random.Random(places)
    ties = [(rng.randrange(-(10**9), 10**9) + 0.5) / 10**places for _ in range(2000)]
    values = [
        *ties,
        *(math.nextafter(tie, rng.choice([-INF, INF])) for tie in ties),
        *(rng.uniform(-1, 1) * 10 ** rng.uniform(-9, 19) for _ in range(6000)),
        *(None, NAN, INF, -INF, -0.0, 1.7e308),
    ]
    expected = evaluate(f"string({builtin}(x, {places}))", values)
    assert evaluate(f"string({fast('x', places)})", values) == expected


def test_rounding_breaks_ties_according_to_mode():
    assert evaluate(round_half_up("x", 2), [1.005, 2.675, -0.125]) == [
        1.01,
        2.68,
        -0.13,
    ]
    assert evaluate(round_half_even("x", 6), [0.5078125, 0.0234375]) == [
        0.507812,
        0.023438,
    ]


def test_truncate_to_long():
    cases = {
        10.9: 10,
        -10.9: -10,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        INF: None,
    }
    assert evaluate(truncate_to_long("x"), cases) == list(cases.values())


def test_market_cap_tier_lower_bounds_are_inclusive():
    cases = {
        NAN: "Mega Cap",
        200_000.0: "Mega Cap",
        199_999.996: "Large Cap",
        10_000.0: "Large Cap",
        2_000.0: "Mid Cap",
        300.0: "Small Cap",
        299.999: "Micro Cap",
        -5.0: "Micro Cap",
        None: "Micro Cap",
    }
    assert evaluate(market_cap_tier("x"), cases) == list(cases.values())


def test_parse_iso_date_accepts_only_complete_valid_dates():
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024",
        "2024-02-29T00",
        " 2024-02-29",
        "0000-01-01",
        "",
    ]
    dates = evaluate(parse_iso_date("x"), ["2024-02-29", *invalid], "string")
    assert dates == [date(2024, 2, 29), *[None] * len(invalid)]


def test_length_limits_count_characters():
    df = make_df("ticker string, period string", [("é" * 10, None), ("A", "x" * 11)])
    rows = df.selectExpr(
        first_overlong_column(["ticker", "revenue", "period"])
    ).collect()
    assert [row[0] for row in rows] == [None, "period"]


def test_correlation_with_a_constant_is_null():
    assert evaluate(correlation("x", "0.1D"), [1.0, 2.0, 4.0]) == [None]
    assert evaluate(correlation("x", "-x"), [1.0, 2.0, 4.0]) == [pytest.approx(-1)]


def test_documents_with_invalid_structure_parse_to_null():
    # Intentionally malformed test input.
    malformed = [
        None,
        "",
        "<html>",
        "null",
        '[{"n": 1}, {"n"',
        '[{"n": 1}] x',
        "[{'n': 1}]",
        "{",
    ]
    array_schema = JsonRecordSchema({"n": "double"}, is_array=True)
    assert set(
        parse(
            array_schema,
            *malformed,
            '{"n": 1}',
            "{}",
            '[{"n": 1}, 2]',
            "[null]",
            "[[]]",
        )
    ) == {None}
    object_schema = JsonRecordSchema({"n": "double"}, is_array=False)
    assert set(
        parse(object_schema, *malformed, '[{"n": 1}]', "[]", '{"n": 1', '{"n": 1}}')
    ) == {None}


def test_body_must_be_exactly_one_json_value():
    # Intentionally malformed: trailing text that would be valid inside some enclosing JSON.
    suffixes = [
        ',"error":"x"',
        ",{}",
        ",[]",
        '],"x":[1',
        '],"sealed":[{}',
        ',{"_seal":"0"}]}',
        "]}",
    ]
    array_schema, object_schema = (
        JsonRecordSchema({"n": "string"}, is_array) for is_array in (True, False)
    )
    for schema, bodies in (
        (array_schema, ['[{"n":1}]', "[]"]),
        (object_schema, ['{"n":1}', "{}"]),
    ):
        assert set(
            parse(schema, *(body + suffix for body in bodies for suffix in suffixes))
        ) == {None}
    assert parse(object_schema, '{"n":"cut\n}', ' {"n":1,"_seal":[]}\r\n') == [
        None,
        [("1",)],
    ]


def test_nested_values_in_string_fields_are_null():
    body = '[{"n": {"first": "A"}}, {"n": ["A"]}, {"n": "[A]"}, {"n": ""}, {"n": null}]'
    [records] = parse(JsonRecordSchema({"n": "string"}, is_array=True), body)
    assert [text for text, in records] == [None, None, "[A]", "", None]


def test_empty_documents_have_no_records():
    assert parse(JsonRecordSchema({"n": "double"}, is_array=True), "[ ]", "[{}]") == [
        [],
        [(None,)],
    ]
    assert parse(
        JsonRecordSchema({"n": "double"}, is_array=False), "{\n}", '{"m": 1}'
    ) == [[], [(None,)]]


def test_type_mismatch_nulls_only_the_affected_field():
    columns = {"price": "double", "count": "bigint", "label": "string"}
    schema = JsonRecordSchema(columns, is_array=True, field_names={"label": "Label"})
    body = """[
        {"price": "1.5", "count": 1.5, "Label": 2024},
        {"price": true, "count": 9223372036854775808, "label": "wrong case"},
        {"price": 7, "count": 9223372036854775807, "Label": "\\u00e9", "more": {"price": 1}}]"""
    assert parse(schema, body) == [
        [(None, None, "2024"), (None,) * 3, (7.0, 2**63 - 1, "é")]
    ]


def test_unquoted_nan_is_preserved_only_with_keep_nan():
    body = '[{"n": NaN}, {"n": "NaN"}]'
    assert parse(JsonRecordSchema({"n": "double"}, is_array=True), body) == [
        [(None,), (None,)]
    ]
    [[(unquoted,), (quoted,)]] = parse(
        JsonRecordSchema({"n": "double"}, is_array=True, keep_nan=True), body
    )
    assert math.isnan(unquoted) and quoted is None
