"""Parse JSON text into typed records, with strict document validation and lenient field parsing.

`from_json` alone turns `{}`, an error object or a truncated array into rows of nulls, which would
overwrite valid data on load. Here a malformed document returns null, an empty document returns
no records, and only a missing or mistyped field becomes a null value.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quotemill.functions.text import parse_iso_date
from quotemill.schemas import Columns

# Variants preserve the original JSON type: number, string or nested value.
_JSON_TYPES = {
    "string": "variant",
    "date": "string",
    "double": "variant",
    "bigint": "variant",
}


def is_empty_object(body: str) -> str:
    """Return a SQL predicate that checks whether `body` is `{}`, ignoring JSON whitespace."""
    whitespace = r"[ \t\r\n]*"
    return rf"({body} RLIKE r'^{whitespace}\{{{whitespace}\}}{whitespace}\z')"


@dataclass(frozen=True)
class JsonRecordSchema:
    """Schema of a JSON document containing either one object or an array of objects.

    `field_names` maps column names to JSON field names where they differ.
    `keep_nan` accepts an unquoted `NaN` as a number.
    """

    columns: Columns
    is_array: bool
    field_names: Mapping[str, str] = field(default_factory=dict)
    keep_nan: bool = False

    def records(self, body: str = "body") -> Column:
        """Parse the string column `body` into an array of typed records, or null if malformed."""
        fields = ", ".join(
            f"`{self._field(name)}`: {_JSON_TYPES[sql_type]}"
            for name, sql_type in self.columns.items()
        )
        schema = f"struct<{fields}, _seal: string>"
        sentinel = f"""concat('{{"_seal":"', xxhash64({body}), '"}}')"""
        if self.is_array:
            schema = f"array<{schema}>"
            sentinel = f"concat('[', {sentinel}, ']')"
            sentinel_hashes = [f"get(get(parsed.sealed, {i}), 0)._seal" for i in (0, 2)]
            is_non_null = "forall(get(parsed.sealed, 1), item -> item IS NOT NULL)"
            items = "parsed.sealed[1]"
        else:
            sentinel_hashes = [f"get(parsed.sealed, {i})._seal" for i in (0, 2)]
            is_non_null = "get(parsed.sealed, 1) IS NOT NULL"
            items = (
                f"filter(array(parsed.sealed[1]), item -> NOT {is_empty_object(body)})"
            )

        # The parser stops after one value and coerces between top-level objects and arrays, so wrap
        # the body in an array between two sentinels. They hold the body's own hash, so it cannot
        # forge them, and they parse at indexes 0 and 2 only if the body is exactly one JSON value.
        envelope = f"""concat('{{"sealed":[', {sentinel}, ',', {body}, ',', {sentinel}, ']}}')"""
        parsed = (
            f"from_json({envelope}, 'sealed array<{schema}>, broken string',"
            " map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken'))"
        )
        is_well_formed = " AND ".join(
            [
                "parsed.broken IS NULL",
                *(f"{h} = string(xxhash64({body}))" for h in sentinel_hashes),
            ]
        )
        struct_args = ", ".join(
            f"'{name}', {self._typed(name)}" for name in self.columns
        )
        # The outer transform binds the parsed value to a variable, so each body is parsed once.
        return expr(
            f"transform(array({parsed}), parsed -> CASE WHEN {is_well_formed} AND {is_non_null}"
            f" THEN transform({items}, item -> named_struct({struct_args})) END)[0]"
        )

    def _field(self, column: str) -> str:
        return self.field_names.get(column, column)

    def _typed(self, column: str) -> str:
        value = f"item.`{self._field(column)}`"
        dtype = f"schema_of_variant({value})"
        match self.columns[column]:
            case "date":
                return parse_iso_date(value)
            case "bigint":
                return f"CASE WHEN {dtype} = 'BIGINT' THEN cast({value} AS bigint) END"
            case "double":
                number = f"if({dtype} IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"
                return number if self.keep_nan else f"nanvl({number}, NULL)"
            case _:
                return (
                    f"if({dtype} LIKE ANY ('OBJECT%', 'ARRAY%'), NULL, string({value}))"
                )
