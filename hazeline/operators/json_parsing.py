"""Parse a JSON string once per row, accepting it only if it is exactly one object.

Spark's parsers ignore anything after the first value. The input is therefore wrapped in an array with a
sentinel as its second element, so trailing content either causes a syntax error or displaces the sentinel.
The sentinel is randomly generated per process, so the input cannot spoof it.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.frames import with_columns_no_pushdown

_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def with_json_variant(df: DataFrame, output_col: str, json_text: Column) -> DataFrame:
    """Parse a JSON object into the variant ``output_col`` (null if invalid), keeping nesting, types and explicit nulls.

    For duplicate keys, the last value is used if ``session.DUPLICATE_KEYS_SETTING`` is enabled, as it is for the
    commands and predefined queries. Otherwise Spark rejects the input.
    """
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_object = F.isnotnull(F.try_variant_get(output_col, "$[0]", "struct<>"))
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    document = F.when(
        is_object & is_single_value, F.try_variant_get(output_col, "$[0]", "variant")
    )
    return with_columns_no_pushdown(
        with_columns_no_pushdown(df, **{output_col: parsed_array}),
        **{output_col: document},
    )


def with_json_string_fields(
    df: DataFrame, output_col: str, json_text: Column, keys: Iterable[str]
) -> DataFrame:
    """Parse a JSON object's top-level ``keys`` as strings into the struct ``output_col`` (null if invalid).

    For flat records this is over twice as fast as a variant, but it cannot distinguish a missing key from null.
    For duplicate keys, the last value is used.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, _END_SENTINEL))
    # Use the sentinel as the array's key too, or the input could close the array and inject another under that key.
    wrapped_json = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['),
        json_text,
        F.lit(f',{{"{_END_SENTINEL}":"end"}}]}}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"{_END_SENTINEL} array<struct<{fields_ddl}>>, bad string",
        _STRICT_JSON_OPTIONS,
    )
    items = F.col(output_col)[_END_SENTINEL]
    is_single_value = F.isnull(f"{output_col}.bad") & F.isnotnull(
        F.get(items, 1)[_END_SENTINEL]
    )
    record = F.when(is_single_value, F.get(items, 0))
    return with_columns_no_pushdown(
        with_columns_no_pushdown(df, **{output_col: parsed}), **{output_col: record}
    )
