"""Strict parsing of a column that holds one JSON document per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# An arbitrary key that is assumed not to appear in any body.
_SENTINEL_KEY = "seal_5d1c0b7e93a44f62"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":true}}'


def _parse_with_envelope(body: Column, element_type: str) -> Column:
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an array and append a
    # sentinel, which is the second element only if the body is exactly one value.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), body, F.lit(f",{_SENTINEL_OBJECT}]}}")
    )
    return F.from_json(
        envelope,
        f"{_SENTINEL_KEY} array<{element_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _second_element(parsed: Column) -> Column:
    return F.when(parsed.corrupt.isNull(), F.get(parsed[_SENTINEL_KEY], 1))


def with_document(df: DataFrame, body: Column, fields: str) -> DataFrame:
    """Add `is_json` (whether the entire body is valid JSON) and `document` (the given fields, or null if invalid)."""
    parsed = F.col("parsed")
    # Valid JSON with a different schema, such as a top-level array, fails the typed parse. Only failures are reparsed.
    is_valid_json = F.exists(
        F.array(_parse_with_envelope(body, "string")),
        lambda raw: _second_element(raw).eqNullSafe(_SENTINEL_OBJECT),
    )
    return (
        df.withColumn(
            "parsed",
            evaluate_once(
                _parse_with_envelope(
                    body, f"struct<{fields}, {_SENTINEL_KEY}: boolean>"
                )
            ),
        )
        .withColumn(
            "is_json",
            F.when(_second_element(parsed)[_SENTINEL_KEY], True).otherwise(
                is_valid_json
            ),
        )
        .withColumn(
            "document", F.when(F.col("is_json"), F.get(parsed[_SENTINEL_KEY], 0))
        )
        .drop("parsed")
    )


def explode_items(
    df: DataFrame, *keep_cols: Column | str, outer: bool = False
) -> DataFrame:
    """Explode `items` into one record per element, with `keep_cols` and a 1-based `item_no`.

    With `outer`, a row with no items produces one row with null item fields.
    """
    records = F.col("items").cast(f"array<struct<{schemas.RECORD}>>")
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select(*keep_cols, explode(records).alias("index", "record"))
    return exploded.select(
        *exploded.columns[:-2], (F.col("index") + 1).alias("item_no"), "record.*"
    )
