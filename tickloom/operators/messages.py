"""Parse the feed's raw JSON messages.

A trade message looks like ``{"type": "trade", "data": [{"s": symbol, "p": price, "v": volume, "t": millis}]}``.
Unquoted NaN and Infinity are numeric, quoted numbers are not, and duplicate keys resolve to the last value.

Most messages are valid and only need Spark's schema-based JSON parser. That parser coerces types and can reject whole
arrays, so any message that does not parse cleanly falls back to variant parsing, which is slower but preserves each
value's type. Both paths run in the JVM without a shuffle, so they work for batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tickloom.functions.columns import evaluate_once, is_finite

# The Spark type of each data element field, and the variant types accepted for each Spark type.
_FIELD_TYPES = {"s": "string", "p": "double", "v": "double", "t": "long"}
_VARIANT_TYPES = {
    "string": ["STRING"],
    "double": ["DECIMAL", "BIGINT", "DOUBLE"],
    "long": ["BIGINT"],
}

_ELEMENT_SCHEMA = ", ".join(f"{key} {dtype}" for key, dtype in _FIELD_TYPES.items())
_TYPED_SCHEMA = f"sealed array<struct<type string, data array<struct<{_ELEMENT_SCHEMA}>>, seal long>>, failed string"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "failed",
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEGATIVE_ZERO = r'("[pv]"\s*:\s*-0\.0+)(?=[\s,}])'
# Matches non-string JSON values that the schema-based parser has coerced to strings.
_STRINGIFIED_VALUE = r'\A(?:[\[{"]|(?:[-+.\deE]+|true|false|NaN|-?Infinity)\z)'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``raw_text`` and add the following columns.

    * ``is_object``: whether the text is exactly one JSON object.
    * ``message_type``: the object's ``type`` field.
    * ``elements``: the data array of a trade message, otherwise null. Missing or wrongly typed fields are null.
    * ``originals``: the same elements as variants, populated at least when any element is not a valid trade.

    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session, as variants otherwise reject duplicate keys.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col("raw_text")
    is_clean = col("_flawless")
    as_typed = from_json(
        concat(lit('{"sealed":'), _wrap_with_sentinel(text), lit("}")),
        _TYPED_SCHEMA,
        _JSON_OPTIONS,
    )
    as_variants = from_json(
        _wrap_with_sentinel(_preserve_negative_zero(text)),
        "array<variant>",
        _JSON_OPTIONS,
    )
    typed = get("_typed.sealed", 0)
    variant = get("_variants", 0)

    is_object = coalesce(
        (is_clean | _is_single_json_object(text)) & ~_has_invalid_infinity(text),
        lit(False),
    )
    message_type = when(is_clean, typed["type"]).otherwise(
        try_variant_get(variant, "$.type", "string")
    )
    elements = when(is_clean, typed["data"]).otherwise(
        transform("originals", _extract_typed_fields)
    )
    parsed_fields = struct(
        "is_object",
        "message_type",
        when(col("message_type") == "trade", elements).alias("elements"),
        "originals",
    )
    return (
        messages.withColumn("_typed", as_typed)
        .withColumn("_flawless", _is_clean_parse(col("_typed")))
        .withColumn("_variants", when(~is_clean, as_variants))
        .withColumns(
            {
                "is_object": is_object,
                "originals": try_variant_get(variant, "$.data", "array<variant>"),
            }
        )
        .withColumn("message_type", when(col("is_object"), message_type))
        .select(*messages.columns, evaluate_once(parsed_fields).alias("_findings"))
        .select(*messages.columns, "_findings.*")
    )


def _sentinel_hash() -> Column:
    return xxhash64("raw_text")


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array, followed by a sentinel object containing the raw text's hash.

    Spark stops parsing after the first JSON value. Finding the sentinel as the second element confirms that the text
    contained exactly one value.
    """
    return concat(
        lit("["), text, lit(',{"seal":'), _sentinel_hash().cast("string"), lit("}]")
    )


def _is_clean_parse(parsed: Column) -> Column:
    """Check that schema-based parsing produced a single object whose data, if any, contains only valid trades."""

    def is_valid_trade(element: Column) -> Column:
        has_valid_numbers = (
            is_finite(element["p"]) & is_finite(element["v"]) & element["t"].isNotNull()
        )
        return has_valid_numbers & ~element["s"].rlike(_STRINGIFIED_VALUE)

    message = get(parsed["sealed"], 0)
    sentinel = get(parsed["sealed"], 1)
    is_complete = (
        parsed["failed"].isNull()
        & message.isNotNull()
        & (sentinel["seal"] == _sentinel_hash())
    )
    return coalesce(
        is_complete
        & (message["data"].isNull() | forall(message["data"], is_valid_trade)),
        lit(False),
    )


def _is_single_json_object(text: Column) -> Column:
    return (
        try_variant_get(get("_variants", 1), "$.seal", "long") == _sentinel_hash()
    ) & text.rlike(r"\A\s*\{")


def _extract_typed_fields(element: Column) -> Column:
    def extract_field(key: str, dtype: str) -> Column:
        json_type = substring_index(
            schema_of_variant(try_variant_get(element, f"$.{key}", "variant")), "(", 1
        )
        return when(
            json_type.isin(_VARIANT_TYPES[dtype]),
            try_variant_get(element, f"$.{key}", dtype),
        ).alias(key)

    return struct(*(extract_field(key, dtype) for key, dtype in _FIELD_TYPES.items()))


def _preserve_negative_zero(text: Column) -> Column:
    """Append an exponent to ``-0.0`` so a variant stores it as a double; a decimal would lose the sign."""
    return when(
        text.contains("-0.0"), regexp_replace(text, _NEGATIVE_ZERO, "$1e0")
    ).otherwise(text)


def _has_invalid_infinity(text: Column) -> Column:
    """Check for unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark accepts but the feed format disallows."""
    outside_strings = regexp_replace(text, _JSON_STRING, "")
    return (text.contains("-INF") | text.contains("+I")) & outside_strings.rlike(
        r"-INF|\+I"
    )
