"""Parse flat JSON records directly into Spark types.

This is several times faster than the variant-based `json_values`, and as strict about numbers:
`"7"` is not a number and `7.0` is not an integer. Keys are case-sensitive. However, Spark can read
any value as a string, so strict validation of a string field also requires `has_string_field`.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import let

# A schema that matches any JSON object and no other JSON value.
ANY_OBJECT_SCHEMA = "struct<_: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def build_struct_type(fields: Mapping[str, str]) -> str:
    """Build a DDL struct type from a mapping of field names to Spark types."""
    return f"struct<{', '.join(f'`{key}`: {data_type}' for key, data_type in fields.items())}>"


def parse_json_as(text: Column, data_type: str) -> Column:
    """Parse JSON into a struct of `value` and `fits` (whether the whole text matches the type).

    A field of the wrong type becomes null and makes `fits` false; other fields are still parsed.

    Spark ignores anything after the first JSON value, so the text is wrapped in an array with
    sentinel nulls on both sides. Each side has more nulls than the text contains, so input that
    closes the array or opens another cannot forge the padding.
    """
    null_count = F.when(
        text.contains("null"), F.regexp_count(text, F.lit("null"))
    ).otherwise(0)
    return let(
        null_count + 1,
        lambda pad_count: _parse_with_envelope(text, data_type, pad_count),
    )


def _parse_with_envelope(text: Column, data_type: str, pad_count: Column) -> Column:
    prefix = F.repeat(F.lit("null,"), pad_count)
    suffix = F.repeat(F.lit(",null"), pad_count)
    envelope = F.concat(F.lit('{"values":['), prefix, text, suffix, F.lit("]}"))
    schema = f"values array<{data_type}>, unparsed string"

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["values"]
        value = F.get(values, pad_count)
        has_expected_size = F.array_size(values) == 2 * pad_count + 1
        is_single_value = has_expected_size & (
            F.array_size(F.array_compact(values)) == 1
        )
        is_valid = parsed["unparsed"].isNull() & is_single_value.eqNullSafe(True)
        return F.struct(value.alias("value"), is_valid.alias("fits"))

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope)


def has_string_field(text: Column, key: str) -> Column:
    """Check whether the JSON object in `text` has a string value for `key`."""
    value = F.from_json(text, build_struct_type({key: "variant"}))[key]
    return F.schema_of_variant(value).eqNullSafe("STRING")
