"""Strict splitting, validation and casting of CSV lines.

Spark's CSV reader drops empty lines, accepts numbers such as `1e3` and cannot report which field
failed. Loads that must account for every line read raw text and use these expressions instead. A
single whole-line regex sends nearly all lines down a fast path through Spark's parser, and only the
rest are validated field by field.
"""

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import any_of, let
from tripyard.functions.numbers import finite_or_null
from tripyard.functions.times import VALID_TIMESTAMP_PATTERN, TIMESTAMP_PATTERN

# Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


class FieldType(Enum):
    """The data type of a CSV field.

    A valid value matches `pattern` and can be cast to `spark_type`. The stricter `sure_pattern`
    is used on the fast path and matches only common values that are guaranteed to be valid.
    """

    TEXT = ("string", r"(?s).+", r"\w+")
    INTEGER = ("int", r"-?\d+", r"\d{1,9}")
    WHOLE_NUMBER = ("bigint", r"-?\d+(?:\.0+)?", r"\d{1,18}")
    DECIMAL = ("double", r"-?\d+(?:\.\d+)?", r"-?\d{1,18}(?:\.\d+)?")
    TIME = ("timestamp_ntz", TIMESTAMP_PATTERN, VALID_TIMESTAMP_PATTERN)

    def __init__(self, spark_type: str, pattern: str, fast_path_pattern: str) -> None:
        self.spark_type = spark_type
        self.pattern = pattern
        self.sure_pattern = fast_path_pattern

    def parse(self, text: Column) -> Column:
        """Parse a field as this type; null if the text is empty or invalid."""
        normalized = (
            F.substring_index(text, ".", 1) if self is FieldType.WHOLE_NUMBER else text
        )
        value = F.when(
            text.rlike(rf"^{self.pattern}\z"), normalized.try_cast(self.spark_type)
        )
        return finite_or_null(value) if self is FieldType.DECIMAL else value


class Field(NamedTuple):
    """The name and type of a CSV field."""

    name: str
    kind: FieldType


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, using a plain split for lines without quotes."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(
        terminated, F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        field
    )


def parse_line(
    line: Column, fields: Sequence[Field], header: str | None = None
) -> Column:
    """Parse a line into a struct of `reason`, `bad_column` and `values` (named by position).

    `reason` is null for a valid line, and otherwise `empty_line`, `repeated_header`, `field_count`
    or `bad_value`. For `bad_value`, `bad_column` names the first invalid field.
    """
    fast_path_pattern = ",".join(f"(?:{field.kind.sure_pattern})?" for field in fields)
    return (
        F.when(line == "", _build_parse_result("empty_line"))
        .when(line == F.lit(header), _build_parse_result("repeated_header"))
        .when(
            line.rlike(rf"^{fast_path_pattern}\z"),
            _build_parse_result(values=F.from_csv(line, _build_struct_type(fields))),
        )
        .otherwise(
            let(
                split_fields(line),
                lambda raw_values: _validate_and_parse(raw_values, fields),
            )
        )
    )


def _build_struct_type(fields: Sequence[Field]) -> str:
    field_defs = (
        f"`{index}`: {field.kind.spark_type}" for index, field in enumerate(fields)
    )
    return f"struct<{', '.join(field_defs)}>"


def _validate_and_parse(raw_values: Column, fields: Sequence[Field]) -> Column:
    type_names = F.split(F.lit(" ".join(field.kind.name for field in fields)), " ")
    first_invalid_pos = F.array_position(
        F.zip_with(raw_values, type_names, _is_invalid_value), True
    ).cast("int")
    bad_column = F.get(F.lit([field.name for field in fields]), first_invalid_pos - 1)

    def cast_to_struct(normalized: Column) -> Column:
        string_struct = F.struct(*(normalized[index] for index in range(len(fields))))
        return string_struct.cast(_build_struct_type(fields))

    return (
        F.when(F.size(raw_values) != len(fields), _build_parse_result("field_count"))
        .when(first_invalid_pos > 0, _build_parse_result("bad_value", bad_column))
        .otherwise(
            _build_parse_result(
                values=let(
                    F.zip_with(raw_values, type_names, _normalize_for_cast),
                    cast_to_struct,
                )
            )
        )
    )


def _normalize_for_cast(text: Column, kind_name: Column) -> Column:
    """Convert empty fields to null and strip the trailing `.0` from whole numbers."""
    integer_part = F.when(
        kind_name == FieldType.WHOLE_NUMBER.name, F.substring_index(text, ".", 1)
    )
    return F.when(text != "", integer_part.otherwise(text))


def _is_invalid_value(text: Column, kind_name: Column) -> Column:
    parse_failed = any_of(
        (kind_name == field_type.name) & field_type.parse(text).isNull()
        for field_type in FieldType
    )
    return (text != "") & parse_failed


def _build_parse_result(
    reason: str | None = None,
    bad_column: Column | None = None,
    values: Column | None = None,
) -> Column:
    result_fields = {"reason": reason, "bad_column": bad_column, "values": values}
    return F.struct(
        *(F.lit(value).alias(name) for name, value in result_fields.items())
    )
