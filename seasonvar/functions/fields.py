"""Column expressions for splitting semicolon-delimited lines into fields.

A field fully enclosed in double quotes may contain semicolons. Empty fields are preserved,
including trailing ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?=;|\z)'


def count_fields(line: Column) -> Column:
    """Return the number of fields in the line."""
    without_quoted_fields = regexp_replace(line, r"(?<![^;])" + _QUOTED_FIELD, "")
    stripped_line = when(line.contains('"'), without_quoted_fields).otherwise(line)
    return (
        octet_length(stripped_line) - octet_length(replace(stripped_line, lit(";"))) + 1
    )


def split_raw_fields(line: Column) -> Column:
    """Split the line into an array of raw fields, preserving quotes."""
    pattern = lit(f";({_QUOTED_FIELD}|[^;]*+)")
    quote_aware_fields = regexp_extract_all(concat(lit(";"), line), pattern)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ";"))


def field_value(field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(r"\A" + _QUOTED_FIELD)
    return nullif(when(is_quoted, unquoted).otherwise(field), lit(""))


def split_fields(line: Column) -> Column:
    """Split the line into an array of unquoted field values."""
    return transform(split_raw_fields(line), field_value)
