"""Sanitize column names for Parquet compatibility and normalize town name spellings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    java_method,
    lit,
    lower,
    translate,
)

# Characters that are not allowed in a stored column name.
UNSAFE_CHARACTERS = " ,;{}()\n\t="

_UNDERSCORES = "_" * len(UNSAFE_CHARACTERS)
_TO_SAFE = str.maketrans(UNSAFE_CHARACTERS, _UNDERSCORES)


def safe_name(name: str) -> str:
    """Replace each unsafe character with an underscore, preserving case, accents and dots."""
    return name.translate(_TO_SAFE)


def safe_name_column(name: Column) -> Column:
    """Apply the same sanitization as :func:`safe_name` to a column's values."""
    return translate(name, UNSAFE_CHARACTERS, _UNDERSCORES)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name_spelling(name: Column) -> Column:
    """Return a trimmed, collated key that ignores case and Unicode form but not accents."""
    return collate(btrim(name, lit(string.whitespace)), "UNICODE_CI")


def name_key(name: Column) -> Column:
    """Trim, lowercase and NFC-normalize the name. Null becomes an empty string."""
    lowercased = lower(btrim(coalesce(name, lit("")), lit(string.whitespace)))
    # Spark has no built-in NFC normalization, so call the ICU library that it bundles.
    return java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowercased, lit(False)
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
