"""Reference implementations of the analyses in DuckDB SQL, over views named after the tables.

The statements are unoptimized and do not scale. They serve as documentation and as test oracles.
"""

from __future__ import annotations

import re
from importlib.resources import files

_WHITESPACE_PATTERN = "[[:space:]]*"
_NUMBER_PATTERN = (
    f"{_WHITESPACE_PATTERN}[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*){_WHITESPACE_PATTERN}"
)
_DATE_PART_PATTERN = "(-[0-9][0-9]?)"
_DATE_PATTERN = f"{_WHITESPACE_PATTERN}[0-9]{{4}}({_DATE_PART_PATTERN}?{_DATE_PART_PATTERN}?{_WHITESPACE_PATTERN}|{_DATE_PART_PATTERN}{_DATE_PART_PATTERN}[T ](?s:.*))"

_PARSE_INTEGER_SQL = (
    f"CASE WHEN regexp_full_match(TEXT, '{_NUMBER_PATTERN}') THEN TRY_CAST(regexp_extract(TEXT, '[+-]') "
    "|| '0' || regexp_extract(TEXT, '^[^0-9.]*([0-9]*)', 1) AS INTEGER) END"
)

# String parsing macros that statements can call on a column. TEXT is the column placeholder.
_SQL_MACROS = {
    "whole_number": _PARSE_INTEGER_SQL,
    "decimal_number": (
        f"CASE WHEN {_PARSE_INTEGER_SQL} IS NOT NULL THEN CAST("
        "regexp_extract(TEXT, '[+-]') || '0' || regexp_extract(TEXT, '[0-9.]+') AS DOUBLE) END"
    ),
    "written_day": (
        f"CASE WHEN regexp_full_match(TEXT, '{_DATE_PATTERN}') THEN TRY_CAST(array_to_string(list_slice("
        "string_split(regexp_extract(TEXT, '[0-9-]+') || '-1-1', '-'), 1, 3), '-') AS DATE) END"
    ),
    "split_fields": (
        "list_transform(regexp_extract_all(';' || TEXT, ';(\"[^\"]*\"|[^;]*)', 1), "
        "lambda field: nullif(regexp_replace(field, '^\"(.*)\"$', '\\1'), ''))"
    ),
    "is_blank": f"regexp_full_match(TEXT, '{_WHITESPACE_PATTERN}')",
    "as_exported": "nullif(regexp_replace(TEXT, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')",
}
_MACRO_CALL_RE = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
_SHARED_STAGES_FILE = "_stages"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def list_sql_analyses() -> list[str]:
    """Return the sorted names of the analyses that have a SQL statement."""
    file_names = [
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    ]
    return sorted(
        {name.removesuffix(".sql") for name in file_names} - {_SHARED_STAGES_FILE}
    )


def expand_query(query: str) -> str:
    """Prepend the shared stages to a query and expand its macros into a standalone statement."""
    sql = f"{_read_sql_file(_SHARED_STAGES_FILE)}\nSELECT * FROM (\n{query}\n)"
    return _MACRO_CALL_RE.sub(
        lambda match: f"({_SQL_MACROS[match[1]].replace('TEXT', match[2])})", sql
    )


def load_statement(name: str) -> str:
    """Return the standalone SQL statement for the named analysis."""
    return expand_query(_read_sql_file(name))
