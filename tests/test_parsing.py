from __future__ import annotations

import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seasonvar.functions.fields import count_fields, split_fields
from seasonvar.functions.names import safe_name, safe_name_column
from seasonvar.functions.parsing import parse_double, parse_int, parse_local_date
from tests.awkward_tables import EDGE_CASE_CODES, EDGE_CASE_DATES, EDGE_CASE_NUMBERS

WHITESPACE = " \t\n\x0b\x0c\r"
bulk_settings = settings(
    max_examples=6, deadline=None, suppress_health_check=list(HealthCheck)
)


def evaluate(spark, texts, expression):
    df = spark.createDataFrame(list(enumerate(texts)), "index int, text string")
    return [value for _, value in sorted(df.select("index", expression).collect())]


def plain_whole_number(text):
    match = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", (text or "").strip(WHITESPACE))
    if not match or not (match[2] or match[3]):
        return None
    value = int(f"{match[1]}0{match[2]}")
    return value if -(2**31) <= value < 2**31 else None


def plain_day(text):
    pattern = r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?"
    match = re.fullmatch(pattern, (text or "").strip(WHITESPACE), re.DOTALL)
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def text_batch_strategy(*tokens: str):
    text_strategy = st.lists(st.sampled_from(tokens), max_size=7).map("".join)
    return st.lists(text_strategy, min_size=300, max_size=400)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_known_integers_and_dates(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    int_cases = {
        "285.65": 285,
        "-3.9": -3,
        "5.": 5,
        "2147483647.9": 2147483647,
        "-2147483648": -(2**31),
        "01001": 1001,
        " 12 ": 12,
        "+7": 7,
        ".5": 0,
        "-.5": 0,
        ".": 0,
        "0.99999999999999999999": 0,
        "0" * 40 + "1": 1,
        "1e3": None,
        "12,5": None,
        "2A004": None,
        "99999999999": None,
        "NaN": None,
        "-": None,
        "": None,
        "1\n2": None,
    }
    date_cases = {
        "2010-01-31T23:00:00-05:00": date(2010, 1, 31),
        "2011-01-01T00:00:00+01:00": date(2011, 1, 1),
        "2010-03": date(2010, 3, 1),
        "2010": date(2010, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "2010-02-30": None,
        "31/01/2010": None,
        "20100-01-01T00": None,
    }
    assert evaluate(spark, int_cases, parse_int("text")) == list(int_cases.values())
    assert evaluate(spark, date_cases, parse_local_date("text")) == list(
        date_cases.values()
    )


def test_parse_double_preserves_fractional_part(spark):
    cases = {
        "285.65": 285.65,
        " -.5\t": -0.5,
        "5.": 5.0,
        ".": 0.0,
        "1e3": None,
        "3000000000": None,
    }
    assert evaluate(spark, cases, parse_double("text")) == list(cases.values())


@bulk_settings
@given(text_batch_strategy(*"0179.+-e, \t\n\x01\xa0", "21474836", "48"))
def test_parse_int_matches_reference_implementation(spark, texts):
    texts = texts + EDGE_CASE_NUMBERS + EDGE_CASE_CODES
    assert evaluate(spark, texts, parse_int("text")) == list(
        map(plain_whole_number, texts)
    )


@bulk_settings
@given(text_batch_strategy(*"T 1-+x\n\x01", "2016", "-02", "-29", "-3", "-31"))
def test_parse_local_date_matches_reference_implementation(spark, texts):
    texts = (
        texts
        + [f"2016{text}" for text in texts]
        + [f"2016-2-3{text}" for text in texts]
    )
    texts += EDGE_CASE_DATES
    assert evaluate(spark, texts, parse_local_date("text")) == list(
        map(plain_day, texts)
    )


def test_splits_fields_on_unquoted_semicolons(spark):
    cases = {
        "a;b": ["a", "b"],
        ";;": [None, None, None],
        '"p;q";"";x;': ["p;q", None, "x", None],
        ' a ;"say ""hi"";"': [" a ", 'say "hi";'],
        'in"side;"é;"': ['in"side', "é;"],
    }
    assert evaluate(spark, cases, split_fields(col("text"))) == list(cases.values())
    assert evaluate(spark, cases, count_fields(col("text"))) == list(
        map(len, cases.values())
    )


def test_safe_name_replaces_each_invalid_character_with_underscore(spark):
    cases = {
        "communes (name)": "communes__name_",
        "a={b}": "a__b_",
        "x,\t;\ny": "x____y",
        "Température": "Température",
        "a.b": "a.b",
    }
    assert list(map(safe_name, cases)) == list(cases.values())
    assert evaluate(spark, cases, safe_name_column(col("text"))) == list(cases.values())
