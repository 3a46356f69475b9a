"""Tests for column expressions. The malformed dates, numbers, JSON and CSV are synthetic test data."""

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillhouse.enrichment.documents import with_product_name, with_specs
from tillhouse.functions import csvtext, dates, jsontext, numbers, text
from tillhouse.session import create_small_df


@pytest.fixture
def evaluate(spark):
    """Apply a column expression to input strings and return the results keyed by input."""

    def apply(expression, inputs):
        df = create_small_df(spark, [(value,) for value in inputs], "value string")
        return dict(df.select("value", expression(F.col("value"))).collect())

    return apply


def test_parse_number_rounds_valid_input_and_nulls_invalid_input(evaluate):
    valid = {
        "2.5": "2.5",
        "-1": "-1",
        "+3": "3",
        "007": "7",
        " 2 ": "2",
        "5.": "5",
        ".5": "0.5",
        "1e2": "100",
        "0.125": "0.13",
        "-0.125": "-0.13",
        "125E-3": "0.13",
        "9999999999.99": "9999999999.99",
        "0e50": "0",
        "1e-999999999": "0",
        "0." + "0" * 60 + "1": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "two",
        "1,000",
        "$849",
        "NaN",
        "Infinity",
        "1e10",
        "9999999999.995",
        "1e999",
        "\t1",
        "1\n",
        "1d",
        "٣",
        "0x10",
        "1 2",
    ]
    expected = {
        **{raw: Decimal(value) for raw, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(numbers.parse_number, expected) == expected
    assert set(evaluate(numbers.number_or_zero, invalid).values()) == {0}


def test_parse_date_round_trips_supported_formats(evaluate):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(400)]
    date_formats = [
        "%Y-%m-%d",
        " %Y/%-m.%-d ",
        "%d-%m-%Y",
        "%-d.%-m.%Y 09:30",
        "%Y%m%dT23:59:59",
        "%-d %b %Y",
    ]
    expected = {
        day.strftime(date_format): day
        for day in [*days, date(1900, 1, 1), date(2099, 12, 31)]
        for date_format in date_formats
    }
    expected.update({day.strftime("%m/%d/%Y"): day for day in days if day.day > 12})
    assert evaluate(dates.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(evaluate):
    invalid = [
        None,
        "",
        "pending",
        "31-02-2024",
        "2023-02-29",
        "14/03/23",
        "2024-13-01",
        "2024-01",
        "2024",
        "1899-12-31",
        "01-01-2100",
        "13-13-2024",
        "00-01-2024",
        "18 Foo 2024",
        "18 January 2024",
        "2024-01-18 9:30",
        "2024-01-18\n",
        "\t2024-01-18",
        "x2024-01-18",
        "2024-01-18T",
        "45123",
    ]
    assert set(evaluate(dates.parse_date, invalid).values()) == {None}


def test_strict_parse_date_raises_on_invalid_input_but_allows_null(evaluate):
    def parse_strict(value):
        return dates.parse_date(value, strict=True)

    assert evaluate(parse_strict, [None, "18 jan 2024"]) == {
        None: None,
        "18 jan 2024": date(2024, 1, 18),
    }
    with pytest.raises(PySparkException, match="Not a date: '31-02-2024'"):
        evaluate(parse_strict, ["31-02-2024"])


def test_strip_and_has_content_handle_unicode_whitespace(evaluate):
    expected = {" \t a  b \n": "a  b", "\x85": "", "\u200b": "\u200b", None: None}
    assert evaluate(text.strip, expected) == expected
    assert evaluate(text.has_content, expected) == {
        raw: bool(stripped) for raw, stripped in expected.items()
    }


def test_null_if_missing_matches_only_exact_markers(evaluate):
    non_markers = ["na", " NA", "007", " ", "none"]
    expected = {
        **dict.fromkeys([*text.MISSING_MARKERS, "", None]),
        **dict(zip(non_markers, non_markers)),
    }
    assert evaluate(text.null_if_missing, expected) == expected


def make_malformed_json() -> set[str]:
    valid_documents = [
        '{"a": "x\\"y", "b": [1, "2", {"c": null}], "a": {"z": 1.5, "z": "0"}, "d": "", "f": "[é\\\\]"}',
        '[1, "1", null, {"a": "]"}, [], "", true, "null"]',
    ]
    cases = {"{}", "[]", "null", "{'a': 1}", '{"a": NaN}', "[01]"}
    for document in valid_documents:
        cases.update(
            document + suffix
            for suffix in (" \n", "]", "}", "] x", ',"b":2', ",1", ",{}")
        )
        for pos in range(len(document)):
            head, tail = document[:pos], document[pos:]
            cases.update(
                [
                    head,
                    tail,
                    head + tail[1:],
                    *(head + char + tail for char in '"\\,:]}[{ 1\n'),
                ]
            )
    return cases


def test_json_round_trip_matches_standard_library(evaluate):
    def parse_as_object_and_array(value):
        as_object = jsontext.to_json_object(jsontext.parse_members(value))
        return F.struct(
            as_object, F.transform(jsontext.elements(value), jsontext.value_json)
        )

    for raw, (as_object, as_array) in evaluate(
        parse_as_object_and_array, make_malformed_json()
    ).items():
        try:
            expected = json.loads(raw, parse_constant=int)
        except ValueError:
            expected = None
        assert (as_object and json.loads(as_object)) == (
            expected if isinstance(expected, dict) else None
        ), raw
        elements = as_array and [json.loads(element) for element in as_array]
        assert elements == (expected if isinstance(expected, list) else None), raw


def test_nonempty_text_depends_on_json_type(evaluate):
    empty = ["null", "false", "0", "0.0", "-0", "0e5", '""', "[ ]", "{ }"]
    nonempty = {
        '"0"': "0",
        '"false"': "false",
        '"{}"': "{}",
        "6.0": "6.0",
        '{"b": 1, "a": []}': '{"b":1,"a":[]}',
    }
    expected = {
        f'{{"k": {raw}}}': value
        for raw, value in {**dict.fromkeys(empty), **nonempty}.items()
    }
    assert (
        evaluate(
            lambda value: jsontext.nonempty_text(jsontext.parse_members(value)["k"]),
            expected,
        )
        == expected
    )


def test_product_name_and_specs_use_last_value_of_duplicate_json_key(spark):
    document = '{"csv_product_name": "A", "ram": "1GB", "csv_product_name": "B", "chipset": "C", "ram": null}'
    row = with_specs(
        with_product_name(create_small_df(spark, [(document,)], "raw_content string"))
    ).first()
    assert (row.csv_product_name, row.spec_chipset, row.spec_ram) == ("B", "C", None)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_round_trips_standard_library_output(evaluate, line_end):
    rng, expected = random.Random(4), {}
    for _ in range(300):
        rows = [
            [
                "".join(rng.choices('a ,"\né', k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(rows)
        expected["\ufeff" + buffer.getvalue() + line_end] = rows
    expected['"' + 'x""\n' * 50_000 + '"'] = [['x"\n' * 50_000]]

    def parse_csv(value):
        return F.transform(
            csvtext.split_records(value),
            lambda record: F.transform(
                csvtext.split_raw_cells(record), csvtext.unquote
            ),
        )

    assert evaluate(parse_csv, expected) == expected
