"""Tests for CSV and JSON files read across multiple splits. Edge-case and malformed inputs are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_tuples
from tillhouse.errors import MalformedFileError, MissingInputError
from tillhouse.sources import csvfiles
from tillhouse.sources.csvfiles import copy_csv, read_csv, scan_csv
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.jsonfiles import (
    ARRAY,
    OBJECT,
    read_json_array,
    read_json_object,
    write_container,
)
from tillhouse.sources.pieces import read_text_chunks


def random_value(rng: random.Random, depth: int = 3):
    text = "".join(rng.choices('[]{},:"\\ é\n😀', k=rng.randrange(8)))
    if depth == 0 or rng.random() < 0.3:
        return rng.choice([text, text, None, True, 12, -0.5])
    values = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        values
        if rng.random() < 0.5
        else {f"{text}{index}": value for index, value in enumerate(values)}
    )


def count_splits(file: HadoopPath) -> int:
    return read_text_chunks(file, ",").select("split").distinct().count()


@pytest.mark.parametrize(
    "text", ["id,n\r\n1,a\n2,\n\n3,c", 'id,n\n1,a\r\n2,\r\n\r\n3,"c"\r\n']
)
def test_record_line_endings_can_differ_from_header(put, text):
    assert to_sorted_tuples(read_csv(put("x.csv", text))) == [
        ("1", "a"),
        ("2", None),
        ("3", "c"),
    ]


def test_read_and_copy_match_python_csv_for_mixed_line_endings_and_quotes(
    splitting_spark, put, folder
):
    rng = random.Random(0)

    def random_field() -> str:
        quoted = "".join(
            rng.choices(["é", ",", '""', "\r\n", "\n", "\r"], k=rng.randrange(9))
        )
        return rng.choice(["", "plain", '6" screen', f'"{quoted}"', f'"{quoted}"'])

    records = [f"{index},{random_field()},{random_field()}" for index in range(1500)]
    records[700] = '700,,"' + "longer than a split\r\n\n" * 500 + '"'
    text = "".join(
        record + rng.choice(["\n", "\r\n", "\r\n\n"])
        for record in ["id,a,b", *records, "id,a,b"]
    )
    _, *expected = (
        [value or None for value in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    )
    file = HadoopPath(splitting_spark, put("sent.csv", "\ufeff" + text).path)
    assert count_splits(file) > 8
    assert_same_rows(read_csv(file), expected)
    copy_csv(file, folder / "landed")
    assert_same_rows(read_csv(folder / "landed"), expected)


def test_only_files_with_multiline_records_are_reassembled(put, folder, monkeypatch):
    joined_line_counts = []
    original_join = csvfiles.join_pieces
    monkeypatch.setattr(
        csvfiles,
        "join_pieces",
        lambda lines, end: joined_line_counts.append(lines.count())
        or original_join(lines, end),
    )
    for name, text in {
        "plain": 'id\n1\r\n"2,"\n',
        "broken_lines": 'id\r\n"3\n4"\n',
        "empty": "",
    }.items():
        put(f"{name}.csv", text)
    assert (to_sorted_tuples(read_csv(folder)), joined_line_counts) == (
        [("1",), ("2,",), ("3\n4",)],
        [3],
    )


def test_record_identical_to_header_is_kept(put):
    assert to_sorted_tuples(read_csv(put("x.csv", "id,n\n1,a\nid,n\n"))) == [
        ("1", "a"),
        ("id", "n"),
    ]


def test_text_after_unclosed_quote_is_rejected(put):
    assert to_sorted_tuples(scan_csv(put("x.csv", 'id\n1\n"2\n3\n')).drop("id")) == [
        ('"2\n3',),
        (None,),
    ]


def test_json_array_is_read_across_splits_with_arbitrary_strings_and_whitespace(
    splitting_spark, put
):
    rng = random.Random(1)
    values = [random_value(rng) for _ in range(400)]
    values[100:100] = ['],[\\", ' * 1500, list(range(3000))]
    json_strings = (
        json.dumps(value, indent=rng.choice([None, 0, 3]), ensure_ascii=False)
        for value in values
    )
    file = HadoopPath(
        splitting_spark,
        put("a.json", "\ufeff [\r\n" + "\t,".join(json_strings) + "]\n").path,
    )
    assert count_splits(file) > 8
    rows = sorted(read_json_array(file).collect())
    assert [(position, json.loads(text)) for position, text in rows] == list(
        enumerate(values, start=1)
    )


def test_json_object_preserves_order_duplicate_keys_and_number_formatting(put):
    file = put("o.json", '{"a,\\"}": 1.50, "\\u00e9" : [1e400, "x y"],\n"a,\\"}":{ }}')
    assert to_sorted_tuples(read_json_object(file)) == [
        (1, 'a,"}', "1.50"),
        (2, "é", '[1e400,"x y"]'),
        (3, 'a,"}', "{}"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "7",
        '[{"a": 1}, {"a',
        '[1, "]',
        "[1, 2,]",
        "[1,, 2]",
        "[1],",
        "[1], [2]",
        "[1 2]",
        "[1, 2} ",
        "[1] x",
    ],
)
def test_malformed_json_array_raises(put, text):
    with pytest.raises(MalformedFileError, match="a.json is not a JSON array"):
        read_json_array(put("a.json", text))


def test_missing_file_error_includes_file_name(folder):
    with pytest.raises(MissingInputError, match="absent.json"):
        read_json_object(folder / "absent.json")


def test_multiple_partitions_are_written_to_single_sorted_file(shuffling_spark, folder):
    numbers = shuffling_spark.range(999, -1, -1, 5)
    write_container(
        numbers, F.col("id").cast("string"), ["id"], folder / "a.json", ARRAY
    )
    assert json.loads(Path(folder.path, "a.json").read_text()) == list(range(1000))
    write_container(numbers.limit(0), F.lit(""), ["id"], folder / "o.json", OBJECT)
    assert read_json_object(folder / "o.json").count() == 0
