"""Check the drop folder jobs against the standard library's CSV and JSON parsers."""

import csv
import io
import json

import pytest

from tests.support import assert_same_rows, read_source_rows
from tillhouse.functions.text import MISSING_MARKERS
from tillhouse.plans import drop_folders
from tillhouse.sources.drops import FEED_HEADERS
from tillhouse.sources.tables import TableStore
from tillhouse.streaming.snapshots import stream_snapshot_staging

JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


@pytest.fixture(params=["generated", "awkward", "empty"])
def source(request, sources):
    return sources[request.param]


def find_files(source, prefix, suffix):
    files = read_source_rows(source, "lake_files")
    return [
        file
        for file in files
        if file["file_name"].startswith(prefix) and file["file_name"].endswith(suffix)
    ]


def latest_file_per_folder(files, *order_by):
    return {
        file["folder"]: file
        for file in sorted(files, key=lambda f: [f[name] for name in order_by])
    }.values()


def parse_csv_file(file):
    text = io.StringIO(file["file_text"].removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    return [name.strip() for name in header], records


def read_by_header(files, columns, required_column):
    for file in files:
        header, records = parse_csv_file(file)
        for record_no, record in enumerate(
            records if required_column in header else [], start=1
        ):
            if len(record) <= len(header):
                cells = [
                    (
                        dict(enumerate(record)).get(header.index(c))
                        if c in header
                        else None
                    )
                    for c in columns
                ]
                cleaned = [
                    None if cell in ("", *MISSING_MARKERS) else cell for cell in cells
                ]
                yield file["folder"], file["file_name"], record_no, *cleaned


def drop_record_numbers(records):
    return [(folder, name, *cells) for folder, name, _, *cells in records]


def test_product_files_are_read_by_header(spark, source):
    expected = read_by_header(
        find_files(source, "products", ".csv"), FEED_HEADERS["products"], "spec_key"
    )
    assert_same_rows(drop_folders.csv_scan(spark, source), expected)


def test_stages_only_most_recently_modified_sales_file(spark, source):
    latest_files = latest_file_per_folder(
        find_files(source, "sales", ".csv"), "modified_at", "file_name"
    )
    expected = read_by_header(
        latest_files,
        ["sale_id", "product_id", "store_id", "quantity", "sale_date"],
        "sale_id",
    )
    assert_same_rows(
        drop_folders.stage_latest_sales(spark, source), drop_record_numbers(expected)
    )


def test_streaming_stages_latest_warranty_file_by_name(spark, source):
    latest_files = latest_file_per_folder(
        find_files(source, "warranty", ".csv"), "file_name"
    )
    expected = read_by_header(
        latest_files, ["claim_id", "sale_id", "repair_status", "claim_date"], "claim_id"
    )
    assert_same_rows(
        stream_snapshot_staging(spark, source), drop_record_numbers(expected)
    )


def test_validates_headers_and_field_counts(spark, source):
    expected = []
    for feed, expected_columns in FEED_HEADERS.items():
        for file in find_files(source, feed, ".csv"):
            header, records = parse_csv_file(file)
            missing = ",".join(name for name in expected_columns if name not in header)
            extra_count = sum(name not in expected_columns for name in header)
            short_count = sum(len(record) < len(header) for record in records)
            long_count = sum(len(record) > len(header) for record in records)
            counts = extra_count, len(records), short_count, long_count
            expected.append(
                (
                    file["folder"],
                    file["file_name"],
                    feed,
                    missing,
                    *counts,
                    not (missing or long_count),
                )
            )
    assert_same_rows(drop_folders.csv_header_check(spark, source), expected)


def test_json_arrays_explode_to_one_row_per_element(spark, source):
    expected = []
    for file in find_files(source, "", ".json"):
        try:
            content = json.loads(file["file_text"])
        except ValueError:
            continue
        for element_no, element in enumerate(
            content if isinstance(content, list) else [], start=1
        ):
            json_type = JSON_KINDS.get(type(element), "number")
            size, model = (
                (len(element), element.get("model"))
                if json_type == "object"
                else (None, None)
            )
            model = (
                model if model is None or isinstance(model, str) else json.dumps(model)
            )
            expected.append(
                (
                    file["folder"],
                    file["file_name"],
                    element_no,
                    json_type,
                    size,
                    model,
                    element,
                )
            )
    actual = drop_folders.json_array_scan(spark, source).collect()
    assert_same_rows(
        [(*row[:-1], json.loads(row.raw_content)) for row in actual], expected
    )


def test_rejected_files_and_records_are_reported(spark, sources, folder):
    for job in (
        drop_folders.csv_scan,
        drop_folders.stage_latest_sales,
        drop_folders.json_array_scan,
    ):
        job(spark, sources["awkward"], folder.path)
    read_report = TableStore(folder).read
    assert_same_rows(
        read_report("product_file_rejections").select("record_no", "problem", "detail"),
        [
            (3, "more cells than the header", "1,2,3,4,5,6"),
            (None, "no spec_key column", "Product_ID,SPEC_KEY"),
        ],
    )
    assert_same_rows(
        read_report("sales_file_rejections").select("folder", "record_no"),
        [("r1", 4), ("r2", None)],
    )
    assert_same_rows(
        read_report("json_file_rejections").select("folder"),
        [("r1",), ("r2",), ("r3",)],
    )
