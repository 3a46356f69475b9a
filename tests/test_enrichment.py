"""Tests for fetching product specs. All lookup functions are stubs; none uses the network."""

import json
import time
from datetime import datetime

import pytest

from tests.support import assert_same_rows, to_sorted_tuples
from tillhouse.enrichment import fetching, providers
from tillhouse.enrichment.device_list import device_list_export
from tillhouse.enrichment.documents import with_product_name
from tillhouse.enrichment.service import (
    ThrottleConfig,
    fetch_replies,
    live_service,
    stored_service,
)
from tillhouse.errors import ColumnMismatchError
from tillhouse.session import create_small_df
from tillhouse.sources.csvfiles import read_csv
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.lake import SPEC_FEEDS, SnapshotLake, read_documents
from tillhouse.sources.tables import AppendTable, TableStore

RUN_TIME = datetime(2024, 5, 6, 7, 8, 9)


@pytest.fixture
def requests(spark):
    return lambda *keys: create_small_df(
        spark, [(key,) for key in keys], "request_key string"
    )


@pytest.fixture
def fetch(spark, sources, folder):
    """Run a fetch job, assert that the written snapshot matches its result, and return the documents by key."""

    def run(job, feed, **options):
        fetched_df = job(spark, sources["awkward"], folder.path, RUN_TIME, **options)
        assert_same_rows(
            read_documents(folder / f"{feed}_20240506_070809.json"),
            fetched_df.select("document"),
        )
        return {row[0]: json.loads(row.document) for row in fetched_df.collect()}

    return run


def test_fetch_by_key_tags_documents_and_reports_failure_reasons(fetch, folder):
    documents = fetch(fetching.fetch_specs_by_key, "keyed_specs")
    tags = {"csv_product_name": "Kelvora Arc One", "source": "by_key"}
    assert documents["P-1"] == {"model": "Arc", "chipset": "Zed 2", **tags}
    assert documents["P-2"] == {
        "model": 27,
        "specs": {"chipset": "NA"},
        "x": None,
        **tags,
    }
    assert documents["P-3"]["csv_product_name"] is None
    failure_reasons = dict(
        TableStore(folder / "_reports")
        .read("keyed_specs_outcomes")
        .select("product_id", "problem")
        .collect()
    )
    assert [failure_reasons[f"P-{number}"] for number in (1, 4, 6, 9, 11, 12, 13)] == [
        None,
        "no spec key",
        "HTTP status 203",
        "service error",
        "no data",
        "body is no JSON object",
        "call failed",
    ]


def test_missing_spec_key_column_raises(spark, sources):
    tables = SourceTables(spark, sources["awkward"])
    with pytest.raises(ColumnMismatchError, match="spec_key"):
        providers.resolve_by_key(
            tables["feed_products"].drop("spec_key"),
            stored_service(tables["spec_responses"]),
        )


def test_catalogue_document_values_are_preserved(fetch):
    documents = fetch(fetching.fetch_specs_by_name, "internal_specs")
    tags = {"csv_reference": "Fir", "source": "catalogue"}
    assert documents["Fir"] == {"model": None, "tags": ["a", {"b": None}], **tags}


def test_list_search_uses_provided_fallback_document(fetch):
    documents = fetch(
        fetching.fetch_specs_search_list,
        "listed_specs",
        fallback='{"specs": {"ram": 0}}',
    )
    name = "Kelvora Arc One"
    assert documents[name] == {
        "model": "Arc by list",
        "csv_reference": name,
        "source_api": "list_search",
    }
    assert documents["Fir"] == {
        "specs": {"ram": 0},
        "product_name": "Fir",
        "source": "fallback",
    }


def test_fallback_must_be_json_object(spark, sources):
    with pytest.raises(ValueError, match="JSON object"):
        fetching.fetch_specs_search_list(spark, sources["awkward"], fallback="[]")


def test_custom_name_key_lets_staging_extract_catalogue_product_names(spark, sources):
    names_df = create_small_df(spark, [("Fir",)], "product_name string")
    catalogue_df = SourceTables(spark, sources["awkward"])["spec_catalogue"]
    resolved_df = providers.resolve_by_name(
        names_df, catalogue_df, name_key="csv_product_name"
    )
    assert (
        with_product_name(resolved_df.withColumnRenamed("document", "raw_content"))
        .first()
        .csv_product_name
        == "Fir"
    )


def test_envelope_search_strips_only_the_given_brand(fetch):
    documents = fetch(
        fetching.fetch_specs_search_envelope, "search_specs", brand="Other"
    )
    assert documents["Kelvora Arc One"] == {
        "csv_product_name_reference": "Kelvora Arc One",
        "source": "fallback",
    }
    assert documents[" Dune "] == {
        "model": "Dune",
        "csv_product_name_reference": " Dune ",
        "source": "envelope_search",
    }


def test_stages_one_cascade_document_per_product_after_keyed_fetch_in_same_run(
    spark, sources, folder
):
    fetching.fetch_specs_by_key(spark, sources["awkward"], folder.path, RUN_TIME)
    fetching.spec_provider_cascade(spark, sources["awkward"], folder.path, RUN_TIME)
    staged_df = with_product_name(
        read_documents(SnapshotLake(folder).newest(SPEC_FEEDS, ".json"))
    )
    names_df = (
        SourceTables(spark, sources["awkward"])["feed_products"]
        .select("product_name")
        .fillna("Unknown")
    )
    assert_same_rows(staged_df.select("csv_product_name"), names_df)


def test_device_list_export_uses_first_record_keys_as_header(spark, sources, folder):
    store = TableStore(folder)
    device_list_export(spark, sources["empty"], folder.path)
    assert not store.has("device_list.csv")
    device_list_export(spark, sources["awkward"], folder.path)
    exported_df = read_csv(store.locate("device_list.csv"))
    assert exported_df.columns == ["name", "id", "Name"]
    assert_same_rows(
        exported_df,
        [('A "1", b', "1", None), (None, None, None), *[("true", "[3]", None)] * 2],
    )
    rejected_df = store.read("device_list_rejections").select(
        "request_key", "record_no"
    )
    assert_same_rows(rejected_df, [("a", None), ("b", None), ("c", None), ("d", 2)])


def test_failures_and_timeouts_are_stored_as_responses(requests, folder):
    def lookup(key):
        time.sleep(30 if key == "slow" else 0)
        return {" k ": (200, "found"), "gone": (404, None), "odd": (200, 5)}[key]

    keys_df = requests(" k ", " k ", "gone", "raises", "slow", "odd", "", " \t", None)
    responses_df = fetch_replies(
        keys_df, lookup, folder, ThrottleConfig(pause=0, timeout=1, callers=2)
    )
    failures = [(key, None, None, True) for key in ("raises", "slow", "odd")]
    assert_same_rows(
        responses_df.drop("error_text"),
        [(" k ", 200, "found", False), ("gone", 404, None, False), *failures],
    )


def test_requests_are_rate_limited_across_tasks(requests, folder):
    throttle = ThrottleConfig(pause=1.0, callers=3)
    responses_df = fetch_replies(
        requests(*"abcde"), lambda key: (200, str(time.time())), folder, throttle
    )
    start_times = sorted(float(row.response_body) for row in responses_df.collect())
    assert len(start_times) == 5
    assert (
        min(later - earlier for earlier, later in zip(start_times, start_times[1:]))
        > 0.75
    )


def test_interrupted_fetch_resumes_with_missing_keys_only(
    requests, folder, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls.txt"
    original_append = AppendTable.append

    def lookup(key):
        with call_log.open("a") as log:
            log.write(key)
        return 200, key

    def append_then_interrupt(table, df):
        original_append(table, df)
        raise KeyboardInterrupt

    throttle = ThrottleConfig(pause=0, callers=1, save_after_keys=2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "append", append_then_interrupt)
        fetch_replies(requests(*"abcde"), lookup, folder, throttle)
    assert len(call_log.read_text()) == 2
    responses_df = fetch_replies(requests(*"abcde"), lookup, folder, throttle)
    assert len(to_sorted_tuples(responses_df)) == responses_df.count() == 5
    assert sorted(call_log.read_text()) == list("abcde")


def test_live_service_searches_then_fetches_details(spark, folder):
    lookups = {
        "list_search": lambda term: (
            200,
            json.dumps([{"id": term.lower()}] if "+" in term else []),
        ),
        "list_detail": lambda key: (200, json.dumps({"model": key})),
    }
    names_df = create_small_df(
        spark, [("Kelvora Arc One",), ("Fir",)], "product_name string"
    )
    resolved_df = providers.resolve_by_hit_list(
        names_df, live_service(lookups, folder, ThrottleConfig(pause=0, callers=1))
    )
    assert_same_rows(
        resolved_df.select("product_name", "model"),
        [("Kelvora Arc One", "arc+one"), ("Fir", None)],
    )


def test_failed_key_is_retried_in_next_run_but_not_on_restart(spark, folder, tmp_path):
    recovery_marker = tmp_path / "recovered"

    def lookup(key):
        time.sleep(0 if recovery_marker.exists() else 5)
        return 200, '{"status": 200, "data": {"model": "Arc"}}'

    def refresh_and_get_error(run_timestamp):
        return (
            fetching.refresh_keyed_specs(
                products_df, service, SnapshotLake(folder / "lake"), run_timestamp
            )
            .first()
            .problem
        )

    products_df = create_small_df(
        spark,
        [("P-1", "Arc", "k")],
        "product_id string, product_name string, spec_key string",
    )
    service = live_service(
        {"by_key": lookup},
        folder / "replies",
        ThrottleConfig(pause=0, timeout=1, callers=1),
    )
    assert refresh_and_get_error("20240101_040000") == "call failed"
    recovery_marker.touch()
    assert [
        refresh_and_get_error("20240101_040000"),
        refresh_and_get_error("20240102_040000"),
    ] == ["call failed", None]
