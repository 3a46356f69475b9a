"""Test that streams restart without losing or duplicating input, regardless of arrival order."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    grow_source,
    to_sorted_tuples,
    write_table,
)
from tillhouse.jobs import JOBS
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.tables import BucketedTable, TableStore
from tillhouse.streaming import arrivals, claims, sales
from tillhouse.streaming.arrivals import read_landing_stream
from tillhouse.streaming.snapshots import ResellerClaims, stream_snapshot_staging


@pytest.fixture
def tables(spark, sources):
    return SourceTables(spark, sources["awkward"])


@pytest.fixture
def expected(sources):
    return lambda name: run_sql_definition(sources["awkward"], name)


@pytest.fixture
def run_with_a_crash(folder, monkeypatch):
    """Run a stream on every other row, fail after the write, then restart it with the remaining rows.

    The failure happens before Spark commits the first batch, so the restart replays that batch.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("crash after storing")

        return original_foreach_batch(writer, process_then_fail)

    def run(start_query, *table_names):
        def write_input_and_run(part):
            for name in table_names:
                write_table(
                    Path(folder.path, name, f"{part}.parquet"),
                    name,
                    awkward.TABLES[name][part::2],
                )
            start_query(
                *(read_landing_stream(folder / name, name) for name in table_names)
            ).awaitTermination()

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="after storing"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            write_input_and_run(0)
        write_input_and_run(1)

    return run


def test_sales_are_loaded_or_quarantined_exactly_once(
    run_with_a_crash, tables, folder, expected
):
    run_with_a_crash(
        lambda stream_df: sales.start_sales_load(stream_df, tables, folder),
        "feed_sales",
    )
    expected_sales = expected("stream_sales_load")
    assert_same_rows(sales.get_loaded_sales_table(folder).read(), expected_sales)
    assert (
        sales.get_quarantined_sales_table(folder).read().count()
        == len(awkward.TABLES["feed_sales"]) - expected_sales.num_rows
    )


def test_deduplicates_sales_across_restart(run_with_a_crash, folder, expected):
    run_with_a_crash(
        lambda stream_df: sales.start_sales_dedupe(stream_df, folder), "feed_sales"
    )
    assert_same_rows(
        sales.get_deduplicated_sales_table(folder).read(),
        expected("stream_sales_dedupe"),
    )


def test_daily_revenue_is_idempotent_on_batch_replay(
    run_with_a_crash, tables, folder, expected
):
    run_with_a_crash(
        lambda stream_df: sales.start_daily_revenue(stream_df, tables, folder),
        "feed_sales",
    )
    assert_same_rows(
        sales.get_daily_revenue_table(folder).read(), expected("stream_daily_revenue")
    )


def test_customer_totals_are_idempotent_on_batch_replay(
    run_with_a_crash, tables, folder, expected
):
    run_with_a_crash(
        lambda stream_df: sales.start_customer_totals(stream_df, tables, folder),
        "feed_sales",
    )
    totals_df = sales.get_customer_totals_table(folder).read()
    assert_same_rows(
        totals_df, expected("stream_customer_rfm").select(totals_df.columns)
    )


def test_claim_upsert_never_overwrites_newer_record(run_with_a_crash, folder, expected):
    run_with_a_crash(
        lambda stream_df: claims.start_claim_status_upsert(stream_df, folder),
        "feed_warranty",
    )
    assert_same_rows(
        claims.claim_status(folder).read(), expected("stream_claim_status")
    )


def test_unmatched_claims_stay_pending_across_restart(
    run_with_a_crash, folder, expected
):
    matcher = claims.ClaimMatcher(folder)
    run_with_a_crash(matcher.start, "feed_warranty", "feed_sales")
    rows = expected("stream_claims_match").to_pylist()
    for actual_df, is_matched in (
        (matcher.matches.read(), True),
        (matcher.waiting(), False),
    ):
        expected_rows = [
            [row[name] for name in actual_df.columns]
            for row in rows
            if row["is_matched"] == is_matched
        ]
        assert_same_rows(actual_df, expected_rows)


def test_keeps_latest_file_per_folder_across_restart(run_with_a_crash, folder):
    reseller_claims = ResellerClaims(folder)
    run_with_a_crash(reseller_claims.start, "lake_files")
    assert_same_rows(
        reseller_claims.read().select("folder", "claim_id"),
        [("r2", "C-2"), ("r2", "C-2"), ("r2", None)],
    )
    rejected_df = reseller_claims.rejections.read().select("folder", "record_no")
    assert_same_rows(rejected_df, [("r1", None), ("r2", 4), ("r3", None)])


@pytest.mark.parametrize("batches", [1, 3])
def test_single_file_yields_requested_batch_count_regardless_of_size(
    spark, sources, folder, monkeypatch, batches
):
    monkeypatch.setattr(arrivals, "estimated_bytes", lambda df: 3 << 30)
    claims.stream_claim_status(spark, sources["awkward"], folder.path, batches)
    assert claims.claim_status(folder).last_batch() == batches - 1


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, folder, expected):
    for part in range(6):
        rows = awkward.TABLES["feed_warranty"][part::6]
        write_table(
            tmp_path / "source" / "feed_warranty.parquet" / f"{part}.parquet",
            "feed_warranty",
            rows,
        )
    status_df = claims.stream_claim_status(
        spark, str(tmp_path / "source"), folder.path, batches=3
    )
    assert_same_rows(status_df, expected("stream_claim_status"))
    assert claims.claim_status(folder).last_batch() == 2
    assert TableStore(folder / "_backlog" / "feed_warranty").read("pieces").count() == 0


@pytest.mark.parametrize(
    "job",
    [
        "stream_sales_load",
        "stream_sales_dedupe",
        "stream_daily_revenue",
        "stream_customer_rfm",
        "stream_claim_status",
        "stream_claims_match",
    ],
)
def test_stream_picks_up_new_source_files(spark, tmp_path, folder, job):
    for source in grow_source(
        tmp_path / "source", awkward.TABLES, "feed_sales", "feed_warranty"
    ):
        assert_same_rows(
            JOBS[job](spark, source, folder.path, batches=2),
            run_sql_definition(source, job),
        )


def test_snapshot_staging_picks_up_new_source_files(spark, tmp_path, folder):
    for source in grow_source(tmp_path / "source", awkward.TABLES, "lake_files"):
        staged_df = stream_snapshot_staging(spark, source, folder.path)
    assert_same_rows(
        staged_df.select("folder", "claim_id"),
        [("r2", "C-2"), ("r2", "C-2"), ("r2", None)],
    )


def test_matching_cost_scales_with_batch_size_not_history_size(
    spark, folder, monkeypatch
):
    join_row_counts = []
    scan_sizes = []
    matcher = claims.ClaimMatcher(folder)

    def spy_pair_join(left, right, key):
        join_row_counts.append(right.count())
        return left.join(right, key)

    def spy_matching(table, keys_df, original_matching=BucketedTable.matching):
        matched_df = original_matching(table, keys_df)
        scan_sizes.append(
            (
                get_seen_sales_bytes(matched_df.inputFiles()),
                get_seen_sales_bytes(table.read().inputFiles()),
            )
        )
        return matched_df

    def get_seen_sales_bytes(files):
        return sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in files
            if "/seen_sales/" in file
        )

    monkeypatch.setattr(claims, "pair_join", spy_pair_join)
    monkeypatch.setattr(BucketedTable, "matching", spy_matching)
    landed_at = awkward.TABLES["feed_sales"][0][-1]
    for batch_id in range(30):
        sale_rows = [
            (f"S{batch_id}-{i}", None, None, "P-1", None, None, None, landed_at)
            for i in range(100)
        ]
        claim_rows = [
            ("C", None, f"S{sale_batch_id}-{batch_id}", None, landed_at)
            for sale_batch_id in (batch_id // 2, 29 - batch_id)
        ]
        write_table(
            Path(folder.path, "sales", f"{batch_id}.parquet"), "feed_sales", sale_rows
        )
        write_table(
            Path(folder.path, "claims", f"{batch_id}.parquet"),
            "feed_warranty",
            claim_rows,
        )
    streams = read_landing_stream(
        folder / "claims", "feed_warranty", 1
    ), read_landing_stream(folder / "sales", "feed_sales", 1)
    matcher.start(*streams).awaitTermination()
    assert (matcher.matches.read().count(), matcher.matches.last_batch()) == (60, 29)
    assert max(join_row_counts) <= 105
    scanned_bytes, stored_bytes = map(sum, zip(*scan_sizes))
    assert 0 < scanned_bytes < stored_bytes / 4
    assert len((folder / "seen_sales" / "_finished").names()) < 16


def test_running_stream_updates_table_as_files_arrive(folder):
    def write_input_file(name, rows):
        # Write to a hidden file and rename it so the stream never reads a partial file.
        write_table(Path(folder.path, "incoming", "_partial"), "feed_warranty", rows)
        Path(folder.path, "incoming", "_partial").rename(
            Path(folder.path, "incoming", name)
        )

    write_input_file("0.parquet", [])
    query = claims.start_claim_status_upsert(
        read_landing_stream(folder / "incoming", "feed_warranty"),
        folder,
        "100 milliseconds",
    )
    try:
        for count in (1, 2):
            write_input_file(f"{count}.parquet", awkward.TABLES["feed_warranty"][:1])
            query.processAllAvailable()
            assert to_sorted_tuples(
                claims.claim_status(folder).read().select("deliveries")
            ) == [(count,)]
    finally:
        query.stop()
