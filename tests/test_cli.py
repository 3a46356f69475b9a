"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows
from tillhouse.cli import build_parser, main
from tillhouse.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(f"  {name} " in help_text for name in JOBS)


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        (
            "run_full_refresh in out 2025-01-02T04:00",
            "run_time",
            datetime(2025, 1, 2, 4),
        ),
        ("run_warehouse in out --strict-dates", "strict_dates", True),
        ("run_warehouse in out --party-seed 7", "party_seed", 7),
        ("churn_features in", "threshold", 7),
        ("sales_upsert in --cutoffs 2024-01-01", "cutoffs", [datetime(2024, 1, 1)]),
        # The username is a dummy test value.
        (
            'database_reload in --properties {"user":"loader"}',
            "properties",
            {"user": "loader"},
        ),
    ],
)
def test_arguments_are_parsed_to_job_parameter_types(arguments, name, value):
    assert getattr(build_parser().parse_args(arguments.split()), name) == value


def test_job_runs_with_options_and_writes_result(spark, sources, folder):
    main(
        [
            "dim_employee",
            sources["awkward"],
            "--store-id",
            "ST-2",
            "--job-title",
            "Guide",
            "--result",
            folder.path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(folder.path).select("job_title", "store_id"),
        [("Guide", "ST-2")] * 5,
    )
