"""Check that results are unchanged when shuffle output is lost mid-job, as happens when an executor fails."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.support import assert_same_rows, generated_source, to_sorted_tuples
from tillhouse.llm.__main__ import JOB_GROUPS

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs} | {
    "pipeline": corpus_pipeline.run
}
# These jobs derive row positions from partitions, so they need a corpus large enough to span several.
POSITION_DEPENDENT_JOBS = (
    "deduplicated_passages",
    "similar_document_groups",
    "packed_pieces",
    "source_mix",
    "stored_token_digests",
)


def run_job(spark, job: str):
    return JOBS[job](
        spark,
        generated_source("sf0.01" if job in POSITION_DEPENDENT_JOBS else "sf0.001"),
    )


@pytest.fixture(scope="module")
def undisturbed(request, spark) -> dict[str, list[tuple]]:
    """Return baseline results for the selected jobs, run concurrently because query planning dominates on small inputs."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ][::-1]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                selected_jobs,
                pool.map(
                    lambda job: to_sorted_tuples(run_job(spark.newSession(), job)),
                    selected_jobs,
                ),
            )
        )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_same_rows_after_shuffle_output_loss(
    spark, undisturbed, monkeypatch, job
):
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def drop_shuffle_output() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def write_and_drop_shuffle_output(writer, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        drop_shuffle_output()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_output)
    result_rdd = run_job(spark, job).rdd
    result_rdd.count()
    drop_shuffle_output()
    assert_same_rows(result_rdd.collect(), undisturbed[job])
