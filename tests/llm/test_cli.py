from tests.support import generated_source
from tillhouse.cli import main
from tillhouse.llm.__main__ import JOB_GROUPS


def test_corpus_job_writes_full_result(spark, folder):
    main(
        ["document_fingerprints", generated_source("sf0.001"), "--result", folder.path],
        JOB_GROUPS,
    )
    assert spark.read.parquet(folder.path).where("size(anchors) > 0").count() == 200
