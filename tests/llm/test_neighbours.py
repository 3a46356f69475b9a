import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support import to_sorted_tuples
from tillhouse.llm.neighbours import with_next_document


def with_length(docs):
    return docs.withColumn("length", F.length("text"))


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_rows(),
        [(2**63 - n, str(n)) for n in (1, 2, 3, 2**64)],
        [(1, "alone")],
        [],
    ],
)
def test_pairs_each_document_with_next_higher_id(spark, rows):
    min_text_by_id = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )
    ids = sorted(min_text_by_id)
    next_text_by_id = {
        doc_id: min_text_by_id[next_id]
        for doc_id, next_id in zip(ids, [*ids[1:], *ids[:1]])
    }
    expected = [
        (doc_id, text or "", next_text_by_id.get(doc_id, text or ""))
        for doc_id, text in rows
    ]
    paired = with_next_document(
        with_conflicting_columns(make_corpus(spark, rows)), with_length
    )
    assert to_sorted_tuples(
        paired.select("doc_id", "text", "next.*")
    ) == to_sorted_tuples((*row, len(row[2])) for row in expected)


def test_outlier_id_does_not_skew_partitions(spark):
    ids = spark.range(100_000).union(spark.range(10**12, 10**12 + 1))
    paired = with_next_document(
        ids.select(F.col("id").alias("doc_id"), F.col("id").alias("text")), with_length
    )
    consecutive_count = F.count_if(F.col("next.text") == F.col("doc_id") + 1)
    partition_counts = (
        paired.groupBy(F.spark_partition_id()).agg(consecutive_count).collect()
    )
    assert sum(count for _, count in partition_counts) == 99_999
    assert max(count for _, count in partition_counts) < 13_000
