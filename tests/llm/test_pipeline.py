import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    ids_in,
    reference_token_ids,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from tillhouse.llm.queries import PACKING_TOKENIZER
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.session import create_small_df
from tillhouse.sources.files import materialize

METADATA_SCHEMA = "lang string, source string, n_chars bigint"


def write_source(
    spark, source_dir, rows: list[tuple], labels: list[tuple], sources: tuple = ("web",)
) -> str:
    rows_with_metadata = [
        (*row, None, sources[i % len(sources)], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    with_conflicting_columns(
        make_corpus(spark, rows_with_metadata, METADATA_SCHEMA)
    ).write.parquet(str(source_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(source_dir / "labels.parquet")
    )
    return str(source_dir)


def collect_stage_results(spark, source: str) -> list[list]:
    docs = spark.read.parquet(f"{source}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, source))
        if name != "packing":
            assert result.dtypes == docs.dtypes
            assert_conflicting_columns_preserved(result)
        docs = result
        results.append(result.collect())
    return results


def test_each_stage_takes_effect_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 200) for doc_id in range(60)}
    # Inject synthetic low-quality documents, duplicates and footers for the stages to remove.
    low_quality = {
        doc_id: random_text(rng, 200).replace(" ", "$$$ ") for doc_id in range(100, 120)
    }
    footer = "Subscribe to our newsletter today"
    body = random_text(rng, 200)
    injected = {
        200: "too short",
        201: clean[1],
        202: "new words " + clean[2],
        203: f"{body}\n{footer}!",
    }
    clean[0] += f"\n{footer}"
    # Line dedup reduces document 204 to its two modified lines and document 205 to a few words.
    lines = [random_text(rng, 40) for _ in range(5)]
    clean[3] = "\n".join(lines)
    injected |= {
        204: "\n".join([f"{lines[0]} indeed", *lines[1:4], f"{lines[4]} again"]),
        205: f"{clean[4]}\na remark",
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(40), *range(100, 115)]]
    source = write_source(
        spark,
        tmp_path,
        list((clean | low_quality | injected).items()),
        labels,
        ("a", "b", "c"),
    )

    quality_filtered, line_deduped, doc_deduped, mixed, pieces = collect_stage_results(
        spark, source
    )
    assert {row.doc_id for row in quality_filtered} == {*clean, 201, 202, 203, 204, 205}
    modified_lines = f"{lines[0]} indeed\n{lines[4]} again"
    assert {row.doc_id: row.text for row in line_deduped} == clean | {
        202: injected[202],
        203: body,
        204: modified_lines,
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == [*clean, 203]
    source_counts = Counter(row.source for row in mixed)
    assert [source_counts[name] for name in "abc"] == pytest.approx(
        [61 / 6, 61 / 3, 61 / 2], abs=1
    )
    packed = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed.setdefault((piece.doc_id, piece.doc_position), []).extend(
            ids_in(piece.ids)
        )
    encoded_docs = reference_token_ids(
        resolve_tokenizer_path(PACKING_TOKENIZER), (row.text for row in mixed), 2
    )
    expected = zip((row.doc_id for row in mixed), encoded_docs)
    assert to_sorted_tuples(
        (doc_id, ids) for (doc_id, _), ids in packed.items()
    ) == to_sorted_tuples(expected)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    source = write_source(spark, tmp_path, edge_case_rows(), [(None, None)], (None,))
    first_pieces = corpus_pipeline.run(spark, source).where(F.col("start") == 0)
    assert to_sorted_tuples(first_pieces.select("doc_id")) == to_sorted_tuples(
        [doc_id] for doc_id in [3, 4, 4, 2**40, None]
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name):
    source = write_source(spark, tmp_path, edge_case_rows()[:-1], [], (None,))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{source}/documents.parquet"), source
    )
    assert (
        result.count()
        == {"line_dedup": 11, "near_duplicates": 11, "source_mix": 8, "packing": 12}[
            name
        ]
    )


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    source = write_source(spark, tmp_path, [(1, "text")], [])
    output = str(tmp_path / "output")
    started_stages = []
    suffixes = {"first": F.lit(" 1"), "second": F.raise_error("stopped")}

    def make_append_stage(name: str):
        def stage(session, docs, source_dir):
            started_stages.append(name)
            return docs.withColumn("text", F.concat("text", suffixes[name]))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_append_stage, suffixes))
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumable(spark, source, output)
    suffixes["second"] = F.lit(" 2")
    assert to_sorted_tuples(
        corpus_pipeline.run_resumable(spark, source, output).select("text")
    ) == [("text 1 2",)]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_resumable(
            spark, write_source(spark, tmp_path / "other", [], []), output
        )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [])).count() == 0
    )
