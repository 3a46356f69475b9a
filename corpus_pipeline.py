"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source directory. All but the
last preserve the document schema. Stages exchange data only through Parquet tables in shared
storage, so an executor failure only reruns tasks of the current stage. `run_resumable` retains
those tables as checkpoints, so an application failure only reruns that stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id_as_long, read_documents, read_labels
from tillhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import cyclic_weights, mix_documents
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import MIN_WORDS, fit_quality_model, with_quality
from tillhouse.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.operators.joins import lookup_join, split_by_possible_match
from tillhouse.sources.files import ScratchSpace
from tillhouse.sources.tables import TableStore

_SOURCE_MARKER_FILE = "source.txt"
_NEAR_DUPLICATE_PARAMS = {"shingle_words": 5, "similarity": 0.8}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or by a model trained on the source labels.

    Null and empty texts are dropped as too short, and long texts are not truncated. Rows are scored independently,
    so null IDs and duplicates need no special handling. All columns are preserved; empty input gives empty output.
    """
    model = fit_quality_model(docs, read_labels(spark, sf_dir))
    return with_quality(_wrap_in_struct(docs), model).where("kept").select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents that become too short.

    Documents with no removed lines are kept, even if the text is null or empty. Long lines are compared in full.
    Null IDs sort last, and duplicate rows keep the same lines. Only `text` and `n_chars` are modified; empty
    input gives empty output.
    """
    is_long_enough = F.col("text").rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")
    deduplicated = drop_repeated_lines(_wrap_in_struct(docs)).where(
        (F.col("n_removed_lines") == 0) | is_long_enough
    )
    updated = deduplicated.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")
    return (
        updated.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else updated
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Line deduplication has already removed the lines a near-duplicate shared with its original, so the two are no
    longer similar. Documents are therefore clustered twice: on their source text, looked up by ID, and then on
    their current text.

    Null and empty texts never match, and long texts are compared in full. Duplicate rows are reduced to one. Rows
    whose ID is null or missing from the source are compared on their current text only. All columns are preserved;
    empty input gives empty output.
    """
    with ScratchSpace() as scratch:
        originals = (
            read_documents(spark, sf_dir)
            .select(doc_id_as_long(), "text")
            .dropna(subset="doc_id")
        )
        dropped_ids = scratch.store(
            originals.select("doc_id").subtract(docs.select(doc_id_as_long()))
        )
        components = jaccard_components(
            _exclude_ids(originals, dropped_ids),
            **_NEAR_DUPLICATE_PARAMS,
            count_links=False,
        )
        duplicates = (
            components.groupBy("doc_id")
            .agg(F.max("component_id").alias("leader"))
            .where("leader < doc_id")
        )
        duplicate_ids = scratch.keep(scratch.store(duplicates.select("doc_id")))
    return drop_near_duplicates(
        _exclude_ids(docs, duplicate_ids), **_NEAR_DUPLICATE_PARAMS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2, 3, preserving the total word count.

    A null source is treated as a separate source. Null and empty texts are never sampled, long texts are not
    truncated, and duplicate rows are sampled together. All columns are preserved; empty input gives empty output.
    """
    return mix_documents(docs, cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and split them into segments of 4096-token sequences.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Every row is packed,
    regardless of its ID and including duplicates. Other columns are dropped; empty input gives empty output.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a source directory and return the packed segments.

    Each stage handles edge cases as documented by its operator and passes extra columns through
    unchanged, regardless of their names. End to end, null and empty texts are dropped in the first
    stage and duplicate rows in the third. Long texts are processed in full, rows with a null ID,
    language or source are kept, and empty input gives empty output.
    """
    docs = read_documents(spark, sf_dir)
    with ScratchSpace() as scratch:
        for _, stage in STAGES:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.discard(previous_docs)
        return scratch.keep(docs)


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's result under its name in the `TableStore` at `output`.

    A rerun resumes from the first incomplete stage, so the source must not change between runs.
    Raises `ValueError` if `output` was initialized from a different source directory.
    """
    store = TableStore.at(spark, output)
    docs = read_documents(spark, sf_dir)
    if not store.has(_SOURCE_MARKER_FILE):
        with store.release() as release:
            (release.folder / _SOURCE_MARKER_FILE).write_text(sf_dir)
    if (recorded_source := store.locate(_SOURCE_MARKER_FILE).read_text()) != sf_dir:
        raise ValueError(
            f"{output} holds the stages of {recorded_source}, not of {sf_dir}"
        )
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.has(name)
            else store.replace(name, stage(spark, docs, sf_dir))
        )
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and a struct of all columns, so that added columns cannot overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join documents against a materialized ID table, shuffling only the rows that may match."""
    candidates, unmatched = split_by_possible_match(
        docs.select(doc_id_as_long(), F.struct("*").alias("document")), ids, ["doc_id"]
    )
    return unmatched.union(lookup_join(candidates, ids, "doc_id", "anti")).select(
        "document.*"
    )
