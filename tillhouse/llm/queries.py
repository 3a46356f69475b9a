"""Queries that run each operator with its standard settings on a source folder's full `documents` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.collocations import (
    phrase_counts,
    score_collocations,
    top_collocations,
)
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    read_documents,
    read_labels,
    sanitized_text,
)
from tillhouse.llm.filter_audit import FilterAudit
from tillhouse.llm.jaccard_join import jaccard_components
from tillhouse.llm.language import train_language_model, with_language
from tillhouse.llm.licenses import BASE_NOTICES, filter_notices, with_licenses
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import fit_quality_model, with_quality
from tillhouse.llm.substring_dedup import drop_repeated_passages
from tillhouse.llm.syncmers import with_fingerprints
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.toxicity import fit_toxicity_model, with_toxicity
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import resolve_output_folder

# Tokenizer definition files and their end-of-document token ids.
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def stored_token_digests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset and checksum."""
    store_path = resolve_output_folder(spark, output)
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_folder)
    write_token_store(
        read_documents(spark, source), store_path, tokenizer_path, STORE_END_ID
    )
    return read_token_store(store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the words sampled per document with source weights cycling through 1, 2, 3, capped at three epochs."""
    docs = read_documents(spark, source)
    return plan_mix(docs, cyclic_weights(docs))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's six-word closed syncmers, their positions and their digest."""
    return with_fingerprints(read_documents(spark, source)).select(
        "doc_id", "fingerprint", "anchors"
    )


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_components(
        read_documents(spark, source),
        shingle_words=3,
        similarity=0.9,
        count_links=False,
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, source).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).drop("text")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the model trained on `labels`."""
    docs = read_documents(spark, source).select("doc_id", "text")
    return with_quality(docs, fit_quality_model(docs, read_labels(spark, source))).drop(
        "text"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL match positions, all of its licence labels, and their terms."""
    scanned_df = with_licenses(read_documents(spark, source).select("doc_id", "text"))

    def format_labels(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned_df.withColumn("base", filter_notices(BASE_NOTICES)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
        "terms",
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    return drop_repeated_lines(read_documents(spark, source).select("doc_id", "text"))


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return each document's removed word count and a digest of the rest."""
    remaining_text = F.array_join(
        F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated_df = drop_repeated_passages(
        read_documents(spark, source).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return each segment's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    return pack_documents(
        read_documents(spark, source), tokenizer_path, PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def top_phrases(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases that occur at least 30 times."""
    return top_collocations(
        score_collocations(phrase_counts(read_documents(spark, source)))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` third of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_documents(spark, source).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = fit_toxicity_model(docs, read_labels(spark, source).where(~held_out))
    return with_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def filter_interactions(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 4
) -> DataFrame:
    """Report what five filters remove per source in every ordering. Reruns with the same `output` read only new files."""
    audit = FilterAudit(resolve_output_folder(spark, output))
    audit.catch_up(
        SourceTables(spark, source).location("documents"),
        read_labels(spark, source),
        batches,
    )
    return audit.report()
