"""Pack documents into training sequences by concatenating all token ids and splitting at a fixed length.

The first pass tokenizes each document and stores it with its partition-local offset. The second
pass adds a prefix sum of the partition totals to get global offsets.
Only the last sequence can be short, and computing the segments does not shuffle any token ids.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import slice_batches
from tillhouse.llm.corpus import doc_id_as_long, sanitized_text
from tillhouse.llm.tokenizing import ID_BYTES, TokenLists, make_document_encoder
from tillhouse.operators.ranking import sum_preceding_slices
from tillhouse.sources.files import ScratchSpace


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize documents and split them, in input order, into segments that fill fixed-length sequences.

    Returns one row per segment: `doc_id`; `start`, its token offset in the document; `length`;
    `doc_tokens`; `sequence_id`; `offset`, its position in that sequence; `doc_position`, the
    document's offset in the global token stream; and `ids`, as little-endian unsigned 32-bit
    integers. Once this returns, the result is stable even if executors are lost.

    Every row is packed regardless of its id and ends with `end_id`; a null or empty text yields only
    that token. Duplicate rows are packed separately and differ in `doc_position`. A long text spans
    as many sequences as it needs. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError(
            f"A sequence must hold at least one token, not {sequence_length}"
        )
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)
    tokenized_df = docs.select(
        doc_id_as_long(), sanitized_text().alias("text")
    ).mapInArrow(
        partial(_tokenize_partition, encode),
        "doc_id bigint, local_start bigint, doc_tokens bigint, ids binary",
    )
    with ScratchSpace() as scratch:
        stored_df = scratch.keep(
            scratch.store(tokenized_df.withColumn("part", F.spark_partition_id()))
        )
    partition_offset = sum_preceding_slices(
        stored_df, F.col("part"), F.sum("doc_tokens")
    )
    return _split_at_sequence_boundaries(
        stored_df.withColumn("doc_position", partition_offset + F.col("local_start")),
        sequence_length,
    )


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate segments into rows of `sequence_id`, `n_tokens`, `boundaries` and padded `ids`.

    `boundaries` lists the `offset`, `length`, `doc_id` and `start` of each segment, from which a
    trainer builds attention masks. A short sequence is padded unless its length is a power of two.
    """
    boundary_fields = ("offset", "length", "doc_id", "start")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        F.rpad(
            concatenated_ids,
            ID_BYTES * padded_length,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
    )


def _tokenize_partition(
    encode: Callable[[pa.Array], TokenLists], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in slice_batches(batches):
        tokens = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "local_start": token_offset + tokens.offsets[:-1],
                "doc_tokens": np.diff(tokens.offsets),
                "ids": tokens.as_binary(),
            }
        )
        token_offset += len(tokens.ids)


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    doc_position = F.col("doc_position")
    doc_tokens = F.col("doc_tokens")

    def build_segment(sequence_id):
        sequence_start = sequence_id * sequence_length
        global_start = F.greatest(doc_position, sequence_start)
        start = global_start - doc_position
        length = (
            F.least(doc_position + doc_tokens, sequence_start + sequence_length)
            - global_start
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            doc_tokens,
            sequence_id.alias("sequence_id"),
            (global_start - sequence_start).alias("offset"),
            doc_position,
            F.substring(
                "ids",
                (ID_BYTES * start + 1).cast("int"),
                (ID_BYTES * length).cast("int"),
            ).alias("ids"),
        )

    sequence_id_bounds = (
        F.call_function("div", position, F.lit(sequence_length))
        for position in (doc_position, doc_position + doc_tokens - 1)
    )
    return docs.select(
        "doc_id", F.inline(F.transform(F.sequence(*sequence_id_bounds), build_segment))
    )
