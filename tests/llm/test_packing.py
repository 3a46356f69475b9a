import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest

from tests.llm.corpora import (
    make_corpus,
    ids_in,
    reference_token_ids,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import generated_source, read_source_rows
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from tillhouse.llm.tokenizing import resolve_tokenizer_path


def test_edge_case_rows_are_concatenated_and_split_into_sequences(spark):
    rows = edge_case_rows()
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER)
    encoded_docs = reference_token_ids(tokenizer, (text for _, text in rows), 2)
    pieces = pack_documents(
        with_conflicting_columns(make_corpus(spark, rows)),
        tokenizer,
        2,
        sequence_length=100,
    )

    expected, position = [], 0
    for (doc_id, _), token_ids in zip(rows, encoded_docs):
        start = 0
        while start < len(token_ids):
            sequence_id, offset = divmod(position + start, 100)
            piece_tokens = token_ids[start : start + 100 - offset]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_tokens),
                    len(token_ids),
                    sequence_id,
                    offset,
                    position,
                    piece_tokens,
                )
            )
            start += len(piece_tokens)
        position += len(token_ids)
    assert [
        (*piece[:-1], ids_in(piece.ids))
        for piece in pieces.orderBy("sequence_id", "offset").collect()
    ] == expected

    sequences = (
        assemble_sequences(pieces, pad_id=7, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = list(chain.from_iterable(encoded_docs))
    assert list(
        chain.from_iterable(ids_in(row.ids) for row in sequences)
    ) == token_stream + [7] * (-len(token_stream) % 100)
    assert all(
        sum(piece.length for piece in row.boundaries) == row.n_tokens
        for row in sequences
    )


@pytest.mark.parametrize(("n_tokens", "padded"), [(3, 8), (4, 4), (8, 8)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_tokens, padded
):
    pieces = pack_documents(
        make_corpus(spark, [(1, "")] * n_tokens),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        2,
        8,
    )
    (sequence,) = assemble_sequences(pieces, 0, 8).collect()
    assert ids_in(sequence.ids) == [2] * n_tokens + [0] * (padded - n_tokens)


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(
                make_corpus(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
            ),
            0,
        ).count()
        == 0
    )


def test_every_token_is_packed_exactly_once_in_file_order(spark):
    source = generated_source("sf0.01")
    docs = read_source_rows(source, "documents")
    encoded_docs = reference_token_ids(
        resolve_tokenizer_path(PACKING_TOKENIZER), (doc["text"] for doc in docs), 2
    )
    tokens_by_doc = {
        doc["doc_id"]: token_ids for doc, token_ids in zip(docs, encoded_docs)
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in (
        packed_pieces(spark, source).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 4096
        ) and piece.offset + piece.length <= 4096
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert list(packed_counts.items()) == [
        (doc_id, len(token_ids)) for doc_id, token_ids in tokens_by_doc.items()
    ]
