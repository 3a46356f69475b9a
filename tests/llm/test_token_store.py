import io
import json
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_corpus,
    ids_in,
    reference_token_ids,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import generated_source, read_source_rows, to_sorted_tuples
from tillhouse.llm import addressable_codes, tokenizing
from tillhouse.llm.pages import PagedBuffer
from tillhouse.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    stored_token_digests,
)
from tillhouse.llm.token_store import (
    Segment,
    open_paged_codes,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tillhouse.llm.tokenizing import make_document_encoder, resolve_tokenizer_path
from tillhouse.session import create_small_df


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=700,
    )
)
def test_codes_round_trip_with_sequential_and_random_access(numbers):
    codes = addressable_codes.AddressableCodes(
        addressable_codes.encode(np.array(numbers, np.uint32))
    )
    assert codes.decode().tolist() == numbers
    assert codes.take(np.arange(len(numbers))[::-1]).tolist() == numbers[::-1]


def test_skewed_values_use_multiple_levels_and_beat_fixed_width_encoding():
    numbers = np.minimum(
        np.random.default_rng(0).zipf(1.3, 100_000), 2**16 - 1
    ).astype(np.uint32)
    encoded = addressable_codes.encode(numbers)
    positions = np.random.default_rng(1).integers(0, 100_000, 5000)
    assert len(addressable_codes.optimal_chunk_widths(numbers)) > 2
    assert len(encoded) < len(numbers)
    assert np.array_equal(
        addressable_codes.AddressableCodes(encoded).take(positions), numbers[positions]
    )
    with pytest.raises(IndexError):
        addressable_codes.AddressableCodes(encoded).take([100_000])


@pytest.mark.parametrize("page_bytes", [1, 7, 4096])
def test_paged_lookup_fetches_all_required_bytes(page_bytes):
    numbers = np.minimum(np.random.default_rng(0).zipf(1.2, 3000), 2**32 - 1).astype(
        np.uint32
    )
    encoded = addressable_codes.encode(numbers)
    for position in [*range(0, 3000, 37), 2999]:
        pages = PagedBuffer(
            pa.BufferReader(bytes(5) + encoded), 5, len(encoded), page_bytes
        )
        assert (
            addressable_codes.AddressableCodes(pages.buffer, fetch=pages.fetch).take(
                [position]
            )
            == numbers[position]
        )


def test_single_token_lookup_reads_few_pages_without_mmap(spark, folder):
    read_sizes = []

    class ReadTrackingFile(io.BytesIO):
        def read(self, size=-1):
            read_sizes.append(size)
            return super().read(size)

    text = random_text(random.Random(0), 300_000)
    tokenizer = resolve_tokenizer_path(STORE_TOKENIZER)
    (entry,) = write_token_store(
        make_corpus(spark, [(1, text)]), folder, tokenizer, 0
    ).collect()
    (ids,) = reference_token_ids(tokenizer, [text], 0)
    file = pa.PythonFile(
        ReadTrackingFile((Path(folder.path) / entry.file).read_bytes()), "r"
    )
    codes = open_paged_codes(PagedBuffer(file, entry.byte_offset, entry.n_bytes))
    assert codes.take([200_000]).tolist() == [ids[200_000]]
    assert sum(read_sizes) < 0.1 * entry.n_bytes
    assert codes.take(np.arange(len(ids))).tolist() == ids
    assert sum(read_sizes) <= entry.n_bytes and len(read_sizes) < 50


@pytest.mark.parametrize(
    "kind", [STORE_TOKENIZER, PACKING_TOKENIZER, "with a prefix space"]
)
def test_cached_encoding_matches_full_text_tokenization(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    path = resolve_tokenizer_path(kind)
    if not kind.endswith(".json"):
        tokenizer_config = json.loads(
            Path(resolve_tokenizer_path(STORE_TOKENIZER)).read_text("utf-8")
        )
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
        Path(path := str(tmp_path / "prefixing.json")).write_text(
            json.dumps(tokenizer_config)
        )
    fragments = [
        *"   \n\t\r.,!'#<|aB1sé\u0301\u00a0\u0085\u2003\u3000\x1cΣ文😀",
        "the",
        "'ll",
        "<|endoftext|>",
        " the ",
    ]
    rng = random.Random(0)
    encode = make_document_encoder(spark, path, 9)
    for batch_size in (1, 1, 500, 500, 500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, batch_size // 20)))
            for _ in range(batch_size)
        ]
        assert list(
            map(ids_in, encode(pa.array(texts)).as_binary().to_pylist())
        ) == reference_token_ids(path, texts, 9)


def test_edge_case_rows_round_trip_in_id_order_and_support_token_lookup(
    shuffling_spark, folder
):
    rows = edge_case_rows()
    tokenizer = resolve_tokenizer_path(STORE_TOKENIZER)
    store_path = folder / "a store"
    write_token_store(
        with_conflicting_columns(make_corpus(shuffling_spark, rows[::-1])),
        store_path,
        tokenizer,
        0,
    )
    stored = sorted(read_token_store(store_path).collect(), key=lambda row: row.start)

    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(tokenizer, (text for _, text in rows), 0),
    )
    assert to_sorted_tuples(
        (row.doc_id, ids_in(row.ids)) for row in stored
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in stored] == [
        -5,
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        7,
        2**40,
        None,
        None,
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    tokens = list(chain.from_iterable(ids_in(row.ids) for row in stored))
    valid_positions = [
        0,
        0,
        len(tokens) - 1,
        *random.Random(0).sample(range(len(tokens)), 300),
    ]
    positions_df = create_small_df(
        shuffling_spark,
        [[pos] for pos in [*valid_positions, -1, len(tokens), None]],
        "position bigint",
    )
    assert to_sorted_tuples(
        lookup_tokens(store_path, positions_df)
    ) == to_sorted_tuples((pos, tokens[pos]) for pos in valid_positions)


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, folder):
    write_token_store(
        make_corpus(spark, []), folder, resolve_tokenizer_path(STORE_TOKENIZER), 0
    )
    assert read_token_store(folder).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(
            make_corpus(spark, []), folder, resolve_tokenizer_path(STORE_TOKENIZER), 0
        )


def test_orphan_file_from_failed_task_is_ignored(spark, folder):
    write_token_store(
        make_corpus(spark, [(1, "kept")]),
        folder,
        resolve_tokenizer_path(STORE_TOKENIZER),
        0,
    )
    # Simulate a partially written file with dummy bytes.
    orphan_file = Path(folder.path) / "part-000000-lost.dac"
    orphan_file.write_bytes(b"half a segment")
    assert read_token_store(folder).count() == 1
    with pytest.raises(ValueError, match="no segment"):
        Segment.open(orphan_file.as_uri(), 0, 14)


def test_digests_match_reference_token_ids(spark):
    source = generated_source("sf0.001")
    docs = sorted(read_source_rows(source, "documents"), key=lambda doc: doc["doc_id"])
    ids = reference_token_ids(
        resolve_tokenizer_path(STORE_TOKENIZER), (doc["text"] for doc in docs), 0
    )
    assert to_sorted_tuples(stored_token_digests(spark, source)) == to_sorted_tuples(
        (
            doc["doc_id"],
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for doc, token_ids, start in zip(
            docs, ids, accumulate(map(len, ids), initial=0)
        )
    )
