"""Cached tokenization that exactly matches the `tokenizers` library's output without special tokens.

A few frequent words make up most of a corpus. If a tokenizer never merges across word boundaries, texts
are split at those boundaries and only pieces missing from the worker's LRU cache are passed to the library.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.errors import MissingInputError
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.batches import add_package_to_worker_path, text_bytes

ID_BYTES = 4

_REMEMBERED_BYTES = 8 << 20
_PIECES_PER_CALL = 2048
_ID_LIST_TYPE = pa.large_list(pa.uint32())

# Pre-tokenizers and normalizers known to respect the split points from `_Encoder._boundaries`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"})
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


@dataclass(frozen=True)
class TokenLists:
    """Concatenated token ids for a batch of documents, with per-document offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def as_binary(self) -> pa.Array:
        """Serialize each document's ids as little-endian unsigned 32-bit integers."""
        buffers = [
            None,
            pa.py_buffer(ID_BYTES * self.offsets),
            pa.py_buffer(self.ids.astype("<u4", copy=False)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], TokenLists]:
    """Return an executor-side function that tokenizes texts and appends `end_id` to each.

    The tokenizer definition is read on the driver and broadcast, so executors do not need the file.
    """
    add_package_to_worker_path(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def encode(texts: pa.Array) -> TokenLists:
        tokens = _get_encoder(definition.value).encode(texts)
        return TokenLists(
            np.insert(tokens.ids, tokens.offsets[1:], end_id),
            tokens.offsets + np.arange(len(texts) + 1),
        )

    return encode


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


class _Encoder:
    """Per-worker tokenizer with an LRU cache from text pieces to token ids."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _supports_piecewise_encoding(config)
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._is_mark = _build_byte_mask(
            bytes(
                ord(char) for char in string.punctuation if char not in reserved_chars
            )
        )
        self._is_visible = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES)
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> TokenLists:
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_boundary[1:-2] = self._boundaries(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        piece_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return TokenLists(
            id_lists.flatten().to_numpy(),
            piece_offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _boundaries(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return a mask of split points: spaces that precede a word and punctuation that follows a letter."""
        return (current == ord(" ")) & self._is_visible[after] | self._is_letter[
            before
        ] & self._is_mark[current]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct pieces, moving them to the front of the cache and evicting the oldest."""
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        is_hit = piece_indices >= 0
        take_indices = np.full(len(pieces), -1)
        take_indices[piece_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(self._pieces) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._piece_ids, *self._ask_library(pieces.take(misses))]
        ).take(take_indices)

        cached_pieces = pa.concat_arrays([pieces, self._pieces.filter(~is_hit)])
        n_retained = np.searchsorted(
            text_bytes(cached_pieces)[1][1:], _REMEMBERED_BYTES
        )
        self._pieces = cached_pieces[:n_retained]
        self._piece_ids = pa.concat_arrays([ids, self._piece_ids.filter(~is_hit)])[
            :n_retained
        ]
        return ids

    def _ask_library(self, pieces: pa.Array) -> list[pa.Array]:
        id_lists = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = (
                pieces[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            id_lists.append(
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
                )
            )
        return id_lists


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return True if encoding pieces separately is known to give the same ids as encoding the whole text."""

    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or not matches_any(pre_tokenizers[0], _WORD_SPLITTERS)
        or config["model"].get("dropout")
    ):
        return False
    drops_whitespace = pre_tokenizers[0]["type"] == "Split"
    safe_normalizers = (
        (*_LOCAL_NORMALIZERS, _WHITESPACE_NORMALIZER)
        if drops_whitespace
        else _LOCAL_NORMALIZERS
    )
    return all(
        matches_any(step, safe_normalizers)
        for step in get_steps(config["normalizer"], "normalizers")
    ) and not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
