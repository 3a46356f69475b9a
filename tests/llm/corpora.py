"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import WORD_PATTERN
from tillhouse.session import create_small_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "anchors",
    "block",
    "budget",
    "count",
    "doc",
    "document",
    "epoch",
    "found",
    "group",
    "ids",
    "kept",
    "key",
    "label",
    "labels",
    "line",
    "measures",
    "n_lines",
    "n_words",
    "node",
    "score",
    "size",
    "start",
    "version",
    "_salt",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "aeinorstdhlé"
) -> str:
    """Generate a text of random words. Short words repeat far more often than long ones."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1), "uvwxyz"
        ).split()
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(1)
    shared_text = random_text(rng, 70)
    other_text = random_text(rng, 70)
    return [
        (-5, None),
        (0, ""),
        (1, " \t\n\x0b\x0c\r "),
        (2, "one"),
        (3, shared_text),
        (3, shared_text),
        (4, f"{shared_text}\n{other_text}"),
        (4, random_text(rng, 60)),
        (None, other_text),
        (None, random_text(rng, 55)),
        (None, None),
        (
            7,
            "Ünï\u00a0cödé 😀 文字 \u2003 İß\x00\x1f it's  two  spaces\r\nand <|endoftext|>.\n\n",
        ),
        (2**40, random_text(rng, 120_000)),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of doc_id, text and any extra columns, coalesced to three partitions."""
    schema = "doc_id bigint, text string" + (
        f", {extra_columns}" if extra_columns else ""
    )
    return create_small_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    preserved_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert len(result.columns) == len(set(result.columns))
    assert result.select(*preserved_columns).distinct().collect() == [
        tuple(preserved_columns)
    ]


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the end token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def ids_in(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()
