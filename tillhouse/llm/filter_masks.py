"""Encode five document filters as a bitmask, and report what each removes under every filter order.

Whether a document fails a filter is independent of the order. Document counts per mask are therefore
enough to evaluate all 120 orders without running any of them over the corpus.
"""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.batches import TokenizedTexts, text_bytes

# The filter letters and, in the same order, the mask bit set when a document fails each filter.
FILTERS = "ABCDE"
TOO_SHORT, REPETITIVE, SHOUTING, HAS_SYMBOL, IS_COPY = (
    1 << bit for bit in range(len(FILTERS))
)

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "#$%&*|"


def compute_filter_masks(texts: pa.Array) -> np.ndarray:
    """Return each text's failure bitmask for filters A to D, which evaluate texts independently."""
    words, (raw_bytes, text_offsets) = TokenizedTexts.of(texts), text_bytes(texts)
    vocab_size = max(len(words.vocabulary), 1)
    text_word_pairs = np.sort(words.owners * vocab_size + words.ids)
    n_distinct = np.bincount(
        text_word_pairs[run_start_mask(text_word_pairs)] // vocab_size,
        minlength=len(texts),
    )
    n_uppercase = np.diff(
        np.searchsorted(
            np.flatnonzero((raw_bytes >= ord("A")) & (raw_bytes <= ord("Z"))),
            text_offsets,
        )
    )
    n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return (
        TOO_SHORT * (words.counts < MIN_WORDS)
        + REPETITIVE * (100 * n_distinct < MIN_DISTINCT_PERCENT * words.counts)
        + SHOUTING * (100 * n_uppercase > MAX_CAPITALS_PERCENT * n_chars)
        + HAS_SYMBOL
        * pc.match_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(zero_copy_only=False)
    )


def build_order_report(counters: DataFrame) -> DataFrame:
    """Aggregate `documents`, `good` and `toxic` counts by part and `mask` into rows per `part`, `filter_order` and `step`.

    `kept` counts the documents remaining after the step and `removed` those it drops, of which `good_lost`
    are labelled good and `toxic_lost` toxic. `redundant` counts documents that fail the step's filter but
    were already removed, and `unique_fails` those that fail only this filter. `shapley` is the filter's
    removals summed over all orders, which is 120 times its Shapley value.
    """
    orders = ",".join(map("".join, permutations(FILTERS)))
    mask = F.col("mask")
    step_bit = F.col("own")
    earlier_bits = F.col("earlier")

    def to_bitmask(letters: Column) -> Column:
        return sum(
            letters.contains(letter).cast("int") * (1 << bit)
            for bit, letter in enumerate(FILTERS)
        )

    steps = (
        counters.withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", to_bitmask(F.substring("filter_order", "step", 1)))
        .withColumn("earlier", to_bitmask(F.left("filter_order", F.col("step") - 1)))
    )
    fails_step = mask.bitwiseAND(step_bit) > 0
    already_removed = mask.bitwiseAND(earlier_bits) > 0
    # Among the filters a document fails, each comes first in the same number of orders.
    shapley_weight = F.call_function(
        "div",
        F.lit(math.factorial(len(FILTERS))),
        F.greatest(F.bit_count(mask), F.lit(1)),
    )
    return steps.groupBy("part", "filter_order", "step").agg(
        total("documents", where=~fails_step & ~already_removed).alias("kept"),
        total("documents", where=fails_step & ~already_removed).alias("removed"),
        total("documents", where=fails_step & already_removed).alias("redundant"),
        total("documents", where=mask == step_bit).alias("unique_fails"),
        total("good", where=fails_step & ~already_removed).alias("good_lost"),
        total("toxic", where=fails_step & ~already_removed).alias("toxic_lost"),
        total(F.col("documents") * shapley_weight, where=fails_step).alias("shapley"),
    )
