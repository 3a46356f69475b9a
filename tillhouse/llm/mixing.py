"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The remaining
budget goes to the documents with the smallest keys -ln(u) / quality, where u is uniform (Efraimidis
and Spirakis, 2006). Sizes are prefix-summed in key order over range partitions, so a large source
spans many tasks. This yields one cutoff key per source, which is applied without shuffling any text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    unique_column_name,
    row_key,
    sanitized_text,
    join_findings,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers, with_exclusive_cumsum
from tillhouse.sources.files import ScratchSpace, materialize

_FRACTION_BITS = 52


def word_sampling_stats(seed: int = 0) -> Column:
    """Return a struct of a text's `size` in words and its sampling `key`.

    Quality is lexical diversity, ln(1 + distinct words) / ln(1 + words). It is nearly independent
    of length, and is low for repetitive text.
    """

    def compute_stats(words: Column) -> Column:
        lexical_diversity = F.try_divide(
            F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
        )
        return sampling_stats(F.size(words), lexical_diversity, seed)

    return bind_once(
        F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0), compute_stats
    )


def sampling_stats(size: Column, quality: Column, seed: int = 0) -> Column:
    """Return a struct of a document's `size` and sampling `key`, given any size and quality weight.

    The key is derived from the seed, id and text, so sampling is deterministic. A null or negative size
    counts as 0, and a document without a positive quality is sampled last.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key()), 64 - _FRACTION_BITS)
        + 0.5
    ) / 2**_FRACTION_BITS
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-100))
    return F.struct(
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        (-F.ln(uniform) / weight).alias("key"),
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order with null last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    ranked = add_row_numbers(sources, "rank", ["is_null", "source"], start=0)
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    stats: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    A budget of `share` times the corpus size is split across sources by their `weights`. Each is capped at
    `max_epochs` times its own size, and the excess is redistributed. `stats` is a column from
    `sampling_stats` and defaults to `word_sampling_stats`. Documents are never split, so a source misses its
    target by at most half a document. Returns one row per input row: `doc_id`, `size`, `source_size`,
    `target`, `taken` (size times repeats), `source` and `repeats`.

    Null is treated as a regular source, and a source without a positive weight gets no budget. A null or
    empty text has size 0 and is never sampled; long texts get no special handling. Ids may be null or
    duplicated. Duplicate rows are each counted and share a key, so they are sampled together like one
    large document. Other columns are ignored, and empty input gives empty output.
    """
    stats = word_sampling_stats() if stats is None else stats
    doc_stats = materialize(docs.select("doc_id", "source", stats.alias("measured")))
    with_budgets = join_findings(
        doc_stats,
        _compute_source_budgets(doc_stats, weights, share, max_epochs),
        {"group": _source_join_key()},
        "budget",
    )
    size = F.col("measured.size")
    repeats = _repeat_count(F.col("measured"), F.col("budget"))
    return with_budgets.select(
        "doc_id",
        size,
        "budget.source_size",
        "budget.target",
        (size * repeats).alias("taken"),
        "source",
        repeats,
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    stats: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Build the mix that `plan_mix` describes, emitting each row with all its columns once per repeat.

    Rows are returned in a deterministic pseudorandom order that spreads out the copies of a document.
    """
    stats = word_sampling_stats() if stats is None else stats
    doc_stats = materialize(docs.select("source", stats.alias("measured")))
    budget_col = unique_column_name(docs, "budget")
    epoch_col = unique_column_name(docs, "epoch")
    with_budgets = join_findings(
        docs,
        _compute_source_budgets(doc_stats, weights, share, max_epochs),
        {"group": _source_join_key()},
        budget_col,
    )
    repeats = bind_once(
        stats, lambda bound_stats: _repeat_count(bound_stats, F.col(budget_col))
    ).cast("int")
    repeated = with_budgets.withColumn(
        epoch_col,
        F.explode(F.slice(F.sequence(F.lit(1), F.lit(max_epochs)), 1, repeats)),
    )
    shuffled = repeated.drop(budget_col).withColumn(
        epoch_col, F.xxhash64(row_key(), epoch_col)
    )
    return (
        shuffled.hint("rebalance", epoch_col)
        .sortWithinPartitions(epoch_col)
        .drop(epoch_col)
    )


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _repeat_count(stats: Column, budget: Column) -> Column:
    is_sampled = F.coalesce(stats["key"] <= budget["last_key"], F.lit(False))
    return (
        F.when(stats["size"] > 0, budget["epochs"] + is_sampled.cast("int"))
        .otherwise(0)
        .alias("repeats")
    )


def _compute_source_budgets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full `epochs`, and the `last_key` cutoff for its partial epoch."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and at least one epoch must be allowed"
        )
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    keyed_stats = doc_stats.select(_source_join_key().alias("group"), "measured.*")
    source_weights = weights.groupBy(_source_join_key().alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    with ScratchSpace() as scratch:
        sizes_by_key = scratch.store(
            keyed_stats.groupBy("group", "key").agg(F.sum(size).alias("size"))
        )
        cumulative_sizes = with_exclusive_cumsum(
            sizes_by_key, "before", "size", ["group", "key"]
        )
        sources = scratch.store(
            cumulative_sizes.groupBy("group")
            .agg(
                F.sum(size).alias("source_size"), F.min("before").alias("source_start")
            )
            .join(source_weights, "group", "left")
            .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        )
        size_per_weight = _size_per_weight(sources, share, max_epochs)
        allocation = F.when(
            F.col("weight") > 0,
            F.least(F.col("weight") * size_per_weight, source_size * max_epochs),
        )
        targets = sources.withColumn("target", allocation.otherwise(0.0)).withColumn(
            "epochs", F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
        )
        midpoint_in_budget = (
            F.col("before") - F.col("source_start") + size / 2
            < target - F.col("epochs") * source_size
        )
        sampled = lookup_join(cumulative_sizes, targets, "group").where(
            midpoint_in_budget
        )
        cutoffs = sampled.groupBy("group").agg(F.max("key").alias("last_key"))
        return materialize(targets.join(cutoffs, "group", "left"))


def _size_per_weight(sources: DataFrame, share: float, max_epochs: int) -> float:
    """Compute the size allocated per unit of weight, redistributing the excess of capped sources (water-filling)."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_size_per_weight = (share * total_size - capped_size) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight
