"""Deterministic sampling with seeded hashes, so results depend on IDs and never on row order."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_PASS = 12


def seeded_hash(id_col: str, seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit hash per ID. Hashes for different purposes are independent."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), id_col)


def seeded_randint(id_col: str, max_value: int, seed: int, purpose: str) -> Column:
    """Return a uniform integer per ID, from 1 to `max_value` inclusive."""
    return F.pmod(seeded_hash(id_col, seed, purpose), F.lit(max_value)) + 1


def exact_sample_condition(
    distinct_ids: DataFrame,
    id_col: str,
    fraction: float,
    seed: int,
    max_collected: int = 10_000,
    purpose: str = "sample",
) -> Column:
    """Build a predicate that selects exactly `fraction` of the IDs, rounded up, from a table with one row per ID.

    The IDs with the smallest hashes are selected. To avoid a global sort, the cutoff is found by
    refining a histogram of the hashes' leading bits until at most `max_collected` candidates
    remain. Applying the predicate requires no join or shuffle.
    Samples for different purposes are independent.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must be between 0 and 1, not {fraction}")
    id_hash = seeded_hash(id_col, seed, purpose)
    sort_key = F.struct(id_hash.alias("hash"), F.col(id_col).alias("id"))
    candidates = distinct_ids.select(id_col)
    remaining = None
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        leading_bits = F.shiftright(id_hash, shift)
        histogram = sorted(candidates.groupBy(leading_bits).count().collect())
        if remaining is None:
            remaining = math.ceil(
                Fraction(str(fraction))
                * sum(bucket_size for _, bucket_size in histogram)
            )
        if remaining == 0:
            return F.lit(False)
        for bucket, bucket_size in histogram:
            if remaining <= bucket_size:
                break
            remaining -= bucket_size
        candidates = candidates.where(leading_bits == bucket)
        if bucket_size <= max_collected:
            break
    cutoff_hash, cutoff_id = sorted(candidates.select(id_hash, id_col).collect())[
        remaining - 1
    ]
    id_type = distinct_ids.schema[id_col].dataType
    return sort_key <= F.struct(
        F.lit(cutoff_hash).cast("bigint").alias("hash"),
        F.lit(cutoff_id).cast(id_type).alias("id"),
    )
