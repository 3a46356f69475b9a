"""Skew-resistant joins for tables in which one key holds a large share of the rows.

If a side is within the session's broadcast threshold, Spark broadcasts it automatically. Otherwise,
hot keys are detected with a sketch and salted: their rows are distributed across many partitions and
only the matching rows are replicated. Adaptive query execution (AQE) alone is not enough. It detects
skew by compressed size, which hides large groups of near-identical rows, and it cannot split a join
whose other side comes directly from an aggregate.

A dimension above the threshold is still broadcast if the other side is much larger and the dimension's measured
size fits in driver and executor memory. Otherwise a fact table would be shuffled once per dimension.

Keys with many rows on both sides are assessed by join output size instead, and joined in tiles.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ColumnMismatchError
from tillhouse.operators.skew import estimated_bytes
from tillhouse.sources.files import is_single_process, materialize

# Keys with less than 0.1% of the rows are left to AQE.
_MAX_HOT_KEYS = 1000
# Salts hash to arbitrary partitions, so several small salt buckets balance better than one large one.
_SALTS_PER_PARTITION = 4
# For large tables, a sample is enough to detect hot keys.
_SAMPLE_ABOVE_BYTES = 1 << 30
_SAMPLE_FRACTION = 0.01
_SALT_COLUMN = "_salt"
# A key is tiled if both sides exceed this row count and its join output exceeds the per-tile target.
_SMALL_ROW_COUNT = 8
_PAIRS_PER_TILE = 100_000
# About a million 64-bit words, which bounds the broadcast size in `split_by_possible_match`.
_FILTER_WORD_BITS = 20
# Spark's threshold is in compressed bytes. Cap a dimension's in-memory size at this multiple of it and this heap fraction.
_HELD_PER_THRESHOLD = 48
_HELD_SHARE_OF_HEAP = 1 / 12
_HASH_ENTRY_BYTES = 64


class KeySketch:
    """Approximate top-k frequencies of a table's join keys, computed lazily in a single pass.

    Pass it as `origin` to reuse it across joins. Each key is a column name or a list of column names.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self.rows = rows
        self._keys = [_as_tuple(key) for key in keys]

    def counts(self, key: str | Sequence[str]) -> dict[int, float]:
        """Return approximate row counts for the key's most frequent values, by key hash."""
        return self._sketched[1][_as_tuple(key)]

    def salts(self, key: str | Sequence[str]) -> dict[int, int]:
        """Return the salt count, by key hash, for each value that would fill a significant part of a partition.

        There are at most 1,000 such values, which together use about four salts per partition.
        """
        row_count = self._sketched[0]
        total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(self.rows)
        return {
            key_hash: math.ceil(total_salts * count / row_count)
            for key_hash, count in self.counts(key).items()
            if count * min(total_salts, _MAX_HOT_KEYS) > row_count
        }

    @cached_property
    def _sketched(self) -> tuple[float, dict]:
        fraction = (
            _SAMPLE_FRACTION
            if estimated_bytes(self.rows) > _SAMPLE_ABOVE_BYTES
            else 1.0
        )
        sample = self.rows.sample(fraction, seed=0) if fraction < 1 else self.rows
        limits = F.lit(_MAX_HOT_KEYS), F.lit(10 * _MAX_HOT_KEYS)
        sketches = (
            F.call_function("approx_top_k", F.xxhash64(*key), *limits)
            for key in self._keys
        )
        sample_count, *top_k_results = sample.agg(F.count("*"), *sketches).first()
        scaled_counts = (
            {key_hash: count / fraction for key_hash, count in top_k}
            for top_k in top_k_results
        )
        return sample_count / fraction, dict(zip(self._keys, scaled_counts))


SketchSource = DataFrame | KeySketch | None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: SketchSource = None,
    condition: Column | None = None,
    hot_key: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where `rows` may be skewed but `lookup` is not.

    If `rows` is expensive to compute, pass its source table as `origin` to detect hot keys there.
    If that table lacks some of the join columns, set `hot_key` to the single column to check.
    `condition` is an additional join predicate.
    """
    join_keys = list(_as_tuple(on))
    skew_keys = join_keys if hot_key is None else [hot_key]
    sketch = _resolve_sketch(rows, origin, skew_keys)
    _require_same_types(rows, lookup, join_keys)
    if not (is_broadcastable(lookup) or is_broadcastable(sketch.rows)):
        salt_counts = sketch.salts(skew_keys)
        rows = _add_salt(rows, skew_keys, dealt=salt_counts, copied={})
        lookup = _add_salt(lookup, skew_keys, dealt={}, copied=salt_counts)
        join_keys.append(_SALT_COLUMN)
    if condition is None:
        return rows.join(lookup, join_keys, how).drop(_SALT_COLUMN)
    key_aliases = {key: f"_partner_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(_SALT_COLUMN, *key_aliases.values())


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    origin: SketchSource = None,
) -> DataFrame:
    """Join to columns of a materialized dimension like `lookup_join`, broadcasting them if they fit in memory."""
    if not _should_force_broadcast(dimension, _resolve_sketch(rows, origin, key).rows):
        return lookup_join(rows, dimension, key, how, origin)
    _require_same_types(rows, dimension, [key])
    return rows.join(F.broadcast(dimension), key, how)


def pair_join(
    left: DataFrame, right: DataFrame, key: str, origin: SketchSource = None
) -> DataFrame:
    """Inner join to a materialized table, handling skew on either or both sides.

    `origin` replaces `left` for hot key detection, as in `lookup_join`. If `right` is much larger,
    it is prefiltered so that only rows that may match are shuffled.
    """
    return _pair_join(left, right, key, origin, "inner")


def left_pair_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a left outer `pair_join`. `left` should already be materialized."""
    return _pair_join(left, materialize(right), key, None, "left")


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `other`, without shuffling `rows`.

    The keys of `other` are hashed into a fixed-size, single-hash Bloom filter, whose nonzero words are broadcast.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.where(may_match).drop(*bloom_filter.columns), joined.where(
        ~may_match
    ).drop(*bloom_filter.columns)


def anti_join_aggregate(aggregated: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of a per-key aggregate that have no match in `other`.

    Uses a left join and a filter because the optimizer may push an anti join below the
    aggregate, where it would process every row of a hot key.
    """
    other_keys = other.select(key, F.lit(True).alias("_has_partner"))
    return (
        aggregated.join(other_keys, key, "left")
        .where(F.isnull("_has_partner"))
        .drop("_has_partner")
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if Spark's size estimate for the table is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_much_larger(rows: DataFrame, other: DataFrame) -> bool:
    return estimated_bytes(rows) > 2 * estimated_bytes(other)


def _should_force_broadcast(build_side: DataFrame, rows: DataFrame) -> bool:
    """Return True if `build_side` exceeds the broadcast threshold but is worth broadcasting to avoid shuffling `rows`."""
    if (
        is_broadcastable(build_side)
        or rows.isStreaming
        or not _is_much_larger(rows, build_side)
    ):
        return False
    spark = build_side.sparkSession
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not is_single_process(spark):
        heap_bytes = min(heap_bytes, spark._jsc.sc().executorMemory() << 20)
    memory_budget = min(
        _HELD_PER_THRESHOLD * _get_broadcast_threshold(build_side),
        _HELD_SHARE_OF_HEAP * heap_bytes,
    )
    if estimated_bytes(build_side) > memory_budget:
        return False
    string_bytes = (
        2 * F.zeroifnull(F.octet_length(name))
        for name, dtype in build_side.dtypes
        if dtype == "string"
    )
    row_bytes = sum(
        string_bytes, F.lit(_HASH_ENTRY_BYTES + 8 * len(build_side.columns))
    )
    return (build_side.agg(F.sum(row_bytes)).first()[0] or 0) <= memory_budget


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and get different salts."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise ColumnMismatchError(
                f"Cannot join {key} as {left_types[key]} and as {right_types[key]}"
            )


def _as_tuple(key: str | Sequence[str]) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def _resolve_sketch(
    rows: DataFrame, origin: SketchSource, key: str | Sequence[str]
) -> KeySketch:
    return (
        origin
        if isinstance(origin, KeySketch)
        else KeySketch(rows if origin is None else origin, key)
    )


def _pair_join(
    left: DataFrame, right: DataFrame, key: str, origin: SketchSource, how: str
) -> DataFrame:
    _require_same_types(left, right, [key])
    left_sketch = _resolve_sketch(left, origin, key)
    right_sketch = KeySketch(right, key)
    results = []
    if grids := _plan_tile_grids(left_sketch, right_sketch, key):
        needs_tiling = F.isnotnull(key) & F.xxhash64(key).isin(*grids)
        results.append(
            _tiled_join(left.where(needs_tiling), right.where(needs_tiling), key, grids)
        )
        left = left.where(~needs_tiling)
        right = right.where(~needs_tiling)
    if is_broadcastable(right) or (
        how == "inner" and is_broadcastable(left_sketch.rows)
    ):
        results.append(left.join(right, key, how))
    elif _should_force_broadcast(right, left_sketch.rows):
        results.append(left.join(F.broadcast(right), key, how))
    else:
        if _is_much_larger(right, left_sketch.rows):
            right = split_by_possible_match(right, left_sketch.rows, [key])[0]
        left_salts = left_sketch.salts(key)
        right_salts = {
            key_hash: num_salts
            for key_hash, num_salts in right_sketch.salts(key).items()
            if key_hash not in left_salts
        }
        salted_right = _add_salt(right, [key], dealt=right_salts, copied=left_salts)
        results.append(
            _add_salt(left, [key], dealt=left_salts, copied=right_salts)
            .join(salted_right, [key, _SALT_COLUMN])
            .drop(_SALT_COLUMN)
        )
        if how == "left":
            results.append(
                lookup_join(
                    left, right.select(key).distinct(), key, "anti", left_sketch
                )
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def _plan_tile_grids(
    left: KeySketch, right: KeySketch, key: str
) -> dict[int, list[int]]:
    """Return the left and right band counts, by key hash, for keys whose join output is too large for one task."""
    sketches_by_size = sorted(
        (left, right), key=lambda sketch: estimated_bytes(sketch.rows)
    )
    if any(
        max(sketch.counts(key).values(), default=0) <= _SMALL_ROW_COUNT
        for sketch in sketches_by_size
    ):
        return {}
    grids = {}
    max_tiles = _SALTS_PER_PARTITION * get_shuffle_partitions(left.rows)
    for key_hash, left_count in left.counts(key).items():
        right_count = right.counts(key).get(key_hash, 0)
        num_tiles = min(
            math.ceil(left_count * right_count / _PAIRS_PER_TILE), max_tiles
        )
        if num_tiles > 1 and min(left_count, right_count) > _SMALL_ROW_COUNT:
            left_bands = min(
                math.ceil(math.sqrt(num_tiles * left_count / right_count)), num_tiles
            )
            grids[key_hash] = [left_bands, math.ceil(num_tiles / left_bands)]
    return grids


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, grids: Mapping[int, list[int]]
) -> DataFrame:
    """Perform a fragment-and-replicate join, with one tile for each pair of a key's left and right bands."""
    grid = _key_map_literal(grids, "array<int>")[F.xxhash64(key)]
    tile_keys = [key, "_band0", "_band1"]

    def assign_tiles(rows: DataFrame, side: int) -> DataFrame:
        # Row positions spread even identical rows. Sorting first keeps band assignment stable across task retries.
        band = (F.monotonically_increasing_id() + F.spark_partition_id()) % grid[side]
        banded = rows.sortWithinPartitions(*rows.columns).withColumn(
            f"_band{side}", band.cast("int")
        )
        replicated = banded.withColumn(
            f"_band{1 - side}", F.explode(F.sequence(F.lit(0), grid[1 - side] - 1))
        )
        return replicated.repartition(get_shuffle_partitions(rows), *tile_keys)

    return (
        assign_tiles(left, 0)
        .join(assign_tiles(right, 1), tile_keys)
        .drop(*tile_keys[1:])
    )


def _key_map_literal(values: Mapping[int, object], value_type: str) -> Column:
    """Build a map column keyed by hash, using a single constant rather than one literal per entry."""
    return F.from_json(F.lit(json.dumps(values)), f"map<string,{value_type}>").cast(
        f"map<bigint,{value_type}>"
    )


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    dealt: Mapping[int, int],
    copied: Mapping[int, int],
) -> DataFrame:
    """Assign one salt to rows of `dealt` keys, replicate rows of `copied` keys across all salts, and use 0 otherwise.

    The salt is derived from the input partition ID, which spreads even identical rows and is
    deterministic across task retries. Rows from the same partition stay together, which is
    harmless as long as each of them has few matches.
    """
    key_hash = F.xxhash64(*keys)
    num_salts = _key_map_literal({**dealt, **copied}, "int")[key_hash]
    row_salts = (
        F.when(key_hash.isin(*dealt), F.array(F.spark_partition_id() % num_salts))
        .when(key_hash.isin(*copied), F.sequence(F.lit(0), num_salts - 1))
        .otherwise(F.array(F.lit(0)))
    )
    return rows.withColumn(_SALT_COLUMN, F.explode(row_salts))
