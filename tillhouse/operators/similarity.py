"""Exact Jaccard similarity join between two sets of names, without an all-pairs comparison.

Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008): with tokens ordered from rare to
common, two sufficiently similar names must share a token in their prefixes. The prefix length depends
on both token counts, so these are part of the join key. A short name is then matched on its rarest
token alone, and a common token such as a series name generates very few candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.sources.files import materialize

# Token counts within this factor share a band, so a long name has a few candidate bands rather than hundreds.
_BAND_WIDTH = 1.15
_BLOCK_KEY_COLUMNS = ("word", "query_band", "target_band")


def find_best_matches(
    queries: DataFrame, targets: DataFrame, threshold: float, block_side: int = 1000
) -> DataFrame:
    """Return the most similar target for each query, with a Jaccard similarity of at least `threshold`.

    Both inputs need a unique `name` and an array of its distinct `words`. The result has `name`,
    `match` (ties go to the name that sorts first), `similarity`, and the number of `candidates`
    that meet the threshold. Queries without a candidate are omitted.

    Blocks with more than `block_side` names on either side are split across tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(str(threshold))
    names = materialize(_with_shared_words(queries, targets))
    # Names that differ only in tokens absent from the other side score the same, so compare them once.
    groups = materialize(
        names.groupBy("is_query", "size", "shared").agg(
            F.min("name").alias("first_name"), F.count("*").alias("names")
        )
    )
    query_keys = _build_block_keys(
        groups.where("is_query"), min_similarity, "query_band", "target_band"
    )
    target_keys = _build_block_keys(
        groups.where("not is_query"), min_similarity, "target_band", "query_band"
    )
    target = F.struct("size", "shared", "first_name", "names").alias("target")
    candidate_pairs = _join_blocks(
        query_keys.select(*_BLOCK_KEY_COLUMNS, "size", "shared"),
        target_keys.select(*_BLOCK_KEY_COLUMNS, target),
        block_side,
    )

    common_tokens = F.array_intersect("shared", "target.shared")
    overlap = F.size(common_tokens)
    union_size = F.col("size") + F.col("target.size") - overlap
    # A pair can appear in several blocks; deduplicate by keeping the block of its rarest common token.
    matches = candidate_pairs.where(
        (overlap * min_similarity.denominator >= union_size * min_similarity.numerator)
        & (F.get(common_tokens, 0) == F.col("word"))
    )
    sort_key = F.struct(
        (-overlap / union_size).alias("distance"),
        F.col("target.first_name").alias("name"),
    )
    best_matches = matches.groupBy("size", "shared").agg(
        F.min(sort_key).alias("best"), F.sum("target.names").alias("candidates")
    )
    return lookup_join(
        names.where("is_query"), best_matches, ["size", "shared"]
    ).select(
        "name",
        F.col("best.name").alias("match"),
        (-F.col("best.distance")).alias("similarity"),
        "candidates",
    )


def _with_shared_words(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each name's token count (`size`) and its tokens that occur in both inputs (`shared`), rarest first."""
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        targets.withColumn("is_query", F.lit(False))
    )
    with_ids = materialize(
        combined.withColumn("name_id", F.monotonically_increasing_id())
    )
    # Keep the name on its first token only, to avoid shuffling a long name once per token.
    tokens = with_ids.select(
        "name_id", "is_query", "name", F.posexplode("words").alias("position", "word")
    )
    tokens = tokens.withColumn("name", F.when(F.col("position") == 0, F.col("name")))
    pair_count = F.count_if("is_query").cast("double") * F.count_if(~F.col("is_query"))
    vocabulary = (
        tokens.groupBy("word").agg(pair_count.alias("meetings")).where("meetings > 0")
    )
    shared_token = F.when(F.isnotnull("meetings"), F.struct("meetings", "word"))
    return (
        lookup_join(tokens, vocabulary, "word", "left")
        .groupBy("name_id", "is_query")
        .agg(
            F.max("name").alias("name"),
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(shared_token))["word"].alias("shared"),
        )
    )


def _build_block_keys(
    groups: DataFrame, min_similarity: Fraction, band_col: str, candidate_band_col: str
) -> DataFrame:
    """Explode each group into blocking keys, one per candidate size band and prefix token for that band."""
    size = F.col("size")

    def to_band(token_count: Column) -> Column:
        return F.floor(F.log(_BAND_WIDTH, token_count)).cast("int")

    min_size = F.ceil(size * min_similarity.numerator / min_similarity.denominator)
    max_size = F.floor(size * min_similarity.denominator / min_similarity.numerator)
    # The smallest candidate size in a band needs the least overlap, so its prefix covers the whole band.
    candidate_sizes = F.filter(
        F.sequence(min_size, max_size),
        lambda n: (n == min_size) | (to_band(n) != to_band(n - 1)),
    )
    candidate_size = F.col("partner")
    min_overlap = F.ceil(
        (size + candidate_size)
        * min_similarity.numerator
        / (min_similarity.numerator + min_similarity.denominator)
    )
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    return (
        groups.withColumn("partner", F.explode(candidate_sizes))
        .withColumn("word", F.explode(F.slice("shared", 1, prefix_length)))
        .withColumns(
            {band_col: to_band(size), candidate_band_col: to_band(candidate_size)}
        )
    )


def _join_blocks(
    query_keys: DataFrame, target_keys: DataFrame, block_side: int
) -> DataFrame:
    """Join on the blocking keys, splitting each block into tiles of about `block_side` rows per side."""

    def count_splits(keys: DataFrame, split_col: str) -> DataFrame:
        return keys.groupBy(*_BLOCK_KEY_COLUMNS).agg(
            F.ceil(F.count("*") / block_side).alias(split_col)
        )

    grids = materialize(
        count_splits(query_keys, "query_part").join(
            count_splits(target_keys, "target_part"), list(_BLOCK_KEY_COLUMNS)
        )
    )

    def assign_tiles(
        keys: DataFrame, split_col: str, other_split_col: str
    ) -> DataFrame:
        return (
            lookup_join(keys, grids, _BLOCK_KEY_COLUMNS)
            .withColumn(
                split_col, F.pmod(F.xxhash64(*keys.columns), F.col(split_col)) + 1
            )
            .withColumn(
                other_split_col, F.explode(F.sequence(F.lit(1), other_split_col))
            )
        )

    tile_keys = [*_BLOCK_KEY_COLUMNS, "query_part", "target_part"]
    # A small input can produce many pairs, so the partition count must not depend on input size.
    tiled_queries = assign_tiles(query_keys, "query_part", "target_part").repartition(
        get_shuffle_partitions(grids), *tile_keys
    )
    return tiled_queries.join(
        assign_tiles(target_keys, "target_part", "query_part"), tile_keys
    )
