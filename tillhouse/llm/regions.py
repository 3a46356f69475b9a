"""Exact similarity self-join within regions of any size, recursively partitioning oversized regions around pivots.

A region's members are rows of `region`, `node`, `n_shingles`, `copies`, `mask` and `shingles`.
When pivots can no longer split a region, as in a dense cluster of near-duplicates, it has a core whose
members need no pairwise comparison. If links are counted, the core is the members within half the link
distance of the centre, which are all linked by the triangle inequality. If only connected components are
needed, the core is larger: it starts as all members linked to one hub, and expands in rounds as some of
them become hubs. The remaining members, the rim, are compared with all members in tiles of bounded size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pivots import (
    PIVOT_CANDIDATES,
    MAX_SPLIT_PAIR_RATIO,
    cluster_members,
    assign_member_cells,
)
from tillhouse.llm.shingles import Threshold
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.files import ScratchSpace

MEMBER_COLUMNS = ("region", "node", "n_shingles", "copies", "mask", "shingles")

# A member with more shingles than this counts proportionally more towards a task's load.
_SHINGLES_PER_MEMBER = 2048
# Each level uses one bit of the mask; tiles use two more, and the rest are reserved for the tasks.
_MAX_LEVELS = 40
_HUB_ROUNDS, _HUBS_PER_ROUND = 16, 16
_ASSIGNMENT_SCHEMA = (
    "region bigint, node bigint, n_shingles bigint, copies bigint, mask bigint, shingles array<bigint>, "
    "home bigint, cells array<bigint>"
)


def cluster_regions(
    members: DataFrame,
    threshold: Threshold,
    task_members: int,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the links within each region of a materialized table, as rows of `node`, a connected `root` and `linked`.

    A node may have several rows. With `count_links`, their `linked` values sum to the total copies
    of all nodes linked to it; otherwise only `root` is meaningful.
    """
    leaf_dfs, core_link_dfs = [], []
    for level in range(_MAX_LEVELS + 1):
        small_df, large_df = split_by_region_size(members, task_members, scratch)
        leaf_dfs.append(small_df)
        if large_df is None:
            break
        placed = scratch.store(_assign_cells(large_df, threshold, level))
        splittable_regions = scratch.store(
            _select_effective_splits(placed).where(F.lit(level < _MAX_LEVELS))
        )
        dense_df = lookup_join(placed, splittable_regions, "region", "anti")
        marked = (
            _mark_core_by_centre(dense_df, threshold)
            if count_links
            else _mark_core_by_hubs(dense_df, threshold, scratch)
        )
        tiles, core_links = _tile(marked, task_members, level, scratch)
        leaf_dfs.append(tiles)
        core_link_dfs.append(core_links)
        if splittable_regions.isEmpty():
            break
        members = scratch.store(
            _cells(lookup_join(placed, splittable_regions, "region", "semi"), level)
        )

    # Regions are more skewed in compute cost than in bytes, so small partitions must not be coalesced.
    repartitioned_df = reduce(DataFrame.unionByName, leaf_dfs).repartition(
        get_shuffle_partitions(members), "region"
    )
    leaf_links = repartitioned_df.groupBy("region").applyInArrow(
        lambda region: cluster_members(threshold, region),
        "node bigint, root bigint, linked bigint",
    )
    return scratch.store(reduce(DataFrame.unionByName, core_link_dfs, leaf_links))


def split_by_region_size(
    members: DataFrame, task_members: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of regions that fit in one task, and those of oversized regions (None if there are none).

    The latter include their region's `n_members`, minimum set size (`least_size`) and required number of `slices`.
    """
    n_slices = F.least(F.ceil(F.sum(_member_weight()) / task_members), F.count("*"))
    region_stats = members.groupBy("region").agg(
        F.count("*").alias("n_members"),
        F.min("n_shingles").alias("least_size"),
        n_slices.alias("slices"),
    )
    large_regions = scratch.store(region_stats.where("slices > 1 AND n_members > 2"))
    if large_regions.isEmpty():
        return members.select(*MEMBER_COLUMNS), None
    return lookup_join(members, large_regions, "region", "anti").select(
        *MEMBER_COLUMNS
    ), lookup_join(members, large_regions, "region")


def _member_weight() -> Column:
    return F.greatest(F.size("shingles") / _SHINGLES_PER_MEMBER, F.lit(1.0))


def _assign_cells(large_df: DataFrame, threshold: Threshold, level: int) -> DataFrame:
    """Hash-partition each region into slices, replicate its pivot candidates to each, and assign members to cells."""
    node_hash = F.xxhash64(F.lit(level), "node")
    sampled_df = top_n_per_group(
        large_df.withColumn("draw", node_hash),
        ["region"],
        ["draw", "node"],
        PIVOT_CANDIDATES,
    )
    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    candidates = sampled_df.select(
        *MEMBER_COLUMNS, all_slices.alias("slice"), F.col("place").alias("candidate")
    )
    sliced_df = large_df.select(
        *MEMBER_COLUMNS, F.pmod(node_hash, "slices").alias("slice")
    )
    return (
        sliced_df.unionByName(candidates, allowMissingColumns=True)
        .groupBy("region", "slice")
        .applyInArrow(
            lambda members: assign_member_cells(threshold, members), _ASSIGNMENT_SCHEMA
        )
    )


def _select_effective_splits(placed: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells substantially reduces the pair count, replicas included."""
    by_cell = placed.select("region", "home", F.explode("cells").alias("cell")).groupBy(
        "region", "cell"
    )
    cell_sizes = by_cell.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("home") == F.col("cell")).alias("at_home"),
    )
    pair_ratio = F.sum(F.pow("n", 2)) / F.pow(F.sum("at_home"), 2)
    return (
        cell_sizes.groupBy("region")
        .agg(pair_ratio.alias("share"))
        .where(F.col("share") <= MAX_SPLIT_PAIR_RATIO)
        .select("region")
    )


def _cells(placed: DataFrame, level: int) -> DataFrame:
    """Explode cells into the next level's regions, flagging replicas (members outside their home cell) in `mask`."""
    replica_bit = F.when(F.col("cell") != F.col("home"), 1 << level).otherwise(0)
    cell_columns = {
        "region": F.xxhash64("region", "cell"),
        "mask": F.col("mask") + replica_bit,
    }
    return (
        placed.withColumn("cell", F.explode("cells"))
        .withColumns(cell_columns)
        .select(*MEMBER_COLUMNS)
    )


def _mark_core_by_centre(centred_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Flag as `in_core` the non-replica members close enough to the centre that any two of them are linked."""
    near_centre = threshold.allows(
        F.size("shingles").cast("bigint"), F.col("n_shingles")
    )
    return centred_df.withColumn("in_core", near_centre & (F.col("mask") == 0))


def _mark_core_by_hubs(
    centred_df: DataFrame, threshold: Threshold, scratch: ScratchSpace
) -> DataFrame:
    """Flag as `in_core` the members reachable through hubs from the member nearest to their region's centre.

    Each round samples its hubs from the members added in the previous one; expansion stops when none are added.
    Unreached members are compared in tiles, so the number of rounds affects only the cost, never the result.
    """
    hub_struct = F.struct("n_shingles", "shingles")
    is_new = F.col("is_new")
    in_core = F.col("in_core")

    def is_linked_to(hub: Column) -> Column:
        intersection_size = F.size(F.array_intersect("shingles", hub["shingles"])).cast(
            "bigint"
        )
        symmetric_diff_size = (
            F.size("shingles") + F.size(hub["shingles"]) - 2 * intersection_size
        )
        return threshold.allows(
            symmetric_diff_size, F.col("n_shingles") + hub["n_shingles"]
        )

    centre_distance = F.struct(F.size("shingles") / F.col("n_shingles"), "node")
    hubs = centred_df.groupBy("region").agg(
        F.array(F.min_by(hub_struct, centre_distance)).alias("hubs")
    )
    marked = centred_df.withColumn("in_core", F.lit(False))
    for _ in range(_HUB_ROUNDS):
        newly_reached = ~in_core & F.isnotnull("hubs") & F.exists("hubs", is_linked_to)
        joined_df = lookup_join(
            marked, scratch.store(hubs), "region", "left"
        ).withColumn("is_new", newly_reached)
        previous_df = marked
        marked = scratch.store(
            joined_df.select(
                *MEMBER_COLUMNS, is_new, (in_core | is_new).alias("in_core")
            )
        )
        scratch.discard(previous_df)
        active_regions = (
            marked.groupBy("region")
            .agg((F.max(is_new) & ~F.min(in_core)).alias("may_grow"))
            .where("may_grow")
        )
        if active_regions.isEmpty():
            break
        sampled_df = top_n_per_group(
            marked.where(is_new),
            ["region"],
            [F.xxhash64("node"), "node"],
            _HUBS_PER_ROUND,
        )
        hubs = sampled_df.groupBy("region").agg(
            F.collect_list(hub_struct).alias("hubs")
        )
    return marked.drop("is_new")


def _tile(
    marked: DataFrame, task_members: int, level: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return tiles that cover all pairs in each region except those within its core, and the links of the cores."""
    in_core = F.col("in_core")
    rim_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(
                2
                * F.sum(F.when(condition, _member_weight()).otherwise(0))
                / task_members
            ),
            F.count_if(condition),
        )

    region_stats = marked.groupBy("region").agg(
        count_blocks(~in_core).alias("rim_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        F.min(F.when(in_core, F.col("node"))).alias("root"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    with_stats_df = lookup_join(marked, scratch.store(region_stats), "region")
    core_links = with_stats_df.where(in_core).select(
        "node", "root", (F.col("core_copies") - F.col("copies")).alias("linked")
    )

    node_hash = F.xxhash64("node")
    block = F.col("block")
    other_block = F.col("other")
    side_bit = (
        F.when(block < other_block, 1 << level)
        .when(block > other_block, 2 << level)
        .otherwise(0)
    )
    tile_id = F.xxhash64(
        "region", F.least(block, other_block), F.greatest(block, other_block)
    )
    assigned_block = F.when(
        in_core, rim_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, rim_blocks))
    n_blocks_to_compare = F.when(in_core, rim_blocks).otherwise(
        rim_blocks + core_blocks
    )
    tiles = (
        with_stats_df.where(rim_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1)))
        .withColumns({"region": tile_id, "mask": F.col("mask") + side_bit})
    )
    return tiles.select(*MEMBER_COLUMNS), core_links
