"""Product reports on changes between snapshots, price history and entity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_number
from tillhouse.functions.text import has_content
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore

_TRACKED_COLUMNS = ("product_name", "category_id", "price", "spec_key")


def _product_window() -> WindowSpec:
    """Return a per-product window in snapshot order. At most one row per product and snapshot limits skew."""
    return Window.partitionBy("product_id").orderBy("snapshot_no")


def _with_snapshot_sequence(snapshots_df: DataFrame) -> DataFrame:
    """Add a 1-based `snapshot_no` and the next snapshot's timestamp, `next_ts` (null for the latest)."""
    timestamps_df = add_row_numbers(
        snapshots_df.select("snapshot_ts").distinct(), "snapshot_no", ["snapshot_ts"]
    )
    next_timestamps_df = timestamps_df.select(
        (F.col("snapshot_no") - 1).alias("snapshot_no"),
        F.col("snapshot_ts").alias("next_ts"),
    )
    return lookup_join(
        snapshots_df,
        timestamps_df.join(next_timestamps_df, "snapshot_no", "left"),
        "snapshot_ts",
    )


def product_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the products added, removed or changed in each snapshot relative to the previous one."""
    snapshot_no = F.col("snapshot_no")
    in_previous_snapshot = F.lag(snapshot_no).over(_product_window()) == snapshot_no - 1
    window_cols = {
        "before": F.when(
            in_previous_snapshot,
            F.lag(F.struct(*_TRACKED_COLUMNS)).over(_product_window()),
        ),
        "stays": F.lead(snapshot_no)
        .over(_product_window())
        .eqNullSafe(snapshot_no + 1),
    }
    snapshots_df = _with_snapshot_sequence(
        SourceTables(spark, source)["product_snapshots"]
    ).withColumns(window_cols)

    previous = F.col("before")
    price = F.col("price")
    null_string = F.lit(None).cast("string")
    column_diffs = [
        F.when(~previous[name].eqNullSafe(F.col(name)), name)
        for name in _TRACKED_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *column_diffs)

    def build_change(
        change_type: str,
        ts_column: str,
        old_price: Column,
        new_price: Column,
        columns: Column = null_string,
    ) -> Column:
        return F.struct(
            F.col(ts_column).alias("snapshot_ts"),
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )

    added = F.when(
        previous.isNull() & (snapshot_no > 1),
        build_change("added", "snapshot_ts", null_string, price),
    )
    changed = F.when(
        previous.isNotNull() & (changed_columns != ""),
        build_change(
            "changed", "snapshot_ts", previous["price"], price, changed_columns
        ),
    )
    removed = F.when(
        ~F.col("stays") & F.isnotnull("next_ts"),
        build_change("removed", "next_ts", price, null_string),
    )
    return snapshots_df.select(
        "product_id", F.inline(F.array_compact(F.array(added, changed, removed)))
    )


def product_price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each product's price history as an SCD Type 2 table with validity intervals.

    A version ends when the numeric price changes or the product is missing from a snapshot.
    """
    snapshot_no = F.col("snapshot_no")
    price = F.col("price")
    is_same_version = F.lag(snapshot_no).over(_product_window()).eqNullSafe(
        snapshot_no - 1
    ) & (F.lag(price).over(_product_window()).eqNullSafe(price))
    versions_df = (
        _with_snapshot_sequence(SourceTables(spark, source)["product_snapshots"])
        .withColumn("price", parse_number(price))
        .withColumn("starts_version", ~is_same_version)
        .withColumn(
            "version_no",
            F.count_if("starts_version").over(_product_window()).cast("int"),
        )
        .groupBy("product_id", "version_no", "price")
        .agg(
            F.min("snapshot_ts").alias("valid_from"),
            F.max_by("next_ts", snapshot_no).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
    return cast_decimals_to_double(
        TableStore.at(spark, output).replace("product_price_history", versions_df)
    )


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group products transitively linked by name or spec key, using the smallest product ID as the family ID."""
    products_df = SourceTables(spark, source)["feed_products"]
    linked_df = products_df
    # Link each product to the smallest ID sharing its value: one edge per product instead of all pairs.
    for column, anchor_column in (
        ("product_name", "name_anchor"),
        ("spec_key", "key_anchor"),
    ):
        min_ids_df = (
            products_df.where(has_content(F.col(column)))
            .groupBy(column)
            .agg(
                F.min("product_id").alias(anchor_column), F.count("*").alias("members")
            )
            .where("members > 1")
            .drop("members")
        )
        linked_df = lookup_join(
            linked_df, min_ids_df, column, "left", origin=products_df
        )
    linked_df = materialize(linked_df.select("product_id", "name_anchor", "key_anchor"))
    # Only a product that shares both its name and its spec key with others can connect two groups.
    components_df = connected_components(
        linked_df.select("name_anchor", "key_anchor").dropna()
    )
    members_df = materialize(
        linked_df.withColumn(
            "node", F.coalesce("name_anchor", "key_anchor", "product_id")
        )
        .transform(lookup_join, components_df, "node", "left")
        .select("product_id", F.coalesce("root", "node").alias("family_id"))
    )
    family_sizes_df = members_df.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return lookup_join(members_df, family_sizes_df, "family_id").select(
        *members_df.columns, "family_size"
    )
