"""Jobs that select, validate and parse the files in reseller drop folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csvtext import split_raw_cells
from tillhouse.functions.jsontext import parse_members, text_if_kind, value_json
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.operators.versions import latest_row
from tillhouse.sources import drops
from tillhouse.sources.drops import FILE_KEY, FEED_HEADERS, is_feed_file
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.lake import SPEC_FEEDS
from tillhouse.sources.tables import TableStore


def run_drop_scan(spark: SparkSession, folders: str) -> DataFrame:
    """Scan the drop folders under a path and return the `lake_files` table used by this module's other jobs."""
    return drops.scan_drop_folders(HadoopPath(spark, folders))


def snapshot_latest(spark: SparkSession, source: str) -> DataFrame:
    """Find the latest file per folder and feed, by name and by modification time; the two can differ."""
    feed_filters = {feed: [is_feed_file(feed, ".csv")] for feed in FEED_HEADERS}
    feed_filters["specs"] = [is_feed_file(feed, ".json") for feed in SPEC_FEEDS]
    return drops.select_latest_files(
        SourceTables(spark, source)["lake_files"], feed_filters
    )


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate each CSV file against its feed's expected header and count its ragged records.

    A file is valid if it has all expected columns and no record has more fields than the header.
    """
    feed = F.coalesce(
        *(F.when(is_feed_file(name, ".csv"), name) for name in FEED_HEADERS)
    )
    files = (
        SourceTables(spark, source)["lake_files"]
        .withColumn("feed", feed)
        .dropna(subset="feed")
    )
    expected_columns = F.coalesce(
        *(
            F.when(F.col("feed") == name, F.lit(list(columns)))
            for name, columns in FEED_HEADERS.items()
        )
    )
    header = F.col("header")
    missing_columns = F.array_except(expected_columns, header)
    field_count_diffs = F.transform(
        "records", lambda record: F.size(split_raw_cells(record)) - F.size(header)
    )
    long_record_count = F.size(F.filter("surplus", lambda diff: diff > 0))
    return with_computed_once(
        drops.split_csv_files(repartition_small_scan(files)),
        "surplus",
        field_count_diffs,
    ).select(
        *FILE_KEY,
        "feed",
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(
            F.filter(header, lambda name: ~F.array_contains(expected_columns, name))
        ).alias("extra_columns"),
        F.size("surplus").alias("records"),
        F.size(F.filter("surplus", lambda diff: diff < 0)).alias("short_records"),
        long_record_count.alias("long_records"),
        ((F.size(missing_columns) == 0) & (long_record_count == 0)).alias("is_valid"),
    )


def csv_scan(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Return the valid records of all product files that have a spec key column, and report rejections."""
    files = SourceTables(spark, source)["lake_files"].where(
        is_feed_file("products", ".csv")
    )
    column_mapping = {name: name.lower() for name in FEED_HEADERS["products"]}
    parsed_df = materialize(
        drops.parse_csv_files(
            repartition_small_scan(files), column_mapping, required="spec_key"
        )
    )
    TableStore.at(spark, output).report(
        "product_file_rejections", drops.rejections(parsed_df)
    )
    return drops.filter_valid_records(parsed_df)


def stage_latest_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite `stg_reseller_sales` with the records of each folder's most recently modified sales file.

    Every file is a full snapshot, so there is no fallback to an older one, even if the latest is rejected.
    """
    files = SourceTables(spark, source)["lake_files"].where(
        is_feed_file("sales", ".csv")
    )
    latest_files = drops.attach_file_text(
        latest_row(files, ["folder"], ["modified_at", "file_name"]), files
    )
    column_mapping = {
        name: name
        for name in ("sale_id", "product_id", "store_id", "quantity", "sale_date")
    }
    parsed_df = materialize(
        drops.parse_csv_files(latest_files, column_mapping, required="sale_id")
    )
    store = TableStore.at(spark, output)
    store.report("sales_file_rejections", drops.rejections(parsed_df))
    return store.replace(
        "stg_reseller_sales", drops.filter_valid_records(parsed_df).drop("record_no")
    )


def json_array_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode JSON array files into one row per element of any type, and report other JSON files as rejected."""
    files = SourceTables(spark, source)["lake_files"].where(
        F.col("file_name").endswith(".json")
    )
    parsed_df = materialize(drops.parse_json_files(repartition_small_scan(files)))
    is_rejected = F.isnull("element_no")
    TableStore.at(spark, output).report(
        "json_file_rejections", parsed_df.where(is_rejected).select(*FILE_KEY)
    )
    value = F.col("value")
    document = F.col("document")
    valid_df = parsed_df.where(~is_rejected)
    return with_computed_once(
        valid_df, "document", parse_members(text_if_kind(value, "object"))
    ).select(
        *FILE_KEY,
        "element_no",
        value["kind"].alias("kind"),
        F.array_size(F.map_keys(document)).alias("key_count"),
        document["model"]["text"].alias("model"),
        value_json(value).alias("raw_content"),
    )
