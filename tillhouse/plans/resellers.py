"""Reseller consolidation: load the latest files from each reseller folder into three shared tables.

A reseller's sales are priced from its own product list, and its claims match only its own sales.
All folders are processed in the same few joins, with the folder included in each id or name join key.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment.documents import SPEC_COLUMNS, with_product_name, with_specs
from tillhouse.functions.dates import date_key, parse_date
from tillhouse.functions.jsontext import value_json
from tillhouse.functions.numbers import zero_if_null, parse_number, total
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.joins import left_pair_join, lookup_join, pair_join
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.plans.drop_folders import snapshot_latest
from tillhouse.plans.pricing import line_amount, with_numeric_quantity
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources import drops
from tillhouse.sources.drops import FILE_KEY, FEED_HEADERS
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore

# Required id column for each feed; files without it are rejected.
_REQUIRED_ID_COLUMNS = {
    "products": "Product_ID",
    "sales": "sale_id",
    "warranty": "claim_id",
}
_FEEDS = (*_REQUIRED_ID_COLUMNS, "specs")
_SALE_COLUMNS = (
    "folder",
    "sale_id",
    "date_key",
    "product_id",
    "store_id",
    "quantity",
    "unit_price",
    "total_amount",
)


def reseller_consolidation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each reseller's latest files into shared tables and return sales with chipsets and claim counts.

    Writes `reseller_products`, `reseller_sales` and `reseller_warranty` in one release.
    `reseller_rejections` lists missing files, failed files and rejected records, none of which fails
    the load. `reseller_loads` holds the counts of loaded rows and dropped orphans per folder.
    """
    tables = SourceTables(spark, source)
    store = TableStore.at(spark, output)
    latest_snapshots = snapshot_latest(spark, source).where(F.col("feed").isin(*_FEEDS))
    selected_files = materialize(
        latest_snapshots.select("folder", "feed", F.col("by_time").alias("file_name"))
    )
    files = materialize(tables["lake_files"].join(selected_files, list(FILE_KEY)))
    parsed_feeds = dict(
        zip(_FEEDS, map_concurrently(spark, partial(_parse_feed, files), _FEEDS))
    )
    product_records, sale_records, claim_records = (
        drops.filter_valid_records(parsed_feeds[feed]) for feed in _REQUIRED_ID_COLUMNS
    )

    with store.release() as release:
        products = release.write_numbered(
            "reseller_products",
            _join_product_specs(product_records, parsed_feeds["specs"]),
            "product_key",
        )
        sales = release.write_numbered(
            "reseller_sales",
            _sales(sale_records, products, tables["feed_stores"]),
            "sales_key",
        )
        claims = release.write_numbered(
            "reseller_warranty", _claims(claim_records, sales), "warranty_key"
        )
    loads = {
        "reseller_products": (product_records, products),
        "reseller_sales": (sale_records, sales),
        "reseller_warranty": (claim_records, claims),
    }
    run_concurrently(
        spark,
        partial(
            store.report,
            "reseller_rejections",
            _collect_rejections(selected_files, parsed_feeds),
        ),
        partial(store.replace, "reseller_loads", _compute_load_counts(loads)),
    )
    sales_with_chipset = lookup_join(
        sales, products.select("product_key", "spec_chipset"), "product_key"
    )
    sales_with_claim_counts = sales_with_chipset.join(
        claims.groupBy("sales_key").count(), "sales_key", "left"
    )
    claim_rows = F.zeroifnull("count").alias("claim_rows")
    return cast_decimals_to_double(
        sales_with_claim_counts.select(*_SALE_COLUMNS, "spec_chipset", claim_rows)
    )


def _parse_feed(files: DataFrame, feed: str) -> DataFrame:
    feed_files = repartition_small_scan(files.where(F.col("feed") == feed))
    if feed == "specs":
        return materialize(drops.parse_json_files(feed_files))
    return materialize(
        drops.parse_csv_files(
            feed_files,
            {name: name.lower() for name in FEED_HEADERS[feed]},
            _REQUIRED_ID_COLUMNS[feed],
        )
    )


def _select_with_join_key(key_column: str, df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus `link`, a join key that scopes `key_column` to the row's folder."""
    join_key = F.when(
        F.isnotnull(key_column),
        F.concat(F.length("folder"), F.lit(":"), "folder", key_column),
    )
    return df.select(join_key.alias("link"), *columns)


def _join_product_specs(
    product_records: DataFrame, spec_elements: DataFrame
) -> DataFrame:
    documents = spec_elements.dropna(subset="element_no").withColumn(
        "raw_content", value_json(F.col("value"))
    )
    specs = _select_with_join_key(
        "csv_product_name", with_specs(with_product_name(documents)), *SPEC_COLUMNS
    )
    parsed_products = product_records.withColumn("price", parse_number(F.col("price")))
    keyed_products = _select_with_join_key(
        "product_name",
        parsed_products,
        "folder",
        "record_no",
        "product_id",
        "product_name",
        "price",
    )
    return left_pair_join(keyed_products, specs, "link").drop("link")


def _sales(
    sale_records: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    keyed_sales = _select_with_join_key("product_id", sale_records, "*")
    prices = _select_with_join_key(
        "product_id",
        products.withColumn("unit_price", zero_if_null("price")),
        "product_key",
        "unit_price",
    )
    parsed_sales = with_numeric_quantity(keyed_sales).withColumn(
        "date_key", date_key(parse_date(F.col("sale_date")))
    )
    accepted_sales = pair_join(
        lookup_join(parsed_sales, stores, "store_id", "semi", sale_records),
        prices,
        "link",
        keyed_sales,
    )
    return accepted_sales.withColumn("total_amount", line_amount()).select(
        *_SALE_COLUMNS, "product_key", "record_no"
    )


def _claims(claim_records: DataFrame, sales: DataFrame) -> DataFrame:
    parsed_claims = claim_records.withColumn(
        "date_key", date_key(parse_date(F.col("claim_date")))
    )
    keyed_claims = _select_with_join_key(
        "sale_id",
        parsed_claims,
        "folder",
        "claim_id",
        "date_key",
        "sale_id",
        "repair_status",
        "record_no",
    )
    return pair_join(
        keyed_claims, _select_with_join_key("sale_id", sales, "sales_key"), "link"
    ).drop("link")


def _collect_rejections(
    selected_files: DataFrame, parsed_feeds: dict[str, DataFrame]
) -> DataFrame:
    missing_files = selected_files.where("file_name IS NULL").select(
        "folder", F.format_string("no %s file", "feed").alias("problem")
    )
    invalid_spec_files = (
        parsed_feeds["specs"]
        .where("element_no IS NULL")
        .select(*FILE_KEY, F.lit("no JSON array").alias("problem"))
    )
    rejection_dfs = [
        *(drops.rejections(parsed_feeds[feed]) for feed in _REQUIRED_ID_COLUMNS),
        missing_files,
        invalid_spec_files,
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejection_dfs
    )


def _compute_load_counts(loads: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count loaded rows and dropped records per folder and table from each table's (input, output) pair."""
    flagged_dfs = (
        df.select(
            "folder",
            F.lit(table).alias("table_name"),
            "record_no",
            F.lit(loaded_flag).alias("rows"),
        )
        for table, input_and_output in loads.items()
        for loaded_flag, df in enumerate(input_and_output)
    )
    grouped_records = reduce(DataFrame.union, flagged_dfs).groupBy(
        "folder", "table_name", "record_no"
    )
    rows_per_record = grouped_records.agg(F.sum("rows").alias("rows"))
    return rows_per_record.groupBy("folder", "table_name").agg(
        total("rows").alias("rows_loaded"),
        F.count_if(F.col("rows") == 0).alias("rows_dropped"),
    )
