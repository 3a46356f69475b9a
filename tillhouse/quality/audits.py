"""Audits of the rows that the warehouse load drops or duplicates. They run on the feeds and need no prior load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment.documents import with_specs
from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import ratio, total
from tillhouse.functions.text import has_content, strip
from tillhouse.operators.joins import lookup_join, anti_join_aggregate
from tillhouse.plans.dimensions import with_document_count
from tillhouse.plans.pricing import (
    get_claimed_sales,
    join_known_stores,
    aggregate_product_totals,
    with_rejection_reason,
)
from tillhouse.plans.staging import build_staged_specs
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.tables import TableStore


def _input_count_columns(date_column: str) -> tuple[Column, Column]:
    return F.count("*").alias("rows"), F.count_if(
        parse_date(F.col(date_column)).isNull()
    ).alias("undated")


def _reconcile_row_counts(table: str, group_counts: DataFrame) -> DataFrame:
    """Aggregate grouped input counts into one audit row. Each input row yields `matches` fact rows (null if none)."""
    row_count = F.col("rows")
    match_count = F.col("matches")
    return group_counts.agg(
        F.lit(table).alias("table_name"),
        total(row_count).alias("rows_read"),
        total(row_count, where=match_count.isNull()).alias("rows_dropped"),
        total(row_count * (match_count - 1)).alias("rows_added"),
        total(row_count * match_count).alias("rows_loaded"),
        total(F.col("undated") * match_count).alias("rows_undated"),
    )


def load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts for both fact tables: rows read - orphans + join fan-out = rows loaded."""
    tables = SourceTables(spark, source)
    stores = tables["feed_stores"].withColumn("in_known_store", F.lit(True))
    products = with_document_count(tables["feed_products"], build_staged_specs(tables))
    sale_counts = (
        lookup_join(tables["feed_sales"], stores, "store_id", "left")
        .groupBy("product_id", "in_known_store")
        .agg(*_input_count_columns("sale_date"))
        .join(products, "product_id", "left")
        .withColumn("matches", F.when(F.col("in_known_store"), F.col("dimension_rows")))
    )
    fact_rows_per_sale = (
        lookup_join(
            join_known_stores(get_claimed_sales(tables), stores), products, "product_id"
        )
        .groupBy("sale_id")
        .agg(F.sum("dimension_rows").alias("matches"))
    )
    claims_per_sale = (
        tables["feed_warranty"]
        .groupBy("sale_id")
        .agg(*_input_count_columns("claim_date"))
    )
    claim_counts = claims_per_sale.join(fact_rows_per_sale, "sale_id", "left")
    return _reconcile_row_counts("fact_sales", sale_counts).unionByName(
        _reconcile_row_counts("fact_warranty", claim_counts)
    )


def orphan_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the sales and claims that a load drops, as full records with a rejection reason, and list them.

    A claim is an orphan if no sale matches its sale id, or if every matching sale is itself dropped.
    """
    tables = SourceTables(spark, source)
    claims = tables["feed_warranty"]
    master_tables = (tables["feed_products"], tables["feed_stores"])
    sales_with_reason = with_rejection_reason(tables["feed_sales"], *master_tables)
    sale_load_status = (
        with_rejection_reason(get_claimed_sales(tables), *master_tables)
        .groupBy("sale_id")
        .agg(F.bool_or(F.isnull("reason")).alias("is_loaded"))
    )
    claim_reason = F.when(F.isnull("is_loaded"), "unknown_sale").when(
        ~F.col("is_loaded"), "sale_dropped"
    )
    claims_with_reason = lookup_join(
        claims, sale_load_status, "sale_id", "left"
    ).select(*claims.columns, claim_reason.alias("reason"))
    is_orphan = F.isnotnull("reason")
    with TableStore.at(spark, output).release() as release:
        quarantined_sales = release.write(
            "quarantine_sales", sales_with_reason.where(is_orphan).drop("unit_price")
        )
        quarantined_claims = release.write(
            "quarantine_warranty", claims_with_reason.where(is_orphan)
        )
    unmatched_id = F.when(
        F.col("reason") == "unknown_product", F.col("product_id")
    ).otherwise(F.col("store_id"))
    return (
        quarantined_sales.select(F.lit("sales"), "sale_id", "reason", unmatched_id)
        .union(
            quarantined_claims.select(
                F.lit("warranty"), "claim_id", "reason", "sale_id"
            )
        )
        .toDF("feed", "record_id", "reason", "bad_id")
    )


def orphan_id_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """List the unknown product and store ids that cause sales to be dropped, with suggested corrections.

    An id gets a suggestion only if it matches exactly one known id, ignoring case and surrounding whitespace.
    """
    tables = SourceTables(spark, source)

    def suggest_ids(column: str, master_table: str) -> DataFrame:
        known_ids = tables[master_table].select(column)
        normalized_id = F.upper(strip(F.col(column))).alias("plain_id")
        suggestions = known_ids.groupBy(normalized_id).agg(
            F.when(F.count("*") == 1, F.min(column)).alias("suggested_id")
        )
        sale_counts = (
            tables["feed_sales"]
            .dropna(subset=column)
            .groupBy(column)
            .agg(F.count("*").alias("sale_rows"))
        )
        return (
            anti_join_aggregate(sale_counts, known_ids, column)
            .select(F.col(column).alias("bad_id"), "sale_rows", normalized_id)
            .join(suggestions, "plain_id", "left")
            .select(
                F.lit(column).alias("column_name"),
                "bad_id",
                "sale_rows",
                "suggested_id",
            )
        )

    return suggest_ids("product_id", "feed_products").unionByName(
        suggest_ids("store_id", "feed_stores")
    )


def classify_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Count the distinct versions and landing times of each duplicate id, and classify it by `kind`.

    A 'copy' has identical rows with one landing time, and 'resent' has identical rows with several.
    A 'corrected' id has versions that can be ordered by landing time, and a 'conflict' has different
    versions with the same landing time.
    """
    duplicate_ids = df.groupBy(id_column).count().where("count > 1").select(id_column)
    version = F.struct(
        *(name for name in df.columns if name not in (id_column, "landed_at"))
    )
    duplicate_kind = (
        F.when(F.col("deliveries") > F.col("landings"), "conflict")
        .when(F.col("versions") > 1, "corrected")
        .when(F.col("landings") > 1, "resent")
        .otherwise("copy")
    )
    return (
        lookup_join(df, duplicate_ids, id_column, "semi")
        .groupBy(
            F.col(id_column).alias("record_id"), version.alias("version"), "landed_at"
        )
        .count()
        .groupBy("record_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("landed_at").alias("landings"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "record_id",
            "row_count",
            "versions",
            "landings",
            duplicate_kind.alias("kind"),
        )
    )


def repeated_id_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the duplicate sale and claim ids in the feeds."""
    tables = SourceTables(spark, source)
    duplicate_sales, duplicate_claims = (
        classify_duplicate_ids(tables[f"feed_{feed}"], id_column).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, id_column in (("sales", "sale_id"), ("warranty", "claim_id"))
    )
    return duplicate_sales.unionByName(duplicate_claims)


def spec_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find products that match multiple spec documents, and the sales rows and revenue added by the join fan-out."""
    tables = SourceTables(spark, source)
    products = tables["feed_products"]
    fanout_products = with_document_count(products, build_staged_specs(tables)).where(
        "documents > 1"
    )
    product_totals = aggregate_product_totals(
        join_known_stores(tables["feed_sales"], tables["feed_stores"]), products
    )
    extra_copies = F.col("documents") - 1
    return fanout_products.join(
        product_totals.select("product_id", "sale_rows", "revenue"),
        "product_id",
        "left",
    ).select(
        "product_id",
        "product_name",
        "documents",
        F.zeroifnull("sale_rows").alias("sale_rows"),
        (F.zeroifnull("sale_rows") * extra_copies).alias("extra_rows"),
        (F.zeroifnull("revenue") * extra_copies).cast("double").alias("extra_amount"),
    )


def spec_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report per category how many products have a spec key, a document and a usable chipset."""
    tables = SourceTables(spark, source)
    documented_products = (
        with_specs(build_staged_specs(tables))
        .groupBy(F.col("csv_product_name").alias("product_name"))
        .agg(F.bool_or(F.isnotnull("spec_chipset")).alias("has_chipset"))
    )
    count_exprs = {
        "products": F.count("*"),
        "with_key": F.count_if(has_content(F.col("spec_key"))),
        "with_document": F.count("has_chipset"),
        "with_chipset": F.count_if("has_chipset"),
    }
    category_counts = (
        lookup_join(
            tables["feed_products"], documented_products, "product_name", "left"
        )
        .groupBy("category_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        tables["feed_category"]
        .join(category_counts, "category_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("coverage", ratio(F.col("with_chipset"), F.col("products")))
    )
