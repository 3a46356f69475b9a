"""Full warehouse load: six dimensions, then the sales fact, then the warranty fact.

Each load is committed as a single release, so readers never see new facts with old dimensions.
A single-table job looks up keys in the stored tables and loads only the missing dependencies.
Reloading a table regenerates its surrogate keys, so the same release invalidates every table
that references the old keys.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import NO_DATE_KEY
from tillhouse.functions.numbers import total
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.joins import KeySketch, lookup_join, anti_join_aggregate
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.plans import dimensions, facts
from tillhouse.plans.dimensions import look_up
from tillhouse.plans.sales_months import SALES_MONTHS, write_by_month
from tillhouse.plans.staging import (
    DEFAULT_JOB_TITLE,
    DEFAULT_STORE_ID,
    SPECS_TABLE,
    STAGED_FEEDS,
    StagedFeed,
    StagingReader,
    build_staging_from_source,
    build_staged_feeds,
)
from tillhouse.session import map_concurrently, side_by_side, create_small_df
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.links import arrivals_table
from tillhouse.sources.tables import Release, TableStore

log = logging.getLogger(__name__)

# Each table's surrogate key, in load order. A column of the same name in another table is a foreign key to it.
SURROGATE_KEYS = {
    "dim_category": "category_key",
    "dim_store": "store_key",
    "dim_customer": "customer_key",
    "dim_employee": "employee_key",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "fact_sales": "sales_key",
    "fact_warranty": "warranty_key",
}

# The lookup tables used to resolve each table's foreign keys. Date keys are computed, not looked up.
_LOOKUP_TABLES = {
    "dim_employee": ("dim_store",),
    "dim_product": ("dim_category",),
    "fact_sales": ("dim_product", "dim_store", "dim_customer", "dim_employee"),
    "fact_warranty": ("fact_sales",),
}

# Auxiliary tables maintained by incremental loads. Reloading the fact tables invalidates them.
WAITING_SALES = "sales_by_awaited_member"
LOAD_HISTORY = "load_history"
SALES_BY_ID = "sales_by_id"
CLAIMS_BY_SALE = "claims_by_sale"
OPEN_LINKS = "open_links"
_FACT_AUXILIARY_TABLES = (WAITING_SALES, LOAD_HISTORY, SALES_BY_ID, CLAIMS_BY_SALE)
_TABLE_DEPENDENCIES = {
    **_LOOKUP_TABLES,
    **dict.fromkeys(_FACT_AUXILIARY_TABLES, ("fact_warranty",)),
    **dict.fromkeys((SALES_MONTHS, OPEN_LINKS), ("fact_sales",)),
    **{arrivals_table(key): (table,) for table, key in SURROGATE_KEYS.items()},
}


def _resolve_tables_to_load(requested: Collection[str], store: TableStore) -> set[str]:
    """Return the requested tables plus any required lookups that are missing or that this load would make stale."""
    stale = _find_downstream_tables(requested)
    lookups = {
        lookup for table in requested for lookup in _LOOKUP_TABLES.get(table, ())
    } - set(requested)
    required = {
        lookup for lookup in lookups if lookup in stale or not store.has(lookup)
    }
    return (
        _resolve_tables_to_load({*requested, *required}, store)
        if required
        else set(requested)
    )


def _find_downstream_tables(tables: Collection[str]) -> set[str]:
    dependents = {
        table
        for table, upstream in _TABLE_DEPENDENCIES.items()
        if set(upstream) & set(tables)
    }
    return (
        dependents | _find_downstream_tables(dependents) if dependents else dependents
    )


def load_warehouse(
    staged: StagingReader,
    store: TableStore,
    tables: Collection[str] = tuple(SURROGATE_KEYS),
    strict_dates: bool = False,
    party_seed: int | None = None,
    by_month: bool = False,
    product_rows: DataFrame | None = None,
) -> DataFrame:
    """Overwrite `tables`, invalidate their dependents, and report the rows loaded and orphans dropped.

    With `strict_dates`, an unparseable non-null date fails the load. With `party_seed`, each sale's
    customer and employee are randomly assigned instead of read from the feed. `by_month` partitions
    sales by month, which adds one shuffle but lets reports read only the months they need. Stored
    `product_rows`, already enriched with specs, replace the staged products and spec documents.
    """

    def collect_load_metrics(table: str) -> tuple[str, int, int]:
        row_count = get_table(table).count()
        orphan_count = _count_orphans(table, staged, get_table)
        log.info(
            "%s: %d rows loaded, %d orphans dropped", table, row_count, orphan_count
        )
        return table, row_count, orphan_count

    spark = store.root.spark
    to_load = _resolve_tables_to_load(tables, store)
    with store.release() as release:
        with loading(
            staged,
            store,
            release,
            to_load,
            strict_dates,
            party_seed,
            by_month,
            product_rows,
        ) as get_table:
            report = map_concurrently(
                spark,
                collect_load_metrics,
                [table for table in SURROGATE_KEYS if table in to_load],
            )
        invalidate_dependents(store, release, to_load)
    return create_small_df(
        spark, report, "table_name string, rows_loaded bigint, rows_dropped bigint"
    )


def invalidate_dependents(
    store: TableStore, release: Release, reloaded_tables: Collection[str]
) -> None:
    """Invalidate downstream tables that still reference the old surrogate keys of the reloaded tables."""
    for table in filter(
        store.has,
        _find_downstream_tables(reloaded_tables) - set(release.folder.names()),
    ):
        log.warning(
            "%s holds keys that have changed; it is withdrawn until it is loaded again",
            table,
        )
        release.withdraw(
            table,
            f"its keys date from before the reload of {', '.join(sorted(reloaded_tables))}",
        )


@contextmanager
def loading(
    staged: StagingReader,
    store: TableStore,
    release: Release,
    tables: Collection[str],
    strict_dates: bool = False,
    party_seed: int | None = None,
    by_month: bool = False,
    product_rows: DataFrame | None = None,
) -> Iterator[Callable[[str], DataFrame]]:
    """Write `tables` to a release in the background, yielding a getter that blocks until a table is ready.

    All loads start concurrently, and each waits only for its own lookup tables.
    """
    builders = {
        "dim_category": lambda: dimensions.add_surrogate_key(
            staged("stg_category"), "category_key"
        ),
        "dim_store": lambda: dimensions.add_surrogate_key(
            staged("stg_stores"), "store_key"
        ),
        "dim_customer": lambda: dimensions.add_surrogate_key(
            staged("stg_customers"), "customer_key"
        ),
        "dim_employee": lambda stores: dimensions.build_employee_dimension(
            staged("stg_employees"), stores
        ),
        "dim_date": lambda: dimensions.build_date_dimension(
            staged("stg_sales"), staged("stg_warranty"), strict_dates
        ),
        "dim_product": lambda categories: dimensions.build_product_dimension(
            staged("stg_products"), staged(SPECS_TABLE), categories
        ),
        "fact_sales": lambda *lookups: facts.build_sales_fact(
            repartition_small_scan(staged("stg_sales")),
            *lookups,
            strict_dates,
            party_seed,
        ),
        "fact_warranty": lambda sales: facts.build_warranty_fact(
            facts.with_claim_date_key(staged("stg_warranty"), strict_dates), sales
        ),
    }
    if product_rows is not None:
        builders["dim_product"] = partial(dimensions.keyed_products, product_rows)
    futures: dict[str, Future] = {}

    def get_table(table: str) -> DataFrame:
        return futures[table].result() if table in tables else store.read(table)

    def load_table(table: str) -> DataFrame:
        df = builders[table](*map(get_table, _LOOKUP_TABLES.get(table, ())))
        if by_month and table == "fact_sales":
            return write_by_month(release, df)
        has_key = SURROGATE_KEYS[table] in df.columns
        return (
            release.write(table, df)
            if has_key
            else release.write_numbered(table, df, SURROGATE_KEYS[table])
        )

    with side_by_side(store.root.spark, len(tables)) as submit:
        for table in SURROGATE_KEYS:
            if table in tables:
                futures[table] = submit(load_table, table)
        yield get_table
    for table in tables:
        get_table(table)


def _count_orphans(
    table: str, staged: StagingReader, get_table: Callable[[str], DataFrame]
) -> int:
    """Count the staged rows that produced no fact row, using the fact's keys to avoid rejoining the feed.

    Every lookup row for an id was joined to all accepted rows with that id, so the count for any one
    lookup row equals the number of accepted rows, regardless of join fan-out.
    """
    if table == "fact_sales":
        key_counts = (
            get_table(table)
            .groupBy("product_key")
            .count()
            .join(get_table("dim_product"), "product_key")
        )
        feed = "stg_sales"
        by_id = key_counts.groupBy("product_id")
    elif table == "fact_warranty":
        feed = "stg_warranty"
        by_id = (
            get_table(table).groupBy("sale_id", "sales_key").count().groupBy("sale_id")
        )
    else:
        return 0
    return (
        staged(feed).count()
        - by_id.agg(F.max("count").alias("accepted")).agg(total("accepted")).first()[0]
    )


def _find_foreign_key_violations(
    stored_tables: Mapping[str, DataFrame], table: str
) -> dict[str, DataFrame]:
    """Return, for each foreign key of a table, the distinct values missing from the referenced table."""
    violations = {}
    for referenced_table, foreign_key in SURROGATE_KEYS.items():
        if referenced_table != table and foreign_key in stored_tables[table].columns:
            key_values = stored_tables[table].select(foreign_key).dropna().distinct()
            if referenced_table == "dim_date":
                key_values = key_values.where(F.col(foreign_key) != NO_DATE_KEY)
            violations[foreign_key] = anti_join_aggregate(
                key_values, stored_tables[referenced_table], foreign_key
            )
    return violations


def summarize_warehouse(store: TableStore) -> DataFrame:
    """Report each stored table's row count, key range, foreign key violations and total amount.

    Referential integrity is checked on distinct key values. A fact is joined only to the values that fail.
    """
    spark = store.root.spark
    stored_tables = dict(
        zip(SURROGATE_KEYS, map_concurrently(spark, store.read, SURROGATE_KEYS))
    )

    def summarize_table(table: str) -> DataFrame:
        df = stored_tables[table]
        key = SURROGATE_KEYS[table]
        has_dangling_key = F.lit(False)
        violations = _find_foreign_key_violations(stored_tables, table)
        valid_flags = map_concurrently(spark, DataFrame.isEmpty, violations.values())
        for (foreign_key, missing_keys), is_valid in zip(
            violations.items(), valid_flags
        ):
            if not is_valid:
                flagged_keys = missing_keys.select(
                    foreign_key, F.lit(True).alias(f"broken_{foreign_key}")
                )
                df = lookup_join(
                    df, flagged_keys, foreign_key, "left", origin=stored_tables[table]
                )
                has_dangling_key |= F.isnotnull(f"broken_{foreign_key}")
        has_amounts = "total_amount" in df.columns
        # Keys are dense, so bitmaps give an exact count with far less shuffle than a distinct count.
        bucket_stats = df.groupBy(F.bitmap_bucket_number(key)).agg(
            F.count("*").alias("rows"),
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias(
                "keys"
            ),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
            F.count_if(has_dangling_key).alias("dangling"),
            F.sum("total_amount" if has_amounts else F.lit(0)).alias("amount"),
        )
        return bucket_stats.agg(
            F.lit(table).alias("table_name"),
            total("rows").alias("row_count"),
            total("keys").alias("distinct_keys"),
            F.min("first").cast("bigint").alias("min_key"),
            F.max("last").cast("bigint").alias("max_key"),
            total("dangling").alias("dangling_rows"),
            F.when(F.lit(has_amounts), total("amount"))
            .cast("double")
            .alias("total_amount"),
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, summarize_table, SURROGATE_KEYS)
    )


def run_warehouse(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    strict_dates: bool = False,
    party_seed: int | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Rebuild all eight warehouse tables from the stored staging tables."""
    staged = TableStore.at(spark, staging).read
    store = TableStore.at(spark, warehouse)
    return load_warehouse(
        staged,
        store,
        strict_dates=strict_dates,
        party_seed=party_seed,
        by_month=by_month,
    )


def run_warehouse_query(
    spark: SparkSession, warehouse: str, statement: str
) -> DataFrame:
    """Register the current warehouse tables as temp views of the same name and run a Spark SQL query."""
    store = TableStore.at(spark, warehouse)
    for table in SURROGATE_KEYS:
        if store.has(table):
            store.read(table).createOrReplaceTempView(table)
        else:
            spark.catalog.dropTempView(table)
    return spark.sql(statement)


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Run a full refresh directly from the source tables and return a summary of the stored warehouse."""
    store = TableStore.at(spark, output)
    load_warehouse(
        build_staging_from_source(SourceTables(spark, source)),
        store,
        strict_dates=strict_dates,
    )
    return summarize_warehouse(store)


def _reload_table(
    spark: SparkSession,
    source: str,
    output: str | None,
    table: str,
    feeds: Mapping[str, StagedFeed] = STAGED_FEEDS,
    party_seed: int | None = None,
) -> TableStore:
    store = TableStore.at(spark, output)
    staged = build_staging_from_source(SourceTables(spark, source), feeds)
    load_warehouse(staged, store, [table], party_seed=party_seed)
    return store


def dim_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the category dimension."""
    return _reload_table(spark, source, output, "dim_category").read("dim_category")


def dim_store(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Reload the store dimension."""
    return _reload_table(spark, source, output, "dim_store").read("dim_store")


def dim_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the customer dimension. Ages and credit scores are kept as raw strings."""
    return _reload_table(spark, source, output, "dim_customer").read("dim_customer")


def dim_employee(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    job_title: str = DEFAULT_JOB_TITLE,
    store_id: str = DEFAULT_STORE_ID,
) -> DataFrame:
    """Reload the employee dimension and return it with each employee's store id."""
    store = _reload_table(
        spark, source, output, "dim_employee", build_staged_feeds(job_title, store_id)
    )
    return look_up(
        store.read("dim_employee"), store.read("dim_store"), "store_key", "store_id"
    )


def dim_date(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Reload the date dimension from the distinct sale and claim dates."""
    return _reload_table(spark, source, output, "dim_date").read("dim_date")


def dim_product(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the product dimension and return it with each product's category id."""
    store = _reload_table(spark, source, output, "dim_product")
    products = cast_decimals_to_double(store.read("dim_product"))
    return look_up(products, store.read("dim_category"), "category_key", "category_id")


def _read_sales_with_natural_keys(store: TableStore) -> DataFrame:
    sales = store.read("fact_sales")
    key_sketch = KeySketch(
        sales, "product_key", "store_key", "customer_key", "employee_key"
    )
    return (
        cast_decimals_to_double(sales)
        .transform(
            look_up,
            store.read("dim_product"),
            "product_key",
            "product_id",
            origin=key_sketch,
        )
        .transform(
            look_up, store.read("dim_store"), "store_key", "store_id", origin=key_sketch
        )
        .transform(
            look_up,
            store.read("dim_customer"),
            "customer_key",
            "customer_id",
            origin=key_sketch,
        )
        .transform(
            look_up,
            store.read("dim_employee"),
            "employee_key",
            "salesperson_id",
            origin=key_sketch,
        )
    )


def fact_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the sales fact and return it with the natural keys of its dimensions."""
    return _read_sales_with_natural_keys(
        _reload_table(spark, source, output, "fact_sales")
    )


def fact_sales_drawn_parties(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Reload the sales fact with a randomly assigned customer and employee per sale, for feeds that lack both."""
    return _read_sales_with_natural_keys(
        _reload_table(spark, source, output, "fact_sales", party_seed=seed)
    )


def fact_warranty(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the warranty fact, joining each claim to its loaded sale and dropping orphans."""
    return _reload_table(spark, source, output, "fact_warranty").read("fact_warranty")
