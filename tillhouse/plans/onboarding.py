"""Product onboarding: load a sender's product CSV file into the product dimension in a single job."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment.documents import with_product_name
from tillhouse.enrichment.fetching import refresh_keyed_specs
from tillhouse.enrichment.service import Service, stored_service
from tillhouse.errors import MissingInputError
from tillhouse.operators.columns import cast_decimals_to_double, require_columns
from tillhouse.plans.dimensions import look_up, build_product_dimension
from tillhouse.plans.staging import (
    SPECS_TABLE,
    conform_to_staging_schema,
    report_rejections,
    build_staging_from_source,
    build_staged_feeds,
)
from tillhouse.plans.warehouse import loading, invalidate_dependents
from tillhouse.sources.csvfiles import (
    nullify_missing_values,
    scan_csv,
    drop_overlong_records,
)
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath, materialize
from tillhouse.sources.lake import (
    SnapshotLake,
    read_documents,
    format_snapshot_timestamp,
)
from tillhouse.sources.links import drop_pending_columns
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

_RAW_RECORD_COLUMN = "sender_record"


def run_product_onboarding(
    spark: SparkSession,
    file: str,
    key_header: str,
    source: str,
    lake: str,
    staging: str,
    warehouse: str,
    run_time: datetime | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Land a sender's product file, fetch its specs, stage both and replace the product dimension.

    `key_header` names the file's required spec key column. The `source` folder supplies stored responses
    if no `service` is given, and categories if the warehouse has none. Rejected records and unresolved
    products are reported without failing the job. Returns the dimension rows with their `category_id`,
    their `spec_key`, and all fields of the source record as `sender_record`.
    """
    if not (input_path := HadoopPath(spark, file)).exists():
        raise MissingInputError(f"There is no product file {file}")
    tables = SourceTables(spark, source)
    snapshot_lake = SnapshotLake.at(spark, lake)
    timestamp = format_snapshot_timestamp(run_time)
    staging_store = TableStore.at(spark, staging)
    products = _read_products(
        snapshot_lake.land_csv("products", timestamp, input_path),
        key_header,
        staging_store,
    )

    refresh_keyed_specs(
        products,
        service or stored_service(tables["spec_responses"]),
        snapshot_lake,
        timestamp,
    )
    spec_snapshot = snapshot_lake.newest([f"keyed_specs_{timestamp}."], ".json")
    documents = (
        with_product_name(read_documents(spec_snapshot)) if spec_snapshot else None
    )
    with staging_store.release() as release:
        release.write(
            "stg_products",
            conform_to_staging_schema(
                spark, "stg_products", products.drop(_RAW_RECORD_COLUMN)
            ),
        )
        specs = release.write(
            SPECS_TABLE, conform_to_staging_schema(spark, SPECS_TABLE, documents)
        )
    return _replace_dimension(products, specs, tables, TableStore.at(spark, warehouse))


def _read_products(
    snapshot: HadoopPath, key_header: str, staging: TableStore
) -> DataFrame:
    """Read the snapshot's valid records into the `stg_products` columns, plus a struct of the source record."""
    records = scan_csv(snapshot)
    valid_records = nullify_missing_values(drop_overlong_records(records))
    require_columns(valid_records, key_header)
    report_rejections(records, staging, "stg_products")
    feed_config = build_staged_feeds(key_header=key_header)["products"]
    renamed_df = feed_config.rename(
        valid_records.withColumn(_RAW_RECORD_COLUMN, F.struct("*")), _RAW_RECORD_COLUMN
    )
    missing_columns = [
        name for name in feed_config.columns if name not in renamed_df.columns
    ]
    return materialize(
        renamed_df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
    )


def _replace_dimension(
    products: DataFrame, specs: DataFrame, tables: SourceTables, store: TableStore
) -> DataFrame:
    missing_tables = [] if store.has("dim_category") else ["dim_category"]
    with store.release() as release, loading(
        build_staging_from_source(tables), store, release, missing_tables
    ) as read_table:
        categories = read_table("dim_category")
        dimension_df = build_product_dimension(
            products, specs, categories, carried=["spec_key", _RAW_RECORD_COLUMN]
        )
        written_df = release.write(
            "dim_product", dimension_df.drop("spec_key", _RAW_RECORD_COLUMN)
        )
        log.info("dim_product: %d rows loaded", written_df.count())
        invalidate_dependents(store, release, {"dim_product", *missing_tables})
    return look_up(
        cast_decimals_to_double(drop_pending_columns(dimension_df)),
        categories,
        "category_key",
        "category_id",
    )
