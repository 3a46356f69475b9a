"""Schemas and readers for the source tables, each stored as `<table>.parquet` in one source folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingInputError
from tillhouse.sources.files import HadoopPath

FEED_NAMES = (
    "sales",
    "products",
    "warranty",
    "customers",
    "employees",
    "stores",
    "category",
)

_PRODUCT_COLUMNS = (
    "product_id string, product_name string, category_id string, launch_date string, "
    "price string, spec_key string"
)

# Dates, quantities and prices arrive as unvalidated strings and may be malformed.
SOURCE_SCHEMAS = {
    "feed_sales": (
        "sale_id string, sale_date string, store_id string, product_id string, quantity string, "
        "customer_id bigint, salesperson_id bigint, landed_at timestamp_ntz"
    ),
    "feed_products": _PRODUCT_COLUMNS,
    "feed_warranty": (
        "claim_id string, claim_date string, sale_id string, repair_status string, "
        "landed_at timestamp_ntz"
    ),
    "feed_customers": "customer_id bigint, full_name string, age string, credit_score string",
    "feed_employees": "employee_index bigint, first_name string, last_name string",
    "feed_stores": "store_id string, store_name string, city string, country string",
    "feed_category": "category_id string, category_name string",
    "product_snapshots": f"{_PRODUCT_COLUMNS}, snapshot_ts timestamp_ntz",
    "spec_documents": "doc_id bigint, file_name string, raw_content string",
    "spec_catalogue": "product_name string, raw_content string",
    "spec_responses": (
        "request_key string, route string, http_status int, response_body string, "
        "error_text string"
    ),
    "lake_files": "file_name string, folder string, modified_at timestamp_ntz, file_text string",
}


@dataclass(frozen=True)
class SourceTables:
    """Reader for a source folder. `tables["feed_sales"]` reads a table with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            self._existing_path(table)
        )

    def as_delivered(self, table: str) -> DataFrame:
        """Read a table with the schema stored in its files, for jobs that validate or copy its columns."""
        return self.spark.read.parquet(self._existing_path(table))

    def delivered_feed(self, feed: str) -> DataFrame | HadoopPath | None:
        """Read `feed_<feed>.parquet`, falling back to the path of `<feed>.csv`, or None if neither exists."""
        if self.location(f"feed_{feed}").exists():
            return self.as_delivered(f"feed_{feed}")
        csv_path = HadoopPath(self.spark, self.folder) / f"{feed}.csv"
        return csv_path if csv_path.exists() else None

    def location(self, table: str) -> HadoopPath:
        """Return the expected path of a table."""
        return HadoopPath(self.spark, self.folder) / f"{table}.parquet"

    def _existing_path(self, table: str) -> str:
        location = self.location(table)
        if not location.exists():
            raise MissingInputError(
                f"The source folder {self.folder} has no table {table}"
            )
        return location.path
