"""Stage specs from the internal catalogue, a single JSON file, via a JSON array file in the lake.

Either file may be too large for a single process, so both are read in parallel (`sources.jsonfiles`).
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment import providers
from tillhouse.enrichment.documents import SPEC_COLUMNS, with_product_name, with_specs
from tillhouse.enrichment.fetching import report_outcomes
from tillhouse.errors import MalformedFileError, MissingInputError
from tillhouse.functions.jsontext import to_indented_json_object, parse_members
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.plans.staging import SPECS_TABLE, STAGED_FEEDS, conform_to_staging_schema
from tillhouse.session import create_small_df
from tillhouse.sources.csvfiles import (
    nullify_missing_values,
    scan_csv,
    drop_overlong_records,
)
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.jsonfiles import read_json_array, read_json_object
from tillhouse.sources.lake import (
    SnapshotLake,
    build_spec_catalogue,
    format_snapshot_timestamp,
)
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

_FEED = "internal_specs"


def run_array_staging(spark: SparkSession, file: str, staging: str) -> DataFrame:
    """Overwrite `stg_specs_raw` with the documents in a JSON array file; `doc_id` is the 1-based array index.

    If the file is not a valid JSON array, the job fails and the existing table is left unchanged.
    """
    documents = with_product_name(
        repartition_small_scan(read_json_array(HadoopPath(spark, file))).toDF(
            "doc_id", "raw_content"
        )
    )
    return TableStore.at(spark, staging).replace(
        SPECS_TABLE, conform_to_staging_schema(spark, SPECS_TABLE, documents)
    )


def run_catalogue_staging(
    spark: SparkSession,
    products: str,
    catalogue: str,
    lake: str,
    staging: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Look up product names in a catalogue file, land the matches as one JSON array, and stage it.

    `products` is read as CSV if it ends in `.csv`, otherwise as Parquet. Unmatched names are reported in the lake's
    `_reports`. If the catalogue is missing or malformed, that error is reported for every name. With no matches,
    no snapshot is landed and the staging table is empty. Returns one summary row per staged document.
    """
    snapshots = SnapshotLake.at(spark, lake)
    product_names = providers.distinct_product_names(
        _read_product_list(HadoopPath(spark, products))
    )
    try:
        entries, failure_reason = read_json_object(HadoopPath(spark, catalogue)), F.col(
            "problem"
        )
    except (MissingInputError, MalformedFileError) as error:
        log.error("%s; no name can be found", error)
        entries, failure_reason = create_small_df(
            spark, [], "item_no bigint, key string, json string"
        ), F.lit(str(error))
    outcomes = providers.resolve_by_name(
        product_names, build_spec_catalogue(entries), name_key="csv_product_name"
    )
    matches = report_outcomes(
        outcomes.withColumn("problem", failure_reason), snapshots, _FEED
    ).where(F.isnotnull("document"))

    element_json = to_indented_json_object(parse_members(F.col("document")))
    if landed_file := snapshots.land_array(
        _FEED,
        format_snapshot_timestamp(run_time),
        matches,
        element_json,
        ["product_name"],
    ):
        staged = run_array_staging(spark, landed_file.path, staging)
    else:
        staged = TableStore.at(spark, staging).replace(
            SPECS_TABLE, conform_to_staging_schema(spark, SPECS_TABLE, None)
        )
    return with_specs(
        staged.withColumn("key_count", F.size(parse_members(F.col("raw_content"))))
    ).select(
        F.col("doc_id").alias("element_no"),
        "csv_product_name",
        "key_count",
        *SPEC_COLUMNS,
        F.lit(entries.count()).cast("bigint").alias("catalogue_entries"),
    )


def _read_product_list(location: HadoopPath) -> DataFrame:
    if not location.exists():
        raise MissingInputError(f"There is no product list {location.path}")
    if location.name.endswith(".csv"):
        return STAGED_FEEDS["products"].rename(
            nullify_missing_values(drop_overlong_records(scan_csv(location)))
        )
    return STAGED_FEEDS["products"].rename(location.spark.read.parquet(location.path))
