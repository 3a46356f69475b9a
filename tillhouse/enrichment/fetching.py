"""Jobs that resolve products to spec documents and land them in the lake as a JSON snapshot.

Each job also writes every product's outcome to the lake's `_reports` store and logs failure counts
by reason. A failure for one product does not affect the others.
"""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment import providers
from tillhouse.enrichment.documents import NAME_KEYS
from tillhouse.enrichment.service import Service, stored_service, scope_to_run
from tillhouse.functions.jsontext import parse_members, with_tags
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.lake import (
    CASCADE_MARKER,
    SnapshotLake,
    read_spec_catalogue,
    format_snapshot_timestamp,
)
from tillhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

_SEARCH_COLUMNS = (
    "product_name",
    "search_term",
    "detail_key",
    "is_fallback",
    "model",
    "key_count",
    "document",
)


def land_outcomes(
    outcomes: DataFrame, lake: SnapshotLake, feed: str, snapshot_ts: str
) -> DataFrame:
    """Store and report a provider's outcomes, land its documents, and return the rows that have a document."""
    return _store_and_land(outcomes, lake, feed, snapshot_ts).where(
        F.isnotnull("document")
    )


def refresh_keyed_specs(
    products: DataFrame, service: Service, lake: SnapshotLake, snapshot_ts: str
) -> DataFrame:
    """Fetch specs by key for one run, land its `keyed_specs` snapshot and return every product's outcome.

    Responses from other runs are not reused, so failures do not carry over to the next run.
    """
    return _store_and_land(
        providers.resolve_by_key(products, scope_to_run(service, snapshot_ts)),
        lake,
        "keyed_specs",
        snapshot_ts,
    )


def report_outcomes(outcomes: DataFrame, lake: SnapshotLake, feed: str) -> DataFrame:
    """Write a provider's outcomes to the lake's `_reports`, log counts by `problem`, and return the stored rows."""
    stored = TableStore(lake.root / "_reports").replace(f"{feed}_outcomes", outcomes)
    for problem, count in stored.groupBy("problem").count().collect():
        level = logging.WARNING if problem else logging.INFO
        log.log(level, "%s: %d %s", feed, count, problem or "resolved")
    return stored


def _store_and_land(
    outcomes: DataFrame, lake: SnapshotLake, feed: str, snapshot_ts: str
) -> DataFrame:
    stored = report_outcomes(outcomes, lake, feed)
    lake.land_documents(feed, snapshot_ts, stored.where(F.isnotnull("document")))
    return stored


def fetch_specs_by_key(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Fetch the documents of all products that have a spec key and land them as `keyed_specs`."""
    tables = SourceTables(spark, source)
    products = repartition_small_scan(tables.as_delivered("feed_products"))
    outcomes = providers.resolve_by_key(
        products, stored_service(tables["spec_responses"])
    )
    landed = land_outcomes(
        outcomes,
        SnapshotLake.at(spark, lake),
        "keyed_specs",
        format_snapshot_timestamp(run_time),
    )
    return landed.select(
        "product_id", "product_name", "model", "source", "key_count", "document"
    )


def run_catalogue_import(spark: SparkSession, file: str) -> DataFrame:
    """Read a JSON file that maps product names to documents as the `spec_catalogue` table."""
    return read_spec_catalogue(HadoopPath(spark, file))


def fetch_specs_by_name(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Look up product names in the in-house catalogue and land the matches as `internal_specs`."""
    tables = SourceTables(spark, source)
    names = providers.distinct_product_names(tables["feed_products"])
    outcomes = providers.resolve_by_name(names, tables["spec_catalogue"])
    snapshot_ts = format_snapshot_timestamp(run_time)
    landed = land_outcomes(
        outcomes, SnapshotLake.at(spark, lake), "internal_specs", snapshot_ts
    )
    return landed.select("product_name", "model", "source", "key_count", "document")


def fetch_specs_search_list(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
    brand: str = providers.BRAND,
    fallback: str = "{}",
) -> DataFrame:
    """Fetch a document per product name from the hit-list service and land them as `listed_specs`."""
    tables = SourceTables(spark, source)
    names = providers.distinct_product_names(tables["feed_products"])
    service = stored_service(tables["spec_responses"])
    outcomes = providers.resolve_by_hit_list(names, service, brand, fallback)
    landed = land_outcomes(
        outcomes,
        SnapshotLake.at(spark, lake),
        "listed_specs",
        format_snapshot_timestamp(run_time),
    )
    return landed.select(*_SEARCH_COLUMNS)


def fetch_specs_search_envelope(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
    brand: str = providers.BRAND,
    fallback: str = "{}",
) -> DataFrame:
    """Fetch a document per product name from the envelope service and land them as `search_specs`."""
    tables = SourceTables(spark, source)
    names = providers.distinct_product_names(tables["feed_products"])
    service = stored_service(tables["spec_responses"])
    outcomes = providers.resolve_by_envelope(names, service, brand, fallback)
    landed = land_outcomes(
        outcomes,
        SnapshotLake.at(spark, lake),
        "search_specs",
        format_snapshot_timestamp(run_time),
    )
    return landed.select(*_SEARCH_COLUMNS)


def resolve_with_fallback(
    products: DataFrame, catalogue: DataFrame, service: Service
) -> DataFrame:
    """Select each product's complete document from the first provider that resolves it.

    The priority order is key, catalogue, envelope search, hit-list search, then an empty fallback.
    Every document is tagged with the product name under the keys that staging reads.
    """
    names = providers.distinct_product_names(products)
    outcomes_by_provider = {
        "catalogue": providers.resolve_by_name(names, catalogue),
        "envelope_search": providers.resolve_by_envelope(names, service),
        "list_search": providers.resolve_by_hit_list(names, service),
    }

    def build_candidate(rank: int, provider: str) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"), F.lit(provider).alias("provider"), "document"
        )

    candidates = [
        outcomes.where(F.isnull("problem")).select(
            "product_name", build_candidate(rank, provider).alias("offer")
        )
        for rank, (provider, outcomes) in enumerate(
            outcomes_by_provider.items(), start=1
        )
    ]
    best_by_name = (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("product_name")
        .agg(F.min("offer").alias("by_name"), F.count("*").alias("name_offers"))
    )
    key_candidates = providers.resolve_by_key(products, service).select(
        "product_id",
        "product_name",
        F.when(F.isnull("problem"), build_candidate(0, "by_key")).alias("by_key"),
    )
    best_candidate = F.coalesce("by_key", "by_name")
    candidate_count = F.isnotnull("by_key").cast("int") + F.zeroifnull("name_offers")
    selected = lookup_join(
        key_candidates, best_by_name, "product_name", "left", origin=products
    ).select(
        "product_id",
        "product_name",
        F.coalesce(best_candidate["provider"], F.lit("fallback")).alias("provider"),
        candidate_count.cast("int").alias("providers_found"),
        F.when(best_candidate.isNull(), "no provider").alias("problem"),
        F.coalesce(best_candidate["document"], F.lit('{"source":"fallback"}')).alias(
            "found"
        ),
    )
    tags = dict.fromkeys(NAME_KEYS, F.col("product_name"))
    return providers.tag_documents(
        selected, with_tags(parse_members(F.col("found")), tags)
    )


def spec_provider_cascade(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Try all four providers and land one document per product in a separate `keyed_specs` snapshot."""
    tables = SourceTables(spark, source)
    outcomes = resolve_with_fallback(
        repartition_small_scan(tables["feed_products"]),
        tables["spec_catalogue"],
        stored_service(tables["spec_responses"]),
    )
    landed = land_outcomes(
        outcomes,
        SnapshotLake.at(spark, lake),
        "keyed_specs",
        format_snapshot_timestamp(run_time) + CASCADE_MARKER,
    )
    return landed.select("product_id", "provider", "model", "providers_found")
