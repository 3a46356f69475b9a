"""Fuzzy matching for products that have no exact match in the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.enrichment.providers import BRAND, distinct_product_names
from tillhouse.functions.text import distinct_words
from tillhouse.operators.joins import anti_join_aggregate
from tillhouse.operators.similarity import find_best_matches
from tillhouse.sources.feeds import SourceTables


def match_unlinked_products(
    spark: SparkSession, source: str, threshold: float = 0.65, brand: str = BRAND
) -> DataFrame:
    """Suggest the closest catalogue name for each product name missing from the catalogue.

    Names are compared by token overlap, ignoring case, punctuation, word order and the brand.
    `candidates` indicates how ambiguous a suggestion is.
    """
    tables = SourceTables(spark, source)
    catalogue = tables["spec_catalogue"].select("product_name")
    unmatched = anti_join_aggregate(
        distinct_product_names(tables["feed_products"]), catalogue, "product_name"
    )
    name = F.col("product_name")
    match_cols = name.alias("name"), F.array_remove(
        distinct_words(name), brand.lower()
    ).alias("words")
    matches = find_best_matches(
        unmatched.select(*match_cols), catalogue.select(*match_cols), threshold
    )
    return matches.withColumnsRenamed(
        {"name": "product_name", "match": "catalogue_name"}
    )
