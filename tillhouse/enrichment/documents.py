"""Extract product names and hardware specs from spec documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.jsontext import (
    first_nonempty,
    parse_members,
    nonempty_text,
    text_if_kind,
)
from tillhouse.functions.text import unknown_if_null, strip, remove_phrases
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.sources.drops import is_feed_file
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.lake import SPEC_FEEDS

# JSON keys that may hold the product name, in order of precedence.
NAME_KEYS = ("csv_product_name_reference", "csv_product_name")

SPEC_COLUMNS = (
    "spec_chipset",
    "spec_ram",
    "spec_storage",
    "spec_display",
    "spec_camera",
    "spec_battery",
)


def find_current_spec_file(documents: DataFrame) -> str | None:
    """Return the maximum `file_name` of the highest-priority spec feed that has any documents."""
    latest_per_feed = [
        F.max(F.when(is_feed_file(feed, ".json"), F.col("file_name")))
        for feed in SPEC_FEEDS
    ]
    return documents.agg(F.coalesce(*latest_per_feed)).first()[0]


def with_product_name(documents: DataFrame) -> DataFrame:
    """Add `csv_product_name`, parsed from `raw_content` and defaulting to 'Unknown'."""
    name = first_nonempty(*(F.col("_root")[key] for key in NAME_KEYS))
    parsed = with_computed_once(documents, "_root", parse_members(F.col("raw_content")))
    return parsed.withColumn("csv_product_name", unknown_if_null(name)).drop("_root")


def with_specs(documents: DataFrame) -> DataFrame:
    """Replace `raw_content` with the six `SPEC_COLUMNS`.

    Providers put the fields either under `specs` or at the root. The location is chosen once per
    document, so fields from the two are never mixed. Filler words are removed from the RAM and
    storage values. A document that is not a JSON object yields six nulls.
    """
    root, fields = F.col("_root"), F.col("_fields")
    nested_specs = root["specs"]
    selected_fields = F.when(F.isnull(nonempty_text(nested_specs)), root).otherwise(
        parse_members(text_if_kind(nested_specs, "object"))
    )
    storage = first_nonempty(fields["storage_options"], fields["storage"])
    specs = {
        "spec_chipset": fields["chipset"]["text"],
        "spec_ram": strip(remove_phrases(nonempty_text(fields["ram"]), "RAM")),
        "spec_storage": strip(remove_phrases(storage, "storage", ", no card slot")),
        "spec_display": fields["display_size"]["text"],
        "spec_camera": fields["camera"]["text"],
        "spec_battery": fields["battery"]["text"],
    }
    return (
        with_computed_once(documents, "_root", parse_members(F.col("raw_content")))
        .transform(with_computed_once, "_fields", selected_fields)
        .withColumns(specs)
        .drop("raw_content", "_root", "_fields")
    )


def extract_specs(spark: SparkSession, source: str) -> DataFrame:
    """Extract six cleaned hardware specs from every landed spec document."""
    documents = SourceTables(spark, source)["spec_documents"].select(
        "doc_id", "raw_content"
    )
    return with_specs(repartition_small_scan(documents))
