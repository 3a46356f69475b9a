"""Export the spec service's device lists as one flat CSV file that staff use to look up spec keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.jsontext import elements, parse_members
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import TableStore


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode each HTTP 200 response holding a non-empty JSON array of objects into one row per `record`.

    Any other response yields a single row with null `record_no` and `record`.
    """
    items = F.col("items")
    is_valid = (F.col("http_status") == 200) & F.forall(
        items, lambda item: item["kind"] == "object"
    )
    return (
        with_computed_once(responses, "items", elements(F.col("response_body")))
        .select("request_key", F.posexplode_outer(F.when(is_valid, items["text"])))
        .select(
            "request_key",
            (F.col("pos") + 1).alias("record_no"),
            parse_members(F.col("col")).alias("record"),
        )
    )


def export_records(responses: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Export the responses' records as CSV, using the keys of the first record as the header.

    Missing values are left blank. Records with extra keys and invalid responses are reported as
    rejections instead. Returns one row per exported cell.
    """
    records = materialize(explode_records(responses))
    keys = F.map_keys("record")
    first_records = records.where(F.col("record_no") == 1)
    columns = first_records.agg(F.min_by(keys, "request_key")).first()[0] or []
    header = F.lit(columns).cast("array<string>")
    extra_keys = F.array_except(keys, header)
    rejection_reason = F.when(F.isnull("record"), "unusable reply").when(
        F.size(extra_keys) > 0, F.concat_ws(" ", F.lit("further keys:"), extra_keys)
    )
    validated = records.withColumn("problem", rejection_reason)
    store.report(
        f"{name}_rejections", validated.where(F.isnotnull("problem")).drop("record")
    )

    accepted = validated.where(F.isnull("problem"))
    if columns:
        with store.release() as release:
            cells = [
                F.col("record")[column]["text"].alias(column) for column in columns
            ]
            release.export_csv(name, accepted.select(*cells))
    return accepted.select(
        "*", F.posexplode(header).alias("position", "column_name")
    ).select(
        "request_key",
        "record_no",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.col("record")[F.col("column_name")]["text"].alias("cell"),
    )


def device_list_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the stored device lists of all brands into the export `device_list.csv`."""
    responses = SourceTables(spark, source)["spec_responses"].where(
        F.col("route") == "device_list"
    )
    return export_records(
        repartition_small_scan(responses), TableStore.at(spark, output), "device_list"
    )
