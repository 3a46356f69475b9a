"""Source data profiles to review before a load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, is_ambiguous_date, parse_date
from tillhouse.functions.jsontext import parse_members, text_if_kind
from tillhouse.functions.numbers import zero_if_null, parse_number, ratio, total
from tillhouse.functions.text import has_content, is_missing_marker
from tillhouse.operators.columns import with_computed_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import repartition_small_scan
from tillhouse.plans.dimensions import union_raw_dates
from tillhouse.session import create_small_df
from tillhouse.sources.feeds import FEED_NAMES, SourceTables
from tillhouse.sources.files import materialize


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark keeps one counter per distinct value, so use this for low-cardinality columns, such as day counts.
    """
    quartiles = F.percentile(column, [0.25, 0.5, 0.75])
    return df.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        F.max(column).alias("max"),
    )


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the nulls, blanks, missing-value markers and distinct values in every string column of the tables.

    Each table is scanned once. Values are pre-aggregated, so each distinct value is checked only once.
    """
    value_counts, placeholder_rows = [], []
    for table, df in tables.items():
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        unpivoted = df.unpivot([], string_columns, "column_name", "value")
        counts = unpivoted.groupBy("column_name", "value").count()
        value_counts.append(counts.withColumn("table_name", F.lit(table)))
        placeholder_rows += [(table, column, None, 0) for column in string_columns]
    # Add a zero-count row per column so that the columns of empty tables still appear in the result.
    schema = "table_name string, column_name string, value string, count bigint"
    zero_counts = create_small_df(
        value_counts[0].sparkSession, placeholder_rows, schema
    )
    value = F.col("value")
    return (
        reduce(DataFrame.unionByName, value_counts, zero_counts)
        .groupBy("table_name", "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", where=value.isNull()).alias("null_count"),
            total("count", where=value.isNotNull() & ~has_content(value)).alias(
                "blank_count"
            ),
            total("count", where=is_missing_marker(value)).alias("marker_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every string column of the seven feeds."""
    tables = SourceTables(spark, source)
    return profile_text_columns(
        {f"feed_{feed}": tables[f"feed_{feed}"] for feed in FEED_NAMES}
    )


def parse_mixed_dates(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Parse each distinct sale or claim date string and flag the ambiguous ones.

    With `strict`, an unparseable date raises an error when the result is evaluated.
    """
    tables = SourceTables(spark, source)
    raw_date = F.col("raw_date")
    parsed_date = F.col("full_date")
    date_strings = union_raw_dates(tables["feed_sales"], tables["feed_warranty"])
    return (
        date_strings.groupBy(raw_date)
        .agg(F.count("*").alias("row_count"))
        .transform(with_computed_once, "full_date", parse_date(raw_date, strict))
        .withColumns(
            {
                "date_key": date_key(parsed_date),
                "is_ambiguous": is_ambiguous_date(raw_date, parsed_date),
            }
        )
    )


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Report the number that each distinct quantity or price string is coerced to; unparseable values become 0."""
    tables = SourceTables(spark, source)
    quantities = tables["feed_sales"].unpivot([], "quantity", "column_name", "raw_text")
    prices = tables["feed_products"].unpivot([], "price", "column_name", "raw_text")
    parsed_number = parse_number(F.col("raw_text"))
    return (
        quantities.unionByName(prices)
        .dropna()
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "is_number": parsed_number.isNotNull(),
                "coerced": zero_if_null(parsed_number).cast("double"),
            }
        )
    )


def landing_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count dated sales and claims by ingestion delay in days, to show when daily totals stabilize.

    `landed_share` is the cumulative share of the feed that landed within that delay. A negative delay
    means a row is dated after it landed, often because the day and month are swapped.
    """
    tables = SourceTables(spark, source)
    sales, claims = (
        tables[f"feed_{feed}"].select(
            F.lit(feed).alias("feed"), F.col(date_column).alias("raw_date"), "landed_at"
        )
        for feed, date_column in (("sales", "sale_date"), ("warranty", "claim_date"))
    )
    delay_days = F.datediff("landed_at", parse_date(F.col("raw_date")))
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("row_count").over(feed_window.orderBy("delay_days"))
    return (
        with_computed_once(sales.unionByName(claims), "delay_days", delay_days)
        .where(F.isnotnull("delay_days"))
        .groupBy("feed", "delay_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "landed_share",
            ratio(cumulative_count, F.sum("row_count").over(feed_window)),
        )
    )


def spec_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Count the fields and their JSON types in each spec file, at the root and under `specs`.

    A change in a field's share between files indicates schema drift in the provider's documents.
    """

    def extract_field_types(location: str, json_object: Column) -> Column:
        field_types = F.transform(
            F.map_entries(json_object),
            lambda entry: F.struct(
                F.lit(location).alias("place"),
                entry["key"].alias("field"),
                entry["value"]["kind"].alias("json_type"),
            ),
        )
        return F.coalesce(field_types, F.array())

    root = F.col("root")
    fields = F.concat(
        extract_field_types("root", root),
        extract_field_types(
            "specs", parse_members(text_if_kind(root["specs"], "object"))
        ),
    )
    documents = repartition_small_scan(SourceTables(spark, source)["spec_documents"])
    # Append a null sentinel to count the documents in the same pass and avoid parsing them again.
    field_counts = materialize(
        with_computed_once(documents, "root", parse_members(F.col("raw_content")))
        .where(root.isNotNull())
        .select("file_name", F.inline(F.array_append(fields, None)))
        .groupBy("file_name", "place", "field", "json_type")
        .agg(F.count("*").alias("documents"))
    )
    document_counts = field_counts.where(F.isnull("place")).select(
        "file_name", F.col("documents").alias("objects")
    )
    return (
        lookup_join(
            field_counts.where(F.isnotnull("place")), document_counts, "file_name"
        )
        .withColumn("share", ratio(F.col("documents"), F.col("objects")))
        .drop("objects")
    )
