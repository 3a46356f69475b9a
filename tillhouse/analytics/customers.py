"""Customer reports on RFM (recency, frequency, monetary value), retention and churn."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.numbers import ratio, total
from tillhouse.ml.churn_table import build_churn_table
from tillhouse.operators.ranking import with_exclusive_cumsum
from tillhouse.plans.pricing import get_dated_sales
from tillhouse.quality.profiles import describe_numeric
from tillhouse.sources.feeds import SourceTables
from tillhouse.sources.files import materialize

_SCORE_LEVELS = 5
_CHURN_THRESHOLDS = (7, 90)


def _get_purchases(tables: SourceTables) -> DataFrame:
    """Return the customer ID, day and month of each accepted, dated sale. The customer may be unknown."""
    sale_day = F.col("sale_day")
    return get_dated_sales(tables).select(
        "customer_id", sale_day, month_number(sale_day).alias("month")
    )


def recency_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize days since each customer's last purchase, to help choose a churn threshold."""
    summary_df = describe_numeric(
        build_churn_table(SourceTables(spark, source)), "recency_days"
    )
    return summary_df.toDF(
        "customers",
        "mean_days",
        "std_days",
        "min_days",
        "p25",
        "p50",
        "p75",
        "max_days",
    )


def churn_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churn count and rate for every threshold from 0 to the maximum `recency_days`."""
    customers_df = build_churn_table(SourceTables(spark, source))
    customer_count, max_recency = customers_df.agg(
        F.count("*"), F.coalesce(F.max("recency_days"), F.lit(-1))
    ).first()
    thresholds_df = spark.range(max_recency + 1).select(
        F.col("id").cast("int").alias("threshold_days"), F.lit(0).alias("n")
    )
    recency_df = customers_df.select("recency_days", F.lit(1))
    histogram_df = (
        thresholds_df.union(recency_df)
        .groupBy("threshold_days")
        .agg(F.sum("n").alias("n"))
    )
    cumulative_df = with_exclusive_cumsum(
        histogram_df, "churned", "n", order_by=[F.desc("threshold_days")]
    )
    return cumulative_df.select(
        "threshold_days",
        "churned",
        ratio(F.col("churned"), F.lit(customer_count)).alias("churn_rate"),
    )


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the share of customers with a strictly worse value.

    The lower bound of each score is derived from exact ranks of the distinct values. Customers are
    then scored against those cutoffs (at most 15), which avoids another shuffle.
    """
    customers_df = build_churn_table(SourceTables(spark, source))
    decimal_type = "decimal(38,4)"
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(decimal_type),
        "frequency_score": F.col("frequency").cast(decimal_type),
        "monetary_score": F.col("monetary").cast(decimal_type),
    }
    customer_count = F.lit(customers_df.count()).cast("bigint")
    histogram_df = (
        customers_df.select(
            F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
        )
        .groupBy("measure", "merit")
        .count()
    )
    count_below = F.col("before") - F.col("measure") * customer_count
    score_cutoffs = (
        with_exclusive_cumsum(
            histogram_df, "before", "count", order_by=["measure", "merit"]
        )
        .groupBy(
            "measure",
            (1 + F.floor(_SCORE_LEVELS * count_below / customer_count)).alias("score"),
        )
        .agg(F.min("merit"))
        .collect()
    )

    def compute_score(metric_index: int, metric: Column) -> Column:
        candidate_scores = [
            F.when(metric >= cutoff, score)
            for index, score, cutoff in score_cutoffs
            if index == metric_index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    score_cols = [
        compute_score(index, metric).alias(name)
        for index, (name, metric) in enumerate(metrics.items())
    ]
    return customers_df.select("customer_id", *score_cols, "is_churn").select(
        "customer_id", *metrics, F.concat_ws("", *metrics).alias("segment"), "is_churn"
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    tables = SourceTables(spark, source)
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        _get_purchases(tables)
        .select("customer_id", "month")
        .distinct()
        .join(tables["feed_customers"].select("customer_id"), "customer_id")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "active_customers",
            cohort_size.alias("cohort_size"),
            ratio(F.col("active_customers"), cohort_size).alias("retention"),
        )
    )


def churn_rate_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churn rate as of each month end, for 7-day and 90-day thresholds.

    A customer's last purchase in a month remains their latest until the month of their next purchase.
    Customers are pre-aggregated by these intervals, so only the intervals are exploded into months.
    """
    tables = SourceTables(spark, source)
    next_purchase_month = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    intervals_df = materialize(
        _get_purchases(tables)
        .groupBy("customer_id", "month")
        .agg(F.max("sale_day").alias("last_day"))
        .join(tables["feed_customers"].select("customer_id"), "customer_id")
        .withColumn("last_month", next_purchase_month - 1)
        .groupBy("month", "last_day", "last_month")
        .count()
    )
    max_month = intervals_df.agg(F.max("month")).first()[0]
    months = F.sequence("month", F.coalesce("last_month", F.lit(max_month)))
    recency_days = F.datediff("month_end", "last_day")
    churn_counts = {
        days: total("count", where=recency_days > days) for days in _CHURN_THRESHOLDS
    }
    return (
        intervals_df.withColumn("month", F.explode(months))
        .withColumn("month_end", F.last_day(month_start(F.col("month"))))
        .groupBy("month_end")
        .agg(
            total("count").alias("customers"),
            *(count.alias(f"churned_{days}d") for days, count in churn_counts.items()),
            *(
                ratio(count, total("count")).alias(f"rate_{days}d")
                for days, count in churn_counts.items()
            ),
        )
    )
