"""Record version selection: latest-version deduplication and point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import SketchSource, lookup_join

_MIN_DAY = -(2**31)


def latest_row(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the `precedence` columns of each key's last row when ordered by those columns, nulls first.

    `totals` are additional aggregates over all rows of the key. Uses an aggregate instead of a
    window so that each task reduces a hot key to one row before the shuffle.
    """
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*precedence)).alias("_winner"), *totals
    )
    return latest.select(*key, "_winner.*", *latest.columns[len(key) + 1 :])


def filter_latest_version(
    rows: DataFrame, group_col: str, version_col: str
) -> DataFrame:
    """Return all rows that have the maximum `version_col` in their group."""
    latest_versions = rows.groupBy(group_col).agg(F.max(version_col).alias(version_col))
    return lookup_join(rows, latest_versions, [group_col, version_col], "semi").select(
        *rows.columns
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    timestamp_col: str,
    period_days: int = 180,
    origin: SketchSource = None,
) -> DataFrame:
    """Join each event to its key's latest history row, by `timestamp_col`, as of the end of the day in `date_col`.

    A history row with a null timestamp is valid from the beginning. Unmatched events are kept, with
    nulls. The history is converted to validity intervals, each exploded into the periods it overlaps.
    Joining on key and period compares each event with only a few intervals, regardless of history
    length. The history is scanned twice, so pass a materialized table. If the events are expensive
    to compute, pass `origin` to detect hot keys there instead.
    """
    value_cols = [name for name in history.columns if name not in (key, timestamp_col)]
    effective_day = F.unix_date(F.to_date(timestamp_col))
    event_day = F.unix_date(date_col)
    first_day, last_day = (
        bound or 0
        for bound in history.agg(F.min(effective_day), F.max(effective_day)).first()
    )

    def to_period(epoch_day: Column | str) -> Column:
        """Map a day to its period. Days before the history share one period; days after it use the last one."""
        return F.floor(
            (
                F.greatest(F.least(epoch_day, F.lit(last_day)), F.lit(first_day - 1))
                - first_day
            )
            / period_days
        )

    # Deduplicating to one row per key and day bounds each window partition by the number of days.
    intervals = (
        history.withColumn("_from", F.coalesce(effective_day, F.lit(_MIN_DAY)))
        .transform(latest_row, [key, "_from"], [timestamp_col, *value_cols])
        .withColumn(
            "_to", F.lead("_from").over(Window.partitionBy(key).orderBy("_from")) - 1
        )
        .withColumn(
            "_period", F.explode(F.sequence(to_period("_from"), to_period("_to")))
        )
    )
    is_valid = event_day.between(F.col("_from"), F.coalesce("_to", event_day))
    events_with_period = events.withColumn("_period", to_period(event_day))
    joined = lookup_join(
        events_with_period,
        intervals,
        [key, "_period"],
        "left",
        origin,
        is_valid,
        hot_key=key,
    )
    return joined.select(*events.columns, timestamp_col, *value_cols)
