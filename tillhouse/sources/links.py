"""Foreign key resolution for late-arriving dimension members.

A row that references an unknown member is stored with a null foreign key and the *pending* ID in a hidden
column. When the member arrives, its ID and key are added to a small *arrivals* table. The key is resolved
from that table at read time, so stored facts are never rewritten and dimensions need no placeholder rows.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join

_PENDING_PREFIX = "_awaited_"


def awaited(key: str) -> str:
    """Return the name of the hidden column that holds a foreign key's pending ID."""
    return _PENDING_PREFIX + key


def arrivals_table(key: str) -> str:
    """Return the name of the table that maps each late-arriving member's `id` to its `key`."""
    return f"arrived_{key}s"


def get_pending_foreign_keys(df: DataFrame) -> list[str]:
    """Return the foreign keys that have a pending ID column in `df`."""
    return [
        name.removeprefix(_PENDING_PREFIX)
        for name in df.columns
        if name.startswith(_PENDING_PREFIX)
    ]


def has_pending_key(keys: list[str]) -> Column:
    """Return a predicate matching rows with a pending ID for any of `keys`."""
    return reduce(
        operator.or_, (F.isnotnull(awaited(key)) for key in keys), F.lit(False)
    )


def resolve_pending_keys(df: DataFrame, arrivals: Mapping[str, DataFrame]) -> DataFrame:
    """Populate foreign keys whose pending IDs appear in `arrivals`, and clear the resolved IDs.

    Only rows with a pending ID for one of those keys are joined.
    """
    if not arrivals:
        return df
    is_pending = has_pending_key(list(arrivals))
    resolved_df = pending_df = df.where(is_pending)
    for key, members in arrivals.items():
        joined_df = lookup_join(
            resolved_df,
            members.toDF(awaited(key), "_arrived"),
            awaited(key),
            "left",
            origin=pending_df,
        )
        unresolved_id = F.when(F.isnull("_arrived"), F.col(awaited(key)))
        resolved_df = joined_df.withColumns(
            {key: F.coalesce(key, "_arrived"), awaited(key): unresolved_id}
        ).drop("_arrived")
    return df.where(~is_pending).unionByName(resolved_df)


def drop_pending_columns(df: DataFrame) -> DataFrame:
    """Drop the hidden pending ID columns, leaving the schema exposed to readers."""
    return df.drop(*map(awaited, get_pending_foreign_keys(df)))
