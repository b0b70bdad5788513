"""Column-level checks and projections for feeds whose columns come from the data.

A feed read from JSON records has the columns its records carry, so the
jobs decide, while building the plan, which columns exist: optional fields
are selected only when present, required ones are checked up front with an
error that names the feed and the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The wanted columns that exist in ``df``, in wanted order."""
    have = set(df.columns)
    return df.select(*[c for c in wanted if c in have])


def select_strict(df: DataFrame, wanted: Sequence[str], feed: str = "feed") -> DataFrame:
    """The wanted columns; a missing one is an error naming the feed and column."""
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"{feed} lacks required column(s) {missing}")
    return df.select(*wanted)


def require_feed(df: DataFrame, required: Sequence[str], feed: str = "feed") -> DataFrame:
    """``df`` unchanged, if it carries ``required`` columns and has at least one row."""
    select_strict(df, required, feed)
    if df.isEmpty():
        raise ValueError(f"{feed} has no rows")
    return df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are all present; an empty string is a value and stays."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
