"""Arrival-order deduplication.

The reports keep, per key, the whole first row to arrive (lowest ``seq``),
nulls included; a null key is one group.  ``dropDuplicates`` or ``first``
would keep an arbitrary row, so they are not used for this.

``row_number() == 1`` over the key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one
row per key, so a hot key (for example every null key of a large tenant)
never reaches the reducer with more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__arrival_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per ``keys`` value: the row that sorts first by ``order``.

    Ties on ``order`` must only occur between identical rows (copies of one
    record); then the result is deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))
