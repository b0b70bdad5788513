"""Ordered union of sources that offer the same kind of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def priority_union(frames: Sequence[DataFrame], sources: Sequence[str]) -> DataFrame:
    """Union all of ``frames`` by name, tagging each row with its source and rank.

    ``rank`` is the position of the source in ``sources`` (0 outranks 1), so
    a later keep-first ordered by ``rank`` then arrival prefers earlier
    sources.  Repeated rows are kept.
    """
    if len(frames) != len(sources):
        raise ValueError("one source name per frame")
    tagged = [df.select(F.lit(name).alias("source"), F.lit(i).cast("int").alias("rank"), "*")
              for i, (df, name) in enumerate(zip(frames, sources))]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
