"""Reduce a child table to one row per key before joining it.

Aggregating first lets Spark combine rows map-side (partial aggregation), so a
key with many rows never ships them all through one shuffle partition, and the
join that follows is one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order``,
    ascending with NULLs last, comparing ``values`` last as tie-breakers.

    Implemented as ``min`` over a struct sort key, which aggregates
    partially on each partition instead of sorting whole groups.
    """
    sort_fields: list[Column] = []
    for name in [*order, *[v for v in values if v not in order]]:
        sort_fields += [F.col(name).isNull().alias(f"{name}__null"), F.col(name).alias(name)]
    best = F.min(F.struct(*sort_fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def extremes(df: DataFrame, keys: Sequence[str], **aggs: tuple[str, str]) -> DataFrame:
    """Per-key ``min``/``max`` of columns: ``extremes(df, ['k'], hi=('max', 'x'))``."""
    fns = {"min": F.min, "max": F.max}
    return df.groupBy(*keys).agg(*[fns[fn](F.col(c)).alias(name) for name, (fn, c) in aggs.items()])


def looked_up(few: DataFrame) -> DataFrame:
    """The side of a join that tasks keep in memory to look the other side's rows up in.

    It is for narrow rows with few per key, such as bookings or the offers of a driver.
    The other side then passes by as it comes; a merge would sort both in each task.
    """
    return few.hint("shuffle_hash")
