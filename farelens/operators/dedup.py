"""Deduplication of repeated event deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row_per_document(events: DataFrame, id_col: str = "_id") -> DataFrame:
    """Keep one row per document id.

    Repeated deliveries of a document are identical rows, so which copy
    survives does not matter.  The shuffle is by document id, which spreads
    a hot booking's events evenly over all partitions.

    Rows are dealt out before they are compared.  Comparing them first where they
    were read would sort every input split in memory and find next to nothing.
    """
    return events.repartition(id_col).dropDuplicates([id_col])
