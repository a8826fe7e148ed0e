"""Reading relational tables from the operational database over JDBC.

Each table is read in parallel ranges of its first (numeric key) column: the
bounds come from one ``min``/``max`` query and Spark splits the range into
``num_partitions`` concurrent reads.  The connection URL, driver and
credentials come from the caller; nothing is embedded here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.schemas import SCHEMAS


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of its first column and cast
    it to the declared schema."""
    schema = SCHEMAS[table]
    key = schema.fieldNames()[0]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, table, properties=properties)
    else:
        raw = spark.read.jdbc(
            url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions, properties=properties,
        )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_reader(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64
) -> Callable[[str], DataFrame]:
    """A ``name -> DataFrame`` reader over one database, for snapshots."""
    return lambda table: read_jdbc_table(spark, url, table, properties, num_partitions)
