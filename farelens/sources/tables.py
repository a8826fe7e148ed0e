"""Lazy access to the input tables of one lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of parquet files)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table as parquet with its declared schema; no inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of a lake folder: ``Tables(spark, d).app_booking``.

    Each access builds a fresh lazy scan; Catalyst prunes the columns each
    job uses and pushes its filters into the parquet reader.  ``events``
    takes the place of the folder's event table.
    """

    def __init__(self, spark: SparkSession, base_dir: str, events: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        if events is not None:
            self.booking_impression = events

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
