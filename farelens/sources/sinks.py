"""Outputs of a run, and pointers to the live parts of a table.

Outputs are folders of part files written in parallel under the file name a
reader expects.  Options keep values as they are: a header row, quotes escaped
by doubling, no trimming of leading or trailing spaces, and NULL and empty
text both written as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, sort_keys: tuple[str, ...] = ()) -> int:
    """Write ``df`` as CSV to ``path``, replacing what is there; return its row count.

    The count is gathered by an ``Observation`` during the write itself, so
    the data is not scanned twice.  Sorting, when asked for, happens only
    here at the sink.
    """
    observed = Observation()
    # Observe after the sort: its range sampling is a separate pass that
    # would otherwise count rows a second time.
    out = df.orderBy(*sort_keys) if sort_keys else df
    out = out.observe(observed, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(observed.get["rows"])


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as parquet to ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if it is missing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def _published(spark: SparkSession, path: str) -> list[str]:
    """Complete pointer folders, oldest first.  A pointer is one file, which
    appears under its final name only when it is whole."""
    return [n for n in folder_names(spark, path) if n.isdigit() and any(f.startswith("part-") for f in folder_names(spark, f"{path}/{n}"))]


def write_pointer(rows: DataFrame, path: str) -> None:
    """Publish a few rows as the newest pointer under ``path``.  Earlier pointers
    are left alone, so a failed write leaves the table as it was."""
    last = max((int(n) for n in folder_names(rows.sparkSession, path) if n.isdigit()), default=0)
    rows.coalesce(1).write.parquet(f"{path}/{last + 1:012d}")


def read_pointer(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete pointer, or None."""
    found = _published(spark, path)
    return spark.read.parquet(f"{path}/{found[-1]}") if found else None
