"""Raw JSON event documents: loading them, and the dated run fed from them.

A line is usable when it is one complete JSON object with text in ``_id`` and
``booking_id``.  Any other field that is absent, null or malformed becomes NULL
and costs the document nothing else.  Of lines with the same ``_id`` the first
counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.metadata import key_number, key_string, key_value, parse_meta, variant_kind
from farelens.params import FareParams
from farelens.plans.run import write_outputs
from farelens.session import scratch_path
from farelens.sources.sinks import write_parquet
from farelens.sources.tables import Tables

_UTC_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z\z"

# The class and count columns of the reports that go by other names there.
_REPORT_COLUMNS = {
    "drivers_both": ("drivers_with_both_events", "unique_driver_both"),
    "drivers_only_impression": ("drivers_with_only_booking_impression", "unique_driver_booking_impression"),
    "drivers_only_open": ("drivers_with_only_booking_details_open", "unique_driver_booking_details_open"),
    "drivers_none": ("drivers_with_no_events", "unique_driver_none"),
    "impressions": ("booking_impression", "total_booking_impression_count"),
    "opens": ("booking_details_open", "total_booking_details_open_count"),
}


def _utc_time(text: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ss[.ffffff]Z`` as a zone-less time; NULL for anything else."""
    return F.nullif(F.regexp_extract(text, _UTC_TIME, 1), F.lit("")).try_cast("timestamp_ntz")


def parse_documents(lines: DataFrame) -> DataFrame:
    """Every line with its fields; ``_id`` and ``booking_id`` are both set in usable lines only."""
    doc = F.col("parsed")
    driver, meta = key_value(doc, "driver_id"), key_value(doc, "meta_data")
    whole = F.schema_of_variant(driver).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    is_object = variant_kind(meta) == "object"
    return lines.withColumn("parsed", parse_meta(F.col("document"))).select(
        "line_id", "document",
        key_string(doc, "_id").alias("_id"),
        key_string(doc, "booking_id").alias("booking_id"),
        F.when(whole, F.try_variant_get(doc, "$.driver_id", "bigint")).alias("driver_id"),
        key_string(doc, "event_name").alias("event_name"),
        _utc_time(key_string(doc, "event_time")).alias("event_time"),
        F.when(variant_kind(meta) != "null", F.to_json(meta)).alias("meta_data"),
        F.when(is_object, key_number(meta, "pf", None)).alias("pf"),
        F.when(is_object, key_number(meta, "pf_elg", None)).alias("pf_elg"),
    )


def ingest_event_documents(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load raw event documents into ``<table_dir>/events``, one row per
    document, and set unusable lines aside in ``<table_dir>/quarantine``."""
    table_dir = (table_dir or scratch_path(spark, "event-documents")).rstrip("/")
    lines = parse_documents(Tables(spark, base_dir).impression_document)
    usable = F.col("_id").isNotNull() & F.col("booking_id").isNotNull()
    fields = [c for c in lines.columns if c not in ("_id", "document")]
    first = lines.where(usable).groupBy("_id").agg(F.min_by(F.struct(*fields), "line_id").alias("first"))
    write_parquet(first.select("_id", "first.*"), f"{table_dir}/events")
    write_parquet(lines.where(~usable).select("line_id", "document"), f"{table_dir}/quarantine")
    return spark.read.parquet(f"{table_dir}/events")


def document_engagement_run(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, params: FareParams | None = None
) -> DataFrame:
    """The dated run on raw event documents: load them, write the event extract
    and the four reports, and return all report rows under common names."""
    params = params or FareParams()
    output_dir = (output_dir or scratch_path(spark, "document-engagement")).rstrip("/")
    events = ingest_event_documents(spark, base_dir, f"{output_dir}/documents")
    _, reports = write_outputs(Tables(spark, base_dir, events), output_dir, params)

    def common(name: str, report: DataFrame) -> DataFrame:
        group = "pf_elg_category" if "pf_elg_category" in report.columns else None
        return report.select(
            F.lit(name).alias("report"), "booking_id",
            (F.col(group) if group else F.lit(None).cast("string")).alias("pf_elg_category"),
            *[F.col(next(n for n in names if n in report.columns)).cast("bigint").alias(column)
              for column, names in _REPORT_COLUMNS.items()])

    return reduce(DataFrame.unionByName, [common(name, report) for name, report in reports.items()])
