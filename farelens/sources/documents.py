"""Reading driver event documents exported as JSON lines.

The schema is declared, so no inference pass runs over the files.  The
metadata field can hold any JSON value; it is kept as its JSON text, so the
jobs see exactly what the parquet event table holds.  A field absent from a
document becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.schemas import EVENT_COLUMNS, SCHEMAS

_RAW = T.StructType([
    T.StructField(f.name, T.VariantType() if f.name == "meta_data" else f.dataType, True)
    for f in SCHEMAS["booking_impression"].fields
])


def read_event_documents(spark: SparkSession, path: str) -> DataFrame:
    """Event documents from JSON-lines files under ``path``.

    A JSON ``null`` in the metadata field is read as NULL, like an absent
    field; any other value is kept as its JSON text.
    """
    raw = spark.read.schema(_RAW).json(path)
    meta = F.nullif(F.to_json(F.col("meta_data")), F.lit("null"))
    return raw.select(*[meta.alias(c) if c == "meta_data" else F.col(c) for c in EVENT_COLUMNS])
