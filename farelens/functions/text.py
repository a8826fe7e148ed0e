"""Text clean-up of customer mobiles, names and cancellation reasons."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column) -> Column:
    """Unicode NFC form of each value, as an Arrow-batched pandas UDF
    (Spark SQL has no built-in for it)."""
    return F.pandas_udf(_nfc_batch, "string")(text)


def normalize_mobile(raw: Column) -> Column:
    """Digits only, leading zeros removed; NULL when nothing is left."""
    digits = F.regexp_replace(F.regexp_replace(raw, r"[^0-9]", ""), r"^0+", "")
    return F.when(digits != "", digits)


def clean_name(raw: Column) -> Column:
    """Unicode NFC, trimmed, inner white-space runs collapsed to one space;
    empty results become NULL.  Case is kept."""
    collapsed = F.regexp_replace(nfc(raw), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def normalize_reason(raw: Column) -> Column:
    """Trimmed, lower-cased, inner space runs replaced by one underscore;
    empty becomes NULL."""
    trimmed = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    code = F.regexp_replace(F.lower(trimmed), r"\s+", "_")
    return F.when(code != "", code)
