"""Reading the schemaless ``meta_data`` JSON text of driver events.

The text is parsed once into a VARIANT with ``try_parse_json``; invalid JSON
gives NULL instead of failing the job.  JSON types are read from
``schema_of_variant``, so a JSON ``null``, the string ``"0"``, ``false`` and
``0`` stay distinguishable, which plain ``get_json_object`` cannot do.

Parsing is the costly part.  Jobs that ask several questions of the same text add
the VARIANT as a column first (``with_meta``), so that each row is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_meta(text: Column) -> Column:
    """VARIANT of the JSON text, NULL when the text is NULL or not valid JSON.

    The parser ignores what follows a value, so the text is parsed as the first
    element of an array that ends with the text's hash.  Text after the value
    either breaks the array or keeps the hash from being its second element.  An
    object that repeats a key is invalid too.
    """
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(array, "$[1]", "bigint") == mark, F.try_variant_get(array, "$[0]", "variant"))


def with_meta(df: DataFrame, text: str = "meta_data") -> DataFrame:
    """Add the parsed text as the column ``meta``."""
    return df.withColumn("meta", parse_meta(F.col(text)))


def has_value(text: Column) -> Column:
    """True unless the text is NULL or the JSON value ``null``; never NULL."""
    return text.isNotNull() & ~F.coalesce(text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$"), F.lit(False))


def variant_kind(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null.

    A SQL NULL (no value) gives NULL.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def meta_shape(text: Column, meta: Column | None = None) -> Column:
    """'null_field' for a NULL column, 'invalid' for text that is not JSON,
    else the JSON type of the whole document.  ``meta`` is the parsed text, if
    there is a column of it."""
    meta = parse_meta(text) if meta is None else meta
    return F.when(text.isNull(), "null_field").when(meta.isNull(), "invalid").otherwise(variant_kind(meta))


def is_object(v: Column) -> Column:
    """True when a VARIANT is an object (``{}`` included); never NULL."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object; never NULL."""
    return is_object(parse_meta(text))


def key_value(v: Column, key: str) -> Column:
    """VARIANT value of a top-level key, SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def key_kind(v: Column, key: str) -> Column:
    """For an object: the JSON type of the key's value, or 'absent'.
    NULL when ``v`` is not an object."""
    value = key_value(v, key)
    return F.when(
        F.schema_of_variant(v).startswith("OBJECT"),
        F.coalesce(variant_kind(value), F.lit("absent")),
    )


def key_number(v: Column, key: str, absent: float | None) -> Column:
    """A top-level key of an object read as a number.

    Numbers keep their value, ``true`` is 1 and ``false`` 0.  An absent key
    gives ``absent``; a JSON null, text, array or object gives NULL.
    """
    value = key_value(v, key)
    t = F.schema_of_variant(value)
    numeric = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL") | (t == "BOOLEAN")
    return (
        F.when(value.isNull(), F.lit(absent).cast("double"))
        .when(numeric, F.try_variant_get(v, f"$.{key}", "double"))
        .otherwise(F.lit(None).cast("double"))
    )


def key_string(v: Column, key: str) -> Column:
    """A top-level key's value when it is a JSON string, else NULL."""
    value = key_value(v, key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))
