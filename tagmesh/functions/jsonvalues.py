"""Decoding JSON text with Spark's VARIANT type.

Parsing goes through ``try_parse_json`` so a bad record becomes null instead
of failing the job; type checks use ``schema_of_variant`` so that, for
example, a numeric tag text is told apart from a string one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_single_object(df: DataFrame, text: Column, readable: str = "__readable",
                       value: str = "__v") -> DataFrame:
    """Add ``readable`` and ``value`` for text that must hold exactly one JSON object, parsing it once.

    The parser stops after the first value, so ``{..}{..}`` would pass a
    plain parse.  The text is parsed as the first element of a list that ends
    with the text's own hash: two objects or trailing text are a syntax error,
    and a text that closes the list itself cannot also hold its hash.  It must
    also begin with ``{`` and end with ``}``.  Of a name that an object repeats,
    the last value holds; the session is set to read objects that way.

    The parse comes out of a one-element ``inline``.  Catalyst does not push
    a filter below a generator when the filter reads its output, so a later
    filter on a status or ok flag derived from the value cannot copy the
    parse into the filter (which would parse the text again for every
    reference).  Everything after the parse is cheap lookups into the
    binary variant.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    staged = df.select("*", F.inline(F.array(F.struct(listed.alias("__listed")))))
    single = (
        (F.try_variant_get("__listed", "$[1]", "bigint") == F.xxhash64(text))
        & F.try_variant_get("__listed", "$[2]", "variant").isNull()
        & text.rlike(r"\A\s*\{")
        & text.rlike(r"\}\s*\z")
    )
    return staged.withColumn(readable, F.coalesce(single, F.lit(False))).withColumn(
        value, F.when(F.col(readable), F.try_variant_get("__listed", "$[0]", "variant"))).drop("__listed")


def vtype(v: Column) -> Column:
    """The variant's type name as reported by ``schema_of_variant``."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def get_integer(v: Column, path: str) -> Column:
    """The whole number at ``path``; null for text, fractions and whatever else is there."""
    return F.when(is_integer(get(v, path)), get(v, path, "bigint"))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 instant with an explicit zone; null otherwise."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def string_list(df: DataFrame, v: Column, name: str) -> DataFrame:
    """Add ``name``: the strings of a variant that holds an array; null for other variants and for elements that are no strings.

    It comes out of a generator for the reason given in :func:`with_single_object`:
    filters and conditions on it do not go through the list again.
    """
    strings = F.transform(get(v, "$", "array<variant>"), lambda e: F.when(is_string(e), get(e, "$", "string")))
    return df.select("*", F.inline(F.array(F.struct(strings.alias(name)))))
