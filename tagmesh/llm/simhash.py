"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint holds, bit by bit, the majority over the
hashes of its word shingles.  Two documents link when their fingerprints
differ in at most ``max_bits`` bits.

Fingerprints are cut into segments.  If two fingerprints are close, then some
segment is close too, so each fingerprint asks a segment's table for its own
value and for the values in a small Hamming ball around it; every match is
then held against the full distance.  No link is missed.  Copies share one
fingerprint, so a group of copies of any size takes part as a single row.
Tables that grow with the documents meet in merge joins: none is gathered in
the driver's memory to be broadcast, however small Spark takes it to be.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from tagmesh.llm.texts import map_texts, words
from tagmesh.operators.components import connected_components
from tagmesh.sources.tables import materialize, read_table


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle))) if len(found) >= shingle else [found]
    hashes = np.array([xxh64_intdigest(b" ".join(run), seed) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _lookups(max_bits: int, tables: int) -> list[tuple[int, int, int]]:
    """(table, mask of its segment, bits to flip) for every value to look up.

    With ``max_bits = tables * r + rest``, two fingerprints that close agree up
    to ``r`` bits in one of the first ``rest + 1`` segments or up to ``r - 1``
    bits in one of the others.
    """
    edges = [64 * i // tables for i in range(tables + 1)]
    r, rest = divmod(max_bits, tables)
    found = []
    for table, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << high) - (1 << low)
        for n in range((r if table <= rest else r - 1) + 1):
            found += [(table, mask, sum(1 << bit for bit in bits)) for bits in combinations(range(low, high), n)]
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(prints: DataFrame, max_bits: int = 4, tables: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` holds ``(id, fingerprint)`` with each fingerprint once.  A pair
    found in several tables comes as often.  ``tables`` changes the cost, not
    the result: a segment of ``64 / tables`` bits should tell most fingerprints
    apart, so 3 suit millions of distinct ones and 2 suit billions.
    """
    lookups = _lookups(max_bits, tables)
    ask = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(_signed(m)).alias("m"), F.lit(_signed(f)).alias("f"))
                    for t, m, f in lookups])
    held = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(_signed(m)).alias("m"))
                     for t, m in sorted({(t, m) for t, m, _ in lookups})])
    asking = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.explode(ask).alias("s")).select(
        "a", "fa", F.col("s.t").alias("t"), F.col("fa").bitwiseAND(F.col("s.m")).bitwiseXOR(F.col("s.f")).alias("v"))
    stored = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.explode(held).alias("s")).select(
        "b", "fb", F.col("s.t").alias("t"), F.col("fb").bitwiseAND(F.col("s.m")).alias("v"))
    near = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    return asking.join(stored.hint("merge"), (asking.t == stored.t) & (asking.v == stored.v) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits and ``component_id`` the smallest
    id reachable over links, the row's own included.  Null, empty and blank
    texts have fingerprint zero and link like any other.  A repeated row comes
    back as often; a row without an id takes the smallest id of its group.
    Further columns are ignored.
    """
    prints = materialize(
        map_texts(docs, text_col, lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64)
                                                 .view(np.int64)], "fingerprint bigint", [id_col]),
        "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")), "fingerprint-classes")
    labels = connected_components(close_fingerprints(classes.where("id is not null"), max_bits), "a", "b")
    groups = materialize(
        classes.join(labels.hint("merge"), classes.id == labels.node, "left").select(
            "fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return prints.join(groups.hint("merge"), "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Of rows that repeat an id, one stays.  Rows without an id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    stay = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_stays")).distinct()
    once = Window.partitionBy(id_col).orderBy(id_col)
    known = docs.join(stay.hint("merge"), F.col(id_col) == F.col("_stays"), "left_semi")
    known = known.withColumn("_copy", F.row_number().over(once)).where("_copy = 1").drop("_copy")
    return known.unionByName(docs.where(F.col(id_col).isNull()))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
