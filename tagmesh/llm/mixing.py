"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis, 2006): better documents tend to come first.  Within
a source the documents are ordered by key and their sizes summed up to the
source's word budget.  A budget above the source's size takes complete epochs
first; only what remains is chosen by key.  The document at the edge of the
budget is taken in part, so a source's total meets its target to a word.

The running sum never sorts a source in one task.  Keys fall into 256 x 256
cells per source; sums of cells give each cell's offset, and rows are only
ordered inside their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagmesh.llm.texts import WORD
from tagmesh.sources.tables import materialize, read_table

SOURCE = ["no_source", "source_name"]


def letter_share(text_col: str) -> Column:
    """Share of letters and white space in a text: low for symbol soup, 0 for no text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")) / F.greatest(F.length(text), F.lit(1))


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight.  The common level of
    target per weight follows from the sources sorted by the level at which
    they are full: it is the largest that any of them would be offered.
    """
    turn = Window.orderBy(*SOURCE)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("offered", (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("target", F.least("cap", F.max("offered").over(whole) * F.col("weight")))
        .select(*SOURCE, "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    quality: Column | None = None, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 7,
    carry=(),
) -> DataFrame:
    """``(id_col, size, source_size, target, taken, *carry)`` for every row of ``docs``.

    ``size`` counts the words of the whole text (null: 0) and ``taken`` the
    words that the mix takes, repeats counted; 0 leaves the document out.
    ``quality`` is a weight per document, held to 0.01 to 1 (null: 0.01), by
    default the share of letters in the text.  Draws depend on id and
    seed alone, so reruns agree.  Rows without a source form one of their own.
    Rows that repeat an id are taken one after the other.  ``carry`` names
    further columns to return, such as a row number that tells such rows apart.
    """
    quality = letter_share(text_col) if quality is None else quality
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).isNull().alias("no_source"),
            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_name"),
            F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
            (-F.log(draw) / F.greatest(F.least(F.coalesce(quality, F.lit(0.0)), F.lit(1.0)), F.lit(0.01))).alias("key"),
            *carry,
        ).withColumn("cell", F.least(F.floor((1 - F.exp(-F.col("key"))) * 65536), F.lit(65535)).cast("int"))
        .withColumn("row", F.shiftright("cell", 8)), "document-sizes")
    cells = materialize(sized.groupBy(*SOURCE, "row", "cell").agg(F.sum("size").alias("words")), "mixing-cells")
    targets = source_targets(cells.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    earlier = (Window.unboundedPreceding, -1)
    rows = cells.groupBy(*SOURCE, "row").agg(F.sum("words").alias("words")).withColumn(
        "row_start", F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("row").rowsBetween(*earlier))).drop("words")
    starts = (
        cells.withColumn("start", F.sum("words").over(Window.partitionBy(*SOURCE, "row").orderBy("cell").rowsBetween(*earlier)))
        .join(rows.join(targets, SOURCE), [*SOURCE, "row"])
        .select(*SOURCE, "cell", "source_size", "target",
                (F.coalesce("row_start", F.lit(0)) + F.coalesce("start", F.lit(0))).alias("start")))
    in_cell = Window.partitionBy(*SOURCE, "cell").orderBy("key", "id", "size").rowsBetween(*earlier)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    left = F.round(F.col("target") - epochs * F.col("source_size")).cast("bigint")
    return (
        sized.join(starts, [*SOURCE, "cell"])
        .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
        .select(F.col("id").alias(id_col), "size", "source_size", "target",
                (epochs * F.col("size") + F.greatest(F.least(left - F.col("before"), F.col("size")), F.lit(0)))
                .cast("bigint").alias("taken"), *carry))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))
