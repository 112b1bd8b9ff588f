"""Turn raw documents into a training mix.

Each stage gets what the one before it kept and returns documents with their
columns; the last adds how many words of each the mix takes.  Tables ``labels``
and ``benchmark`` lie beside ``documents`` in the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.llm.contamination import add_leaks
from tagmesh.llm.language import add_languages, train_languages
from tagmesh.llm.mixing import mix_sources
from tagmesh.llm.quality import score_quality, train_quality
from tagmesh.llm.simhash import drop_near_duplicates
from tagmesh.sources.tables import materialize, read_table

#: A document whose best language is less likely than this is no readable text.
LEAST_LANGUAGE_SCORE = 0.3


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own_`` before each column's name, so that no result column can clash."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return found.select(*[F.col(f"`own_{c}`").alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones; those without text are judged too."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    own = _set_apart(docs)
    return _restored(score_quality(own, model, "own_text", carry=own.columns).where("predicted = 1"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus names.

    Documents without a letter go, and so do all if no document names its language.
    """
    own = _set_apart(docs)
    found = add_languages(own, train_languages(docs), "own_text", carry=own.columns)
    return _restored(found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and every document without an id."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    own = _set_apart(docs)
    found = add_leaks(own, read_table(spark, data_dir, "benchmark"), "own_text", carry=own.columns)
    return _restored(found.where(F.size("leaks") == 0), docs)


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with their words taken (``taken``), repeats counted.

    ``size``, ``target`` and ``taken`` replace columns of those names.  Rows
    are numbered first, so repeated or missing ids do no harm.
    """
    numbered = materialize(docs.withColumn("document_row", F.monotonically_increasing_id()), "mix-documents")
    taken = mix_sources(numbered, carry=["document_row"]).where("taken > 0").select("document_row", "size", "target", "taken")
    return numbered.drop("size", "target", "taken").join(taken, "document_row").drop("document_row")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", keep_unleaked),
    ("mix", take_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
