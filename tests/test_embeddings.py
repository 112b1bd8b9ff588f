"""Tag vectors: pairs held out of training still score above unrelated pairs."""

import os
import random

from pyspark.sql import functions as F

from tagmesh.operators.embeddings import cosine, learn_tag_vectors
from tagmesh.operators.history import current_rows
from tagmesh.sources.tables import read_table


def test_held_out_pairs_rank_above_unrelated(spark, data_root):
    cur = current_rows(read_table(spark, os.path.join(data_root, "sf0.01"), "pair_history"))
    held = F.pmod(F.xxhash64("tag_a", "tag_b"), F.lit(5)) == 0
    train = cur.where(~held)
    seen = cur.select("tag_a", "tag_b").distinct()
    test_pairs = cur.where(held).select("tag_a", "tag_b").distinct().join(
        train.select("tag_a", "tag_b").distinct(), ["tag_a", "tag_b"], "left_anti")
    vectors = learn_tag_vectors(train).cache()
    a = vectors.select(F.col("tag").alias("tag_a"), F.col("vector").alias("va"))
    b = vectors.select(F.col("tag").alias("tag_b"), F.col("vector").alias("vb"))
    pos = [r[0] for r in test_pairs.join(a, "tag_a").join(b, "tag_b").select(cosine("va", "vb")).collect()]
    tags = vectors.select("tag")
    unrelated = (
        tags.withColumnRenamed("tag", "tag_a").join(tags.withColumnRenamed("tag", "tag_b"), F.col("tag_a") < F.col("tag_b"))
        .where(F.pmod(F.xxhash64("tag_a", "tag_b"), F.lit(50)) == 0)
        .join(seen, ["tag_a", "tag_b"], "left_anti")
    )
    neg = [r[0] for r in unrelated.join(a, "tag_a").join(b, "tag_b").select(cosine("va", "vb")).collect()]
    assert len(pos) > 100 and len(neg) > 1000
    rnd = random.Random(1)
    wins = sum(rnd.choice(pos) > rnd.choice(neg) for _ in range(20000)) / 20000
    assert wins > 0.6
    assert sum(pos) / len(pos) > sum(neg) / len(neg)
