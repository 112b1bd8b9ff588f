"""Near-duplicate vectors by lattice hashing.

Random projections bring each unit vector to eight dimensions, where its cell is
the nearest point of the E8 lattice, the densest packing there.  Close vectors
mostly share a cell or sit in neighbouring ones, so in each of several tables a
vector is stored in its own cell and asks the nearest cells around it.  Every
candidate is checked by cosine in double precision.

Codes travel first; vectors follow only to cells where somebody asks for
somebody else.  Equal vectors take part once with their number.  A crowded cell
is cut into blocks that meet pair by pair in separate tasks, and tasks return
counts and a spanning forest, never pairs.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.operators.components import connected_components
from tagmesh.sources.tables import materialize, read_table

#: Rows of a cell that meet in one task, and rows that share a task.
BLOCK, TASK_ROWS = 1_000, 10_000


@cache
def roots() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps to neighbouring cells."""
    whole = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + halves)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point next to each row: the better of the two shifted even-sum grids."""
    def even(y):
        near = np.rint(y)
        off, odd = y - near, np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def cells(unit: np.ndarray, tables: int, probes: int, scale: float, seed: int = 11) -> np.ndarray:
    """Cell codes (row, table, probe); probe 0 is the row's own cell."""
    rng = np.random.default_rng(seed)
    mix = rng.integers(1, 1 << 62, 8, np.int64) * 2 + 1
    found = np.empty((len(unit), tables, probes), np.int64)
    for t in range(tables):
        x = unit @ rng.normal(size=(unit.shape[1], 8)) / scale
        own = nearest_point(x)
        near = np.argsort(-(x - own) @ roots().T, axis=1, kind="stable")[:, : probes - 1]
        points = np.concatenate([own[:, None], own[:, None] + roots()[near]], axis=1)
        found[:, t] = ((2 * points).astype(np.int64) * mix).sum(axis=2)
    return found


def unit_rows(column: pa.Array) -> np.ndarray:
    """Equally long float lists as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _links(table: pa.Table, least: float, tables: int, probes: int, scale: float) -> pa.Table:
    """Links among the rows of one task: per vector their number and the smallest vector tied to it here."""
    table = table.sort_by([("cell", "ascending"), ("block", "ascending"), ("id", "ascending")])
    ids, copies, t, asks = (table[c].to_numpy() for c in ("id", "copies", "t", "asks"))
    place = table["cell"].to_numpy(), table["block"].to_numpy(), table["size"].to_numpy()
    group = np.cumsum(np.concatenate([[0], np.any([p[1:] != p[:-1] for p in place], axis=0)]))
    asking, stored = np.flatnonzero(asks), np.flatnonzero(~asks)
    low, high = (np.searchsorted(group[stored], group[asking], side) for side in ("left", "right"))
    kept = []
    sizes = table["size"].to_numpy()
    rows = {int(s): np.flatnonzero(sizes == s) for s in np.unique(sizes)}
    units = {s: unit_rows(table["vector"].combine_chunks().take(pa.array(r))) for s, r in rows.items()}
    codes = np.empty((len(ids), tables, probes), np.int64)
    at = np.empty(len(ids), np.int64)
    for s, r in rows.items():
        codes[r], at[r] = cells(units[s], tables, probes, scale), np.arange(len(r))
    ends = np.cumsum(high - low)
    start = 0
    while start < len(asking):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 50_000, "right")))
        n = (high - low)[start:stop]
        a = np.repeat(asking[start:stop], n)
        b = stored[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[start:stop], n)]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        for s, unit in units.items():
            of = sizes[a] == s
            x, y = a[of], b[of]
            near = np.einsum("ij,ij->i", unit[at[x]], unit[at[y]]) >= least
            kept.append((x[near], y[near]))
        start = stop
    a, b = (np.concatenate([k[i] for k in kept] or [np.zeros(0, np.int64)]) for i in (0, 1))
    # A pair can meet in several cells.  It counts in its first table, and
    # there where the smaller id asks, if it does.
    a_asks = (codes[a] == codes[b][:, :, :1]).any(axis=2)
    b_asks = (codes[b] == codes[a][:, :, :1]).any(axis=2)
    first = (a_asks | b_asks).argmax(axis=1) == t[a]
    first &= (ids[a] < ids[b]) | ~b_asks[np.arange(len(a)), t[a]]
    a, b = a[first], b[first]
    known, place = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    links = np.bincount(x, copies[b], len(known)) + np.bincount(y, copies[a], len(known))
    root = np.arange(len(known))
    while len(x):
        low = np.minimum(root[x], root[y])
        before = root.copy()
        for side in (x, y):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return pa.table({"id": pa.array(known, pa.int64()), "links": pa.array(links.astype(np.int64)),
                     "root": pa.array(known[root], pa.int64())})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98, tables: int = 5, probes: int = 6, scale: float = 0.9) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link when their labels are equal and not null and their cosine is at
    least ``least``.  ``component_id`` is the smallest id reachable over links;
    ``kept`` marks the rows that carry it.  Vectors that are null, empty, zero,
    of unequal length or hold null or non-finite components link with nothing.
    The hashing finds nearly all pairs: of those right at a cosine of 0.98, over
    99.9 in 100.  Smaller ``scale`` with more ``tables`` suits larger groups of
    equal label.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.coalesce(F.col(label_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists(vector, lambda x: x != 0), F.lit(False))
    key = ["label", "size", "hash1", "hash2"]
    keyed = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.size(vector_col).alias("size"),
        F.xxhash64(F.col(vector_col)).alias("hash1"), F.xxhash64(F.lit(1), F.col(vector_col)).alias("hash2"),
        vector.alias("vector"), sound.alias("sound"))
    classes = materialize(keyed.where("sound and id is not null").groupBy(*key).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector-classes")

    def code(batches):
        for batch in batches:
            ids, sizes = batch.column(0), batch.column(2).to_numpy()
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                found = cells(unit_rows(batch.column(3).take(rows)), tables, probes, scale)
                n = tables * probes
                repeated = pa.array(np.repeat(rows.to_numpy(), n))
                yield pa.RecordBatch.from_arrays([
                    ids.take(repeated), batch.column(1).take(repeated), batch.column(2).take(repeated),
                    pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), probes), len(rows))),
                    pa.array(found.ravel()), pa.array(np.tile(np.arange(n) % probes == 0, len(rows)))],
                    ["id", "label", "size", "t", "code", "own"])

    label = classes.schema["label"].dataType.simpleString()
    coded = materialize(classes.select(F.col("first").alias("id"), "label", "size", "vector").mapInArrow(
        code, f"id bigint, label {label}, size int, t int, code bigint, own boolean").select(
        "id", "size", "t", "own", F.xxhash64("label", "size", "t", "code").alias("cell")), "vector-cells")
    busy = coded.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("own").alias("stored")).where("n > 1 and stored > 0")
    members = materialize(coded.join(materialize(busy, "vector-busy-cells"), "cell"), "vector-members")
    cuts = F.ceil(F.col("n") / BLOCK).cast("int")
    cut = F.pmod(F.xxhash64("id"), cuts).cast("int")
    others = F.explode(F.sequence(F.lit(0), cuts - 1))
    met = members.select("*", others.alias("other")).select(
        "id", "size", "t", "cell", F.lit(True).alias("asks"), (cut * cuts + F.col("other")).alias("block")).unionByName(
        members.where("own").select("*", others.alias("other")).select(
            "id", "size", "t", "cell", F.lit(False).alias("asks"), (F.col("other") * cuts + cut).alias("block")))
    tasks = max(1, members.count() // TASK_ROWS)
    linked = materialize(
        met.join(classes.select(F.col("first").alias("id"), "copies", "vector"), "id")
        .groupBy(F.pmod(F.xxhash64("cell", "block"), F.lit(tasks)).alias("task"))
        .applyInArrow(lambda table: _links(table, least, tables, probes, scale), "id bigint, links bigint, root bigint"),
        "vector-links")
    labels = connected_components(linked.where("id <> root"), "id", "root")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    groups = materialize(
        classes.drop("vector").join(counts, classes["first"] == counts.id, "left").join(
            labels, F.col("first") == F.col("node"), "left").select(
            *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id")), "vector-groups")
    rows = keyed.drop("vector")
    found = rows.where("sound and id is not null").join(groups, key).select("id", "n_links", "component_id")
    alone = rows.where("not sound or id is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                           F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
