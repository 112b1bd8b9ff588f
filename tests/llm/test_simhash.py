"""Fingerprints, links and groups of near-duplicate documents against all pairs."""

import random

import pytest
from xxhash import xxh64_intdigest

from tagmesh.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates

DOCS = "doc_id bigint, text string"


def groups(prints, max_bits):
    """{id: smallest id reachable} over all pairs of fingerprints."""
    root = {i: i for i, _ in prints}
    for k, (i, a) in enumerate(prints):
        for j, b in prints[:k]:
            if (a ^ b).bit_count() <= max_bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = b"One two\tthree four two ONE two three four"
    words = text.decode().lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(6)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert fingerprint(b"Two Words") == xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n") == fingerprint(b"") == 0
    assert fingerprint("é\u00a0É x".encode()) == xxh64_intdigest("é\u00a0É x", 42)


@pytest.mark.parametrize("max_bits, tables", [(4, 3), (4, 2), (3, 4), (1, 3), (6, 3)])
def test_no_close_pair_is_missed(spark, max_bits, tables):
    rng, prints = random.Random(max_bits), set()
    for _ in range(40):
        at = rng.getrandbits(64)
        prints |= {at ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(6)}
    prints = [(i, p) for i, p in enumerate(sorted(prints))]
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints], "id bigint, fingerprint bigint")
    want = {(i, j) for i, a in prints for j, b in prints if i < j and (a ^ b).bit_count() <= max_bits}
    assert {tuple(sorted(r)) for r in close_fingerprints(df, max_bits, tables).collect()} == want and want


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(40):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(100, 600))]
        for _ in range(rng.randint(1, 5)):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = "changed"
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    want = groups([(i, fingerprint(t.encode())) for i, t in rows], 4)
    assert {r.doc_id: r.component_id for r in found} == want
    assert len(set(want.values())) < len(rows)
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(None, "a b c d e"), (1, None), (2, ""), (3, " "), (5, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (6, long), (7, long)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], DOCS + ", fingerprint int, component_id string")
    found = near_duplicates(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(((r.doc_id or 0), r.component_id) for r in found.collect()) == [
        (0, 4), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 4), (6, 6), (7, 6)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 6]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_growing_tables_are_never_broadcast(spark, scratch, capsys):
    spark.range(2000).selectExpr("id", "xxhash64(id) AS fingerprint").write.parquet(f"{scratch}/prints")
    close_fingerprints(spark.read.parquet(f"{scratch}/prints")).explain()
    spark.range(50).selectExpr("id AS doc_id", "'made up ' || id AS text").write.parquet(f"{scratch}/docs")
    near_duplicates(spark.read.parquet(f"{scratch}/docs")).explain()
    drop_near_duplicates(spark.read.parquet(f"{scratch}/docs")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 4 and "Broadcast" not in plans
