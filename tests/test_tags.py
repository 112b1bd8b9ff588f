"""Tag rules on made-up texts, including the awkward ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagmesh.functions.tags import is_valid_tag, normalise_search_tag, tag_pairs, tag_set
from tagmesh.functions.timecols import parse_bound, parse_bound_py
from tests.conftest import utc


@pytest.mark.parametrize("text,kept", [
    ("ab", True), ("", True), ("ab\n", True), ("A-_9", True),
    ("ab\r", False), ("ab\r\n", False), ("ab\n\n", False), ("a b", False), ("café", False),
    ("#ab", False), (" ab", False), ("日本", False), ("ab ", False),
])
def test_tag_pattern(spark, text, kept):
    assert spark.range(1).select(is_valid_tag(F.lit(text))).first()[0] is kept


def test_code_point_order(spark):
    got = spark.range(1).select(tag_set(F.array(*[F.lit(t) for t in ["a", "_", "9", "10", "-", ""]]))).first()[0]
    assert got == ["", "-", "10", "9", "_", "a"]


def test_pairs_of_small_arrays(spark):
    df = spark.createDataFrame([([],), (["x"],), (None,), (["a", "b", "c"],)], "t array<string>")
    got = [r[0] for r in df.select(tag_pairs(F.col("t"))).collect()]
    assert [len(p) if p is not None else None for p in got][:2] == [0, 0]
    assert [(p.tag_a, p.tag_b) for p in got[3]] == [("a", "b"), ("a", "c"), ("b", "c")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "b", "c", "ab", "A"]), max_size=8))
def test_pair_count_law(spark, tags):
    got = spark.range(1).select(F.size(tag_pairs(tag_set(F.array(*[F.lit(t) for t in tags] or [F.lit("x")]))))).first()[0]
    k = len({t.lower() for t in (tags or ["x"])})
    assert got == k * (k - 1) // 2


def test_search_tag_normalisation(spark):
    df = spark.createDataFrame([(" #Spark ",), ("spark",), ("\t#SPARK",), ("##a",)], "t string")
    assert [r[0] for r in df.select(normalise_search_tag(F.col("t"))).collect()] == ["spark", "spark", "spark", "#a"]


@pytest.mark.parametrize("text,want", [
    ("2025-03-01", utc(2025, 3, 1)),
    ("2025-03-01 12:00", utc(2025, 3, 1, 12)),
    ("2025-03-01 12:00:05", utc(2025, 3, 1, 12, 0, 5)),
    ("2025-03-01T12:00:05Z", utc(2025, 3, 1, 12, 0, 5)),
    ("03/01/2025", None), ("", None), (None, None), ("2025-02-30", None),
])
def test_bounds(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_bound(F.col("s"))).first()[0]
    want_naive = want.replace(tzinfo=None) if want else None
    assert got == want_naive
    if want is not None:
        assert parse_bound_py(text) == want
