"""Column expressions over hashtag texts and tag arrays.

Everything here is a built-in Spark expression, so it runs inside the JVM
and keeps whole-stage code generation around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is kept when its text, as typed, is only ASCII letters, digits,
# underscore and hyphen (possibly none), followed by at most one newline.
# \A and \z anchor the whole text; a bare $ would also accept "\r\n" in Java.
TAG_PATTERN = r"\A[A-Za-z0-9_-]*\n?\z"


def is_valid_tag(text: Column) -> Column:
    """True when ``text`` passes the ASCII tag pattern, null for null text."""
    return text.rlike(TAG_PATTERN)


def hashtag_texts(hashtags: Column) -> Column:
    """``entities.hashtags[].text`` as an array of strings, order kept.

    A plain field extraction (not a lambda), so the scan reads only the
    ``text`` leaf of the nested column.
    """
    return hashtags["text"]


def valid_lower_tags(texts: Column) -> Column:
    """Keep the texts passing the tag pattern, then lower-case them.

    The test runs before lower-casing; order and repeats are kept.
    """
    return F.transform(F.filter(texts, lambda t: is_valid_tag(t)), lambda t: F.lower(t))


def tag_set(tags: Column) -> Column:
    """Lower-cased, de-duplicated tags sorted by code point."""
    return F.sort_array(F.array_distinct(F.transform(tags, lambda t: F.lower(t))))


def tag_pairs(tags: Column) -> Column:
    """All unordered pairs of a sorted distinct tag array.

    Returns ``ARRAY<STRUCT<tag_a, tag_b>>`` with ``tag_a < tag_b``; empty for
    empty, single-tag and null arrays.
    """
    return F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def canonical_pair(x: Column, y: Column) -> tuple[Column, Column]:
    """Lower-case two tags and put the smaller one first."""
    lx, ly = F.lower(x), F.lower(y)
    return F.least(lx, ly), F.greatest(lx, ly)


def normalise_search_tag(tag: Column) -> Column:
    """Trim white space, drop one leading ``#``, then lower-case."""
    trimmed = F.regexp_replace(tag, r"\A\s+|\s+\z", "")
    return F.lower(F.regexp_replace(trimmed, r"\A#", ""))


def normalise_search_tag_py(tag: str) -> str:
    """Python twin of :func:`normalise_search_tag` for scalar parameters."""
    t = tag.strip(" \t\n\x0b\f\r")  # what \s stands for above
    if t.startswith("#"):
        t = t[1:]
    return t.lower()
