"""Genre text to normalised tag sets, and the similarity of two tag sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from each comma-separated piece of a genre text.
TAG_TRIM = " \t\r\n"
# The tag the unknown-genre sentinel becomes; the recommender skips it by default.
UNKNOWN_TAG = "n/a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tags(c) -> Column:
    """Comma-separated text to a sorted set of trimmed lower-case tags.

    Null gives the empty array; empty pieces and repeats are dropped, and the
    tags are sorted by code point.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",")
    cleaned = F.transform(pieces, lambda t: F.lower(F.btrim(t, F.lit(TAG_TRIM))))
    return F.array_sort(F.array_distinct(F.array_remove(cleaned, "")))


def without_tags(tags, ignore=(UNKNOWN_TAG,)) -> Column:
    """``tags`` minus every tag in ``ignore``."""
    tags = _col(tags)
    if not ignore:
        return tags
    return F.array_except(tags, F.array(*[F.lit(t) for t in ignore]))


def shared_tags(a, b) -> Column:
    """Number of tags two tag sets have in common."""
    return F.size(F.array_intersect(_col(a), _col(b)))
