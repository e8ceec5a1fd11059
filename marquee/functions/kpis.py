"""The three enrichment KPIs as exact decimal column expressions.

Doubles enter the arithmetic through their shortest decimal form (Spark's
double-to-decimal cast), the arithmetic is exact decimal, the result is rounded
half away from zero and stored as double.  Decimal zero has no sign, so a
result is never -0.0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds the shortest decimal form of any double of ordinary size, and leaves room for a weight.
_WORK = "decimal(34,17)"

# Default weights of the popularity score: vote average, popularity, rating.
SCORE_WEIGHTS = (Decimal("0.4"), Decimal("0.3"), Decimal("0.3"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c) -> Column:
    """The exact decimal, null if the value is null or has more than 17 integer digits."""
    return _col(c).try_cast(_WORK)


def _double(c) -> Column:
    return _col(c).cast("double")


def rating_difference(vote_average, rating, places: int = 2) -> Column:
    """``vote_average - rating`` to ``places`` decimals; null if either is null.

    Values too large for the exact arithmetic are subtracted as doubles.
    """
    return F.coalesce(F.round(_exact(vote_average) - _exact(rating), places).cast("double"),
                      F.round(_double(vote_average) - _double(rating), places))


def box_office_per_vote(box_office, votes, places: int = 2) -> Column:
    """``box_office / votes`` to ``places`` decimals, only for positive votes."""
    n, d = _col(box_office), _col(votes)
    quotient = n.cast("decimal(20,0)") / d.cast("decimal(20,0)")
    return F.when(n.isNotNull() & (d > 0), F.round(quotient, places).cast("double"))


def weighted_score(vote_average, popularity, rating, weights=SCORE_WEIGHTS,
                   places: int = 2) -> Column:
    """Weighted sum of three inputs, each null counted as zero; never null.

    Values too large for the exact arithmetic are weighted as doubles.
    """
    inputs = (vote_average, popularity, rating)

    def total(value, factor) -> Column:
        terms = [F.when(_col(c).isNotNull(), value(c)).otherwise(value(F.lit(0))) * factor(w)
                 for c, w in zip(inputs, weights)]
        return F.round(terms[0] + terms[1] + terms[2], places).cast("double")

    return F.coalesce(total(_exact, lambda w: F.lit(Decimal(str(w)))),
                      total(_double, lambda w: F.lit(float(w))))
