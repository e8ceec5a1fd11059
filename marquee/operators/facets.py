"""Breakdowns of published films by the values of several fields, from one pass over their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tags import genre_tags

WHOLE_FIELDS = ("original_language", "media_type", "Rated", "Year")
LIST_FIELDS = ("Language", "Country")


def facet_values() -> dict[str, Column]:
    """Each facet's distinct values of a film; null and empty text are none."""
    pieces = lambda name: F.transform(F.split(name, ","), lambda v: F.btrim(v))
    values = ({name: F.array(name) for name in WHOLE_FIELDS} | {name: pieces(name) for name in LIST_FIELDS}
              | {"Genre": genre_tags("Genre")})
    return {name: F.array_distinct(F.filter(v, lambda x: x != "")) for name, v in values.items()}


def dashboard_facets(serving: DataFrame) -> DataFrame:
    """Films, mean score, mean rating and revenue per date, facet and value.

    A film counts once under each of its values.  Each row is read once, and a common value is
    summed up in every task before the rest is shuffled.
    """
    def named(facet: str, values: Column) -> Column:
        pairs = F.transform(values, lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))
        return F.coalesce(pairs, F.array().cast("array<struct<facet: string, value: string>>"))

    values = F.flatten(F.array(*[named(*item) for item in facet_values().items()]))
    return (serving.select("snapshot_date", "popularity_score", "imdbRating", "BoxOffice", F.explode(values).alias("v"))
            .groupBy("snapshot_date", "v.facet", "v.value")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("popularity_score").alias("mean_score"),
                 F.avg("imdbRating").alias("mean_rating"),
                 F.sum(F.col("BoxOffice").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_box_office")))
