"""Estimated ratings for films that have none, from models that never see the film's own rating."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tags import genre_tags

# Counts and amounts span many magnitudes and enter as logarithms.
LOGARITHMS = ("vote_count", "popularity", "imdbVotes", "BoxOffice")
PLAIN = ("vote_average", "Runtime", "Year", "Metascore")
FOLDS, LOWEST, HIGHEST = 5, 0.0, 10.0


def usual(c: Column, low: float, high: float) -> Column:
    """A finite number between the bounds, or null."""
    return F.when(~F.isnan(c) & c.between(low, high), c)


def with_features(films: DataFrame) -> DataFrame:
    """Adds ``numbers``, with a mark for each missing one, and ``tags``.  No column made from the rating is used."""
    number = lambda name: F.col(name).try_cast("double")
    inputs = ([F.log1p(usual(number(name), 0, 1e15)) for name in LOGARITHMS]
              + [usual(number(name), 0, 1e4) / (100 if name in ("Runtime", "Metascore") else 1000 if name == "Year" else 1)
                 for name in PLAIN])
    tags = F.concat(genre_tags("Genre"), F.array(F.concat(F.lit("language "), F.coalesce("original_language", F.lit("")))))
    columns = {f"_n{i}": F.coalesce(c, F.lit(0.0)) for i, c in enumerate(inputs)}
    columns |= {f"_m{i}": c.isNull().cast("double") for i, c in enumerate(inputs)}
    return films.withColumns(columns | {"_tags": tags})


def estimate_ratings(films: DataFrame, key: str = "tmdb_id", rating: str = "imdbRating") -> DataFrame:
    """``films`` with ``estimated_rating``, a number from 0 to 10 for every film.

    Films fall into five folds by their key.  Each fold is estimated by a linear model trained on
    the rated films of the others, so a film's rating can't affect its own estimate.  Without rated
    films elsewhere the estimate is the middle of the scale.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS))
    rows = with_features(films).withColumns({"_fold": fold, "_label": F.col(rating).cast("double")})
    rated = rows.where(F.col("_label").isNotNull() & ~F.isnan("_label"))
    inputs = [c for c in rows.columns if c.startswith(("_n", "_m"))]
    steps = [HashingTF(inputCol="_tags", outputCol="_hashed", numFeatures=64, binary=True),
             VectorAssembler(inputCols=[*inputs, "_hashed"], outputCol="_features")]
    model = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_estimate", regParam=0.05,
                             solver="normal")
    sizes = {r["_fold"]: r["count"] for r in rated.groupBy("_fold").count().collect()}
    parts = []
    for number in range(FOLDS):
        own = rows.where(F.col("_fold") == number)
        if sum(sizes.values()) > sizes.get(number, 0):
            own = Pipeline(stages=[*steps, model]).fit(rated.where(F.col("_fold") != number)).transform(own)
        else:
            own = own.withColumn("_estimate", F.lit((LOWEST + HIGHEST) / 2))
        estimate = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("_estimate")))
        parts.append(own.select(*films.columns, estimate.alias("estimated_rating")))
    made = parts[0]
    for part in parts[1:]:
        made = made.unionByName(part)
    return made


def rating_error(estimates: DataFrame, rating: str = "imdbRating") -> DataFrame:
    """One row: rated films, and the root mean square error of their estimates."""
    off = F.col("estimated_rating") - F.col(rating).cast("double")
    return estimates.agg(F.count(rating).alias("rated_films"), F.sqrt(F.avg(off * off)).alias("error"))
