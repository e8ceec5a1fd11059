"""Names, column lists and readers of the raw landings and derived tables.

The raw landings are Parquet tables:

* ``trending_pages``   - one landed page of the daily trending-films feed
* ``id_links``         - one crosswalk lookup from a film id to its external id
* ``detail_responses`` - one landed response of the details service
* ``index_fields``     - the serving field mapping

Film column names live here and in ``plans`` only; operators take them as
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 19 text fields of a details-service payload, in payload order.
BODY_FIELDS = (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "imdbRating", "imdbVotes", "BoxOffice",
    "Metascore", "Type", "Response", "Error",
)

# The 15 payload fields the formatting job keeps (Writer, Type, Response and Error go).
FLAT_DETAIL_FIELDS = (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Actors",
    "Plot", "Language", "Country", "imdbRating", "imdbVotes", "BoxOffice", "Metascore",
)

# The typed catalog table, in column order.
CATALOG_COLUMNS = (
    "tmdb_id", "title", "overview", "release_date", "vote_average", "vote_count",
    "popularity", "genre_ids", "original_language", "media_type",
)

# The typed details table, in column order.
DETAILS_COLUMNS = (
    "tmdb_id", "imdb_id", "Title", "Year", "Rated", "Released", "Runtime", "Genre",
    "Director", "Actors", "Plot", "Language", "Country", "imdbRating", "imdbVotes",
    "BoxOffice", "Metascore",
)

# The 25 columns of the catalog-details join, in column order.
JOINED_COLUMNS = (
    "tmdb_id", "imdb_id", "title", "overview", "release_date", "vote_average",
    "vote_count", "popularity", "genre_ids", "original_language", "media_type",
    "Director", "Actors", "Genre", "Runtime", "Rated", "imdbRating", "imdbVotes",
    "BoxOffice", "Metascore", "Language", "Country", "Plot", "Year", "Released",
)

KPI_COLUMNS = ("rating_diff", "box_office_per_vote", "popularity_score")
RECOMMENDATION_COLUMN = "recommended_similar"
ENRICHED_COLUMNS = JOINED_COLUMNS + KPI_COLUMNS + (RECOMMENDATION_COLUMN,)

BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BODY_FIELDS])

CATALOG_SCHEMA = T.StructType([
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.TimestampType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("original_language", T.StringType()),
    T.StructField("media_type", T.StringType()),
])

DETAILS_RECORD_SCHEMA = T.StructType([
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("omdb", BODY_SCHEMA),
])

RAW_TABLES = ("trending_pages", "id_links", "detail_responses", "index_fields")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four landed tables of a lake folder, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
