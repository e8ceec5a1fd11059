"""Similar-titles recommendations: exact top-k by shared tags, rating gap and title.

For a query film ``q`` (tags ``Tq``, rating ``rq``) the candidates are the
other films sharing at least one tag, ranked by shared tags (descending), gap
``|r - rq|`` (ascending), title by code point, then id.  Comparing every pair
is quadratic, and joining on single tags is too, since a few genres hold most
films.  The method here is exact and bounded:

1. Films with the same tags share their *blocks*: one per combination of their tags.  If some
   combination of a query's tags is held by more than ``k`` films, films that share fewer tags can't
   win, and the query's smaller combinations are left out.  Within a block a candidate is in the
   *cell* of its rating.  A cell keeps only its first ``k + 1`` films by ``(title, id)``; the
   extra one allows for the query film itself.
2. Cells of a block are numbered by rating.  A query visits each
   combination that it shares with some film and takes the ``k + 1`` nearest cells at or below ``rq``
   and the ``k + 1`` nearest above it.
3. The gathered candidates get their exact shared count and gap and are ranked.

Queries of equal tags and rating rank all films alike, so they search once, for ``k + 1`` films.
Each then leaves itself out.  The search thus grows with the distinct tag sets and ratings.

Why it is exact: let ``b`` be in the true top ``k`` of ``q`` and ``T`` their
shared tags.  Every film of block ``T`` shares at least ``|T|`` tags with
``q``, so anything beating ``b`` inside block ``T`` on (gap, title, id) beats it
overall too; fewer than ``k`` films other than ``q`` can.  A film cut from a
cell, or lying beyond ``k + 1`` cells on its side, would be beaten by at least
``k`` others, so ``b`` is gathered through block ``T``.

Cost per query film: at most ``(2k + 2)(k + 1)`` candidates per combination, whatever the number of
films.  Most films have few tags and share all of them with more than ``k`` others, which leaves
one combination.  Tag sets too long for all their combinations are paired with the others instead.
The per-cell cut is a ``row_number() <= n`` filter, which
Spark plans with a partial group limit before the shuffle, so a hot genre
never reaches one task whole.  Cell numbering sorts each block's distinct
ratings (not its films).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tags import UNKNOWN_TAG, genre_tags, without_tags

NO_RECOMMENDATION = "N/A"
SEPARATOR = ", "


MOST_TAGS = 10  # of sets that are taken apart into all their combinations
FREQUENT_TAGS = 63  # that fit the bits of a positive number


def combinations_of(tags: str) -> Column:
    """All combinations of one or more elements of a sorted array, each sorted."""
    none = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(tags, none, lambda made, t: F.concat(made, F.transform(made, lambda c: F.array_append(c, t))))
    return F.filter(grown, lambda c: F.size(c) > 0)


def shared_blocks(queries: DataFrame, candidates: DataFrame, k: int, scope) -> tuple[DataFrame, DataFrame]:
    """The blocks of each distinct tag set: ``(queries' qtags, block)`` and ``(candidates' tags, block)``.

    A block is a combination of tags within one ``scope``.  Any two sets that share tags have the
    combination of these in common, unless more than ``k`` films share more with the query.
    """
    scope = list(scope)
    q = queries.groupBy(*scope, "qtags").agg(F.min("qid").alias("least"), F.max("qid").alias("most"))
    # Films that are listed as several candidates can't be told apart here, so they count as none.
    films = F.count(F.lit(1)) if "mult" not in candidates.columns else F.lit(0)
    c = candidates.groupBy(*scope, "tags").agg(films.alias("films"), F.max("id").alias("holder"))
    long = lambda tags: F.size(tags) > MOST_TAGS

    held = c.where(~long("tags")).select(*scope, "tags", "films", "holder", F.explode(combinations_of("tags")).alias("common"))
    sizes = held.groupBy(*scope, "common").agg(F.sum("films").alias("films"), F.max("holder").alias("holder"))
    # A combination that only the asking film itself holds leads nowhere.
    alone = (F.col("films") == 1) & (F.col("holder") == F.col("least")) & (F.col("least") == F.col("most"))
    enough = F.max(F.when(F.col("films") > k, F.size("common"))).over(Window.partitionBy(*scope, "qtags"))
    asked = (q.where(~long("qtags")).select(*q.columns, F.explode(combinations_of("qtags")).alias("common"))
             .join(sizes, [*scope, "common"]).where(~alone).withColumn("enough", enough)
             .where(F.size("common") >= F.coalesce("enough", F.lit(1))).select(*scope, "qtags", "common"))
    held = held.join(asked.select(*scope, "common").distinct(), [*scope, "common"]).select(*scope, "tags", "common")

    by_tag = lambda sets, tags: sets.select(*scope, tags, F.explode(tags).alias("tag"))
    pairs = (by_tag(q, "qtags").join(by_tag(c, "tags"), [*scope, "tag"]).where(long("qtags") | long("tags"))
             .select(*scope, "qtags", "tags", F.array_intersect("qtags", "tags").alias("common")).distinct())
    block = F.struct(*scope, F.col("common").alias("tags")).alias("block")
    return (asked.unionByName(pairs.drop("tags")).select(*scope, "qtags", block).distinct(),
            held.unionByName(pairs.drop("qtags")).select(*scope, "tags", block).distinct())


def collapse_candidates(rows: DataFrame, *, id_col: str = "tmdb_id", title: str = "title",
                        rating: str = "imdbRating", genre: str = "Genre",
                        ignore_tags=(UNKNOWN_TAG,), scope=()) -> DataFrame:
    """One candidate per film: its least (title, rating, tags) row, nulls first.

    Keeps films with a rating and at least one tag.  Columns: the ``scope``
    columns (films compete only within one scope, such as a snapshot date), id,
    title, name (title, or the id as text when null), rating, tags.
    """
    scope = list(scope)
    typed = rows.where(F.col(id_col).isNotNull()).select(
        *scope, F.col(id_col).alias("id"),
        F.struct(F.col(title).alias("title"), F.col(rating).alias("rating"),
                 without_tags(genre_tags(genre), ignore_tags).alias("tags")).alias("r"))
    least = typed.groupBy(*scope, "id").agg(F.min("r").alias("r")).select(*scope, "id", "r.*")
    return (least.where(F.col("rating").isNotNull() & (F.size("tags") > 0))
            .withColumn("name", F.coalesce(F.col("title"), F.col("id").cast("string"))))


def ranked_films(queries: DataFrame, candidates: DataFrame, *, k: int = 3, scope=()) -> DataFrame:
    """Every query with ``best``, its exact top ``k`` candidates in order, if it has any.

    ``queries`` has ``qid`` (the film's own id, never recommended to itself), ``qrating`` and
    ``qtags`` (a sorted, distinct, non-empty array); ``candidates`` has ``id``, ``name``,
    ``rating``, ``tags`` and optionally ``mult``, the number of identical
    candidate rows it stands for.  Both sides carry the ``scope`` columns, and
    films meet only within one scope.  Ratings may be decimal or double.  ``best`` holds structs of
    ``unshared`` (minus the number of shared tags), ``gap``, ``name`` and ``id``.
    """
    scope = list(scope)
    point = [*scope, "qrating", "qtags"]
    q_sets, c_blocks = shared_blocks(queries, candidates, k, scope)

    # 1. The first k + 1 films of equal tags and rating; then, per (block, rating cell), k + 1 of these.
    if "mult" in candidates.columns:
        films = candidates.groupBy(*scope, "tags", "rating", "id").agg(
            F.min("name").alias("first_name"), F.collect_list(F.struct("name", "tags", "mult")).alias("entries"))
    else:
        films = candidates.select(*scope, "tags", "rating", "id", F.col("name").alias("first_name"), F.array(
            F.struct("name", "tags", F.lit(1).cast("bigint").alias("mult"))).alias("entries"))
    alike = Window.partitionBy(*scope, "tags", "rating").orderBy("first_name", "id")
    films = films.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1)
    per_film = (films.join(c_blocks, [*scope, "tags"]).groupBy("block", "rating", "id")
                .agg(F.min("first_name").alias("first_name"), F.flatten(F.collect_list("entries")).alias("entries")))
    cell_order = Window.partitionBy("block", "rating").orderBy("first_name", "id")
    kept = (per_film.withColumn("_n", F.row_number().over(cell_order))
            .where(F.col("_n") <= k + 1).drop("_n"))
    cells = (kept.groupBy("block", "rating")
             .agg(F.collect_list(F.struct("id", "entries")).alias("members")))

    # 2. Number the cells of each block by rating; find where each query rating falls.
    q_blocks = queries.select(*point).distinct().join(q_sets, [*scope, "qtags"]).select(*point, "block")
    rating_type = candidates.schema["rating"].dataType
    points = (cells.select("block", "rating", F.lit(0).alias("side"))
              .unionByName(q_blocks.select("block", F.col("qrating").cast(rating_type)
                                           .alias("rating"), F.lit(1).alias("side")).distinct()))
    running = (Window.partitionBy("block").orderBy("rating", "side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = points.withColumn("idx", F.sum(1 - F.col("side")).over(running))
    cell_idx = (numbered.where(F.col("side") == 0).select("block", "rating", "idx")
                .join(cells, ["block", "rating"]))
    q_idx = numbered.where(F.col("side") == 1).select(
        "block", F.col("rating").alias("qr"), F.col("idx").alias("le"))

    # Each query visits cells le - k .. le + k + 1 of each of its blocks.
    visits = (q_blocks.join(q_idx, (q_blocks["block"] == q_idx["block"])
                            & (q_blocks["qrating"].cast(rating_type) == q_idx["qr"]))
              .select(*[q_blocks[c] for c in [*point, "block"]],
                      F.explode(F.sequence(F.col("le") - k, F.col("le") + k + 1)).alias("idx"))
              .where(F.col("idx") >= 1))

    # 3. Gather, score exactly, and keep k + 1 films: all that a query of this rating and these tags can need.
    gathered = (visits.join(cell_idx.select("block", "idx", "members", F.col("rating").alias("cr")),
                            ["block", "idx"])
                .select(*point, "cr", F.explode("members").alias("m"))
                .select(*point, "cr", F.col("m.id").alias("id"), F.explode("m.entries").alias("e")))
    row = F.struct((-F.size(F.array_intersect("qtags", "e.tags"))).alias("unshared"),
                   F.abs(F.col("cr") - F.col("qrating").cast(rating_type)).alias("gap"), F.col("e.name").alias("name"),
                   F.col("e.tags").alias("tags"), F.least(F.col("e.mult"), F.lit(k)).cast("int").alias("copies"))
    scored = (gathered.groupBy(*point, "id").agg(F.slice(F.array_sort(F.collect_set(row)), 1, k).alias("rows"))
              .withColumn("first", F.struct(*[F.col("rows")[0][c] for c in ("unshared", "gap", "name")])))
    nearest = (scored.withColumn("_n", F.row_number().over(Window.partitionBy(*point).orderBy("first", "id")))
               .where(F.col("_n") <= k + 1).groupBy(*point).agg(F.collect_list(F.struct("id", "rows")).alias("found")))

    # 4. A query leaves out its own film and takes the first k rows of the others.
    def copies(film: Column) -> Column:
        return F.flatten(F.transform(film["rows"], lambda r: F.array_repeat(
            F.struct(r["unshared"].alias("unshared"), r["gap"].alias("gap"), r["name"].alias("name"),
                     film["id"].alias("id")), r["copies"])))
    others = F.filter("found", lambda film: film["id"] != F.col("qid"))
    best = F.slice(F.array_sort(F.flatten(F.transform(others, copies))), 1, k)
    return (queries.select(*scope, "qid", "qrating", "qtags").join(nearest, point)
            .select(*scope, "qid", "qrating", "qtags", best.alias("best")).where(F.size("best") > 0))


def similar_lists(rows: DataFrame, *, k: int = 3, id_col: str = "tmdb_id", title: str = "title",
                  rating: str = "imdbRating", genre: str = "Genre",
                  ignore_tags=(UNKNOWN_TAG,), collapse_ids: bool = True,
                  float_ratings: bool = False, scope=()) -> DataFrame:
    """Per ``scope`` and film, the similar-titles lists of its rows: ``_lists``, for :func:`titles_of_row`.

    Only the named columns are read, so wide rows needn't take part.
    """
    scope = list(scope)
    tags_of = without_tags(genre_tags(genre), ignore_tags)
    if collapse_ids:
        cands = collapse_candidates(rows, id_col=id_col, title=title, rating=rating, genre=genre,
                                    ignore_tags=ignore_tags, scope=scope)
        cands = cands.select(*scope, "id", "name", _as_rating("rating", float_ratings).alias("rating"), "tags")
    else:
        cands = (rows.where(F.col(id_col).isNotNull()).select(
                    *scope, F.col(id_col).alias("id"),
                    F.coalesce(F.col(title), F.col(id_col).cast("string")).alias("name"),
                    _as_rating(rating, float_ratings).alias("rating"), tags_of.alias("tags"))
                 .where(F.col("rating").isNotNull() & (F.size("tags") > 0))
                 .groupBy(*scope, "id", "name", "rating", "tags")
                 .agg(F.count(F.lit(1)).alias("mult")))
    queries = (rows.select(*scope, F.col(id_col).alias("qid"), _as_rating(rating, float_ratings).alias("qrating"),
                           tags_of.alias("qtags"))
               .where(F.col("qid").isNotNull() & F.col("qrating").isNotNull() & (F.size("qtags") > 0)).distinct())
    text = F.array_join("best.name", SEPARATOR)
    return (ranked_films(queries, cands, k=k, scope=scope)
            .groupBy(*scope, F.col("qid").alias(id_col))
            .agg(F.collect_list(F.struct("qrating", "qtags", text.alias("text"))).alias("_lists")))


def titles_of_row(*, rating: str = "imdbRating", genre: str = "Genre", ignore_tags=(UNKNOWN_TAG,),
                  float_ratings: bool = False) -> Column:
    """The list in ``_lists`` made for a row's own rating and tags, or ``'N/A'``."""
    tags = without_tags(genre_tags(genre), ignore_tags)
    own = F.filter("_lists", lambda made: (made["qrating"] == _as_rating(rating, float_ratings)) & (made["qtags"] == tags))
    return F.coalesce(F.get(own, F.lit(0))["text"], F.lit(NO_RECOMMENDATION))


def _as_rating(column: str, float_ratings: bool) -> Column:
    return F.col(column).cast("float").cast("double") if float_ratings else F.col(column)


def similar_titles(rows: DataFrame, *, k: int = 3, id_col: str = "tmdb_id", title: str = "title",
                   rating: str = "imdbRating", genre: str = "Genre",
                   ignore_tags=(UNKNOWN_TAG,), collapse_ids: bool = True,
                   float_ratings: bool = False, out: str = "recommended_similar",
                   scope=()) -> DataFrame:
    """Adds ``out``: the ``k`` most similar other films' titles joined with ``', '``.

    Each row is a query with its own tags and rating; it gets ``'N/A'`` when
    its rating is null, its tags are empty or nothing shares a tag.  With
    ``collapse_ids`` each film is one candidate (its least row); without it every
    row is a candidate.  ``float_ratings`` rounds ratings to 32-bit floats and
    compares them as doubles.  Films are compared only within one ``scope``.
    """
    own = {"rating": rating, "genre": genre, "ignore_tags": ignore_tags, "float_ratings": float_ratings}
    lists = similar_lists(rows, k=k, id_col=id_col, title=title, collapse_ids=collapse_ids, scope=scope, **own)
    return rows.join(lists, [*scope, id_col], "left").select(*rows.columns, titles_of_row(**own).alias(out))


def similar_top_k(rows: DataFrame, *, k: int = 3, ignore_tags=(UNKNOWN_TAG,),
                  **cols) -> DataFrame:
    """For each qualifying film, its ``k`` most similar films, one row per rank."""
    cands = collapse_candidates(rows, ignore_tags=ignore_tags, **cols)
    queries = cands.select(F.col("id").alias("qid"), F.col("rating").alias("qrating"),
                           F.col("tags").alias("qtags"))
    ranked = ranked_films(queries, cands.select("id", "name", "rating", "tags"), k=k)
    return (ranked.select(F.col("qid").alias("film_id"), F.posexplode("best").alias("pos", "film"))
            .select("film_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("film.id").alias("candidate_id"),
                    F.col("film.name").alias("candidate_title"), (-F.col("film.unshared")).cast("int").alias("shared"),
                    F.col("film.gap").cast(cands.schema["rating"].dataType).alias("gap")))


def overlap_pairs(rows: DataFrame, *, ignore_tags=(UNKNOWN_TAG,), part_size: int = 2_000, **cols) -> DataFrame:
    """Every ordered pair of distinct qualifying films sharing a tag.

    The output is all such pairs by definition.  Films meet under each shared tag, and a pair
    is kept under the first of them only, so pairs are never grouped.  A tag's films are split into
    parts of about ``part_size``.  Any two parts meet as a *cell* of their own, and there are as many
    tasks as cells, so more films give more tasks and not longer ones.

    The most frequent tags are bits of a number, so most pairs are compared without looking at text.
    """
    cands = collapse_candidates(rows, ignore_tags=ignore_tags, **cols)
    counts = cands.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("films"))
    parts = F.ceil(F.col("films") / part_size).cast("int")
    cells = counts.agg(F.sum(parts.cast("bigint") * parts)).first()[0] or 1
    frequent = [r["tag"] for r in counts.orderBy(F.desc("films"), "tag").limit(FREQUENT_TAGS).collect()]

    known = F.array(*[F.lit(t) for t in frequent]).cast("array<string>")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    bit = lambda tag: F.when(F.array_contains(known, tag), F.call_function(
        "shiftleft", one, (F.array_position(known, tag) - 1).cast("int"))).otherwise(none)
    films = cands.select("id", "rating", F.aggregate("tags", none, lambda bits, t: bits.bitwiseOR(bit(t))).alias("bits"),
                         F.array_except("tags", known).alias("rare"), F.explode("tags").alias("tag"))
    films = (films.withColumn("bit", bit(F.col("tag"))).join(counts.select("tag", parts.alias("parts")), "tag")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cell = ["tag", "row", "column"]
    a = films.withColumnRenamed("part", "row").withColumn("column", each).repartition(cells, *cell).alias("a")
    b = films.withColumnRenamed("part", "column").withColumn("row", each).repartition(cells, *cell).alias("b")

    bits = F.col("a.bits").bitwiseAND(F.col("b.bits"))
    rare = F.array_intersect("a.rare", "b.rare")
    first = F.when(F.col("a.bit") != 0, bits.bitwiseAND(-bits) == F.col("a.bit")).otherwise(
        (bits == 0) & (rare[0] == F.col("a.tag")))
    both_rare = (F.size("a.rare") > 0) & (F.size("b.rare") > 0)
    pairs = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cell]).where((F.col("a.id") != F.col("b.id")) & first)
    return pairs.select(F.col("a.id").alias("film_id"), F.col("b.id").alias("candidate_id"),
                        (F.bit_count(bits) + F.when(both_rare, F.size(rare)).otherwise(0)).alias("shared"),
                        F.abs(F.col("a.rating") - F.col("b.rating")).cast(cands.schema["rating"].dataType).alias("gap"))


def min_hash_buckets(tags: str, hashes: int) -> Column:
    """Buckets of a tag set: each tag, pairs of least tags under ``hashes`` orders, and the whole set.

    The least tags of two sets agree with a probability equal to their Jaccard similarity.
    """
    least = [F.array_min(F.transform(tags, lambda t: F.xxhash64(F.lit(i), t))) for i in range(hashes)]
    pairs = F.array(*[F.xxhash64(a, b) for a, b in zip(least, least[1:] + least[:1])],
                    F.xxhash64(F.array_join(tags, "\0")))
    return F.array_distinct(F.concat(F.transform(tags, lambda t: F.xxhash64(t)), pairs))


def approximate_similar(rows: DataFrame, *, k: int = 3, ignore_tags=(UNKNOWN_TAG,), hashes: int = 4, near: int = 12,
                        part_size: int = 100_000, id_col: str = "tmdb_id", title: str = "title",
                        rating: str = "imdbRating", genre: str = "Genre", out: str = "recommended_similar") -> DataFrame:
    """A similar-titles list whose cost grows with the films and their tags, not with pairs of them.

    Films meet under each of their tags and in MinHash buckets of their tag sets.  There each film is
    compared with the ``near`` films on either side of its rating only, however many carry its
    tags.  These candidates are ranked by shared tags, rating gap, title and id like the exact lists,
    of which they find most entries; a catalog of up to ``near`` films has exact ones.  A bucket of more than
    ``part_size`` films is split at random, where each part still holds films of every rating.
    """
    names = {"id_col": id_col, "title": title, "rating": rating, "genre": genre}
    films = collapse_candidates(rows, ignore_tags=ignore_tags, **names).select("id", "rating", "tags", "name")
    asked = (rows.select(F.col(id_col).alias("id"), F.col(rating).alias("rating"),
                         without_tags(genre_tags(genre), ignore_tags).alias("tags")).distinct()
             .where(F.col("id").isNotNull() & F.col("rating").isNotNull() & (F.size("tags") > 0)))
    # A film listed with several ratings or tag sets asks with each and is a candidate with one.
    key = ["id", "rating", "tags"]
    placed = asked.join(films, key, "left").withColumn("bucket", F.explode(min_hash_buckets("tags", hashes)))
    parts = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    placed = placed.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    beside = Window.partitionBy("bucket", "part").orderBy("rating", "id").rowsBetween(-near, near)
    candidate = F.when(F.col("name").isNotNull(), F.struct(*key, "name"))
    met = (placed.select(*key, F.collect_list(candidate).over(beside).alias("others")).select(*key, F.explode("others").alias("other"))
           .where(F.col("id") != F.col("other.id")))
    rank = F.struct((-F.size(F.array_intersect("tags", "other.tags"))).alias("shared"),
                    F.abs(F.col("rating") - F.col("other.rating")).alias("gap"), "other.name", "other.id")
    found = met.select(*key, rank.alias("rank")).where("rank.shared < 0").distinct()
    first = Window.partitionBy(*key).orderBy("rank")
    lists = (found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).groupBy(*key)
             .agg(F.array_join(F.array_sort(F.collect_list("rank"))["name"], SEPARATOR).alias("_list"))
             .select(*[F.col(c).alias(f"_{c}") for c in key], "_list"))
    tags = without_tags(genre_tags(genre), ignore_tags)
    same = (F.col(id_col) == F.col("_id")) & (F.col(rating) == F.col("_rating")) & (tags == F.col("_tags"))
    return rows.join(lists, same, "left").select(
        *rows.columns, F.coalesce("_list", F.lit(NO_RECOMMENDATION)).alias(out))
