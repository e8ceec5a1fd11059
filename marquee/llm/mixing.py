"""Mixing sources to target weights, by Pareto order sampling.

Each source gets a target in words.  Every document is taken as many whole times as the target
holds the source.  The rest is sampled: a document draws a number from a hash of its id and
text, the odds of this draw are divided by the document's odds of inclusion, and documents are
taken in this order until the rest of the target is reached.  So the size of the sample is
fixed, while documents can have unequal probabilities.

No source is sorted as a whole.  Words are summed by source and slice of the order to find the
slice in which the target is reached, and only that slice is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.lake import ensure_checkpoint_dir, overwrite_parquet, run_folder

SPACE = r"\x20\x09-\x0D"
SLICES = 1 << 16


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    words = F.regexp_replace(F.btrim(text, F.lit(" \t\n\x0b\f\r")), f"[^{SPACE}]++[{SPACE}]*+", "x")
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target`` in words.

    ``weights`` go to the sources by name, repeating, null last.  They share ``share`` times all
    words; a target stops at ``most`` times its source, and the others share the excess.
    """
    everything = Window.partitionBy()  # one row per source, so a single task ranks them
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    table = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
             .withColumn("total", F.sum("source_size").over(everything) * share))
    # Sources reach their limits in the order of limit / weight.  If those before one are full, the
    # rest is shared at this many words for each unit of weight; the greatest such level is the final one.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("total") - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return table.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; null is a source."""
    sources = sources.withColumnRenamed("source", "same_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["same_source"]), "left").drop("same_source")


def with_place(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's columns and ``place`` in its order, from 0 to 1; null if nothing is sampled."""
    odds = lambda p: p / (1 - p)
    draw = odds(F.col("draw")) / (odds(F.col("part")) * F.col("preference"))
    return join_sources(rows, sources).withColumn("place", F.when(F.col("part") > 0, 1 - 1 / (1 + draw)))


def sample_ends(placed: DataFrame, folder: str) -> DataFrame:
    """Where each ``source`` stops: ``last``, its last place taken, and ``filler``, one later place.

    Documents are taken while they fit into ``rest``.  The filler is the document whose size
    comes nearest to the words that are then missing; it is null if the sample is nearer without it.
    """
    placed = placed.filter("place is not null").withColumn("slice", F.floor(F.col("place") * SLICES))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (placed.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
             .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .filter("before < rest and rest <= before + words")
             .select("source", F.col("slice").alias("edge"), "before"))
    edges = overwrite_parquet(edges, f"{folder}/edges")
    inside = join_sources(placed.select("source", "slice", "place", "size", "rest"), edges).filter("slice = edge")
    # Rows that share a place are counted together, as the window's range does.
    words = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    ends = inside.withColumn("words", words).groupBy("source").agg(
                F.coalesce(F.max(F.when(F.col("words") <= F.col("rest"), F.col("place"))),
                           (F.first("edge") - 0.5) / SLICES).alias("last"),
                (F.first("rest") - F.coalesce(F.max(F.when(F.col("words") <= F.col("rest"), F.col("words"))),
                                              F.first("before"))).alias("missing"))
    ends = overwrite_parquet(ends, f"{folder}/ends")
    off = F.abs(F.col("size") - F.col("missing"))
    fillers = (join_sources(placed.select("source", "place", "size"), ends)
               .filter((F.col("place") > F.col("last")) & (off < F.col("missing")))
               .groupBy("source").agg(F.min_by("place", F.struct(off, "place")).alias("filler")))
    return join_sources(ends.drop("missing"), fillers)


def mix(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most: int = 2,
        preference: str | None = None, seed: int = 42) -> DataFrame:
    """How many times a mix of all sources takes each document.

    The mix holds ``share`` times the words of ``docs``.  ``weights`` are the sources' weights in
    the order of their names, repeating, and no document is taken more than ``most`` times.
    ``preference`` names a column of numbers above 0 that multiply a document's odds in the sample.

    Returns ``doc_id``, ``text``, ``source``, ``size`` (its words), ``source_size``, ``target`` (words
    wanted of the source) and ``copies``.  Other columns are left behind.  A null text has no
    words, null is a source of its own, and a null preference counts as 1.  Rows equal in source,
    id and text are taken together.  Equal tables give equal mixes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text"), 12)
    liked = F.lit(1.0) if preference is None else F.coalesce(F.col(preference).cast("double"), F.lit(1.0))
    rows = docs.select("doc_id", "text", "source", word_count("text").alias("size"), liked.alias("preference"),
                       ((drawn + 0.5) / 2.0**52).alias("draw"))
    # The statistics read the words and draws of each document once, without its text.
    slim = rows.drop("doc_id", "text").checkpoint()
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("whole", F.floor(times)).withColumn("part", times - F.col("whole"))
               .withColumn("rest", F.col("part") * F.col("source_size")))
    # Spark knows the size of written tables, and broadcasts them where they are small.
    folder = run_folder(docs.sparkSession, "", "mixing")
    sources = overwrite_parquet(sources, f"{folder}/targets")
    ends = sample_ends(with_place(slim, sources), folder)
    sources = overwrite_parquet(join_sources(sources, ends), f"{folder}/sources")
    sampled = F.coalesce((F.col("place") <= F.col("last")) | (F.col("place") == F.col("filler")), F.lit(False))
    return with_place(rows, sources).select("doc_id", "text", "source", "size", "source_size", "target",
                                            (F.col("whole") + sampled.cast("int")).cast("int").alias("copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, numbered by ``copy`` from 1."""
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
