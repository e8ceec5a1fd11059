"""As-of join: for every left row, the latest right row of its key up to a time.

Rows of both sides are put in one order of key and time and dealt to tasks by range, so each
task holds a *block* of consecutive rows, whatever their keys.  A running ``last`` finds the
match inside a block.  A key whose rows span several blocks gets the last right row of the
blocks before from a small table with one row for each such border.  So one id may hold most rows,
of all time or of a single minute, and its work is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.lake import ensure_checkpoint_dir


def latest_before(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str, until: Column,
                  right_time: str, tie_order: Sequence[str] = (), inclusive: bool = True,
                  match: str = "_match") -> DataFrame:
    """Attach to each left row the latest right row of equal key, of any age.

    The match has the greatest ``right_time`` up to ``until``, an expression over ``left`` in UTC
    microseconds, or before it unless ``inclusive``.  Ties go to the greatest ``tie_order``, nulls
    lowest.  Left rows keep every column and gain ``match``, a struct of all right columns, which is
    null when nothing matches or the key is null.
    """
    ensure_checkpoint_dir(left.sparkSession)
    kinds = {"_left": left.select(F.struct(*left.columns).alias("s")).schema["s"].dataType,
             "_right": right.select(F.struct(*right.columns).alias("s")).schema["s"].dataType}
    ties = [f"_o{i}" for i in range(len(tie_order))]
    rights = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"), F.unix_micros(right_time).alias("_t"), F.lit(0 if inclusive else 2).alias("_side"),
        *[F.col(c).alias(o) for c, o in zip(tie_order, ties)], F.lit(0).cast("bigint").alias("_n"),
        F.lit(None).cast(kinds["_left"]).alias("_left"), F.struct(*right.columns).alias("_right"))
    # Left rows of one key and time differ in their hash, so that a crowd of them can be split too.
    lefts = left.where(F.col(left_key).isNotNull()).select(
        F.col(left_key).alias("_k"), until.alias("_t"), F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(o) for c, o in zip(tie_order, ties)],
        F.xxhash64(*left.columns).alias("_n"), F.struct(*left.columns).alias("_left"),
        F.lit(None).cast(kinds["_right"]).alias("_right"))
    order = ["_t", "_side", *ties, "_n"]
    # The blocks are read twice below, and have to be the same both times.
    rows = (rights.unionByName(lefts).repartitionByRange("_k", *order)
            .withColumn("_block", F.spark_partition_id()).checkpoint())

    blocks = rows.groupBy("_k", "_block").agg(
        F.max_by("_right", F.when(F.col("_side") != 1, F.struct("_t", *ties))).alias("_latest"))
    earlier = Window.partitionBy("_k").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.withColumn("_carried", F.last("_latest", ignorenulls=True).over(earlier))
               .where(F.col("_carried").isNotNull()).select("_k", "_block", "_carried"))
    running = (Window.partitionBy("_k", "_block").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.select("_k", "_block", "_side", "_left", F.last("_right", ignorenulls=True).over(running).alias("_seen"))
             .where(F.col("_side") == 1).join(carried, ["_k", "_block"], "left")
             .select("_left.*", F.coalesce("_seen", "_carried").alias(match)))
    return found.unionByName(left.where(F.col(left_key).isNull())
                             .withColumn(match, F.lit(None).cast(kinds["_right"])))
