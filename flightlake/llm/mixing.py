"""Repeats documents so that each source reaches its target share of all words.

Sizes are summed per source and per slice of a seeded hash of the id, which is the only
aggregation.  A source's repetition rate is its target over its size: every document is
taken floor(rate) times, and once more if its hash lies below the source's threshold.  The
threshold is the slice border at which the extra copies come closest to the rate's
fraction, so that the words taken meet the target even where documents differ widely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import shared_root

#: A word is a run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
#: Rates of so many sources are broadcast; beyond it the join shuffles.
BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``target`` words per source from (``source_key``, ``source_size``).

    The sources in code-point order, null last, get the weights in turn and share the sum of all
    sizes by weight.  No target exceeds ``most`` times its source's size; the excess is shared
    again by weight.  That ends at one common level of words per weight, found here from the
    sources in the order in which they would reach their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source_key").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    order = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source_key").asc_nulls_last())
    below = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - most * F.col("below")) / F.col("above")
    return (sizes.withColumn("weight", weight).withColumn("below", below).withColumn("above", above)
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(most * F.col("source_size").cast("double"),
                                          F.col("level") * F.col("weight")))
            .select("source_key", "source_size", "target"))


def mix_sources(docs: DataFrame, *, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", weights: Sequence[int] = (5, 2, 1), most: int = 3,
                seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    ``copies`` says how often the mix takes the document, at most ``most`` times; reruns agree.
    A null source is a source of its own, a null or empty text has size 0, rows that repeat an
    id are taken alike, and an empty table gives no rows.  Existing columns with the four new
    names are replaced.
    """
    spark = docs.sparkSession
    shared_root(spark)
    new = ("size", "source_size", "target", "copies")
    part = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(SLICES))
    cells = (docs.select(F.col(source_column).alias("source_key"), part.alias("slice"),
                         word_count(text_column).alias("size"))
             .groupBy("source_key", "slice").agg(F.sum("size").alias("size")).checkpoint())
    targets = source_targets(cells.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, most)

    running = Window.partitionBy("source_key").orderBy("slice")
    borders = (cells.withColumn("upto", F.sum("size").over(running)).withColumn("border", F.col("slice") + 1)
               .select("source_key", F.explode(F.array(F.struct("border", "upto"), F.struct(
                   F.lit(0).cast("long").alias("border"), F.lit(0).cast("long").alias("upto")))).alias("cut")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    t = targets.withColumn("whole", whole).alias("t")
    off = F.abs(F.col("whole") * F.col("source_size") + F.col("cut.upto") - F.col("target"))
    rates = (borders.alias("b").join(t, F.col("b.source_key").eqNullSafe(F.col("t.source_key")))
             .groupBy("t.source_key", "source_size", "target", "whole")
             .agg(F.min(F.struct(off, F.col("cut.border").alias("border"))).alias("best"))
             .select(F.col("source_key").alias("rate_source"), F.col("source_size").alias("rate_size"),
                     F.col("target").alias("rate_target"), "whole", F.col("best.border").alias("border"))
             .checkpoint())
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    kept = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in new]
    copies = F.least(F.lit(most), F.col("whole") + F.when(
        F.pmod(F.xxhash64(F.col(f"d.`{id_column}`"), F.lit(seed)), F.lit(SLICES)) < F.col("border"), 1).otherwise(0))
    return (docs.alias("d").join(rates, F.col(f"d.`{source_column}`").eqNullSafe(F.col("rate_source")))
            .select(*kept, word_count(f"d.`{text_column}`").alias("size"), F.col("rate_size").alias("source_size"),
                    F.col("rate_target").alias("target"), copies.cast("long").alias("copies")))


def emit_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each document as many times as ``copies`` says, with only ``columns``."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("copy_number", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in columns]))
