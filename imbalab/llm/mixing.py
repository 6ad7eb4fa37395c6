"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over the course of training.  The
integral of its weight up to a moment, scaled to the source's target, is the
number of words demanded from it by then.  Each copy of a document that the mix
takes stands at the moment when its source's demand reaches the words taken
before it, and the range sort of all copies by that moment is the training
order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.llm.staging import staged

#: Rows put in order at a time, if they were all of one source.
RANGE_ROWS = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``place``.

    ``sizes`` has one row per source (``source``, ``source_size``) and keeps its
    other columns.  In order of
    code points, null last, the sources weigh ``weights``, repeating.  They
    share ``share`` times all words by weight; a target stops at ``most`` times
    its source's size, and the excess is shared again among the others.

    A source is at its limit exactly if the level ``target / weight`` of the
    others exceeds its own limit per weight.  With the sources in order of
    that limit, running sums give the level at which the targets add up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "place")
    before, after, everything = (by_limit.rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    return (
        sizes.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        # The first source that stays below its limit sets the level of all that follow; levels after it are lower.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
        .drop("weight", "left", "level")
    )


def moment(demanded: Column, start: Column, end: Column) -> Column:
    """When a share (0 to 1) of a source's words is demanded, if its weight runs from ``start`` to ``end`` in a straight line.

    Up to moment t the weight integrates to ``start t + (end - start) t^2 / 2``;
    this solves for t.
    """
    total = (start + end) / 2
    return 2 * total * demanded / (start + F.sqrt(start * start + 2 * (end - start) * total * demanded))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                tilt: float = 0.5, seed: int = 0, into: str = "mix") -> DataFrame:
    """Choose how often each document (``doc_id``, ``text``, ``source``) is trained on, and when.

    Returns the columns of ``docs`` and a struct ``into`` with ``size`` (words of
    the text), ``source_size``, ``target`` (words to take from its source),
    ``copies``, ``taken`` (``copies`` times ``size``) and ``moments`` (for each
    copy its place in training, from 0 to 1).  A column of that name is replaced.

    The documents of a source stand in a random order fixed by ``seed`` and
    their content.  Going round that order, a copy is taken if at least half of
    it fits in the target, so a source misses its target by half a document at
    most.  Every second source starts with a weight raised by ``tilt`` (a share
    of its mean weight, below 1) that falls to one lowered by it; the others do
    the opposite.

    A null or empty text has no words and is never taken.  A null source is a
    source of its own.  Rows without an id and repeated rows count one by one.
    An empty table gives no rows.
    """
    text = F.col("text").cast("string")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    # A window over a whole source could hold a third of all rows.  The order is cut into
    # equal ranges of the draw instead, whose totals are summed apart.
    ranges = docs.count() // RANGE_ROWS + 1
    part = F.floor((draw.cast("double") / 2.0**64 + 0.5) * ranges)
    sized = docs.withColumns({
        "_mix_part": F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("source"), part.alias("part")),
        "_mix_size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
        "_mix_draw": draw,
    })
    totals = staged(sized.groupBy("_mix_part").agg(F.sum("_mix_size").alias("words")), "mix-totals")
    source = F.when(~F.col("_mix_part.none"), F.col("_mix_part.source"))
    totals = totals.withColumns({"source": source, "key": F.struct("_mix_part.none", "_mix_part.source")})
    targets = source_targets(totals.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("key").orderBy("_mix_part.part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_mix_start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets.select("key", F.struct("source_size", "target", "place").alias("_mix_goal")), "key").select("_mix_part", "_mix_start", "_mix_goal")

    within = Window.partitionBy("_mix_part").orderBy("_mix_draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size, goal = F.col("_mix_size"), F.col("_mix_goal")
    middle = F.col("_mix_start") + F.sum("_mix_size").over(within) - size / 2
    rising = F.when(goal["place"] % 2 == 0, -tilt).otherwise(tilt)
    rounds = F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))
    reached = F.transform(F.filter(rounds, lambda r: (size > 0) & (F.col("_mix_middle") + r * goal["source_size"] <= goal["target"])),
                          lambda r: moment((F.col("_mix_middle") + r * goal["source_size"]) / goal["target"], 1 - rising, 1 + rising))
    return (
        sized.join(starts, "_mix_part").withColumn("_mix_middle", middle).withColumn("_mix_moments", reached)
        .withColumn(into, F.struct(size.alias("size"), goal["source_size"].alias("source_size"), goal["target"].alias("target"),
                                   F.size("_mix_moments").alias("copies"), (F.size("_mix_moments") * size).alias("taken"), F.col("_mix_moments").alias("moments")))
        .select(*dict.fromkeys([*docs.columns, into]))
    )


def training_order(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """One row per copy that the mix takes, sorted by its moment across all partitions, without the ``mix`` column."""
    copies = mixed.withColumn("_mix_moment", F.explode(F.col(mix)["moments"]))
    return copies.orderBy("_mix_moment", "doc_id").drop("_mix_moment", mix)
