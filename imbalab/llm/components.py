"""Groups of linked items, and the comparison of all members of a group in bounded pieces."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imbalab.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with the smallest node that it reaches: ``node``, ``root``.

    Each round first links the larger neighbours of a node to the smallest one,
    then the smaller neighbours.  Chains halve, so the rounds grow with the
    logarithm of the longest chain.  Every round is written down.
    """

    def starred(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        done = staged(pairs.filter("a != b").distinct(), name)
        return done, tuple(done.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = starred(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    before = None
    while state != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links, _ = starred(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")), "large-star")
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links, state = starred(links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low")), "small-star")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def block_pairs(members: DataFrame, group: str, node: str, blocks: Column, *payload: str) -> DataFrame:
    """Spread each group's members over ``blocks`` blocks, and gather every pair of blocks in one row.

    Returns ``two_blocks`` and ``members``, an array of structs (``node``,
    ``side``, payload).  Two members are compared in exactly one row: the one of
    their two blocks, which are its two sides, or that of their common block,
    where all have side 0.  A block may be empty, so a row of two blocks may hold
    one side only; nothing is compared there.
    """
    own = F.pmod(F.xxhash64(node), F.col("_blocks"))
    spread = (
        members.withColumn("_blocks", blocks.cast("long")).withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
    )
    side = (F.col("_own") > F.col("_low")).cast("int").alias("side")
    return spread.groupBy(group, "_low", "_high").agg(F.collect_list(F.struct(F.col(node).alias("node"), side, *payload)).alias("members")).select((F.col("_low") < F.col("_high")).alias("two_blocks"), "members")


def first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first one that it reaches over the links between ``a`` and ``b``."""
    first = np.arange(n)
    while True:
        low, lower = np.minimum(first[a], first[b]), first.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower
