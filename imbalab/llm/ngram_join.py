"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-grams.

1. Every text becomes its set of n-grams, as 64-bit hashes, and a MinHash
   signature of it.  Texts with the same set are one node from here on.
2. Nodes that agree in a whole band of their signatures are candidates.  Their
   signatures are compared a few values at a time; a pair is dropped as soon as
   it is improbable, given the values that agreed so far, that its similarity
   reaches the threshold.  What is left ties nodes into clusters.
3. Within a cluster every pair is verified on the n-grams themselves.

Links are never listed one by one: tasks return a node's number of links and
its place in the group.  A group of thousands of near copies so costs time, but
no pile of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imbalab.llm.components import block_pairs, components, first_linked
from imbalab.llm.staging import staged

BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
#: Signature values compared before the next pruning.
STEP = 8
#: Nodes of a block, and n-grams of a block, in the comparison of large groups.
BLOCK_NODES, BLOCK_NGRAMS = 512, 1_000_000

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**63, VALUES, dtype=np.uint64)


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a text of fewer words is one n-gram, one without words none."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    size = min(n, len(words))
    if not size:
        return words
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    grams ^= grams >> np.uint64(31)
    return np.unique(grams * np.uint64(0xBF58476D1CE4E5B9))


def signature(grams: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set."""
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(grams), 4096):
        some = (grams[i : i + 4096, None] * _FACTORS + _TERMS) >> np.uint64(32)
        least = np.minimum(least, some.min(axis=0).astype(np.uint32))
    return least


def needed_agreements(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values the fewest that must agree for a pair to stay.

    With every similarity equally likely beforehand, the probability that it
    reaches the threshold after m of n values agreed is that of at most m hits
    in n + 1 draws with the threshold as chance.
    """
    needed = np.zeros(VALUES + 1, int)
    for n in range(1, VALUES + 1):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
        needed[n] = m
    return needed


def _others(two_blocks: bool, sides: np.ndarray, i: int) -> np.ndarray:
    """Members to compare with member i: later ones, on the other side if two blocks are compared."""
    later = np.arange(i + 1, len(sides))
    return later[sides[later] != sides[i]] if two_blocks else later


def _likely_groups(two_blocks: bool, nodes: np.ndarray, sides: np.ndarray, signatures: np.ndarray, needed: np.ndarray) -> Iterator[tuple[int, int]]:
    """(node, first node of its group) after pruning by signature."""
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    for i in range(len(nodes)):
        others = _others(two_blocks, sides, i)
        agreed = np.zeros(len(others), int)
        for start in range(0, VALUES, STEP):
            agreed += (signatures[others, start : start + STEP] == signatures[i, start : start + STEP]).sum(axis=1)
            stay = agreed >= needed[start + STEP]
            others, agreed = others[stay], agreed[stay]
            if not len(others):
                break
        pairs.append((np.full(len(others), i), others))
    roots = first_linked(len(nodes), *map(np.concatenate, zip(*pairs, strict=True)))
    return ((int(nodes[i]), int(nodes[r])) for i, r in enumerate(roots) if i != r)


def _verified(two_blocks: bool, nodes: np.ndarray, sides: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(node, documents linked, first node of its group) by exact similarity."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), np.int32)
    links, pairs = np.zeros(len(nodes), np.int64), [(np.zeros(0, int), np.zeros(0, int))]
    for i in range(len(nodes) - 1):
        own = places[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[places[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        marked[own] = 0
        others = _others(two_blocks, sides, i)
        shared = common[others - i - 1]
        others = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        pairs.append((np.full(len(others), i), others))
    roots = first_linked(len(nodes), *map(np.concatenate, zip(*pairs, strict=True)))
    return ((int(nodes[i]), int(links[i]), int(nodes[roots[i]])) for i in np.flatnonzero(links))


def _columns(members: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """Nodes, sides and all columns of one gathered group."""
    fields = dict(zip([f.name for f in members.type], members.flatten(), strict=True))
    return fields["node"].to_numpy(), fields["side"].to_numpy(), fields


def find_near_copies(docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-7) -> tuple[DataFrame, DataFrame]:
    """Link documents (``doc_id``, ``text``) whose sets of word n-grams have at least the given Jaccard similarity.

    Returns the decisions (``row``, ``doc_id``, ``class_id``: the smallest id
    that links reach, its own included, ``n_links``: other documents linked
    directly, ``class_size`` and ``kept``: it is the first of its class) and the
    landed documents (``row``, ``doc`` with all their columns).

    Words are separated by white space and compared in lower case.  A text of
    fewer than n words is one n-gram; a null text or one without words links
    with nothing.  Repeated rows are documents of their own.  Rows without an
    id come last in their class.  An empty table gives two empty tables.

    A pair at the threshold escapes the candidate search with a probability of
    3 in a million.  Pruning may drop it at each of its 12 steps; with the default
    ``tolerance`` that is 1 in a million over all steps.  Such a pair is still
    linked if other candidates tie both texts into the same cluster.
    """
    landed = staged(docs.select(F.struct("*").alias("doc")).select(F.monotonically_increasing_id().alias("row"), "doc"), "ngram-landing")
    texts = landed.select("row", F.coalesce(F.col("doc.text").cast("string"), F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, signatures = [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                sets.append(xxhash.xxh3_128_digest(grams) if len(grams) else None)
                signatures.append(signature(grams).tobytes() if len(grams) else None)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())], ["row", "grams", "signature"])

    signed = staged(texts.mapInArrow(sign, "row long, grams binary, signature binary"), "ngram-signatures")
    rows = staged(signed.select("row", "grams").join(landed.select("row", "doc.doc_id"), "row"), "ngram-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    sets = rows.filter("grams is not null").groupBy("grams").agg(first, F.count("*").alias("copies"))
    # The first row of a set stands for it from here on.
    nodes = staged(sets.withColumn("row", F.col("first.row")).join(signed.select("row", "signature"), "row").withColumnRenamed("row", "node"), "ngram-nodes")

    clusters = components(_candidate_edges(nodes, needed_agreements(threshold, tolerance)))
    verified = staged(_verify(texts, nodes, clusters, threshold, n), "ngram-links")
    classes = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classed = nodes.drop("signature").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = classed.groupBy("root").agg(F.min("first").alias("keep"), F.sum("copies").alias("class_size"))
    linked = verified.groupBy("node").agg(F.sum("links").alias("links"))
    result = classed.join(linked, "node", "left").join(whole, "root").select(
        "grams", "keep", "class_size", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = F.col("keep").isNull()
    return rows.join(staged(result, "ngram-classes"), "grams", "left").select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept")), landed


def distinct_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The first document of each class of near-duplicates, with all its columns."""
    decisions, landed = find_near_copies(docs, threshold, n)
    return landed.join(decisions.filter("kept").select("row"), "row", "left_semi").select("doc.*")


def _candidate_edges(nodes: DataFrame, needed: np.ndarray) -> DataFrame:
    """Ties between nodes that share a band of their signature and survive pruning."""
    width = 4 * BAND_VALUES
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substr("signature", b * width + 1, F.lit(width))))
    in_band = nodes.select("node", F.explode(bands).alias("band"))
    # Small groups usually meet in many bands; one band of the same members is enough.
    shared = in_band.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).filter("n > 1")
    shared = shared.groupBy("n", "who").agg(F.min("band").alias("band")).select("band", "n")
    members = in_band.join(shared, "band").join(nodes.select("node", "signature"), "node")
    groups = block_pairs(members, "band", "node", F.ceil(F.col("n") / BLOCK_NODES), "signature")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for two_blocks, group in zip(*batch.columns, strict=True):
                ids, sides, fields = _columns(group.values)
                signatures = np.frombuffer(b"".join(fields["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
                edges += _likely_groups(two_blocks.as_py(), ids, sides, signatures, needed)
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.mapInArrow(prune, "a long, b long")


def _verify(texts: DataFrame, nodes: DataFrame, clusters: DataFrame, threshold: float, n: int) -> DataFrame:
    """For the nodes of each cluster and pair of blocks: ``node``, ``links`` and ``root``."""
    wanted = clusters.join(nodes.select("node", "copies"), "node").withColumnRenamed("node", "row")
    texts = texts.join(wanted, "row").select(F.col("row").alias("node"), "root", "copies", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), n) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["node", "root", "copies", "size", "grams"])

    sets = staged(texts.mapInArrow(shingle, "node long, root long, copies long, size long, grams binary"), "ngram-sets")
    totals = sets.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("size") / BLOCK_NGRAMS)).alias("blocks"))
    groups = block_pairs(sets.join(totals, "root"), "root", "node", F.col("blocks"), "copies", "grams")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for two_blocks, group in zip(*batch.columns, strict=True):
                ids, sides, fields = _columns(group.values)
                found += _verified(two_blocks.as_py(), ids, sides, fields["copies"].to_numpy(), [np.frombuffer(g.as_py(), np.uint64) for g in fields["grams"]], threshold)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["node", "links", "root"])

    return groups.mapInArrow(verify, "node long, links long, root long")
