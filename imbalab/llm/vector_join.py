"""Near-duplicate vectors: an exact self-join on cosine similarity.

Equal vectors are joined as one.  The different ones are packed into blocks,
and every two blocks are compared by matrix products.  These are in single
precision, which settles all pairs except those very close to the limit; the
rest are computed again in double precision.

The blocks are stored once.  A task reads those that it compares from there, so
what is written grows with the number of vectors, not with that of the
comparisons.  Links are not listed; tasks return a vector's number of links and its
place in the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imbalab.llm.components import components, first_linked
from imbalab.llm.staging import staged

#: Vectors in a block, and those of the other block that are compared with them at a time.
HOME_ROWS, VISITOR_ROWS = 8_192, 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, at length 1."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(home: np.ndarray, narrow: np.ndarray, visitors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(visitor, home) numbers of unit vectors with a cosine of at least ``cosine``.  ``narrow`` is ``home`` in single precision."""
    rough = visitors.astype(np.float32) @ narrow.T
    slack = 1.2e-7 * (home.shape[1] + 8)  # more than single precision can be off
    v, h = np.nonzero(rough >= cosine - slack)
    near = np.flatnonzero(rough[v, h] <= cosine + slack)
    linked = np.ones(len(v), bool)
    for k in range(0, len(near), 100_000):
        some = near[k : k + 100_000]
        linked[some] = np.einsum("ij,ij->i", home[h[some]], visitors[v[some]]) >= cosine
    return v[linked], h[linked]


def join_near_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (its id is that smallest one).

    A vector that is null, empty, zero, or has null or non-finite components
    links with nothing, and neither do vectors of different lengths.  Repeated
    vectors are linked with each other.  A vector without an id counts as a
    link; its component is that of the smallest id given, or null.  An empty
    table gives no rows.  Other columns are not read.
    """
    vector = F.col("vector")
    # Single-precision vectors stay as they are until they are compared: this halves what is stored.
    single = vectors.select(F.col(f"`{vector_column}`")).schema[0].dataType == T.ArrayType(T.FloatType())
    kind, dtype = ("float", np.float32) if single else ("double", np.float64)
    rows = vectors.select(F.col(f"`{id_column}`").alias("vec_id"), F.col(f"`{vector_column}`").cast(f"array<{kind}>").alias("vector"))
    # Adding zero turns -0.0 into 0.0.
    rows = rows.withColumn("vector", F.when(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0), F.transform(vector, lambda v: v + F.lit(0).cast(kind))))
    digest = F.unhex(F.sha2(vector.cast("string"), 256)).alias("digest")
    nodes = staged(rows.filter("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                   .select(F.monotonically_increasing_id().alias("node"), digest, "first", "copies", "vector"), "vector-nodes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}  # for each length: numbers, copies and vectors of the next block

        def block(dim: int) -> pa.RecordBatch:
            node, copies, values = (np.concatenate(part) for part in zip(*waiting.pop(dim), strict=True))
            return pa.RecordBatch.from_pydict({"dim": [dim], "block": [int(node[0])], "nodes": [node.tobytes()], "copies": [copies.tobytes()], "vectors": [values.tobytes()]})

        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dim in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == dim))
                values = own.column("vector").flatten().to_numpy().astype(dtype).reshape(-1, dim)
                start = 0
                while start < len(values):
                    parts = waiting.setdefault(dim, [])
                    end = start + HOME_ROWS - sum(len(p[0]) for p in parts)
                    parts.append((own.column("node").to_numpy()[start:end], own.column("copies").to_numpy()[start:end], values[start:end]))
                    if end <= len(values):
                        yield block(dim)
                    start = end
        for dim in list(waiting):
            yield block(dim)

    blocks = staged(nodes.select("node", "copies", "vector").mapInArrow(pack, "dim long, block long, nodes binary, copies binary, vectors binary"), "vector-blocks")
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Every task reads its two parts of the stored blocks; nothing is shuffled.
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), (F.col("dim") == F.col("other_dim")) & (F.col("block") <= F.col("other_block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                dim, block, *home, _, other, nodes, copies, values = (c[pair].as_py() for c in batch.columns)
                node = np.frombuffer(home[0] + nodes, np.int64)
                copies = np.frombuffer(home[1] + copies, np.int64)
                unit, visitors = (_unit(np.frombuffer(v, dtype).reshape(-1, dim)) for v in (home[2], values))
                narrow, same = unit.astype(np.float32), block == other
                links, ties = np.zeros(len(node), np.int64), []
                for start in range(0, len(visitors), VISITOR_ROWS):
                    v, h = _linked(unit, narrow, visitors[start : start + VISITOR_ROWS], cosine)
                    v += start
                    if same:
                        v, h = v[v != h], h[v != h]
                    else:
                        v += len(unit)
                        links += np.bincount(h, copies[v], len(node)).astype(np.int64)
                    if len(v):
                        links += np.bincount(v, copies[h], len(node)).astype(np.int64)
                        first = first_linked(len(node), v, h)
                        tied = np.union1d(v, h)
                        ties.append((tied, first[tied]))
                if ties:
                    a, b = (np.concatenate(t) for t in zip(*ties, strict=True))
                    some = np.unique(a)
                    yield pa.RecordBatch.from_pydict({"node": node[some], "links": links[some], "root": node[first_linked(len(node), a, b)[some]]})

    linked = staged(pairs.mapInArrow(compare, "node long, links long, root long"), "vector-links")
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = nodes.select("node", "digest", "first", "copies").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    result = roots.join(smallest, "root").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    result = result.select("digest", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", digest).join(result, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.col("component_id").isNull()).alias("kept"))
