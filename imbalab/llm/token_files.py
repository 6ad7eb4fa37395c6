"""Token ids as flat binary files with 64-bit document offsets.

The rows are range-partitioned by document id, so that the files in name order
hold the documents in ascending order.  Each task writes three files:

* ``<part>-<attempt>.ids``: the ids of all its documents, one after another, as
  little-endian unsigned integers of 16 bits if every id of the tokenizer fits,
  else of 32 bits;
* ``<part>-<attempt>.offsets``: for each document the number of ids before it in
  this file, and the total at the end, as little-endian 64-bit integers;
* ``<part>-<attempt>.docs``: the document ids, as little-endian 64-bit integers.

The manifest is a table with one row per finished file.  The running total of
its ``n_tokens`` gives each file's base, so that base plus offset is a
document's place in the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imbalab.llm.staging import staged
from imbalab.llm.token_ids import encoder

#: Stands in a ``.docs`` file for a document without an id.
NO_ID = -(2**63)
#: Documents that one task reads back at a time.
READ_DOCS = 20_000
#: Tokens that one task reads back, on average.
READ_TOKENS = 8_000_000


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, as every executor sees it."""
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of document id.

    ``folder`` is the address of a folder that all executors reach.  Returns
    the manifest: ``part``, ``name`` (the files' common name), ``n_docs``,
    ``n_tokens``, ``width`` (bytes per id) and ``base`` (ids in earlier files).

    Rows without an id come first; rows with the same id follow each other in
    order of their text.  A null or empty text is the end id alone.  An empty
    table gives an empty manifest.  Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    ordered = source.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = 2 if max(encode.vocabulary_size - 1, end_id) < 2**16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        task = TaskContext.get()
        name = f"{task.partitionId():08d}-{task.taskAttemptId()}"
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        n_docs = n_tokens = 0
        with (store.open_output_stream(f"{path}/{name}.ids") as ids_file, store.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
              store.open_output_stream(f"{path}/{name}.docs") as docs_file):
            for batch in batches:
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                for ids in encode.encode(t.as_py() for t in batch.column(1)):
                    offsets_file.write(np.array([n_tokens], "<i8").tobytes())
                    ids_file.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                    ids_file.write(end)
                    n_tokens += len(ids) // 4 + 1
                n_docs += batch.num_rows
            offsets_file.write(np.array([n_tokens], "<i8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "n_docs": n_docs, "n_tokens": n_tokens, "width": width}])

    # Only what a finished attempt reports is in the manifest; files of lost attempts are never read.
    manifest = staged(ordered.mapInArrow(write, "part long, name string, n_docs long, n_tokens long, width long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, with the end id).

    Files in a local or mounted folder are memory-mapped; elsewhere only the
    needed ranges are read.
    """
    slices = manifest.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(READ_DOCS))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)

        def part(file: str, first: int, count: int, kind: str) -> np.ndarray:
            size = np.dtype(kind).itemsize
            opened = pa.memory_map(f"{path}/{file}") if isinstance(store, fs.LocalFileSystem) else store.open_input_file(f"{path}/{file}")
            with opened as f:
                return np.frombuffer(f.read_at(count * size, first * size), kind).copy()

        for batch in batches:
            for row in batch.to_pylist():
                count = min(READ_DOCS, row["n_docs"] - row["first"])
                offsets = part(f"{row['name']}.offsets", row["first"], count + 1, "<i8")
                doc_ids = part(f"{row['name']}.docs", row["first"], count, "<i8")
                for i in range(0, count, 1000):
                    own = offsets[i : i + 1001]
                    ids = part(f"{row['name']}.ids", int(own[0]), int(own[-1] - own[0]), f"<u{row['width']}").astype("<u4")
                    some = doc_ids[i : i + len(own) - 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, mask=some == NO_ID), pa.array(own[:-1] + row["base"]),
                         pa.array([ids[a - own[0] : b - own[0]].tobytes() for a, b in zip(own[:-1], own[1:], strict=True)], pa.binary())],
                        ["doc_id", "start", "ids"])

    # The slices themselves are tiny; the tasks are counted by what they read.
    tasks = (manifest.agg(F.sum("n_tokens")).first()[0] or 0) // READ_TOKENS + 1
    return slices.repartition(tasks, "name", "first").mapInArrow(read, "doc_id long, start long, ids binary")

