"""Exact deduplication as a stateful stream.

Documents land in a folder, and a stream over that folder keeps one entry of
state per digest: the first document by id, its place among the landed rows and
the number of rows.  The state lives on disk and never expires, so the stream
could go on over documents that arrive later.  Rows whose digest was seen
before are then compared with the first document's whole text.  Only rows with
equal texts count as copies, even if two texts had the same digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.llm.staging import landed, staged
from imbalab.sources.workspace import fresh_dir

#: Session settings while the stream runs: state on disk, without space reserved ahead in each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def seen_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over landed rows; its state as ``digest``, ``first`` (``doc_id``, ``row``) and ``n``."""
    rows = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    state = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"), F.count("*").alias("n"))
    checkpoint, before = fresh_dir(spark, "dedup-state"), {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        state.writeStream.format("noop").outputMode("update").trigger(availableNow=True).option("checkpointLocation", checkpoint).start().awaitTermination()
        stored = spark.read.format("statestore").load(checkpoint)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v else spark.conf.unset(k)
    return stored.select("key.digest", F.col("value")[stored.schema["value"].dataType.names[0]].alias("first"), F.col("value.count").alias("n"))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256) -> tuple[DataFrame, DataFrame]:
    """Decide for every row whether it is the first of its text.

    Texts are equal if they are identical once each run of ASCII white space is
    one space.  A null text counts as empty.  The row with the smallest id
    stays; rows without an id come last, and of rows with equal ids the one
    that was read first stays.

    Returns the decisions (``row``, ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``digest``) and the landed documents (``row``, ``doc`` with all
    their columns).  An empty table gives two empty tables.
    """
    spark = docs.sparkSession
    text = normalised(F.col(f"doc.`{text_column}`"))
    folder = landed(docs.select(F.struct("*").alias("doc")).select(
        F.monotonically_increasing_id().alias("row"), F.col(f"doc.`{id_column}`").alias("doc_id"), digest(text).alias("digest"), "doc"), "dedup-landing")
    rows = spark.read.parquet(folder)
    seen = staged(seen_digests(spark, folder), "dedup-seen")

    # Whole texts, only where a digest was seen more than once.
    hits = staged(rows.select("row", "doc_id", "digest", text.alias("text")).join(seen.filter("n > 1"), "digest"), "dedup-hits")
    first_texts = hits.filter("row = first.row").select("digest", F.col("text").alias("first_text"))
    unequal = staged(hits.join(first_texts, "digest").filter("text != first_text").select("digest").distinct(), "dedup-unequal")

    by_digest = rows.select("row", "doc_id", "digest").join(seen, "digest").join(unequal, "digest", "left_anti")
    mixed = hits.select("row", "doc_id", "digest", "text").join(unequal, "digest", "left_semi")
    by_text = mixed.groupBy("digest", "text").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"), F.count("*").alias("n"))
    decided = by_digest.unionByName(mixed.join(by_text, ["digest", "text"]).drop("text"))
    return decided.select("row", "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("row") == F.col("first.row")).alias("kept"), "digest"), rows.select("row", "doc")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    decisions, rows = find_copies(docs)
    return rows.join(decisions.filter("kept").select("row"), "row", "left_semi").select("doc.*")
