"""Exact deduplication with streamed, disk-backed state.

A stream folds every document's digest into keyed state that never expires, held on disk by
RocksDB. The state of a digest is the document to keep (the largest id), a locator of its
content (file and row) and the number of documents seen. A digest seen twice is only a hit:
the full bytes of all its texts are compared before any of them counts as a copy.

Everything runs as Spark's own operators. Groups of any size are combined before the shuffle
or spread by Spark's skew-join splitting.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved
from tiffin.session import scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Many small stores would otherwise each reserve megabytes of disk for their logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def sha256_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files: unchanged if read from files, else written to the shared folder."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:  # computed rows have no place in a file yet
        return saved(docs, "documents")


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_file`` and ``_row``, which say where each row's content is stored."""
    return docs.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def fold_digests(spark: SparkSession, digests: str, state: str, changes: str, bytes_per_batch: int = 64 << 30) -> None:
    """Fold new rows of the folder ``digests`` into the keyed state; log what changed.

    ``state`` holds the stream's progress and keyed state: a later call with the same folders
    reads only files added since. Each batch writes the digests that it touched, with their
    new state, to its own folder under ``changes``, so that a repeated batch replaces itself.
    """
    held = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        rows = (spark.readStream.schema(spark.read.parquet(digests).schema)
                .option("maxBytesPerTrigger", bytes_per_batch).parquet(digests))
        keyed = rows.groupBy("digest").agg(F.max(F.struct("id", "file", "row")).alias("keep"),
                                           F.count("*").alias("seen"))
        (keyed.writeStream.outputMode("update").option("checkpointLocation", state)
         .foreachBatch(lambda batch, number: batch.withColumn("seen_at", F.lit(number))
                       .write.mode("overwrite").parquet(f"{changes}/batch={number}"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in held.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def current_state(spark: SparkSession, changes: str) -> DataFrame:
    """The newest ``keep`` and ``seen`` of every digest."""
    log = spark.read.option("basePath", changes).parquet(changes)
    if log.select("batch").distinct().limit(2).count() < 2:
        return log.select("digest", "keep", "seen")
    return (log.groupBy("digest").agg(F.max_by(F.struct("keep", "seen"), "seen_at").alias("last"))
            .select("digest", "last.keep", "last.seen"))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                digest=sha256_digest) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest, file, row``.

    Texts are copies when their normalised bytes are equal. The document with the largest id
    stays; of rows that share that id, one. Null ids count as the smallest. ``file`` and
    ``row`` locate the document's content. ``digest`` may be any function of a text column:
    texts that share a digest but not their bytes are told apart.
    """
    spark = docs.sparkSession
    rows = located(stored(docs)).select(F.col(id_column).cast("long").alias("id"), F.col("_file").alias("file"),
                                F.col("_row").alias("row"), normalised(text_column).alias("content"))
    digests = saved(rows.select("id", "file", "row", digest(F.col("content")).alias("digest")), "digests")
    changes = scratch_path(spark, "digest-changes")
    folder = digests.inputFiles()[0].rsplit("/", 1)[0]
    fold_digests(spark, folder, scratch_path(spark, "digest-state"), changes)
    state = current_state(spark, changes)

    # Hits: each digest's distinct byte strings, copies combined before the shuffle.
    contents = (rows.select(digest(F.col("content")).alias("digest"), "content")
                .groupBy("digest", "content").agg(F.lit(1).alias("one")))
    collided = saved(contents.groupBy("digest").agg(F.sum("one").alias("n")).where("n > 1").select("digest"),
                     "collided-digests")
    if collided.isEmpty():
        found = digests.join(state, "digest")
    else:
        apart = (rows.withColumn("digest", digest(F.col("content"))).join(collided, "digest", "left_semi"))
        classes = apart.groupBy("digest", "content").agg(F.max(F.struct("id", "file", "row")).alias("keep"),
                                                         F.count("*").alias("seen"))
        found = (digests.join(collided, "digest", "left_anti").join(state, "digest")
                 .unionByName(apart.join(classes, ["digest", "content"]).drop("content")))
    same_row = (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))
    return found.select(F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"),
                        F.col("seen").alias("group_size"), same_row.alias("kept"), "digest", "file", "row")


def drop_copies(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` doesn't keep; columns unchanged."""
    docs = stored(docs)
    dropped = find_copies(docs, id_column, text_column).where("NOT kept").select(
        F.col("file").alias("_dropped_file"), F.col("row").alias("_dropped_row"))
    place = [F.col("_file") == F.col("_dropped_file"), F.col("_row") == F.col("_dropped_row")]
    return located(docs).join(dropped, place, "left_anti").select(*docs.columns)
