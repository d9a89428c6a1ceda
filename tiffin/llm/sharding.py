"""Sharding by extendible hashing: shards of bounded bytes, named by hash prefixes.

Every document has a 64-bit hash. The directory starts with one shard for the empty prefix;
only a shard over the byte limit is split, on the next bit, until all fit. As sizes only
shrink along a prefix, the shards are the shortest prefixes whose documents fit, which is
found from one table of sizes per prefix instead of one pass per split. Texts are then moved once,
each to the file of its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved

#: Bits by which the directory may grow per pass over the documents that don't fit yet.
BITS_PER_PASS = 12
HASH_BITS = 64
#: A table of at most this many shards (some 10 MB) is sent to every task.
BROADCAST_SHARDS = 100_000


def _bits(id_column: str, text_column: str) -> F.Column:
    """The hash of a document as a string of 0 and 1."""
    return F.lpad(F.conv(F.hex(F.xxhash64(id_column, text_column)), 16, 2), HASH_BITS, "0")


def _directory(rows: DataFrame, limit: int, depth: int) -> DataFrame:
    """Shards at depths ``depth`` to ``depth + BITS_PER_PASS``: ``prefix, shard, shard_bytes``.

    ``rows`` has ``bits`` (the hash as a string of 0 and 1) and ``bytes``. ``prefix`` is the
    hash at full depth of the pass; a prefix that is still too large at that depth is left out.
    """
    deepest = min(depth + BITS_PER_PASS, HASH_BITS)
    leaves = rows.groupBy(F.substring("bits", 1, deepest).alias("prefix")).agg(F.sum("bytes").alias("bytes"))
    nodes = leaves.select("prefix", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
    nodes = nodes.withColumn("shard", F.expr("substring(prefix, 1, depth)"))
    sizes = nodes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    fitting = nodes.join(sizes, "shard")
    return (fitting.groupBy("prefix").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("top"))
            .select("prefix", "top.shard", "top.shard_bytes"))


def assign_shards(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, shard, doc_bytes, shard_bytes``.

    ``shard`` is a string of hash bits, empty if all documents fit in one shard; the bytes of
    the texts of a shard are at most ``limit``. A document that is larger by itself has a
    shard of its own. Null texts have no bytes. Rows equal in id and text share their hash,
    so where these outgrow a shard, they are numbered and hashed again by number.
    """
    content = F.coalesce(F.length(F.col(text_column).cast("binary")), F.lit(0)).cast("long")
    rows = saved(docs.select(F.col(id_column).alias("doc_id"), content.alias("bytes"),
                             _bits(id_column, text_column).alias("bits")), "document-bits")
    done, depth = [], 0
    while depth < HASH_BITS and not rows.isEmpty():
        prefix = F.substring("bits", 1, min(depth + BITS_PER_PASS, HASH_BITS))
        placed = saved(rows.withColumn("prefix", prefix).join(_directory(rows, limit, depth), "prefix", "left"),
                       "placed-documents")
        done.append(placed.where("shard IS NOT NULL").select("doc_id", "shard", F.col("bytes").alias("doc_bytes"),
                                                              "shard_bytes"))
        rows, depth = placed.where("shard IS NULL").select("doc_id", "bytes", "bits"), depth + BITS_PER_PASS
    if depth >= HASH_BITS and not rows.isEmpty():
        done.append(_number_equal_rows(rows, limit))
    shards = done[0] if done else rows.select("doc_id", F.col("bits").alias("shard"),
                                              F.col("bytes").alias("doc_bytes"), F.col("bytes").alias("shard_bytes"))
    for more in done[1:]:
        shards = shards.unionByName(more)
    return shards


def _number_equal_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Shards for rows whose whole hashes are equal: as many rows to a shard as fit."""
    groups = rows.groupBy("doc_id", "bits", "bytes").agg(F.count("*").alias("n"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1)))).cast("long")
    numbered = (groups.withColumn("each", each)
                .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("number")))
    part = F.floor(F.col("number") / F.col("each"))
    rows_in_part = F.least(F.col("each"), F.col("n") - part * F.col("each"))
    return numbered.select("doc_id", F.concat_ws("-", "bits", part.cast("string")).alias("shard"),
                           F.col("bytes").alias("doc_bytes"), (rows_in_part * F.col("bytes")).alias("shard_bytes"))


def write_shards(docs: DataFrame, folder: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Write ids and texts to Parquet files by shard, and list the documents as read back from them.

    Shards are those of :func:`assign_shards`; each is a folder ``shard=p<bits>`` with one file. Returns ``doc_id, shard,
    doc_bytes, shard_bytes, path``, one row per document. Null texts stay null and have no bytes.
    """
    assigned = assign_shards(docs, limit, id_column, text_column)
    shards = saved(assigned.groupBy("shard").agg(F.count("*").alias("n")), "shards")
    whole, parts = shards.where("NOT contains(shard, '-')").select("shard"), shards.where("contains(shard, '-')")
    number, depth = whole.agg(F.count("*"), F.min(F.length("shard"))).first()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                        _bits(id_column, text_column).alias("bits"))
    if depth:  # shards tile the hashes, so a document starts with exactly one of them
        start = lambda column: F.substring(column, 1, depth)
        whole = F.broadcast(whole) if number <= BROADCAST_SHARDS else whole
        placed = texts.join(whole, (start("bits") == start("shard")) & F.col("bits").startswith(F.col("shard")))
    else:
        placed = texts.withColumn("shard", F.lit("")).where(F.lit(number > 0))
    placed = placed.select("doc_id", "text", "shard")
    if not parts.isEmpty():  # equal rows that outgrow a shard: one of them stands for all
        parts = parts.withColumn("bits", F.substring_index("shard", "-", 1))
        one = texts.join(parts.select("bits").distinct(), "bits", "left_semi").dropDuplicates(["bits"])
        placed = placed.unionByName(one.join(parts, "bits").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
                                    .select("doc_id", "text", "shard"))
    placed = placed.withColumn("shard", F.concat(F.lit("p"), "shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
    files = docs.sparkSession.read.schema(placed.schema).parquet(folder)
    found = saved(files.select("doc_id", F.substring("shard", 2, 2 * HASH_BITS).alias("shard"),
                               F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("doc_bytes"),
                               F.col("_metadata.file_path").alias("path")), "written-documents")
    sizes = found.groupBy("shard").agg(F.sum("doc_bytes").alias("shard_bytes"))
    return found.join(sizes, "shard").select("doc_id", "shard", "doc_bytes", "shard_bytes", "path")
