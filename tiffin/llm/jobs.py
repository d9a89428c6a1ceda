"""The corpus operators bound to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (alignment, contamination, exact, language, near, pieces, repeats, resampling, sharding, tokens,
                        vectors, warc)
from tiffin.session import scratch_path

#: Id that ends a document in token files.
END_ID = 2
SHARD_BYTES = 16 << 20
MERGE_DROPOUT, SEED = 0.1, 7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and describe them as read back."""
    files = tokens.write_token_files(_table(spark, data_dir, "documents"), scratch_path(spark, "tokens"),
                                     _tokenizer("byte_bpe_50k.json"), END_ID)
    return tokens.token_digests(tokens.read_token_files(files))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of its copies."""
    found = exact.find_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and describe their records as read back."""
    files = warc.write_archives(warc.mark_revisits(_table(spark, data_dir, "pages")), scratch_path(spark, "archives"))
    return (warc.read_archives(files).where("kind != 'gap'")
            .select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that a third of them had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contamination.find_contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to files by shard and list them with their shards."""
    return sharding.write_shards(_table(spark, data_dir, "documents"), scratch_path(spark, "shards"), SHARD_BYTES)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as pieces, varied by merge-dropout, and whether they decode to its text."""
    model, docs = _tokenizer("piece_bpe_32k.model"), _table(spark, data_dir, "documents")
    return pieces.round_trip(docs, model, MERGE_DROPOUT, SEED)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return near.find_near_duplicates(_table(spark, data_dir, "documents"))


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight and whether it is sampled; labelled good texts are the target."""
    return resampling.resample_like_labelled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding with those that point nearly the same way, and its component."""
    return vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    found = alignment.align_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                   _tokenizer("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
