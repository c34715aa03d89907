"""The operators applied to the tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

Tables lie below the folder as ``<name>.parquet``.  Tokenizer files are found
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm import (
    centroids, exact_dedup, mixing, near_dedup, near_vectors, packing, quality, repeats, sharding, token_counts, token_files, warc)
from textmill.session import read_table, shared_scratch


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, ignoring white space."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
with rows as (
  select doc_id, length(coalesce(text, '')) as n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
  from documents)
select doc_id,
       first_value(doc_id) over best as keep_id,
       count(*) over (partition by content) as group_size,
       doc_id = first_value(doc_id) over best as kept,
       sha256(content) as text_sha256
from rows
window best as (partition by content order by n_chars desc, doc_id)
"""


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in random order in 16 shards of equal row counts, as read back from the shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, shared_scratch(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of the documents and where each passes 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written as web archives, as read back from the files."""
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), shared_scratch(spark, "archives"))
    return warc.read_archives(manifest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their word pairs."""
    return near_dedup.near_components(read_table(spark, data_dir, "documents"), words=2)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' token ids in order of the documents' ids, as read back from the files."""
    manifest = token_files.write_tokens(read_table(spark, data_dir, "documents"), shared_scratch(spark, "tokens"), tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(manifest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages of 20 words that start earlier too."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of the documents and which of them the rules' votes keep."""
    return quality.quality(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents packed into sequences of 2,048 tokens that all have the corpus's mixture of sources."""
    return packing.packed(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of weighted sources takes."""
    return mixing.repeats(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 16 clusters, with how tightly each cluster and all of them lie around their centroids."""
    assigned, found = centroids.clustered(read_table(spark, data_dir, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(found)]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(1))))  # one row per cluster
    clusters = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings that point the same way, with a cosine of at least 0.9."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
