"""Shuffling a corpus into shards in two passes.

The first pass scatters the records by a seeded hash into buckets that fit in
memory.  The second shuffles each bucket in memory and writes it.  Buckets in
order make up one random order of all records, which is cut into shards whose
record counts differ by one at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textmill.llm.store import stored


def scattered(docs: DataFrame, bucket_bytes: int, seed: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as ``record`` with a seeded ``mix`` of id and text and its ``bucket``."""
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    mix = F.xxhash64(F.lit(seed), id_col, text_col)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), mix.alias("mix")).withColumn(
        "bucket", F.pmod("mix", F.lit(math.ceil(n_bytes / bucket_bytes) or 1))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, bucket_bytes: int = 32 << 20, seed: int = 17,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` below ``path``, one folder a shard, and return the written table.

    Adds ``shard`` (0 up to ``n_shards``) and ``slot``, the record's place in
    its shard, counted from 0 without gaps; columns of these names are
    replaced.  A rerun with the same seed gives every record the same place.
    Null ids and texts are hashed like any value.  Rows that are equal in id
    and text share a bucket.  An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    rows = scattered(docs, bucket_bytes, seed, id_col, text_col)
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    places = stored(
        sizes.select(
            F.col("bucket").alias("at"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"),
            F.sum("size").over(everything).alias("total"),
        ),
        "shard-buckets",
    )

    schema = StructType([*docs.schema.fields, StructField("shard", LongType()), StructField("slot", LongType())])

    def shuffled(key: tuple, bucket: pa.Table) -> pa.Table:
        first, total = bucket["first"][0].as_py(), bucket["total"][0].as_py()
        # Rows arrive in any order; the seeded permutation needs a fixed one.
        order = np.lexsort((bucket["tie"].to_numpy(), bucket["mix"].to_numpy()))
        order = order[np.random.default_rng([seed, key[0].as_py()]).permutation(len(order))]
        records = pa.Table.from_struct_array(bucket["record"].take(pa.array(order)).combine_chunks())
        place = np.arange(first, first + len(order))
        shard = place * n_shards // total
        starts = -(-shard * total // n_shards)
        return records.append_column("shard", pa.array(shard)).append_column("slot", pa.array(place - starts))

    tie = F.xxhash64(*[F.col("record")[c] for c in docs.columns])
    out = (
        rows.join(places, F.col("bucket") == F.col("at")).select("bucket", "mix", tie.alias("tie"), "first", "total", "record")
        .groupBy("bucket").applyInArrow(shuffled, schema)
    )
    out.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
