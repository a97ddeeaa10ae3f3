"""A shuffled, sharded copy of a collection, made in two passes.

The first pass scatters records into buckets small enough for a task's memory,
by seeded hashes. The second shuffles each bucket (Fisher-Yates) and writes it at
its place in its shard. Every record is equally likely to be at any place, and no
step orders the whole collection.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 24 << 20
ROW_BYTES = 16
#: Buckets are dealt to at most so many tasks; each task still holds one at a time.
MOST_TASKS = 50_000


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text, and a fixed amount for the rest of the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is largest.

    It depends on the key and the number of shards alone. With one more shard, only
    the records for which the new one wins move, and they move there.
    """
    return F.array_max(
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("hash"), s.alias("shard")),
        )
    )["shard"]


def _shuffled(seed: int):
    def shuffle(group: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed order first makes reruns agree.
        order = pc.sort_indices(group, sort_keys=[("_tie", "ascending"), ("_mark", "ascending")]).to_numpy()
        bucket = int(group["_bucket"][0].as_py())
        places = order[np.random.Generator(np.random.PCG64([seed, bucket])).permutation(len(order))]
        table = group.select(["row", "shard", "_start"]).take(pa.array(places))
        slots = pc.add(table["_start"], pa.array(np.arange(len(places), dtype=np.int64)))
        return pa.table({"row": table["row"], "shard": table["shard"], "slot": slots})

    return shuffle


def arranged(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 11, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``row`` (all input columns), ``shard`` and ``slot`` of every record, sorted within each task.

    Records cross the network once, whatever the session's number of shuffle partitions:
    the table of bucket starts is sent to them.
    """
    key = F.col(id_col)
    total = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    per_shard = max(1, math.ceil(total / shards / bucket_bytes))
    mark = F.xxhash64(F.lit(seed + 1), key, F.col(text_col))
    placed = docs.select(
        F.struct("*").alias("row"),
        shard_of(key, shards, seed).alias("shard"),
        F.xxhash64(key).alias("_tie"),
        mark.alias("_mark"),
    ).withColumn("_bucket", (F.col("shard") * per_shard + F.pmod("_mark", F.lit(per_shard))).cast("long"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
        .select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("_start"))
    )
    schema = T.StructType([
        T.StructField("row", docs.select(F.struct("*").alias("row")).schema["row"].dataType),
        T.StructField("shard", T.IntegerType()),
        T.StructField("slot", T.LongType()),
    ])
    tasks = min(shards * per_shard, MOST_TASKS)
    out = (
        placed.repartition(tasks, "_bucket")
        .join(F.broadcast(starts), "_bucket")  # two numbers for every bucket_bytes of the collection
        .groupBy("_bucket").applyInArrow(_shuffled(seed), schema)
    )
    return out.sortWithinPartitions("shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 11,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` to ``path`` as shuffled shards and return the written table.

    The table is partitioned by ``shard`` and has ``row`` (all input columns) and
    ``slot``, the record's place in its shard, from 0 without gaps. Records with the
    same id (null included) share a shard. Repeated rows each get a slot. An empty
    table writes an empty one.
    """
    out = arranged(docs, shards, id_col, text_col, seed, bucket_bytes)
    out.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(out.schema).parquet(path)
