"""Random order for tables of any size: scatter into buckets, shuffle each in memory.

The first pass deals the rows evenly to buckets that fit in memory, by a seeded hash of
each row's place in the table, so repeated rows and hot keys spread like any others.  The
second pass shuffles every bucket (Fisher-Yates) and writes it.  The buckets in order are
the shuffled table, which is then cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearage.llm.stored import stored

BUCKET_BYTES = 16 << 20


def _row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row: its texts and binaries, and eight bytes a column."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    return size


def shuffled_shards(records: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(record, shard, slot)``: every row of ``records`` once, in a random place.

    ``record`` holds the row's own columns, whatever their names and nulls.  ``slot``
    counts from 0 without gaps in every shard.  An empty table gives no rows; fewer rows
    than shards leave some shards empty.
    """
    size = records.agg(F.sum(_row_bytes(records)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    total = size["rows"]
    buckets = max(shards, math.ceil((size["bytes"] or 0) / bucket_bytes))
    placed = records.select(F.struct("*").alias("record")).withColumn("place", F.monotonically_increasing_id())
    scattered = (placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)))
                 .groupBy("bucket").agg(F.collect_list(F.struct("place", "record")).alias("rows")))
    in_order = F.array_sort("rows", lambda x, y: F.when(x["place"] < y["place"], -1).otherwise(1))
    written = stored(scattered.select("bucket", F.posexplode(F.shuffle(in_order, seed)).alias("at", "row"))
                     .select("bucket", "at", "row.record"), "shuffled")

    # One row per bucket: the table's size over the bucket size.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    shard = F.expr(f"(offset + at) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (written.join(F.broadcast(offsets), "bucket").withColumn("shard", shard)
            .select("record", F.col("shard").cast("int").alias("shard"),
                    (F.col("offset") + F.col("at") - first).alias("slot")))
