"""Shards along a Hilbert curve through several metadata dimensions.

Every row's metadata are quantised to a cell of a grid, and rows are ordered by
the cell's place on a Hilbert curve, which keeps neighbours in all dimensions
together.  Equal runs of that order are the shards, so each shard covers a
small range of every dimension and file statistics can prune reads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.staging import stage

SHARDS = 16

#: Bits of each dimension's grid.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid coordinates on the Hilbert curve with `bits` bits for each dimension."""
    x = cells.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(1, bits):
        flip ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x ^ flip:
            place = place << 1 | (axis >> level & 1)
    return place


def category(value: Column, bits: int = BITS) -> Column:
    """Grid coordinate of a text value by its hash; null is 0."""
    return F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit(1 << bits))).cast("int")


def magnitude(value: Column, bits: int = BITS) -> Column:
    """Grid coordinate of a number by its logarithm, two steps for each doubling; null and less than 1 are 0."""
    step = F.floor(2 * F.log2(F.greatest(value, F.lit(1))))
    return F.least(F.coalesce(step, F.lit(0)), F.lit((1 << bits) - 1)).cast("int")


def hilbert_shards(rows: DataFrame, dimensions: list[Column], order: list[Column], shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """Adds `curve`, `shard` and `slot` to all rows; shards' row counts differ by one at most.

    `dimensions` are grid coordinates from 0 to 2^bits - 1; `order` settles
    rows of the same cell, and rows equal in it too follow in any order.
    `slot` counts each shard's rows from 0.  Rows are sorted by ranges in
    parallel, a cell with many rows over several of them, and only the ranges'
    row counts come to the driver.
    """

    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    spark = rows.sparkSession
    placed = rows.withColumn("curve", curve(*dimensions))
    keys = [F.col("curve"), *order]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the row's number within its range is kept with it, so a lost executor cannot change the order
    number = F.monotonically_increasing_id()
    ranged = stage(spark, placed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("number", number),
                   "curve-order")
    part, inside = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    counts = {r["part"]: r["n"] for r in ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = {}, 0
    for p in sorted(counts):
        before[p], total = total, total + counts[p]
    first = F.get(F.split(F.lit(",".join(str(before.get(p, 0)) for p in range(max(counts, default=0) + 1))), ",")
                  .cast("array<bigint>"), part.cast("int"))
    least, larger = divmod(total, shards)
    at, border = F.col("at"), larger * (least + 1)
    shard = F.when(at < border, F.floor(at / (least + 1))).otherwise(larger + F.floor((at - border) / max(least, 1)))
    begins = F.col("shard") * least + F.least(F.col("shard"), F.lit(larger))
    return (ranged.withColumn("at", first + inside).withColumn("shard", shard.cast("int"))
            .withColumn("slot", at - begins).drop("at", "number"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", id_col: str = "doc_id",
                    lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per document: id, `size`, `text_crc32`, `curve`, `shard` and `slot`.

    Dimensions are language, source and text size.  `size` is the text's UTF-8
    bytes and one more; a null text counts as empty.  Null languages and
    sources share a cell of their own.  Repeated rows get a slot each; other
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), category(F.col(lang_col)).alias("lang"),
                       category(F.col(source_col)).alias("source"))
    dimensions = [F.col("lang"), F.col("source"), magnitude(F.col("size"))]
    return hilbert_shards(rows, dimensions, [F.col("id"), F.col("text_crc32")], shards).select(
        F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Puts all documents into 16 shards with equal row counts."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
