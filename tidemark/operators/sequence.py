"""Ordered-sequence windows that stay balanced when one key holds a large share of rows.

A plain `Window.partitionBy(key).orderBy(...)` puts all rows of a key into
one task.  One account sending a third of all changes would then sort a
third of the data on one core.  Here each key's sequence is cut into buckets
that follow the ordering (`range_bucketed`: sampled ranges of the whole
(key, order) tuple, so buckets are about equal in rows however the keys are
skewed), the window runs per (key, bucket), and a small summary per (key,
bucket) carries what crosses bucket borders: row counts, the first and last
rows, running maxima.  The summary is ordered per key with one row per
bucket, so even the hottest key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sinks.staging import stage


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def neighbours(df: DataFrame, key: str | Sequence[str], order: Sequence[str], bucket: Column,
               carry: Sequence[str]) -> DataFrame:
    """Position, group size and previous/next rows of each row within its key, in `order`.

    `bucket` must not decrease along `order` within a key (rows that tie on
    `order` fall into one bucket), and `order` tells the rows of a key apart.  Adds `_pos` (1-based), `_size`, and the
    structs `_prev` and `_next` holding the neighbouring rows' `carry`
    columns (NULL at the ends).
    """
    keys = _keys(key)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    part = [*keys, b]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*[F.col(c) for c in carry])
    local = rows.select(
        "*", F.row_number().over(w).alias("_local_pos"),
        F.lag(row).over(w).alias("_prev_local"), F.lead(row).over(w).alias("_next_local"))
    # The summary reads the rows and not the window's output, so it is reduced
    # before its shuffle and needs no second sort.
    place = F.struct(*order)
    summary = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(row, place).alias("_first"), F.max_by(row, place).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(b)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_size"),
        F.lag("_last").over(ws).alias("_prev_bucket"),
        F.lead("_first").over(ws).alias("_next_bucket"))
    joined = local.join(summary, part)
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local_pos")).alias("_pos"),
        F.col("_size"),
        F.coalesce("_prev_local", "_prev_bucket").alias("_prev"),
        F.coalesce("_next_local", "_next_bucket").alias("_next"),
    )


def running_max(df: DataFrame, key: str | Sequence[str] | None, order: Sequence[str], bucket: Column,
                value: str, inclusive: bool, out: str) -> DataFrame:
    """Greatest `value` among rows of the same key that come earlier in `order`.

    With `inclusive` the row itself counts.  `key=None` runs over the whole
    table; the buckets then spread the work and only the per-bucket maxima
    (one row per bucket) are ordered in a single task.
    """
    keys = _keys(key)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    part = [*keys, b]
    frame_end = 0 if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = rows.withColumn("_local_max", F.max(value).over(w))
    summary = rows.groupBy(*part).agg(F.max(value).alias("_bucket_max"))
    ws = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, F.max("_bucket_max").over(ws).alias("_earlier_max"))
    joined = local.join(summary, part)
    return joined.select(*df.columns, F.greatest("_local_max", "_earlier_max").alias(out))


def range_bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                   buckets: int | None = None, derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """`df` range-partitioned on (keys, order), with the range number as `_bucket`, written once.

    Range boundaries come from a sample of the whole (keys, order) tuple, so
    ranges hold about equal numbers of rows: a key holding a third of all
    rows spans a third of the ranges, and even rows that tie on the first
    order column are split by the next one.  Ranges follow the order, so the
    bucket never decreases along a key's sequence.  The result is staged so
    that the bucket of each row is fixed for every later step.  `buckets`
    defaults to the session's shuffle partition count.

    Taking the sample computes `df` once more.  Costly row-local steps that
    `keys` and `order` don't need belong in `derive`, which is applied to the
    rows once they lie in their ranges; it must not shuffle them.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in (*keys, *order)])
    rows = derive(ranged) if derive else ranged
    return stage(spark, rows.withColumn("_bucket", F.spark_partition_id().cast("long")), name)
