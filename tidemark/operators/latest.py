"""Keep-latest: each key's newest version by event time.

The aggregate form (`max_by` over a struct ordering) runs as a partial
aggregate before the shuffle, so a hot key (one account sending a tenth of
all messages) is reduced map-side to one row per task instead of being
shuffled whole into a single reducer.  Copies of one event are harmless to a
max, so redelivered messages need no separate de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(changes: DataFrame, key: str | Sequence[str] = "user_id",
                  order: Sequence[str] = ("timestamp_ms", "msg_offset")) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, whole.

    Later values of `order` win: a newer delete wins, a newer create revives,
    newer NULL fields replace older values.  Ordering by the struct of all
    `order` columns keeps rows whose first order column is NULL and breaks
    ties by the following columns (arrival position).
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in changes.columns if c not in keys]
    winner = "_winner"
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias(winner))
        .select(*keys, *[F.col(winner)[c].alias(c) for c in values])
    )


def latest_by_window(changes: DataFrame, key: str | Sequence[str] = "user_id",
                     order: Sequence[str] = ("timestamp_ms", "msg_offset")) -> DataFrame:
    """The same result as `latest_by_key`, planned as a top-1 window.

    Catalyst turns `row_number() = 1` into a group limit on both sides of the
    shuffle.  Kept as the literal form of the ranking the job is specified by.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return changes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
