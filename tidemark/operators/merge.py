"""Keyed merges of incoming rows into a target, as DataFrame plans.

Both sides are unioned and reduced per key in one aggregation, so a merge
costs one shuffle of the two sides together and no join.  The reduction is a
`max_by` over a struct ordering, which makes every merge here associative and
commutative: applying batches in any order, or applying one twice, gives the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIDE = "_merge_side"
_WIN = "_merge_winner"


def _aligned(df: DataFrame, columns: Sequence[str], side: int) -> DataFrame:
    existing = set(df.columns)
    cols = [F.col(c) if c in existing else F.lit(None).alias(c) for c in columns]
    return df.select(*cols, F.lit(side).alias(_SIDE))


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _reduce(target: DataFrame, incoming: DataFrame, key: str | Sequence[str], ordering: list[Column],
            columns: Sequence[str] | None) -> DataFrame:
    keys = _keys(key)
    columns = list(columns or target.columns)
    incoming_cols = [c for c in incoming.columns if c not in columns]
    all_cols = columns + incoming_cols
    unioned = _aligned(target, all_cols, 0).unionByName(_aligned(incoming, all_cols, 1))
    values = [c for c in columns if c not in keys]
    reduced = (
        unioned.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct(*ordering)).alias(_WIN))
        .select(*keys, *[F.col(_WIN)[c].alias(c) for c in values])
    )
    return reduced.select(*columns)


def guarded_upsert(target: DataFrame, incoming: DataFrame, key: str | Sequence[str] = "user_id",
                   version: str = "updated_at",
                   tie_breaks: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys; replace a stored row only when the incoming version is >= the stored one.

    On equal versions the `tie_breaks` columns decide (a missing or NULL value
    loses), then the incoming side wins.  Stored-only rows stay unchanged and
    tombstones are never removed.  `columns` is the output shape (the target's
    columns by default); carry a tie-break column in it to keep it in the
    stored table.
    """
    ordering = [F.col(version)] + [F.col(c) for c in tie_breaks] + [F.col(_SIDE)]
    return _reduce(target, incoming, key, ordering, columns)


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: str | Sequence[str] = "user_id",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Primary-key upsert with no version check: every incoming row overwrites the stored one."""
    return _reduce(target, incoming, key, [F.col(_SIDE)], columns)


def merge_outcomes(target: DataFrame, incoming: DataFrame, key: str | Sequence[str] = "user_id",
                   version: str = "updated_at") -> DataFrame:
    """What a guarded upsert does to each key, without applying it.

    Returns the key columns, `outcome, stored_at, incoming_at` with outcome `inserted`
    (incoming only), `newer` (incoming later), `tied` (equal versions; the
    incoming row is applied), `stale` (incoming earlier; ignored) or
    `untouched` (target only).
    """
    keys = _keys(key)
    unioned = target.select(*keys, F.col(version).alias("_v"), F.lit(0).alias(_SIDE)).unionByName(
        incoming.select(*keys, F.col(version).alias("_v"), F.lit(1).alias(_SIDE)))
    sides = unioned.groupBy(*keys).agg(
        F.max(F.when(F.col(_SIDE) == 0, F.col("_v"))).alias("stored_at"),
        F.max(F.when(F.col(_SIDE) == 1, F.col("_v"))).alias("incoming_at"),
        F.max(F.when(F.col(_SIDE) == 0, F.lit(True))).alias("_in_target"),
        F.max(F.when(F.col(_SIDE) == 1, F.lit(True))).alias("_in_incoming"),
    )
    s, i = F.col("stored_at"), F.col("incoming_at")
    outcome = (
        F.when(F.col("_in_incoming").isNull(), F.lit("untouched"))
        .when(F.col("_in_target").isNull(), F.lit("inserted"))
        .when(i > s, F.lit("newer"))
        .when(i == s, F.lit("tied"))
        .otherwise(F.lit("stale"))
    )
    return sides.select(*keys, outcome.alias("outcome"), "stored_at", "incoming_at")
