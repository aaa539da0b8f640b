"""Keep-latest with per-user state that expires after a period of inactivity.

State is one winner per user with a time-to-live in processing time.  Users
are dealt to groups by a hash, and a group's users to pages.  Python is called
once for a group, and reads and writes the state a page at a time: the number of
those calls has a bound however many users there are, and a small
micro-batch still touches few users beside its own.  Once a user's state has
expired, the next event for that user is treated as new, so a stale event can then win: pair this operator
with the version-guarded target upsert, which still holds the user's
version, and never purge tombstones from the target.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.envelope import valid_changes

# Seven days, the idle time after which a user's state is forgotten.
DEFAULT_TTL_MS = 7 * 24 * 3600 * 1000

WINNER_TYPE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
])
_FIELDS = WINNER_TYPE.fieldNames()
_USER, _OFFSET, _TIME = (_FIELDS.index(f) for f in ("user_id", "msg_offset", "timestamp_ms"))

# Groups that share out the users, and pages of a group (a power of two).  A stored checkpoint is bound to both.
USER_GROUPS = 4096
PAGE_BITS = 5
# Rows that are reduced to each user's newest where they are read, before they are sent to the state.
REDUCED_TOGETHER = 500_000
_GROUP = "_group"

# The processor runs in Python workers on the executors; shipping this module
# by value means the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LatestWithTtl(StatefulProcessor):
    """Emits a user's row whenever a newer event (by event time, then offset) becomes the winner."""

    def __init__(self, ttl_ms: int = DEFAULT_TTL_MS):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        # a page goes with its last user; users that expire before are left out when it is read
        self.pages = handle.getMapState("pages", "page long", "users string", self.ttl_ms)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._keep(newest_by_user(initialState), timerValues.getCurrentProcessingTimeInMs())

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest = None
        for pdf in rows:
            newest = newest_by_user(pdf if newest is None else pd.concat([newest, pdf]))
        if newest is None or newest.empty:
            return
        replaced = self._keep(newest, timerValues.getCurrentProcessingTimeInMs())
        if replaced:
            yield pd.DataFrame(replaced, columns=_FIELDS)

    def _keep(self, newest: pd.DataFrame, now: int) -> list[tuple]:
        """Brings the users' rows into the state; returns those that became winners."""
        arrived = defaultdict(list)
        for page, row in zip(page_of(newest["user_id"].to_numpy()).tolist(), _winners(newest), strict=True):
            arrived[page].append(row)
        any_stored, replaced = self.pages.exists(), []
        for page, rows in arrived.items():
            stored = self.pages.getValue((page,)) if any_stored else None
            users = read_page(stored[0], now - self.ttl_ms) if stored else {}
            for row in rows:
                winner, _ = users.get(row[_USER], (None, None))
                if winner is None or (row[_TIME], row[_OFFSET]) > (winner[_TIME], winner[_OFFSET]):
                    winner = row
                    replaced.append(row)
                # any event keeps the state alive, a stale one too
                users[row[_USER]] = winner, now
            self.pages.updateValue((page,), (json.dumps(list(users.values()), ensure_ascii=False, separators=(",", ":")),))
        return replaced

    def close(self) -> None:
        pass


def page_of(users: np.ndarray) -> np.ndarray:
    """The page of each user within its group, by the leading bits of a product that spreads ids evenly."""
    return (users.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAGE_BITS)


def read_page(stored: str, expired: int) -> dict[int, tuple[list, int]]:
    """Winner and time of the last event of each user on a page, without those last seen at `expired` or before."""
    return {winner[_USER]: (winner, seen) for winner, seen in json.loads(stored) if seen > expired}


def newest_by_user(rows: pd.DataFrame) -> pd.DataFrame:
    """Each user's newest row, by event time, then offset."""
    return rows.sort_values(["timestamp_ms", "msg_offset"]).drop_duplicates("user_id", keep="last")


def newest_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each user's newest row of about `REDUCED_TOGETHER` rows; one row is enough to keep a user's state alive."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= REDUCED_TOGETHER:
            yield from _newest(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _newest(pa.Table.from_batches(held))


def _newest(rows: pa.Table) -> list[pa.RecordBatch]:
    users, times, offsets = (rows[f].to_numpy() for f in ("user_id", "timestamp_ms", "msg_offset"))
    order = np.lexsort((offsets, times, users))
    last_of_user = np.diff(users[order], append=users[order[-1:]] + 1) != 0
    return rows.combine_chunks().take(pa.array(order[last_of_user])).to_batches(max_chunksize=10_000)


def _winners(rows: pd.DataFrame) -> Iterator[tuple]:
    """Rows as tuples of plain Python values, in the order of `WINNER_TYPE`."""
    return zip(*[rows[f].tolist() for f in _FIELDS])


def _grouped(rows: DataFrame) -> GroupedData:
    return rows.withColumn(_GROUP, F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).groupBy(_GROUP)


def winners_of_target(rows: DataFrame) -> DataFrame:
    """Rows of the user target as winners to start from; any event as new as a stored row replaces it."""
    values = {"msg_offset": F.lit(-1).cast("long"), "timestamp_ms": F.ceil(F.unix_micros("updated_at") / 1000).cast("long")}
    return rows.select(*[values[f].alias(f) if f in values else F.col(f) for f in _FIELDS])


def latest_with_ttl(source: DataFrame, ttl_ms: int = DEFAULT_TTL_MS, stored: DataFrame | None = None) -> DataFrame:
    """Updating stream of each user's newest valid event, with state expiring after `ttl_ms` idle.

    Rows are reduced where they are read, so a user with very many events sends few to its state.
    A new query starts from the target rows `stored`, if given: it then passes on
    only what replaces them.  A query that resumes from its checkpoint has its own state.
    """
    changes = valid_changes(source).select(*_FIELDS).mapInArrow(newest_of_batches, WINNER_TYPE)
    return _grouped(changes).transformWithStateInPandas(
        statefulProcessor=LatestWithTtl(ttl_ms), outputStructType=WINNER_TYPE, outputMode="Update",
        timeMode="ProcessingTime", initialState=None if stored is None else _grouped(winners_of_target(stored)))


@contextmanager
def ttl_state_settings(spark: SparkSession):
    """Session settings for a bounded run of `latest_with_ttl`, restored on exit.

    Values expire by time-to-live only in the RocksDB state store.  Empty
    micro-batches are disabled so that an available-now run ends once its
    input is drained instead of waiting on processing-time expiry.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
