"""State of many users is kept and answered in one call for a group."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.stateful_processor import TimerValues

from tidemark.streaming.ttl import PAGE_BITS, WINNER_TYPE, LatestWithTtl, newest_of_batches, read_page


class _Handle(dict):
    """A map state in memory that is its own handle and counts what is written."""

    writes = 0

    def getMapState(self, *_):
        return self

    def exists(self):
        return bool(self)

    getValue = dict.get

    def updateValue(self, key, value):
        self[key] = value
        self.writes += 1

    def users(self, expired=-1):
        return {user: found for page, in self.values() for user, found in read_page(page, expired).items()}


def _events(*rows):
    return pd.DataFrame([(user, offset, ms, f"u{user}", None, None, deleted) for user, offset, ms, deleted in rows],
                        columns=WINNER_TYPE.fieldNames())


def test_one_call_answers_for_all_users_of_a_group():
    state, processor = _Handle(), LatestWithTtl()
    processor.init(state)
    processor.handleInitialState((0,), _events((1, -1, 50, None), (2, -1, 50, True)), TimerValues(0))

    def passed_on(*frames):
        return [(r.user_id, r.msg_offset) for out in processor.handleInputRows((0,), iter(frames), TimerValues(0)) for r in out.itertuples()]

    # user 1 is stale, user 2 ties with its stored row, user 3 is new and comes in both frames
    got = passed_on(_events((1, 10, 40, False), (3, 11, 90, False)), _events((2, 12, 50, False), (3, 13, 80, False)))
    assert sorted(got) == [(2, 12), (3, 11)]
    assert {user: winner[1] for user, (winner, _) in state.users().items()} == {1: -1, 2: 12, 3: 11}
    assert passed_on(_events((3, 14, 90, True), (2, 9, 50, False))) == [(3, 14)]
    assert passed_on() == []


def test_state_is_written_by_pages_and_expires_by_users():
    state, processor = _Handle(), LatestWithTtl(ttl_ms=100)
    processor.init(state)

    def passed_on(now, *rows):
        return sorted(r.user_id for out in processor.handleInputRows((0,), iter([_events(*rows)]), TimerValues(now)) for r in out.itertuples())

    users = range(-1000, 4000)
    assert passed_on(0, *[(u, 1, 50, False) for u in users]) == list(users)
    assert state.writes == 1 << PAGE_BITS and sorted(state.users()) == list(users)
    # stale events keep the even users alive, though not as winners; the others have expired at 100
    even = [u for u in users if u % 2 == 0]
    assert passed_on(99, *[(u, 2, 40, False) for u in even]) == []
    assert passed_on(100, *[(u, 3, 30, False) for u in users]) == [u for u in users if u % 2]
    assert {u: winner[1] for u, (winner, _) in state.users().items()} == {u: 3 if u % 2 else 1 for u in users}


def test_rows_are_reduced_across_batches():
    batches = [pa.RecordBatch.from_pandas(_events(*rows), preserve_index=False)
               for rows in ([(1, 1, 50, False), (2, 2, 50, False)], [], [(2, 3, 50, True), (1, 4, 40, False), (-3, 5, 1, False)])]
    got = pa.Table.from_batches(newest_of_batches(iter([b.cast(batches[0].schema) for b in batches]))).to_pylist()
    assert [(r["user_id"], r["msg_offset"]) for r in got] == [(-3, 5), (1, 1), (2, 3)]
    assert list(newest_of_batches(iter([]))) == []
