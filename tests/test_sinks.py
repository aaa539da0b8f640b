"""Sinks: keyed table merges and replays, retries, the JDBC merge statement, file sources."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.event_files import read_event_file_texts, scan_envelopes


def _files(root: str) -> dict[str, float]:
    """Data files under a table's rows, with the time each was written."""
    return {str(f): f.stat().st_mtime for f in Path(root, "rows").rglob("*.parquet")}


@pytest.fixture
def versions(spark):
    """A table of 100 keys at version 5, where the greater version wins."""
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="tidemark-keyed-") + "/t", "user_id long, v int", order=("v",))
    assert table.create(spark.range(100).selectExpr("id AS user_id", "5 AS v"))
    assert not table.create()
    return table


def _rows(table: KeyedTable, up_to: int | None = None) -> dict[int, int]:
    return {r["user_id"]: r["v"] for r in table.read(up_to).collect()}


def _changes(spark, *rows):
    return spark.createDataFrame(rows, "user_id long, v int")


def test_small_batch_rewrites_its_key_ranges_only(spark, versions):
    before = _files(versions.root)
    versions.append(_changes(spark, (3, 9), (4, 1), (200, 7)), 0)
    want = {i: 5 for i in range(100)} | {3: 9, 200: 7}
    assert _rows(versions) == want and _files(versions.root) == before
    assert versions.merge() and _rows(versions) == want
    after = _files(versions.root)
    assert len([f for f in before if after.get(f) == before[f]]) >= len(before) - 3
    assert not versions.merge() and _files(versions.root) == after
    versions.append(_changes(spark, (3, 9), (4, 1), (200, 7)), 0)  # a replay of what is merged
    assert _rows(versions) == want and not versions.merge() and _files(versions.root) == after


def test_batches_replace_themselves_and_can_be_read_one_after_the_other(spark, versions):
    for batch, v in ((0, 6), (1, 8), (1, 7), (2, 6)):
        versions.append(_changes(spark, (3, v)), batch)
    assert [_rows(versions, up_to)[3] for up_to in (0, 1, 2)] == [6, 7, 7]
    newest_wins = KeyedTable(spark, versions.root + "-plain", "user_id long, v int")
    newest_wins.create()
    for batch, v in enumerate((9, 4)):
        newest_wins.append(_changes(spark, (3, v)), batch)
    assert _rows(newest_wins) == {3: 4}


def test_older_rows_can_be_put_back(spark, versions):
    versions.append(_changes(spark, (3, 9), (200, 9)), 0)
    keys = spark.createDataFrame([(3,), (200,), (300,)], "user_id long")
    versions.put_back(_changes(spark, (3, 2)), keys)
    want = {i: 5 for i in range(100)} | {3: 2}
    assert _rows(versions) == want
    versions.append(_changes(spark, (3, 4), (200, 1)), 1)
    assert _rows(versions) == want | {3: 4, 200: 1}
    versions.merge()
    assert _rows(versions) == want | {3: 4, 200: 1}


def test_merge_that_stopped_half_way_loses_nothing(spark, versions, monkeypatch):
    versions.append(_changes(spark, (3, 9)), 0)

    def stop(rows):
        for folder in Path(versions.root, "rows").glob("_range=*"):
            folder.rename(Path(versions.root, "lost" + folder.name))  # the old ranges are gone, the new ones not there yet
        raise OSError("made-up loss of the driver")

    versions.append(spark.range(100).selectExpr("id AS user_id", "6 AS v"), 1)
    monkeypatch.setattr(versions, "_write_ranges", stop)
    with pytest.raises(OSError):
        versions.merge()
    again = KeyedTable(spark, versions.root, "user_id long, v int", order=("v",))
    want = {i: 6 for i in range(100)} | {3: 9}
    assert _rows(again) == want and again.merge() and _rows(again) == want


def test_event_files_read_from_plain_files(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-files-")
    with open(os.path.join(folder, "a.json"), "w") as out:
        out.write('[\n  {"op": "c", "after": {"user_id": 1}, "timestamp_ms": 5},\n  {"op": "u"}\n]\n\n')
    rows = scan_envelopes(read_event_file_texts(spark, folder)).orderBy("position").collect()
    assert [(r["position"], r["op"]) for r in rows] == [(0, "c"), (1, "u")]
    assert rows[0]["file_path"].endswith("a.json")
