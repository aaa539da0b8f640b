"""Flushes of few rows don't make many micro-batches."""

from __future__ import annotations

import tempfile
from pathlib import Path
from tidemark.sinks.keyed_table import KeyedTable


def test_a_flush_takes_no_more_rows_than_asked_for(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="tidemark-flushes-") + "/t", "user_id long")
    table.create()
    table.append(spark.range(50).toDF("user_id"), 0, flush_rows=7)
    sizes = [spark.read.parquet(str(f)).count() for f in Path(table.root, "changes").rglob("*.parquet")]
    assert sum(sizes) == 50 and max(sizes) <= 7
