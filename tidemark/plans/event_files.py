"""Jobs over exported JSON event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import parse_envelope, typed_envelope
from tidemark.plans.topic_sql import EVENT_FILE_ELEMENTS_CTE, decode_sql
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import write_table
from tidemark.sinks.publish import publish
from tidemark.sources import tables
from tidemark.sources.event_files import array_elements, scan_envelopes, unparsable_files


def event_file_scan(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Typed envelopes of every element of the exported files, in file order.

    Files that do not parse are listed under `report_path` (a fresh folder
    under the checkpoint root by default).
    """
    files = tables.event_files(spark, folder)
    write_table(unparsable_files(files), report_path or run_folder(spark, "unparsable-event-files"))
    return scan_envelopes(files)


def event_file_publish(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Publish every element of the exported files as one unkeyed change message, in file order.

    Returns the published rows with their file position, op and event time.
    Files that do not parse are listed beside the published messages.
    """
    files = tables.event_files(spark, folder)
    elements = array_elements(files)
    parsed = typed_envelope(parse_envelope(F.col("value")))
    rows = elements.select("file_path", "position", parsed["op"].alias("op"),
                           parsed["timestamp_ms"].alias("timestamp_ms"), "value")
    out = out_folder or run_folder(spark, "event-file-publish")
    publish(rows.select("value"), folder=f"{out}/messages")
    write_table(unparsable_files(files), f"{out}/unparsable")
    return rows


EVENT_FILE_SCAN_SQL = "WITH " + EVENT_FILE_ELEMENTS_CTE + """,
  decoded AS (""" + decode_sql("(SELECT file_path, position, CAST(value AS VARCHAR) AS value FROM file_elements)") + """)
SELECT file_path, position, op, "before", "after", timestamp_ms FROM decoded"""
