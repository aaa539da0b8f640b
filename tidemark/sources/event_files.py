"""Exported JSON event files: one multi-line JSON array of envelopes per file.

Files are parsed where they are stored, one task per group of files; each
array gives one row per element with its 0-based position, so the publish
order inside a file is kept.  A file is never split, so one very large file is
one task's work.

The arrays are cut up by a JSON scanner in the Python workers, in Arrow
batches: Spark's own parser writes numbers anew (a long integer becomes
`1.2E44`) and loses a whole array over one element with a repeated name.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import envelope_fields, parse_envelope, typed_envelope

_SPACE = " \t\n\r"


def read_event_file_texts(spark: SparkSession, path: str) -> DataFrame:
    """Whole files under `path` as (file_path, body) rows, for exports stored as plain files."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_path"), F.col("value").alias("body")))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


# Numbers stay text: their value is not needed, and very long ones are slow to convert.
_SCANNER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def element_texts(body: str | None) -> list[str] | None:
    """The text of each element exactly as a JSON array holds it; None if `body` is no JSON array as a whole."""
    text = (body or "").strip(_SPACE)
    if not text.startswith("["):
        return None

    def skip(at: int) -> int:
        while text[at] in _SPACE:
            at += 1
        return at

    found, last = [], len(text) - 1
    try:
        at = skip(1)
        if text[at] == "]":
            return found if at == last else None
        while True:
            end = _SCANNER.raw_decode(text, at)[1]
            found.append(text[at:end])
            at = skip(end)
            if text[at] == "]":
                return found if at == last else None
            if text[at] != ",":
                return None
            at = skip(at + 1)
    except (ValueError, IndexError, RecursionError):
        return None


def parse_arrays(files: DataFrame, body: str = "body") -> DataFrame:
    """Per file `file_path` and `elements`: the JSON text of each element (NULL when the body is no JSON array)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = [element_texts(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(elements, pa.list_(pa.string()))],
                                             names=["file_path", "elements"])

    return files.select("file_path", body).mapInArrow(parse, "file_path string, elements array<string>")


def unparsable_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Files whose body is not a JSON array as a whole (cut off, empty, or not an array)."""
    return parse_arrays(files, body).filter(F.col("elements").isNull()).select("file_path")


def array_elements(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per array element: file_path, position (0-based) and the element's JSON text as `value`."""
    return parse_arrays(files, body).select("file_path", F.posexplode("elements").alias("position", "value"))


def scan_envelopes(files: DataFrame, body: str = "body") -> DataFrame:
    """Typed envelopes of every element, keeping file order; absent or mistyped fields are NULL."""
    elements = array_elements(files, body)
    single = F.array(F.struct(parse_envelope(F.col("value")).alias("_parsed")))
    parsed = elements.select("file_path", "position", F.inline(single))
    typed = parsed.select("file_path", "position", typed_envelope(F.col("_parsed")).alias("_typed"))
    return typed.select("file_path", "position", *envelope_fields(F.col("_typed")))
