"""The fields and JSON types that producers really send."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import decode
from tidemark.sources import tables


class _Members(list):
    """Names and values of a JSON object."""


class _Number(str):
    """A number's kind."""


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: _Number("integer"), parse_float=lambda _: _Number("decimal"))
_TYPES = {_Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def field_types(text: str) -> set[tuple[str, str]]:
    """Path and JSON type of every field of an object, nested objects included and arrays left closed.

    A path names the fields from the top down, each after a slash; `~` within a
    name is `~0` and `/` is `~1`.  A name that an object repeats has all its types.
    """
    found, open_objects = set(), [("", _DECODER.decode(text))]
    while open_objects:
        above, members = open_objects.pop()
        for name, value in members:
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            found.add((path, str(value) if isinstance(value, _Number) else _TYPES[type(value)]))
            if isinstance(value, _Members):
                open_objects.append((path, value))
    return found


def profile_fields(messages: DataFrame, value: str = "value", position: str = "msg_offset") -> DataFrame:
    """Per field path and JSON type: the number of messages, and the first and last position.

    `messages` hold one JSON object each.  Each is read once by a JSON scanner in
    the Python workers, in Arrow batches, since no function of Spark tells a
    number's kind for objects of any depth; the counting is Spark's.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"path": p.encode("utf-8", "replace").decode(), "json_type": t} for p, t in field_types(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())])))],
                                             names=["position", "fields"])

    fields = messages.select(F.col(position).cast("long").alias("position"), value).mapInArrow(
        walk, "position long, fields array<struct<path:string,json_type:string>>")
    return fields.select("position", F.inline("fields")).groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("position").alias("first_offset"), F.max("position").alias("last_offset"))


def topic_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path and JSON type in the topic's well-formed messages, to plan a fixed binary schema."""
    decoded = decode(tables.change_topic(spark, folder).select("msg_offset", "value").distinct(), keep=("msg_offset", "value"))
    return profile_fields(decoded.filter(~F.col("is_malformed")))
