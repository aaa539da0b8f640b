"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A short item and a long document have little in common as whole sets, so
documents are searched window by window.  Items are partitioned by their number
of shingles, and each partition has windows that hold any of its items and are
at most four times as large.  An item and a window with an equal minimum under
one of the hash functions are a candidate, which the exact share of the item's
shingles in the whole document then confirms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.llm.words import Words, slices, split_words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

#: With windows at most four times an item's size, under 1 in 20,000 items at the minimum containment is missed.
HASHES = 48

#: Smallest window step in shingles; items with fewer shingles are looked up by two of them, which misses none.
SMALLEST = 8

#: Items of one pass over the documents, which bounds what is broadcast.
ITEMS_PER_PASS = 20_000

#: Letters and digits in lower case, and all bytes beyond ASCII; everything else parts words.
LETTERS = np.array([b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 0 for b in range(256)], np.uint8)

BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones((2, 1), np.uint64)


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of `size` words, and the first run of each text."""
    global _powers
    starts, ends, first = words.shingles(size, whole_if_short=False)
    if len(words.data) >= _powers.shape[1]:
        steps = np.full((2, len(words.data) + 1), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data + np.uint64(1)) * _powers[0, :len(words.data)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * _powers[1][starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed, first


def _parse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in slices(pc.utf8_lower(texts)):
        yield shingle_hashes(split_words(data, offsets, LETTERS))


@dataclass
class Partition:
    """Items of one size: a window step and, for each hash function, their sorted minima and whose they are."""

    step: int
    minima: np.ndarray
    items: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, step: int, members: list[int], shingles: list[np.ndarray]) -> Partition:
        minima = np.array([[(shingles[i] * m).min() for i in members] for m in _MULTIPLIERS], np.uint64)
        order = np.argsort(minima, axis=1, kind="stable")
        minima = np.take_along_axis(minima, order, 1)
        bits = max(16, (64 * len(members)).bit_length())
        seen = np.zeros((HASHES, 1 << bits), bool)
        np.put_along_axis(seen, (minima & np.uint64((1 << bits) - 1)).astype(np.int64), True, 1)
        return cls(step, minima, np.array(members)[order], seen)


@dataclass
class ItemIndex:
    """Benchmark items ready for the search: ids, distinct shingles, and partitions by size."""

    ids: list
    shingles: list[np.ndarray]
    partitions: list[Partition]
    few: np.ndarray
    few_items: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str | None]) -> ItemIndex:
        shingles = []
        for hashes, first in _parse(pa.array(texts, pa.string())):
            shingles += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        by_step: dict[int, list[int]] = {}
        few: list[tuple[int, int]] = []
        for i, own in enumerate(shingles):
            if len(own) < SMALLEST:
                few += [(int(h), i) for h in own[:2]]
            else:
                by_step.setdefault(max(SMALLEST, 1 << (len(own) - 1).bit_length()), []).append(i)
        few.sort()
        return cls(ids, shingles, [Partition.of(step, own, shingles) for step, own in sorted(by_step.items())],
                   np.array([h for h, _ in few], np.uint64), np.array([i for _, i in few], np.int64))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs, as rows, that may be contained."""
        pairs = []
        if len(self.few):
            at = np.flatnonzero(np.isin(hashes, self.few))
            pairs.append(_matches(hashes[at], np.searchsorted(first, at, "right") - 1, self.few, self.few_items))
        if self.partitions and len(hashes):
            runs = np.diff(first)
            for k, multiplier in enumerate(_MULTIPLIERS):
                values, counts, step = hashes * multiplier, runs, 1
                for part in self.partitions:
                    values, counts = _block_minima(values, counts, part.step // step)
                    step = part.step
                    windows = values.copy()
                    text = np.repeat(np.arange(len(counts)), counts)
                    together = text[1:] == text[:-1]
                    windows[:-1][together] = np.minimum(values[:-1], values[1:])[together]
                    at = np.flatnonzero(part.seen[k][windows & np.uint64(part.seen.shape[1] - 1)])
                    pairs.append(_matches(windows[at], text[at], part.minima[k], part.items[k]))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.empty((0, 2), np.int64)


def _block_minima(values: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Minima of blocks of `size` values within each text, and the texts' numbers of blocks."""
    if size == 1:
        return values, counts
    blocks = -(-counts // size)
    first = np.cumsum(counts) - counts
    inside = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.minimum.reduceat(values, np.repeat(first, blocks) + inside * size), blocks


def _matches(values: np.ndarray, texts: np.ndarray, known: np.ndarray, items: np.ndarray) -> np.ndarray:
    """(text, item) for each value and each equal one in the sorted `known`."""
    low, high = np.searchsorted(known, values, "left"), np.searchsorted(known, values, "right")
    count = high - low
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.stack([np.repeat(texts, count), items[np.repeat(low, count) + inside]], axis=1)


def item_matches(text: Column, index: ItemIndex, spark: SparkSession, id_type: str,
                 min_containment: float = MIN_CONTAINMENT) -> Column:
    """Items of which a text holds at least `min_containment` of the distinct shingles, as an array of structs."""
    shared = spark.sparkContext.broadcast(index)
    element = pa.struct([("item_id", to_arrow_type(DataType.fromDDL(id_type))), ("item_shingles", pa.int64()),
                         ("found_shingles", pa.int64())])

    @F.arrow_udf(f"array<struct<item_id: {id_type}, item_shingles: bigint, found_shingles: bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        items, out = shared.value, []
        for hashes, first in _parse(texts):
            found: list[list[dict]] = [[] for _ in first[1:]]
            pairs = items.candidates(hashes, first)
            for d in np.unique(pairs[:, 0]):
                own = np.unique(hashes[first[d]:first[d + 1]])
                for i in pairs[pairs[:, 0] == d, 1]:
                    size, held = len(items.shingles[i]), int(np.isin(items.shingles[i], own).sum())
                    if held >= min_containment * size:
                        found[d].append({"item_id": items.ids[i], "item_shingles": size, "found_shingles": held})
            out += found
        return pa.array(out, pa.list_(element))

    return search(text)


def item_passes(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                per_pass: int = ITEMS_PER_PASS) -> Iterator[ItemIndex]:
    """Indexes of at most `per_pass` items each; the items are fetched part by part."""
    ids, texts = [], []
    for row in items.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == per_pass:
            yield ItemIndex.build(ids, texts)
            ids, texts = [], []
    if ids:
        yield ItemIndex.build(ids, texts)


def contained_items(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    item_id_col: str = "item_id", item_text_col: str = "text", per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: the document's id, the item's id, `item_shingles`,
    `found_shingles` and `containment` (their ratio, at least 0.8).  Shingles
    are distinct runs of five words; letter case, punctuation and white space
    do not count.  Items with fewer than five words are too short to be told
    from chance and match nothing, like null texts.  Repeated documents or
    items give a row each; null ids stay null; other columns are ignored.
    """
    spark, found = docs.sparkSession, None
    id_type = items.schema[item_id_col].dataType.simpleString()
    for index in item_passes(items, item_id_col, item_text_col, per_pass):
        matches = item_matches(F.col(text_col), index, spark, id_type)
        part = docs.select(F.col(id_col).alias("_document"), F.explode(matches).alias("match"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.limit(0).select(
            F.col(id_col).alias("_document"),
            F.lit(None).cast(f"struct<item_id: {id_type}, item_shingles: bigint, found_shingles: bigint>").alias("match"))
    return found.select(F.col("_document").alias(id_col), F.col("match.item_id").alias("item_id"), "match.item_shingles",
                        "match.found_shingles",
                        (F.col("match.found_shingles") / F.col("match.item_shingles")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The documents that hold none of the items, with all their columns; one pass over them for each part of the items."""
    id_type = items.schema[item_id_col].dataType.simpleString()
    for index in item_passes(items, item_id_col, item_text_col, per_pass):
        docs = docs.filter(F.size(item_matches(F.col(text_col), index, docs.sparkSession, id_type)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
