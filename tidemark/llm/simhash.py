"""SimHash near-duplicates by a self-join of binary tries.

Every document gets a 64-bit fingerprint.  Two fingerprints within the allowed
distance agree in at least one of a few blocks of bits, so each is dealt out
once for each block and meets its partners there.  A task joins the trie of its
fingerprints with itself: it walks pairs of nodes from the top, adds up the
bits in which they differ and drops a pair as soon as those are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices, split_words
from tidemark.operators.components import connected_components
from tidemark.sinks.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

#: Fingerprints that may share a block before the group is split by further bits.
GROUP_SIZE = 200_000

#: Bits by which a large group is split.
SPLIT_BITS = 6

#: A word byte's value in a fingerprint: A-Z as lower case; 0 for white space.
LETTERS = np.array([0 if b == 0x20 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LETTERS[0] = 0xFF  # a zero byte is part of a word; no other byte of UTF-8 has this value


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text, as a signed long.

    A-Z count as lower case, and words end at space, tab and line breaks.  Each
    run of `shingle_words` words, joined by single spaces, votes with the bits
    of its XXH64 (seed 42); a shorter text votes once as a whole.  A bit is set
    if more than half the votes have it.  A null text or one without words has
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(data, offsets, shingle_words) for data, offsets in slices(texts)]
        return pa.array(np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64), pa.int64())

    return simhash(text)


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    words = split_words(data, offsets, LETTERS)
    starts, ends, first = words.shingles(shingle_words, whole_if_short=True)
    content = words.data.tobytes().replace(b"\xff", b"\0")
    votes = np.fromiter(map(xxhash.xxh64_intdigest, (content[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)),
                            repeat(SEED)), np.uint64, len(starts))
    out = np.zeros(len(offsets) - 1, np.uint64)
    for d in np.flatnonzero(np.diff(first)):
        own = votes[first[d]:first[d + 1]]
        bits = np.unpackbits(own.view(np.uint8), bitorder="little").reshape(-1, 64)
        out[d] = np.packbits(2 * bits.sum(0, dtype=np.uint32) > len(own), bitorder="little").view(np.uint64)[0]
    return out


def close_pairs(keys: np.ndarray, groups: np.ndarray, bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in a group whose lowest `bits` bits differ in 1 to `distance` places.

    `keys` are distinct within a group and sorted within it, and `groups` is
    sorted; higher bits are equal within a group, or count as such.  A trie
    node is a range of sorted keys with a common prefix.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    a0, a1 = edges, np.append(edges[1:], len(keys))
    b0, b1, apart = a0, a1, np.zeros(len(edges), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in reversed(range(bits)):
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            near = (x != y) & (np.bitwise_count((keys[x] ^ keys[y]) & np.uint64((1 << bits) - 1)) <= distance)
            found.append((x[near], y[near]))
            a0, a1, b0, b1, apart = (v[~single] for v in (a0, a1, b0, b1, apart))
        if not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same, room, always = a0 == b0, apart < distance, np.ones(len(a0), bool)
        pairs = [(a0, am, b0, bm, apart, always), (am, a1, bm, b1, apart, always),
                 (a0, am, bm, b1, apart + 1, room), (am, a1, b0, bm, apart + 1, room & ~same)]
        kept = [[v[ok & (p1 > p0) & (q1 > q0)] for v in (p0, p1, q0, q1, far)] for p0, p1, q0, q1, far, ok in pairs]
        a0, a1, b0, b1, apart = (np.concatenate(v) for v in zip(*kept, strict=True))
    found.append((a0[a0 != b0], b0[a0 != b0]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs' components as a star each: every linked position but the smallest, and the smallest."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            linked = np.flatnonzero(root != np.arange(size))
            return linked, root[linked]


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links (`a`, `b`) that join all fingerprints within `distance` bits of each other, directly or in steps.

    `prints` holds distinct fingerprints in its first column.  Fingerprints are
    grouped by each of `distance + 1` blocks of bits.  A group larger than
    `group_size` is split by its next bits into pairs of sub-tries, each with
    all the fingerprints that could be close, so no task has to hold it whole.
    """
    blocks = distance + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    value = F.col(prints.columns[0])
    turned = F.array(*(F.struct(
        F.lit(k).alias("block"),
        # the block's bits come first, the others follow
        (F.shiftleft(value, edges[k]).bitwiseOR(F.shiftrightunsigned(value, 64 - edges[k])) if k else value).alias("key"),
        F.lit(edges[k + 1] - edges[k]).alias("width")) for k in range(blocks)))
    dealt = prints.select(F.explode(turned).alias("t")).select("t.*").withColumn(
        "prefix", F.expr("shiftrightunsigned(key, 64 - width)"))
    large = dealt.groupBy("block", "prefix").count().filter(F.col("count") > group_size).select(
        "block", "prefix", F.lit(True).alias("large"))
    masks = [m for m in range(1 << SPLIT_BITS) if m.bit_count() <= distance]
    part = F.expr(f"cast(shiftrightunsigned(key, 64 - width - {SPLIT_BITS}) & {(1 << SPLIT_BITS) - 1} as int)")
    cells = F.when(F.col("large"), F.transform(F.array(*map(F.lit, masks)), lambda m: (
        F.least(part, part.bitwiseXOR(m)) * F.lit(1 << SPLIT_BITS) + F.greatest(part, part.bitwiseXOR(m))))
    ).otherwise(F.array(F.lit(-1)))
    placed = dealt.join(large, ["block", "prefix"], "left").select("block", "prefix", "width", "key", F.explode(cells).alias("cell"))

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > group_size:
                # the last group may go on in the next batch
                rows = pa.Table.from_batches(held).combine_chunks()
                new = np.flatnonzero(_group_starts(rows))
                if new[-1]:
                    yield _links(rows.slice(0, new[-1]), edges, distance)
                    held = rows.slice(new[-1]).to_batches()
        if held:
            yield _links(pa.Table.from_batches(held).combine_chunks(), edges, distance)

    return (placed.repartition("block", "prefix", "cell").sortWithinPartitions("block", "prefix", "cell", "key")
            .mapInArrow(join_tries, "a long, b long"))


def _group_starts(rows: pa.Table) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in ("block", "prefix", "cell"):
        values = rows[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def _links(rows: pa.Table, edges: list[int], distance: int) -> pa.RecordBatch:
    """Links between the close fingerprints of whole groups."""
    found: list[np.ndarray] = [np.empty((2, 0), np.uint64)]
    blocks, groups = rows["block"].to_numpy(), np.cumsum(_group_starts(rows))
    keys = rows["key"].to_numpy().view(np.uint64)
    for k in np.unique(blocks):
        own = np.flatnonzero(blocks == k)
        part, free = keys[own], 64 - (edges[k + 1] - edges[k])
        # keys are sorted as signed numbers; within a group the top bits agree unless the block is empty
        left, right = close_pairs(part, groups[own], free, distance)
        linked, root = spanning_links(len(part), left, right)
        back = np.uint64(edges[k])
        turn = (lambda v: (v >> back) | (v << (np.uint64(64) - back))) if k else (lambda v: v)
        found.append(np.stack([turn(part[linked]), turn(part[root])]))
    a, b = np.concatenate(found, axis=1).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def components(prints: DataFrame, distance: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Adds `component` to rows with a `fingerprint` and an `id`: the smallest id reachable over close fingerprints.

    Rows with a null id belong to components but do not name them; a component
    of such rows alone has a null name.
    """
    distinct = stage(prints.sparkSession, prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    linked = connected_components(near_fingerprints(distinct, distance, group_size))
    members = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = members.groupBy("component").agg(F.min("first").alias("name"))
    named = members.join(names, "component").select("fingerprint", F.col("name").alias("component"))
    return prints.join(named, "fingerprint")


def simhash_components(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: id, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id that a chain of documents reaches whose
    fingerprints differ in at most `distance` bits.  Texts that are null, empty
    or blank have fingerprint 0 and are linked like any other.  Repeated rows
    are returned as often as given; other columns are ignored.  An empty table
    gives no rows.
    """
    prints = stage(docs.sparkSession, docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    return components(prints, distance).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component: that with the smallest id, with all its columns.

    Rows are told apart by a number of their own, so one row stays even where
    ids are null or repeated; rows with an id go before those without.
    """
    numbered = stage(docs.sparkSession, docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col(id_col).alias("id"),
        fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row")), "simhash-documents")
    order = F.struct(F.col("id").isNull(), "id", "row")
    best = numbered.groupBy("fingerprint").agg(F.min(order).alias("best"))
    best = stage(docs.sparkSession, best, "fingerprints")
    linked = connected_components(near_fingerprints(best, distance))
    kept = (best.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("best").alias("best")).select("best.row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
