"""Removes passages that an earlier document already has, byte by byte.

Texts lie in blocks, files in the cluster's shared folder, and never move
between tasks.  Every run of MATCH bytes is known by its minimizer, the least
hash of its parts, so equal runs of different documents meet in one bucket:

1. Blocks tell the buckets which minimizers they have, and learn which of them
   another document has too.
2. The strings around those are sent to their buckets, each once for a block.
   Where very many blocks have a minimizer, the bytes before or after it choose
   the bucket too, so that no bucket has to take all of its strings.
3. A bucket builds the positional Burrows-Wheeler transform of all its strings
   column by column: each round puts one more symbol in front of every string
   and updates the transform and the common prefixes.  Strings are aligned by
   their minimizer, so equal runs lie in the same columns.  Strings that share
   MATCH bytes from there on end up side by side, and the first document among
   them keeps the run.
4. Blocks learn which runs to remove, one bit each, and cut their texts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.llm.warc import open_folder
from tidemark.llm.words import slices
from tidemark.session import run_folder
from tidemark.sinks.staging import stage

MATCH = 50
#: Bytes of the parts that are hashed, and how many of them a run of MATCH bytes has.
PART = 16
PARTS = MATCH - PART + 1
LONGEST = MATCH + PARTS - 1

BLOCK_BYTES = 4 << 20
#: Buckets for each shuffle partition at least, and blocks for each bucket at most.
BUCKETS_EACH = 4
BLOCKS_EACH = 4
#: Runs that start before this column all have the same KNOWN bytes around their minimizer, and so have the others.
HALF = PARTS // 2
KNOWN = MATCH - HALF
#: Strings of a bucket whose transform is built at once, about; small ones stay in the processor's cache.
TRANSFORM_STRINGS = 16_000

NO_ID = np.iinfo(np.int64).max
_BYTES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
_PLACES = np.random.default_rng(12).integers(1 << 63, size=KNOWN, dtype=np.uint64) | np.uint64(1)
_STEPS = {s: np.uint64(x) for s, x in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9), (8, 0xD6E8FEB86659FD93))}


def runs_by_minimizer(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number, column and minimizer of neighbouring MATCH-byte runs that have the same minimizer in the same place.

    There are PARTS runs at most.  The column is where the first starts if all
    minimizers are put one below the other.
    """
    if len(data) < MATCH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint8), np.empty(0, np.uint64)
    parts = _BYTES[data]
    for step, factor in _STEPS.items():
        parts = parts[:-step] * factor + parts[step:]
    parts ^= parts >> np.uint64(32)
    parts *= _STEPS[1]
    parts ^= parts >> np.uint64(29)
    hashes = parts
    for step in (1, 2, 4, 8, 16, PARTS - 32):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    begins, ends = offsets[:-1], offsets[1:] - MATCH + 1
    whole = ends > begins
    begins, ends = begins[whole], ends[whole]
    new = np.ones(len(hashes), bool)
    # a run that starts with its minimizer is the last to have it there
    new[1:] = (hashes[1:] != hashes[:-1]) | (parts[:len(hashes) - 1] == hashes[:-1])
    new[begins] = True
    inside = np.zeros(len(hashes) + 1, np.int8)
    inside[begins] += 1
    inside[ends] -= 1
    starts = np.flatnonzero(new)
    count = np.diff(starts, append=len(hashes))
    within = np.cumsum(inside[:-1], dtype=np.int8)[starts] > 0
    starts, count = starts[within], count[within]
    count = np.minimum(starts + count, ends[np.searchsorted(begins, starts, "right") - 1]) - starts
    minimizer, place = hashes[starts], starts + count - 1
    ahead = np.arange(len(starts))
    while len(ahead := ahead[parts[place[ahead]] != minimizer[ahead]]):
        place[ahead] += 1
    return starts, count, (PARTS - 1 - (place - starts)).astype(np.uint8), minimizer


def bucketed(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Keys with the bucket in the upper half, so that a bucket's minimizers lie together."""
    mixed = hashes * _STEPS[4]
    mixed ^= mixed >> np.uint64(31)
    return (mixed >> np.uint64(33)) % np.uint64(buckets) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


def split_by_side(starts: np.ndarray, counts: np.ndarray, columns: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts the chosen groups of runs before column HALF: which group each piece is from, its start, number and column."""
    across = np.flatnonzero(chosen & (columns < HALF) & (columns + counts > HALF))
    group = np.concatenate([np.arange(len(starts)), across])
    ahead = HALF - columns[across].astype(np.int64)
    starts, columns = np.concatenate([starts, starts[across] + ahead]), np.concatenate([columns, np.full(len(across), HALF, np.uint8)])
    counts = np.concatenate([counts, counts[across] - ahead])
    counts[across] = ahead
    return group, starts, counts, columns


def hash_known(data: np.ndarray, starts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Hashes of the KNOWN bytes that all runs on the same side of a minimizer share."""
    columns = columns.astype(np.int64)
    known = starts - columns + np.where(columns < HALF, HALF - 1, PARTS - 1)
    out = np.zeros(len(starts), np.uint64)
    for place, factor in enumerate(_PLACES):
        out += _BYTES[data[known + place]] * factor
    return out ^ out >> np.uint64(32)


class Block:
    """A block's ids, text bytes and offsets, with its runs of equal minimizer."""

    def __init__(self, path: str, folder: str):
        fs, _ = open_folder(folder)
        with pa.ipc.open_file(fs.open_input_file(path)) as file:
            table = file.read_all().combine_chunks()
        self.ids = table["id"].fill_null(NO_ID).to_numpy()
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]

    def find_runs(self, buckets: int) -> None:
        """Sets `starts`, `counts`, `columns` and `text` of the runs, and the distinct minimizers with each run's place among them."""
        found, at = [], 0
        for data, offsets in slices(pa.LargeStringArray.from_buffers(len(self.ids), pa.py_buffer(self.offsets), pa.py_buffer(self.data))):
            starts, *others = runs_by_minimizer(data, offsets)
            found.append((starts + at, *others))
            at += len(data)
        self.starts, self.counts, self.columns, hashes = (np.concatenate(v) for v in zip(*found, strict=True))
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.minimizers, self.minimizer = np.unique(bucketed(hashes, buckets), return_inverse=True)
        self.bucket = (self.minimizers >> np.uint64(32)).astype(np.int64)

    def in_several_texts(self) -> np.ndarray:
        """For each minimizer, whether two of the block's texts have it."""
        low, high = np.full(len(self.minimizers), len(self.ids)), np.full(len(self.minimizers), -1)
        np.minimum.at(low, self.minimizer, self.text)
        np.maximum.at(high, self.minimizer, self.text)
        return low < high


def write_blocks(docs: DataFrame, folder: str, text_col: str, id_col: str) -> DataFrame:
    """Writes all texts into block files in `folder` and returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        fs.create_dir(path)
        held, size = [], 0

        def close() -> pa.RecordBatch:
            name, table = f"{path}/{uuid.uuid4().hex}", pa.Table.from_batches(held)
            with fs.open_output_stream(name) as out, pa.ipc.new_file(
                    out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                file.write_table(table)
            return pa.RecordBatch.from_pydict({"block": [name]})

        for batch in batches:
            sizes = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(1)])
            begun = 0
            while begun < len(batch):
                before = sizes[begun - 1] if begun else 0
                end = max(begun + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES - size, "right")))
                held.append(batch.slice(begun, end - begun))
                size, begun = size + sizes[end - 1] - before, end
                if size >= BLOCK_BYTES or begun < len(batch):
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return stage(docs.sparkSession, rows.mapInArrow(write, "block string"), "text-blocks")


def column_wise_transform(strings: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column, the last first: the strings that have it, sorted by what they hold from there on.

    With them comes how many symbols each has in common with the one before.
    `strings` has a row for each, `lengths` of whose bytes count, and the first
    of them lies in column `begins`.  A round puts one symbol in front of every
    string: those symbols, in the order so far, are the transform, and sorting
    them without moving equal ones apart gives the next order.
    """
    symbols, ends = strings.ravel(), begins + lengths
    place = np.arange(len(strings)) * strings.shape[1] - begins
    order, common = np.empty(0, np.int64), np.empty(0, np.uint8)
    for column in reversed(range(ends.max(initial=0))):
        entering = np.flatnonzero(ends == column + 1)
        order = np.concatenate([entering, order])
        common = np.concatenate([np.zeros(len(entering), np.uint8), common, np.zeros(1, np.uint8)])
        transform = symbols[place[order] + column]
        by = np.argsort(transform, kind="stable")
        by = by[begins[order[by]] <= column]
        # two strings with the same symbol in front share one more than all between them did
        least = np.minimum.reduceat(common, by + 1) if len(by) else common[:0]
        order, transform, common = order[by], transform[by], np.zeros(len(by), np.uint8)
        common[1:] = np.where(transform[1:] == transform[:-1], least[:-1] + 1, 0)
        yield column, order, common


def first_documents(strings: np.ndarray, begins: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string and each column, the smallest id of a string with the same MATCH bytes from there on."""
    out = np.full((PARTS, len(strings)), NO_ID)
    for column, order, common in column_wise_transform(strings, begins, lengths):
        if column < PARTS and len(order):
            heads = np.flatnonzero(common < MATCH)
            out[column, order] = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(order)))
    return np.ascontiguousarray(out.T)


def _rows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The strings as rows of LONGEST bytes and their length, padded with 0."""
    place = starts[:, None] + np.arange(LONGEST)
    inside = np.arange(LONGEST) < lengths[:, None]
    out = np.zeros((len(starts), LONGEST + 1), np.uint8)
    out[:, :-1] = np.where(inside, data[np.minimum(place, len(data) - 1)], 0) if len(starts) else 0
    out[:, -1] = lengths
    return out


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and each row's place among them."""
    _, first, inverse = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return rows[first], inverse


def remove_repeated_text(docs: DataFrame, folder: str, text_col: str = "text", id_col: str = "doc_id", common_blocks: int = 64) -> DataFrame:
    """Per document: id, `n_bytes`, `n_removed`, `n_spans`, `kept_sha256` and `kept`, the bytes that stay.

    A byte goes if a run of 50 bytes that covers it also starts in a document
    with a smaller id, as the texts were given.  `n_spans` counts the maximal
    removed runs.  Ids are whole numbers.  Null texts are empty.  A null id counts as larger than all
    others, and documents with the same id leave each other alone.  Other
    columns are ignored; an empty table gives no rows.  Blocks are written to
    `folder`, which all executors share.  Strings around a minimizer that more
    than `common_blocks` blocks have are dealt to several buckets, with the same result.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise ValueError(f"ids must be whole numbers, and {id_col} holds {docs.schema[id_col].dataType.simpleString()}")
    spark = docs.sparkSession
    blocks = write_blocks(docs, folder, text_col, id_col)
    # given as a number, partitions are not merged for being small: rows here stand for far larger files
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(partitions, -(-blocks.count() // (BLOCKS_EACH * BUCKETS_EACH)))
    buckets = BUCKETS_EACH * partitions

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                block = Block(path, folder)
                block.find_runs(buckets)
                several = block.in_several_texts()
                at, first = np.unique(block.bucket, return_index=True)
                parts = [slice(a, b) for a, b in zip(first, np.append(first, len(several))[1:], strict=True)]
                values = (block.minimizers & np.uint64(0xFFFFFFFF)).astype("<u4")
                rows = [(int(k), path, values[p].tobytes(), np.packbits(several[p]).tobytes()) for k, p in zip(at, parts, strict=True)]
                yield _batch(rows or [(hash(path) % buckets, path, b"", b"")], ["bucket", "block", "minimizers", "several"])

    def compare(table: pa.Table) -> pa.Table:
        """Which of each block's minimizers occur in two documents or more, and which in very many blocks."""
        values = [np.frombuffer(x, "<u4") for x in table["minimizers"].to_pylist()]
        known = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)) for x, v in zip(table["several"].to_pylist(), values, strict=True)]
        _, inverse, uses = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = (uses[inverse] > 1) | (np.concatenate(known) > 0)
        ends = np.cumsum([len(v) for v in values])[:-1]
        bits, common = ([np.packbits(p).tobytes() for p in np.split(x, ends)] for x in (shared, uses[inverse] > common_blocks))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": bits, "common": common})

    def send(table: pa.Table) -> pa.Table:
        """The strings around shared minimizers; their places go to a file beside the block."""
        path = table["block"][0].as_py()
        block = Block(path, folder)
        block.find_runs(buckets)
        runs = np.flatnonzero(_by_bucket(table, block.bucket)[block.minimizer])
        common = _by_bucket(table, block.bucket, "common")[block.minimizer[runs]]
        group, starts, counts, columns = split_by_side(block.starts[runs], block.counts[runs], block.columns[runs], common)
        runs, common = runs[group], common[group]
        key = block.minimizers[block.minimizer[runs]]
        key[common] = bucketed(hash_known(block.data, starts[common], columns[common]), buckets)
        # a row starts with its bucket and the first byte of its minimizer, so that those to compare lie together; then comes its column
        place = (key >> np.uint64(24)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:]
        rows, string = _distinct(np.concatenate([place, columns[:, None], _rows(block.data, starts, counts + MATCH - 1)], axis=1))
        lowest = np.full(len(rows), NO_ID)
        np.minimum.at(lowest, string, block.ids[block.text[runs]])
        bucket = np.ascontiguousarray(rows[:, :4]).view(">u4").ravel().astype(np.int64)
        fs, _ = open_folder(folder)
        with fs.open_output_stream(attempt := f"{path}-{uuid.uuid4().hex}") as out:
            np.savez(out, starts=starts, string=string, counts=rows[:, -1] - MATCH + 1, bucket=bucket,
                     first=block.ids[block.text[runs]] == lowest[string])
        fs.move(attempt, f"{path}-runs")
        packer, out = zstandard.ZstdCompressor(level=1), []
        at, first = np.unique(bucket, return_index=True)
        for k, a, b in zip(at, first, np.append(first, len(rows))[1:], strict=True):
            own = rows[a:b, 6:]
            content = rows[a:b, 4].tobytes() + rows[a:b, 5].tobytes() + own[:, -1].tobytes() + own[:, :-1][np.arange(LONGEST) < own[:, -1:]].tobytes() + lowest[a:b].tobytes()
            out.append((int(k), path, b - a, packer.compress(content)))
        return pa.Table.from_batches([_batch(out or [(hash(path) % buckets, path, 0, b"")], ["bucket", "block", "strings", "content"])])

    def settle(table: pa.Table) -> pa.Table:
        """For each block's strings, which runs a document with a smaller id has, one bit each."""
        rows, ids, sizes = [], [], table["strings"].to_pylist()
        for size, packed in zip(sizes, table["content"].to_pylist(), strict=True):
            content = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed) if size else b"", np.uint8)
            lengths = content[2 * size:3 * size].astype(np.int64)
            end = 3 * size + lengths.sum()
            rows.append(np.concatenate([content[:2 * size].reshape(2, size).T,
                                        _rows(content[3 * size:end], np.cumsum(lengths) - lengths, lengths)], axis=1))
            ids.append(content[end:].copy().view(np.int64))
        strings, inverse = _distinct(np.concatenate(rows))
        every = np.concatenate(ids)
        lowest = np.full(len(strings), NO_ID)
        np.minimum.at(lowest, inverse, every)
        begins, lengths = strings[:, 1].astype(np.int64), strings[:, -1].astype(np.int64)
        # strings with the same first byte of their minimizer stay together
        borders, parts = np.flatnonzero(np.diff(strings[:, 0], prepend=-1, append=256)), [0]
        for border in borders:
            if border - parts[-1] >= TRANSFORM_STRINGS or border == len(strings) > parts[-1]:
                parts.append(int(border))
        first = np.concatenate([np.empty((0, PARTS), np.int64), *(
            first_documents(strings[a:b, 2:-1], begins[a:b], lengths[a:b], lowest[a:b]) for a, b in zip(parts[:-1], parts[1:], strict=True))])
        earlier = first[inverse] < every[:, None]
        real = (np.arange(PARTS) >= begins[:, None]) & (np.arange(PARTS) <= (begins + lengths - MATCH)[:, None])
        real = real[inverse]
        ends = np.cumsum(sizes)
        bits = [np.packbits(earlier[a:b][real[a:b]]).tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": bits})

    def cut(table: pa.Table) -> pa.Table:
        path = table["block"][0].as_py()
        block = Block(path, folder)
        fs, _ = open_folder(folder)
        with fs.open_input_file(f"{path}-runs") as file, np.load(file) as saved:
            starts, string, counts, bucket, first = (saved[k] for k in ("starts", "string", "counts", "bucket", "first"))
        counts = counts.astype(np.int64)
        earlier = _by_bucket(table, np.repeat(bucket, counts))
        begins, size = np.cumsum(counts) - counts, counts[string]
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        # a later document of the block has the whole string from the first one there
        gone = ~np.repeat(first, size) | earlier[np.repeat(begins[string], size) + inner] if len(starts) else np.empty(0, bool)
        runs = np.zeros(len(block.data) + 1, np.int64)
        runs[(np.repeat(starts, size) + inner)[gone] + 1] = 1
        total = np.cumsum(runs)
        removed = total[1:] > np.concatenate([np.zeros(min(MATCH, len(block.data)), np.int64), total[1:-MATCH]])
        rows = []
        for name, a, b in zip(block.ids.tolist(), block.offsets[:-1], block.offsets[1:], strict=True):
            mask, kept = removed[a:b], block.data[a:b]
            if mask.any():
                kept = kept[~mask]
            content = kept.tobytes()
            rows.append((None if name == NO_ID else name, int(b - a), int(mask.sum()), int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) > 0)),
                         hashlib.sha256(content).hexdigest(), content))
        return pa.Table.from_batches([_batch(rows, ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])]).cast(kept_schema)

    kept_schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                             ("kept_sha256", pa.string()), ("kept", pa.binary())])
    bits = "block string, bucket long, bits binary"
    told = blocks.repartition(partitions, "block").mapInArrow(tell, "bucket long, block string, minimizers binary, several binary")
    sent = (told.repartition(partitions, "bucket").groupBy("bucket").applyInArrow(compare, f"{bits}, common binary")
            .repartition(partitions, "block").groupBy("block").applyInArrow(send, "bucket long, block string, strings long, content binary"))
    settled = sent.repartition(partitions, "bucket").groupBy("bucket").applyInArrow(settle, bits)
    return (settled.repartition(partitions, "block").groupBy("block").applyInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def _by_bucket(table: pa.Table, bucket: np.ndarray, column: str = "bits") -> np.ndarray:
    """Bits from all buckets, put in the order of `bucket`, which is sorted."""
    out = np.zeros(len(bucket), bool)
    for k, bits in zip(table["bucket"].to_pylist(), table[column].to_pylist(), strict=True):
        a, b = np.searchsorted(bucket, [k, k + 1])
        out[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return out


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of an earlier one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_text(docs, run_folder(spark, "repeated-text")).drop("kept")
