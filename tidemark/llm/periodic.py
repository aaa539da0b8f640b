"""Passages that repeat themselves over and over, found in a grammar of each text.

A run is a stretch of words that repeats with a period and that no neighbouring
word extends.  Words become numbers, and pairs of neighbours are replaced by
new symbols, the frequent ones first, until one symbol stands for the whole
stretch (Re-Pair).  Every run lies across the border between the two halves of
some symbol, so each symbol is searched once, around that border alone, however
often it occurs.  What is found is then carried to all places where the symbol
occurs, and pieces of a longer run are dropped.

Pairs that overlap no pair of higher rank are replaced together, so the grammar
stays shallow and all texts of a block are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.words import Words, slices, split_words

#: A run has at least this many words, and at least two periods.
SHORTEST_RUN = 12
#: Words that lie one period apart are equal at least this often in a row.
_EQUAL = SHORTEST_RUN // 2

#: A word byte stands for itself, 0 for white space; a zero byte is part of a word and takes a value that UTF-8 lacks.
LETTERS = np.array([0 if b == 0x20 or 9 <= b <= 13 else b for b in range(256)], np.uint8)
LETTERS[0] = 0xFF

_MIX = np.uint64(0x9E3779B97F4A7C15)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _repeating(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True for words in a window of six that the same text holds twice; no run has any other words."""
    inside = np.zeros(len(words) + 1, np.int64)
    windows = len(words) - _EQUAL + 1
    if windows > 1:
        hashes = text[:windows].astype(np.uint64) * _MIX
        for k in range(_EQUAL):
            hashes = (hashes ^ words[k:k + windows].astype(np.uint64)) * _MIX
            hashes ^= hashes >> np.uint64(29)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        twice = np.zeros(windows, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        twice &= text[:windows] == text[_EQUAL - 1:]
        at = np.flatnonzero(twice)
        inside[at] += 1
        inside[at + _EQUAL] -= 1
    return np.cumsum(inside[:-1]) > 0


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal entries before the first difference."""
    at, step = 0, 64
    while at < len(left):
        differ = left[at:at + step] != right[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return len(left)


def _runs_across(words: np.ndarray, border: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) within `words` that hold the words on both sides of `border`.

    One period before or after the border the same word must stand again.  Of
    those distances, the ones with six equal words in a row are followed to both ends.
    """
    size = len(words)
    after = np.flatnonzero(words[border:border + size // 2] == words[border - 1]) + 1
    low = max(0, border - size // 2)
    before = border - low - np.flatnonzero(words[low:border] == words[border])
    periods = np.concatenate([after, before])
    places = np.concatenate([np.full(len(after), border - 1), border - before])
    fit = periods <= size // 2
    periods, places = periods[fit], places[fit]
    if not len(periods):
        return []
    padded = np.concatenate([words, np.full(_EQUAL, -1)])
    equal = np.ones(len(periods), np.int64)
    for way in (1, -1):
        goes_on = np.ones(len(periods), bool)
        for k in range(way, way * _EQUAL, way):
            goes_on &= padded[places + k] == padded[np.minimum(places + k + periods, size)]
            equal += goes_on
    long = np.flatnonzero(equal >= _EQUAL)
    long = long[np.argsort(periods[long], kind="stable")]
    periods, places = periods[long], places[long]
    found = []
    while len(periods):
        period, place = int(periods[0]), int(places[0])
        end = place + period + _agreement(words[place:size - period], words[place + period:])
        start = place + 1 - _agreement(words[place::-1], words[place + period:period - 1:-1])
        rest = np.ones(len(periods), bool)
        rest[0] = False
        if end - start >= max(SHORTEST_RUN, 2 * period):
            found.append((start, end, period))
            # a multiple of the period gives the same run again
            rest &= (periods % period != 0) | (places < start) | (places + periods >= end)
        periods, places = periods[rest], places[rest]
    return found


def find_runs(words: np.ndarray, text: np.ndarray) -> Runs:
    """Starts, ends and smallest periods of all runs, by start and then period.

    `words` are numbers from 0 on, and `text` tells for each word which text it
    belongs to, in rising order.
    """
    start = np.flatnonzero(_repeating(words, text))
    stretch = np.cumsum((np.diff(start, prepend=-2) != 1) | (np.diff(text[start], prepend=-1) != 0))
    symbols = words[start].astype(np.int64)
    sizes = np.ones(int(words.max(initial=0)) + 1, np.int64)
    found: list[tuple[int, int, int, int]] = []
    uses: list[tuple[np.ndarray, np.ndarray]] = []
    while (together := stretch[1:] == stretch[:-1]).any():
        pairs, which, often = np.unique(np.where(together, symbols[:-1] * len(sizes) + symbols[1:], -1), return_inverse=True,
                                        return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((pairs.astype(np.uint64) * _MIX, often))] = np.arange(1, len(pairs) + 1)
        rank[pairs < 0] = 0
        ranks = rank[which]
        # equal ranks side by side are one word again and again: every other pair of them is replaced
        opens = np.flatnonzero(np.diff(ranks, prepend=-1))
        heights = np.concatenate([[0], ranks[opens], [0]])
        highest = (heights[1:-1] > heights[:-2]) & (heights[1:-1] > heights[2:])
        own = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(ranks)))
        at = np.flatnonzero(highest[own] & ((np.arange(len(ranks)) - opens[own]) % 2 == 0))
        _, example, name = np.unique(which[at], return_index=True, return_inverse=True)
        example = at[example]
        halves = sizes[symbols[example]]
        whole = halves + sizes[symbols[example + 1]]
        new = len(sizes) + name
        for k in np.flatnonzero(whole >= SHORTEST_RUN).tolist():
            begin = start[example[k]]
            found += [(len(sizes) + k, *run) for run in _runs_across(words[begin:begin + whole[k]], int(halves[k]))]
        uses.append((new, start[at]))
        sizes = np.concatenate([sizes, whole])
        symbols[at] = new
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, start, stretch = symbols[stays], start[stays], stretch[stays]
    if not found:
        return (np.empty(0, np.int64),) * 3
    symbol, begin, end, period = np.array(found).T
    used, places = (np.concatenate(part) for part in zip(*uses, strict=True))
    order = np.argsort(used, kind="stable")
    used, places = used[order], places[order]
    low, high = np.searchsorted(used, symbol), np.searchsorted(used, symbol, "right")
    times = high - low
    each = np.repeat(np.arange(len(symbol)), times)
    place = places[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(each))]
    return _longest(place + begin[each], place + end[each], period[each])


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """Drops pieces of longer runs with the same period, and longer periods of the same stretch."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    lifted = end + np.cumsum(np.diff(period, prepend=period[:1]) != 0) * (int(end.max()) + 1)
    whole = lifted > np.concatenate([[-1], np.maximum.accumulate(lifted)[:-1]])
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _without(words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts' other words, joined by single spaces."""
    texts = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), texts)
    kept = np.flatnonzero(~dropped)
    last = kept[np.diff(text[kept], append=-1) != 0]
    stays = np.repeat(~dropped, words.ends - words.starts + 1)
    stays[words.ends[last]] = False  # the space after a text's last word
    data = words.data[stays]
    data[data == 0xFF] = 0
    lengths = np.bincount(text, weights=np.where(dropped, 0, words.ends - words.starts + 1), minlength=len(texts)).astype(np.int64)
    lengths[text[last]] -= 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def _block(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs and remaining text of each of a block's texts."""
    words = split_words(data, offsets, LETTERS)
    places = np.append(words.starts, len(words.data))
    numbers = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(places), pa.py_buffer(words.data)]
                                               ).dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start, end, period = find_runs(numbers, text)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    runs = pa.StructArray.from_arrays([pa.array(start - words.first[text[start]]), pa.array(end - start), pa.array(period)],
                                      names=["start", "length", "period"])
    lists = pa.LargeListArray.from_arrays(pa.array(np.searchsorted(start, words.first)), runs)
    return lists, _without(words, np.cumsum(change[:-1]) > 0)


def periodic_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: its id, `runs` and `collapsed`, the text with each run cut down to its first period.

    Words end at space, tab and line breaks.  A run has a `start` (word number
    from 0), a `length` of at least 12 words and two periods, and the smallest
    `period` it repeats with; runs come by start and period.  `collapsed` joins
    the words that stay by single spaces.  A null, empty or blank text has no
    runs and an empty rest.  Rows with a null or repeated id are taken like any
    other; other columns are ignored.  An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType
    id_arrow = to_arrow_type(kind)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in slices(batch.column(1)):
                runs, rest = _block(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(rest)).cast(id_arrow), runs.cast(pa.list_(run)), rest.cast(pa.string())],
                    names=["id", "runs", "collapsed"])
                at += len(rest)

    return (docs.select(F.col(id_col).alias("id"), text_col)
            .mapInArrow(search, f"id {kind.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def run_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: the number of runs, the longest one, and SHA-256 sums of the list of runs and of the rest.

    Among equally long runs the first counts, then the one with the smallest
    period.  A document without runs has nulls for it.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(r["length"] > top["length"], r).otherwise(top))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return periodic_runs(docs, text_col, id_col).withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), *[F.col("best")[c].alias(c) for c in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
