"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few plain measures, such as its share of capitals or
of different words.  Each measure is cut into bins and has a table with one
value for each bin, and some pairs of measures have a table for their bins
together.  A text's score is the sum of its entries, so every verdict can be
read off the tables.  The tables are learned by boosting: one measure after the
other, over and over, gets a very shallow tree for what is still unexplained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices, split_words

#: Labelled documents of each class that the model learns from, at most.
SAMPLE_OF_CLASS = 5000

#: Bins of a measure, at most; a pair of measures uses every fourth border.
BINS = 32
PAIRS = 6

ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 150, 60, 0.1, 1.0

#: A document counts as good from this score on.
THRESHOLD = 0.3

MEASURES = ["words", "word_bytes", "longest_word", "lines", "capitals", "digits", "symbols", "calls", "stops", "commas", "other_scripts",
            "different_words", "commonest_word", "repeated_neighbours", "repeated_lines"]

#: Kinds of bytes, each measured by its share of a text.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>=_^~\\{}[]@/", "calls": b"!?", "stops": b".:;",
         "commas": b",", "other_scripts": bytes(range(0xC4, 0xF5))}
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[list(_bytes)] = _number

LETTERS = np.array([0 if b == 0x20 or 9 <= b <= 13 else b for b in range(256)], np.uint8)
LETTERS[0] = 0xFF


def _numbered(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each piece of `data`, the same for equal pieces."""
    places = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data)])
    return pieces.dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct(numbers: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different numbers each text has, and how often its commonest one occurs."""
    found, uses = np.unique(text * (int(numbers.max(initial=0)) + 1) + numbers, return_counts=True)
    owner = found // (int(numbers.max(initial=0)) + 1)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, uses)
    return np.bincount(owner, minlength=texts), most


def _measured(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    byte_text = np.repeat(np.arange(texts), np.diff(offsets))
    kinds = np.bincount(byte_text * (len(KINDS) + 1) + _KIND[data], minlength=texts * (len(KINDS) + 1)).reshape(texts, -1)[:, 1:]
    words = split_words(data, offsets, LETTERS)
    count = np.diff(words.first)
    text = np.repeat(np.arange(texts), count)
    lengths = words.ends - words.starts
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, text, lengths)
    numbers = _numbered(words.data, words.starts)
    different, most = _distinct(numbers, text, texts)
    again = np.flatnonzero((numbers[1:] == numbers[:-1]) & (text[1:] == text[:-1]))
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data[:-1] == 10) + 1)
    line_text = byte_text[line_starts]
    lines = np.bincount(line_text, minlength=texts)
    some = np.maximum(count, 1)
    columns = {"words": np.log1p(count), "word_bytes": np.bincount(text, lengths, texts) / some, "longest_word": np.log1p(longest),
               "lines": lines / some, **{name: kinds[:, i] / size for i, name in enumerate(KINDS)},
               "different_words": different / some, "commonest_word": most / some,
               "repeated_neighbours": np.bincount(text[again], minlength=texts) / some,
               "repeated_lines": 1 - _distinct(_numbered(data, line_starts), line_text, texts)[0] / np.maximum(lines, 1)}
    return np.stack([columns[name] for name in MEASURES], axis=1)


def measures(texts: pa.Array) -> np.ndarray:
    """The measures of each text, one column for each name in MEASURES; nulls count as empty texts."""
    return np.concatenate([np.empty((0, len(MEASURES))), *(_measured(data, offsets) for data, offsets in slices(texts))])


@dataclass
class AdditiveModel:
    """Borders between the bins of each measure, its table, tables of pairs, and the base value."""

    borders: list[np.ndarray]
    tables: list[np.ndarray]
    base: float
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(border, values[:, i], "right") for i, border in enumerate(self.borders)]

    def logits(self, bins: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(bins[0]), self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return _share(self.logits(self.bins(values)))


def _share(logits: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull * pull / (weight + SMOOTHING)


def _tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value of every bin: the best cut, and then the best further cut of either side."""
    value = np.zeros(len(pull))
    leaves = [(0, len(pull))]
    for _ in range(2):
        best = (1e-9, 0, 0)
        for leaf, (a, b) in enumerate(leaves):
            if b - a > 1:
                left, left_weight = np.cumsum(pull[a:b]), np.cumsum(weight[a:b])
                gains = (_gain(left, left_weight) + _gain(left[-1] - left, left_weight[-1] - left_weight))[:-1] - _gain(left[-1], left_weight[-1])
                best = max(best, (gains.max(), leaf, a + int(gains.argmax()) + 1))
        if not best[2]:
            break
        a, b = leaves.pop(best[1])
        leaves += [(a, best[2]), (best[2], b)]
    for a, b in leaves:
        value[a:b] = pull[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return value


def _cross(pull: np.ndarray, weight: np.ndarray, step: int = BINS // 8) -> tuple[float, np.ndarray]:
    """The best cut of both measures at once: what the four quarters gain, and the value of every pair of bins."""
    sums = [np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (pull, weight)]
    rows, columns = (np.arange(step, n, step) for n in pull.shape)
    if not len(rows) or not len(columns):
        return 0.0, np.zeros(pull.shape)

    def quarters(s: np.ndarray) -> list[np.ndarray]:
        inner, top, left, all_ = s[np.ix_(rows, columns)], s[rows, -1][:, None], s[-1, columns][None, :], s[-1, -1]
        return [inner, top - inner, left - inner, all_ - top - left + inner]

    pulls, weights = map(quarters, sums)
    gains = sum(map(_gain, pulls, weights))
    r, c = np.unravel_index(int(gains.argmax()), gains.shape)
    values = [p[r, c] / (w[r, c] + SMOOTHING) for p, w in zip(pulls, weights, strict=True)]
    table = np.empty(pull.shape)
    table[:rows[r], :columns[c]], table[:rows[r], columns[c]:], table[rows[r]:, :columns[c]], table[rows[r]:, columns[c]:] = values
    return float(gains[r, c]), table


def train(values: np.ndarray, wanted: np.ndarray) -> AdditiveModel:
    """Learns the tables from measures and their labels (0 or 1); without labels every score is 0.5."""
    wanted = wanted.astype(float)
    share = (wanted.sum() + 1) / (len(wanted) + 2)
    borders = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) if len(column) else np.empty(0) for column in values.T]
    model = AdditiveModel(borders, [np.zeros(len(b) + 1) for b in borders], float(np.log(share / (1 - share))))
    if not len(wanted):
        return model
    bins = model.bins(values)
    logits = model.logits(bins)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = _share(logits)
        return wanted - p, p * (1 - p)

    def grid(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        return [np.bincount(bins[a] * shape[1] + bins[b], s, shape[0] * shape[1]).reshape(shape) for s in slopes()]

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins, strict=True):
            change = RATE * _tree(*(np.bincount(own, s, len(table)) for s in slopes()))
            table += change
            logits += change[own]
    gains = {pair: _cross(*grid(*pair))[0] for pair in combinations(range(len(bins)), 2)}
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            change = RATE * _cross(*grid(a, b))[1]
            table += change
            logits += change[bins[a], bins[b]]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> AdditiveModel:
    """Trains on a bounded sample of the labelled documents that are not held out.

    `labels` has the ids and `quality` (0 or 1).  Of each class the documents
    with the smallest hashed ids are taken; null ids and labels are left out.
    The executors measure the sampled texts, and only the measures reach the driver.
    """
    known = labels.filter(~held_out(F.col(id_col)) & F.col("quality").isin(0, 1)).select(F.col(id_col).alias("id"), "quality").dropDuplicates(["id"])
    drawn = [known.filter(F.col("quality") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_OF_CLASS) for c in (0, 1)]

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(measures(texts)), pa.list_(pa.float64()))

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")
    rows = sorted(sample.select("id", "quality", measured("text").alias("measures")).collect())
    return train(np.array([r.measures for r in rows]).reshape(len(rows), len(MEASURES)), np.array([r.quality for r in rows]))


def quality_score(text: Column, model: AdditiveModel, spark: SparkSession) -> Column:
    """Quality of whole texts from 0 to 1; null, empty and blank ones are scored like any other, by their measures."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(measures(texts)))

    return score(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model, spark).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
