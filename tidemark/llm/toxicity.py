"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as an embedding of its own and the mean of its character
trigrams' embeddings, so that new and altered words are read by their letters.
The network reads windows of words in both directions, and attention picks the
words that decide.  Windows overlap by half, and a document is as toxic as its
most toxic window.  Training and scoring are plain numpy.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS, STEP_WORDS = 32, 16
HIDDEN, EMBEDDING = 8, 16
TRIGRAMS = 4096
VOCABULARY = 4000

#: Labelled documents of each class that the network learns from, at most, and their largest size in bytes.
TOXIC_DOCUMENTS, OTHER_DOCUMENTS, DOCUMENT_BYTES = 1000, 1500, 20_000

#: Windows of each document in each of the first passes of training, at most.
FIRST_WINDOWS = 6

#: A document counts as toxic from this score on.
THRESHOLD = 0.7

#: Words a worker keeps gate inputs for before it starts anew.
CACHED_WORDS = 200_000

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _plain(word: str) -> str:
    return word.strip(MARKS).lower()


def _trigrams(word: str) -> list[int]:
    text = f"<{word}>"
    return [zlib.crc32(text[i:i + 3].encode()) % TRIGRAMS for i in range(len(text) - 2)] or [0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Vocabulary, weights by name, and the line that turns the top window's logit into a score."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fresh(cls, vocabulary: dict[str, int], seed: int = 1) -> Network:
        random, h, e = np.random.default_rng(seed), HIDDEN, EMBEDDING
        shapes = {"word": (len(vocabulary) + 1, e), "char": (TRIGRAMS, e), "in0": (e, 3 * h), "in1": (e, 3 * h),
                  "bias0": (3 * h,), "bias1": (3 * h,), "back0": (h, 3 * h), "back1": (h, 3 * h), "look": (2 * h,),
                  "out": (2 * h,), "rest": (1,)}
        scale = {"word": 0.1, "char": 0.1, "bias0": 0, "bias1": 0, "rest": 0}
        return cls(vocabulary, {k: (random.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32)
                                for k, s in shapes.items()})

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary rows (0: unknown), trigrams one after the other, and each word's first trigram."""
        rows = np.array([self.vocabulary.get(w, 0) for w in words], np.int64)
        grams = [_trigrams(w) for w in words]
        sizes = np.array([len(g) for g in grams])
        return rows, np.array([x for g in grams for x in g], np.int64), np.cumsum(sizes) - sizes

    def embed(self, rows: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        sizes = np.diff(first, append=len(grams))
        known = self.weights["word"][rows] * (rows > 0)[:, None]
        return known + np.add.reduceat(self.weights["char"][grams], first, axis=0) / sizes[:, None].astype(np.float32)

    def gates(self, embedded: np.ndarray) -> np.ndarray:
        """Each word's share in both directions' gates."""
        w = self.weights
        return np.concatenate([embedded @ w["in0"] + w["bias0"], embedded @ w["in1"] + w["bias1"]], axis=1)

    def read(self, gates: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States of one direction for windows (steps, windows, 3 * HIDDEN); `keep` gets what training needs.

        A row of zeros is padding: the state before the first word stays 0.
        """
        h, back = HIDDEN, self.weights[f"back{side}"]
        state = np.zeros((gates.shape[1], h), np.float32)
        out = np.empty((*gates.shape[:2], h), np.float32)
        for t in range(len(gates)) if side == 0 else reversed(range(len(gates))):
            own = state @ back
            zr = _sigmoid(gates[t, :, :2 * h] + own[:, :2 * h])
            new = np.tanh(gates[t, :, 2 * h:] + zr[:, h:] * own[:, 2 * h:])
            if keep is not None:
                keep.append((t, state, zr, new, own[:, 2 * h:]))
            state = new + zr[:, :h] * (state - new)
            out[t] = state
        return out

    def attend(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window logits, attention and pooled states; `real` marks words that are no padding."""
        looks = np.where(real, states @ self.weights["look"], -1e9)
        share = np.exp(looks - looks.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ self.weights["out"] + self.weights["rest"], share, pooled

    def logits(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Logits of windows, given as rows of `gates`, whose row 0 is padding; steps first."""
        taken = gates[windows]
        states = np.concatenate([self.read(taken[..., :3 * HIDDEN], 0), self.read(taken[..., 3 * HIDDEN:], 1)], axis=2)
        return self.attend(states, windows > 0)[0]


def cut_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all overlapping windows (steps, windows; -1 is padding) and each one's text.

    Texts lie one after the other with `sizes` words each; one without words has no window.
    """
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW_WORDS) // STEP_WORDS)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP_WORDS
    place = begin + np.arange(WINDOW_WORDS)[:, None]
    return np.where(place < sizes[text], place + (np.cumsum(sizes) - sizes)[text], -1), text


def _gradients(net: Network, embedded: np.ndarray, windows: np.ndarray, wanted: np.ndarray, weight: np.ndarray
               ) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weighted logistic loss for the weights, and for each row of `embedded` (row 0 is padding)."""
    w, h = net.weights, HIDDEN
    gates = net.gates(embedded)
    gates[0] = 0
    taken, kept = gates[windows], ([], [])
    states = np.concatenate([net.read(taken[..., 3 * h * s:3 * h * (s + 1)], s, kept[s]) for s in (0, 1)], axis=2)
    logit, share, pooled = net.attend(states, windows > 0)
    error = (_sigmoid(logit) - wanted) * weight
    out = {"out": error @ pooled, "rest": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    to_look = share * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(1))
    out["look"] = np.einsum("tb,tbh->h", to_look, states)
    to_states = share[..., None] * to_pooled + to_look[..., None] * w["look"]
    to_rows = np.zeros_like(embedded)
    for side in (0, 1):
        back, to_back = w[f"back{side}"], np.zeros_like(w[f"back{side}"])
        to_gates, carried = np.zeros((*windows.shape, 3 * h), np.float32), 0
        for t, before, zr, new, own in reversed(kept[side]):
            here = to_states[t, :, h * side:h * (side + 1)] + carried
            z, r = zr[:, :h], zr[:, h:]
            to_new = here * (1 - z) * (1 - new * new)
            inner = np.concatenate([here * (before - new) * z * (1 - z), to_new * own * r * (1 - r), to_new * r], axis=1)
            to_gates[t] = np.concatenate([inner[:, :2 * h], to_new], axis=1)
            to_back += before.T @ inner
            carried = here * z + inner @ back.T
        flat, rows = to_gates.reshape(-1, 3 * h), windows.reshape(-1)
        flat, rows = flat[rows > 0], rows[rows > 0]
        out[f"back{side}"], out[f"bias{side}"] = to_back, flat.sum(0)
        out[f"in{side}"] = embedded[rows].T @ flat
        np.add.at(to_rows, rows, flat @ w[f"in{side}"].T)
    return out, to_rows


def train(texts: list[str], toxic: list[int], passes: int = 5, steps_each: int = 60, seed: int = 1) -> Network:
    """Learns the network from whole labelled texts.

    In the first two passes some windows of each text are held against its
    label; after that the window that scores highest, which is what scoring uses.
    Without any words to learn from, every text with words scores the share of
    toxic ones (0.5 if there are no texts at all).
    """
    random = np.random.default_rng(seed)
    split = [[_plain(w) for w in text.split()] for text in texts]
    if not any(split):
        share = (sum(toxic) + 1) / (len(toxic) + 2)
        net = Network.fresh({}, seed)
        net.slope, net.shift = 0.0, float(np.log(share / (1 - share)))
        return net
    found = Counter(w for words in split for w in set(words))
    vocabulary = {w: i for i, (w, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:VOCABULARY], 1) if n > 2}
    net = Network.fresh(vocabulary, seed)
    distinct = sorted(found)
    number = {w: i for i, w in enumerate(distinct, 1)}
    rows, grams, first = net.inputs(distinct)
    sizes_of = np.diff(first, append=len(grams))
    sizes = np.array([len(words) for words in split])
    words = np.array([0, *(number[w] for own in split for w in own)], np.int64)
    places, text = cut_windows(sizes)
    windows, wanted = words[places + 1], np.array(toxic, np.float32)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    steps = 0
    share = np.bincount(text, minlength=len(texts))

    def all_logits() -> np.ndarray:
        gates = np.concatenate([np.zeros((1, 6 * HIDDEN), np.float32), net.gates(net.embed(rows, grams, first))])
        return np.concatenate([net.logits(gates, windows[:, a:a + 4096]) for a in range(0, windows.shape[1], 4096)])

    def top_windows() -> tuple[np.ndarray, np.ndarray]:
        scores = all_logits()
        order = np.lexsort((scores, text))
        last = order[np.flatnonzero(np.diff(text[order], append=-1))]
        return last, scores[last]

    for turn in range(passes):
        if turn < 2:
            mixed = random.permutation(len(text))
            mixed = mixed[np.argsort(text[mixed], kind="stable")]
            chosen = mixed[np.arange(len(text)) - (np.cumsum(share) - share)[text] < FIRST_WINDOWS]
        else:
            chosen = np.repeat(top_windows()[0], 2)
        for part in np.array_split(random.permutation(chosen), min(steps_each, len(chosen))):
            used, local = np.unique(windows[:, part], return_inverse=True)
            if used[0]:
                used, local = np.concatenate([[0], used]), local + 1
            own = used[1:] - 1
            spans = np.repeat(first[own] - (np.cumsum(sizes_of[own]) - sizes_of[own]), sizes_of[own]) + np.arange(sizes_of[own].sum())
            begins = np.cumsum(sizes_of[own]) - sizes_of[own]
            embedded = np.concatenate([np.zeros((1, EMBEDDING), np.float32), net.embed(rows[own], grams[spans], begins)])
            even = np.full(len(part), 1 / len(part), np.float32)
            slopes, to_rows = _gradients(net, embedded, local.reshape(WINDOW_WORDS, -1), wanted[text[part]], even)
            slopes["word"], slopes["char"] = np.zeros_like(net.weights["word"]), np.zeros_like(net.weights["char"])
            np.add.at(slopes["word"], rows[own], to_rows[1:] * (rows[own] > 0)[:, None])
            np.add.at(slopes["char"], grams[spans], np.repeat(to_rows[1:] / sizes_of[own][:, None], sizes_of[own], axis=0))
            steps += 1
            for name, slope in slopes.items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                net.weights[name] -= 0.01 * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-8)
    last, scores = top_windows()
    _calibrate(net, scores, wanted[text[last]])
    return net


def _calibrate(net: Network, scores: np.ndarray, wanted: np.ndarray) -> None:
    """Fits the score's line by Newton steps on the logistic loss, with a little pull towards the plain logit."""
    inputs, line = np.stack([scores, np.ones_like(scores)], axis=1).astype(float), np.array([1.0, 0.0])
    for _ in range(20):
        p = _sigmoid(inputs @ line)
        slope = inputs.T @ (p - wanted) + 0.01 * (line - [1, 0])
        line -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2), slope)
    net.slope, net.shift = map(float, line)


class Scorer:
    """Scores texts with gate inputs kept for each word met."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.gates = np.zeros((1, 6 * HIDDEN), np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; a text without words has 0."""
        out = np.zeros(len(texts))
        begun, waiting, size = 0, [], 0
        for i, text in enumerate(texts):
            waiting.append((text or "").split())
            size += len(waiting[-1])
            if size > 50_000 or i + 1 == len(texts):
                out[begun:i + 1] = self._score(waiting)
                begun, waiting, size = i + 1, [], 0
        return out

    def _score(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        new = list({w for words in texts for w in words if w not in self.rows})
        if new:
            self.rows.update(zip(new, range(len(self.gates), len(self.gates) + len(new)), strict=True))
            self.gates = np.concatenate([self.gates, self.net.gates(self.net.embed(*self.net.inputs([_plain(w) for w in new])))])
        row = self.rows.__getitem__
        words = np.array([0, *(r for own in texts for r in map(row, own))], np.int64)
        places, text = cut_windows(np.array([len(own) for own in texts]))
        top = np.full(len(texts), -np.inf)
        for a in range(0, len(text), 1024):
            np.maximum.at(top, text[a:a + 1024], self.net.logits(self.gates, words[places[:, a:a + 1024] + 1]))
        return np.where(np.isfinite(top), _sigmoid(self.net.slope * top + self.net.shift), 0)


def toxicity(text: Column, net: Network, spark: SparkSession) -> Column:
    """Toxicity of whole texts from 0 to 1; 0 for null, empty and blank ones."""
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.Series(scorer.score(batch.tolist()), dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Network:
    """Trains on a bounded sample of the labelled documents that are not held out.

    `labels` has the ids and `toxic` (0 or 1).  Of each class the documents
    with the smallest hashed ids are taken; null ids and labels are left out.
    Empty tables are allowed (see `train`).
    """
    known = labels.filter(~held_out(F.col(id_col)) & F.col("toxic").isNotNull()).select(
        F.col(id_col).alias("id"), "toxic").dropDuplicates(["id"])
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(n)
             for c, n in ((1, TOXIC_DOCUMENTS), (0, OTHER_DOCUMENTS))]
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .filter(F.octet_length("text") <= DOCUMENT_BYTES)
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").select("id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r.id, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    net = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), net, spark).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
