"""The additive quality model: measures by hand, learned rules, held-out accuracy and odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm import additive


def measures_by_hand(text: str) -> dict[str, float]:
    words, size = text.split(), max(len(text.encode()), 1)
    lines, some = text.splitlines(keepends=True), max(len(words), 1)
    lengths = [len(w.encode()) for w in words]
    return {"words": np.log1p(len(words)), "word_bytes": sum(lengths) / some, "longest_word": np.log1p(max(lengths, default=0)),
            "lines": len(lines) / some, **{k: sum(b in kind for b in text.encode()) / size for k, kind in additive.KINDS.items()},
            "different_words": len(set(words)) / some, "commonest_word": max(Counter(words).values(), default=0) / some,
            "repeated_neighbours": sum(a == b for a, b in zip(words, words[1:], strict=False)) / some,
            "repeated_lines": 1 - len(set(lines)) / max(len(lines), 1)}


def test_measures():
    texts = ["One one two, two two!\nsame\nsame\nend", "", None, " \n ", "ÄÖ 漢字 #5 & more", "x"]
    got = additive.measures(pa.array(texts))
    want = [[measures_by_hand(t or "")[name] for name in additive.MEASURES] for t in texts]
    assert np.allclose(got, want)
    assert additive.measures(pa.array([], pa.string())).shape == (0, len(additive.MEASURES))


def test_pairs_learn_what_single_measures_cannot():
    random = np.random.default_rng(3)
    values = random.uniform(size=(3000, 4))
    wanted = (values[:, 0] > 0.5) != (values[:, 2] > 0.5)
    model = additive.train(values[:2000], wanted[:2000])
    assert max(model.pairs, key=lambda p: np.ptp(model.pairs[p])) == (0, 2)
    assert ((model.score(values[2000:]) > 0.5) == wanted[2000:]).mean() > 0.95


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = additive.scored_documents(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "quality", "score").collect()
    found = Counter((r["quality"], r["predicted"]) for r in rows)
    assert found[0, 0] / (found[0, 0] + found[0, 1]) > 0.95 and found[1, 1] / (found[1, 0] + found[1, 1]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_documents_and_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (5, 0), (5, 0), (6, 1)], "doc_id long, quality int")
    for docs, known in ((odd_documents, labels), (odd_documents, labels.limit(0)), (odd_documents, labels.filter("quality = 0")), (no_documents, labels)):
        model = additive.learn_quality(docs, known)
        scores = [r[0] for r in docs.select(additive.quality_score(docs["text"], model, spark)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert additive.train(np.empty((0, 15)), np.empty(0)).score(np.ones((1, 15))) == [0.5]
