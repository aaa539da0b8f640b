"""Token counts and packing against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import pickle
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tidemark.llm.packing import B, COMMON_TERM, K1, LexicalIndex, _loosened, _word_cache, cut_points, pack
from tidemark.llm.token_counts import token_counts
from tidemark.llm.vocabulary import WordCache, tokenizer_file

TEXTS = ["The quick, brown fox. It's there!  Two  spaces\n\nand lines\n ", "a<|endoftext|>b  <|endoftext|> c", "ÄÖ É. Straße; ΣΑΣ, x\x1cy",
         "1234 5th 'tis we'll... !? end.", "漢字かな。 mixed", "  odd spaces　here"]


def whole(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library(spark, odd_documents, no_documents):
    library, name = whole("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.json")
    made = spark.createDataFrame(list(enumerate(TEXTS, 100)), "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(made)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids), n > 512)
                  for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, name).collect()) == want
    assert token_counts(no_documents, name).count() == 0


@pytest.mark.parametrize("shard_tokens", [1000, 2_000_000])
def test_every_id_lies_in_one_piece(spark, odd_documents, no_documents, shard_tokens):
    library, name = whole("word_bpe_49k.json"), tokenizer_file("word_bpe_49k.json")
    made = spark.createDataFrame(list(enumerate(TEXTS * 40, 100)), "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").filter("doc_id not in (6)").union(made)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack(docs, name, shard_tokens=shard_tokens, with_ids=True).collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        if r.doc_id is not None:
            pieces[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for r in docs.filter("doc_id is not null").collect():
        ids = [x for _, part in sorted(pieces[r.doc_id]) for x in part]
        assert ids == library.encode(r.text or "", add_special_tokens=False).ids + [2]
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0
    assert pack(no_documents, name).count() == 0


def test_letter_case_and_end_marks_make_no_other_words():
    texts = ["The end, THE END.", "it's a-b Café; 1.5, x?!", "", None]
    assert _loosened(pa.array(texts)).to_pylist() == ["the end , the end .", "it's a-b café ; 1.5, x ?!", "", None]


def test_words_are_encoded_once():
    asked = []

    def encode_all(words):
        asked.extend(words)
        return [word.encode() for word in words]

    cache = WordCache(str.encode)
    assert cache.look_up(["the", "fox", "the"], encode_all) == [b"the", b"fox", b"the"]
    assert cache.look_up(["fox", "end."], encode_all) == [b"fox", b"end."]
    assert cache.look_up([], encode_all) == [] and sorted(asked) == [".", "end", "fox", "the"]


def test_tasks_share_their_workers_cache():
    name = tokenizer_file("word_bpe_49k.json")

    def task():
        return _word_cache(name)

    assert pickle.loads(cloudpickle.dumps(task))() is _word_cache(name)


def test_cut_points():
    assert cut_points(0) == [] and cut_points(10, 8) == [8, 10] and cut_points(7, 8) == [4, 6, 7]


def test_neighbours_are_ranked_by_all_terms():
    pick = np.random.default_rng(1)
    documents = [pick.integers(0, 300, pick.integers(50, 200)).astype("<u2") for _ in range(40)]
    mean = np.mean([len(d) for d in documents])
    found_in = {t: sum(t in d for d in documents) for t in range(300)}

    def score(query, d):
        uses = {t: np.count_nonzero(d == t) for t in set(query.tolist())}
        return sum(np.log1p((40 - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(d) / mean))
                   for t, n in uses.items())

    index = LexicalIndex(documents)
    for i in range(5):
        want = sorted((j for j in range(40) if j != i), key=lambda j: -score(documents[i], documents[j]))
        assert index.neighbours(documents[i], np.arange(40) == i).tolist() == want


def test_common_terms_weigh_the_same_in_rows():
    pick = np.random.default_rng(2)
    documents = [np.minimum(pick.zipf(1.3, 100), 5000).astype("<u2") for _ in range(200)]
    index = LexicalIndex(documents)
    assert 0 < len(index.rows) < len(np.unique(index.starts)) - 1
    assert len(index.rows) * len(documents) < COMMON_TERM * len(index.docs)
    for document in documents[:20]:
        scores = np.zeros(len(documents), np.float32)
        for term in np.unique(document):
            places = slice(*index.starts[term:term + 2])
            scores[index.docs[places]] += index.weights[places]
        want = np.argsort(-scores, kind="stable")[:np.count_nonzero(scores)]
        assert index.neighbours(document, np.zeros(len(documents), bool)).tolist() == want.tolist()


def test_related_documents_reach_the_same_task(spark):
    # eight groups of documents, each with words of its own
    words = ["red green blue", "house door roof", "river lake sea", "bread milk salt", "horse dog cat", "king queen war", "gold iron stone", "song dance play"]
    docs = spark.createDataFrame([(i, words[i % 8]) for i in range(400)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = pack(docs, tokenizer_file("word_bpe_49k.json")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = defaultdict(set)
    for r in rows:
        tasks[r.doc_id % 8].add(r.sequence_id >> 40)
    assert len(set().union(*tasks.values())) > 4 and sum(map(len, tasks.values())) <= 16
