"""Token counts of whole documents by a two-tier lookup on the map side.

A byte-level BPE tokenizer cuts a text into pre-tokens before it merges bytes,
and no merge crosses a boundary between a word and the white space after it.
A text's token count is therefore the sum over its words, each with the single
space before it.  The lengths of the corpus's frequent words are encoded once
and broadcast; the other words are encoded where they occur, through a cache in
each Python worker.  Neither words nor texts are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import SPACE, WordCache, load_tokenizer, tokenizer_file
from tidemark.sinks.staging import stage

#: A word with the space before it, or white space up to the last character before a word.
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: A word is frequent if it makes up at least one in so many of all words; so there can't be more of them than that.
FREQUENT_WORDS = 262_144

#: A task's summary of its words holds at most twice, and returns at most once, this many entries.
SUMMARY_WORDS = 32_768

TOKEN_LIMIT = 512


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """The words that make up at least one in `size` of all words in all texts, so `size` words at most.

    Every task reads all its texts and keeps a bounded summary: when it is
    full, the rarer half of its words goes.  Only the summaries are added up.
    A word lost from a summary costs time later, never a wrong count.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(WORD.findall(text.as_py() or ""))
                if len(seen) > 8 * SUMMARY_WORDS:
                    seen = Counter(dict(seen.most_common(2 * SUMMARY_WORDS)))
        top = seen.most_common(SUMMARY_WORDS)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()),
                                          "uses": pa.array([n for _, n in top], pa.int64())})

    counted = docs.select(text_col).mapInArrow(summaries, "word string, uses long")
    words = stage(docs.sparkSession, counted.groupBy("word").agg(F.sum("uses").alias("uses")), "word-uses")
    every = words.agg(F.sum("uses")).first()[0] or 0
    return [row.word for row in words.filter(F.col("uses") * size >= every).select("word").collect()]


def token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    `tokenizer` is the content of a byte-level BPE tokenizer's JSON file.
    Counts equal the tokenizers library's for the whole text without added
    special tokens.  The strings of special tokens inside a text count as the
    library reads them.  A null or empty text has no bytes and no tokens; rows
    with a null id or a repeated id are counted like any other; other columns
    are ignored.
    """
    spark = docs.sparkSession
    encoder = load_tokenizer(tokenizer)
    words = frequent_words(docs, text_col)
    lengths = {w: len(e) for w, e in zip(words, encoder.encode_batch(words, add_special_tokens=False), strict=True)}
    shared = spark.sparkContext.broadcast((tokenizer, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, frequent = shared.value
        encode = load_tokenizer(content).encode
        special = [t.content for t in load_tokenizer(content).get_added_tokens_decoder().values()]
        length = _worker_cache(content, frequent, lambda word: len(encode(word, add_special_tokens=False)))

        def tokens(text: str) -> int:
            if any(s in text for s in special):
                return length.encode(text)
            return sum(map(length.__getitem__, WORD.findall(text)))

        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            found = [tokens(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(found, pa.int64()),
                 pa.array([n > limit for n in found], pa.bool_())],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), text_col)
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))


_caches: dict[tuple, WordCache] = {}


def _worker_cache(content: str, frequent: dict[str, int], encode) -> WordCache:
    """This worker's cache for one tokenizer and table; tasks that follow in the same worker go on with it."""
    key = (hash(content), hash(frozenset(frequent)))
    if key not in _caches:
        _caches.clear()
        _caches[key] = WordCache(encode, frequent)
    return _caches[key]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary, with those over 512 tokens marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
