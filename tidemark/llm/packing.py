"""Packs documents into training sequences next to their lexical neighbours.

Documents are tokenized once and dealt to tasks by ranges of a signature that
documents with common words tend to share.  Each task cuts its rows into index
shards of bounded size, so a neighbour in another shard is not found.  A shard's BM25 inverted index returns,
for the document that opens a window, the unused documents closest to it, and
they fill the window one after the other.  The document that runs over the end
is cut there and opens the next window, so sequences hold no padding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tidemark.llm.vocabulary import CLOSING_MARKS, WordCache, is_plain, load_tokenizer, plain_word_tokenizer, tokenizer_file
from tidemark.sinks.staging import stage

WINDOW = 4096
END_OF_DOCUMENT = 2

#: Tokens of one index shard: bounds a task's memory whatever the partition's size.
SHARD_TOKENS = 2_000_000

K1, B = 1.2, 0.75

#: A term that more than one in this many documents of a shard have is weighted for all of them in one row.
COMMON_TERM = 8

PIECE = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

#: A worker's cache starts anew beyond this many words.
CACHED_WORDS = 1_000_000
#: Bytes of text whose words are looked up together, about.
LEARNT_TOGETHER = 1 << 22
#: A control character that is a token of its own between spaces.
BORDER = "\x01"
#: Marks that end a Latin word, which are tokens of their own.
MARKS_AFTER_WORD = rf"([a-zÀ-ÖØ-öø-ÿ])([{re.escape(CLOSING_MARKS)}]+)(\s|$)"

_caches: dict[int, WordCache] = {}


def tokenize(docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id",
             end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Per document: `id`, `ids` (little-endian token ids with `end_id` last), `n_ids` and `signature`.

    Ids take two bytes where the vocabulary allows it, else four.  Documents
    that share words tend to share the signature, the least hash of their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = _id_type(tokenizer)

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(shared.value)
        cache = _word_cache(shared.value)
        end = np.array([end_id], width).tobytes()
        border = encoder.encode(BORDER, add_special_tokens=False).ids
        short_way = plain_word_tokenizer(encoder)

        def encode_together(encoder: Tokenizer, words: list[str]) -> list[bytes]:
            found = np.array(encoder.encode_batch_fast([f" {BORDER} ".join(words)], add_special_tokens=False)[0].ids, width)
            ends = [*np.flatnonzero(found == border[0]).tolist(), len(found)] if words else []
            return [found[a:b].tobytes() for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends, strict=False)]

        def encode_words(words: list[str]) -> list[bytes]:
            if len(border) != 1 or any(BORDER in word for word in words):
                return [cache.encode(word) for word in words]
            if not short_way:
                return encode_together(encoder, words)
            simple = [word for word in words if is_plain(word)]
            others = list(set(words).difference(simple))
            found = dict(zip(simple + others, encode_together(short_way, simple) + encode_together(encoder, others), strict=True))
            return [found[word] for word in words]

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            """Ids, their number and the signature of each text: every different word is looked up once."""
            words = pc.ascii_split_whitespace(_loosened(texts))
            coded = words.flatten().dictionary_encode()
            different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            found = pa.array([*cache.look_up(different, encode_words), end], pa.binary())
            lasts = np.cumsum(words.value_lengths().to_numpy())
            # the end id is one more word after each text's last
            taken = found.take(pa.array(np.insert(coded.indices.to_numpy(), lasts, len(found) - 1)))
            _, ends, numbers = taken.buffers()
            borders = np.concatenate([[0], np.frombuffer(ends, np.int32)[lasts + np.arange(1, len(texts) + 1)]]).astype(np.int32)
            hashes = np.frombuffer(numbers, width, borders[-1] // width.itemsize) * np.uint32(2654435769)
            signatures = np.minimum.reduceat(hashes, borders[:-1] // width.itemsize)
            ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(borders), numbers])
            return [ids, pa.array(np.diff(borders) // width.itemsize, pa.int64()), pa.array(signatures.astype(np.int64))]

        for batch in batches:
            texts = batch.column(1).fill_null("")
            parts = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // LEARNT_TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
            for begin, stop in zip(cuts, cuts[1:], strict=False):
                if begin < stop:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin:stop], *encode_texts(texts[begin:stop])],
                                                     names=["id", "ids", "n_ids", "signature"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), text_col)
            .mapInArrow(encode_all, f"id {kind}, ids binary, n_ids long, signature long"))


def _word_cache(tokenizer: str) -> WordCache:
    """The worker's cache, which its tasks share: a task's function gets copies of the globals that it names itself."""
    key = hash(tokenizer)
    if key not in _caches:
        encoder, width = load_tokenizer(tokenizer), _id_type(tokenizer)
        _caches[key] = WordCache(lambda word: np.array(encoder.encode(word, add_special_tokens=False).ids, width).tobytes(),
                                 lower=True, most=CACHED_WORDS)
    return _caches[key]


def _loosened(texts: pa.Array) -> pa.Array:
    """Texts in small letters with white space before the marks that end a word: the same ids from far fewer different words."""
    return pc.replace_substring_regex(pc.ascii_lower(texts), MARKS_AFTER_WORD, r"\1 \2\3")


def _check_tokenizer(tokenizer: str) -> None:
    """Refuses a tokenizer whose ids depend on letter case or on the white space between words: words are looked up one by one."""
    def ids(text: str) -> list[int]:
        return load_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids

    if ids("Some  WORDS\n") != ids("some") + ids("words"):
        raise ValueError("packing needs a tokenizer that ignores letter case and white space")


def _id_type(tokenizer: str) -> np.dtype:
    return np.dtype("<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")


class LexicalIndex:
    """BM25 inverted index over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        codes = np.concatenate(documents).astype(np.int64) * len(documents) + np.repeat(np.arange(len(documents)), sizes)
        codes.sort()
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        uses = np.diff(first, append=len(codes))
        terms, self.docs = np.divmod(codes[first], len(documents))
        self.starts = np.searchsorted(terms, np.arange(terms[-1] + 2))
        found_in = np.diff(self.starts)
        idf = np.log1p((len(documents) - found_in + 0.5) / (found_in + 0.5))
        length = 1 - B + B * sizes / sizes.mean()
        self.weights = (idf[terms] * uses * (K1 + 1) / (uses + K1 * length[self.docs])).astype(np.float32)
        self.size = len(documents)
        self.rows = {term: self._row(term) for term in np.flatnonzero(found_in * COMMON_TERM > self.size).tolist()}

    def _row(self, term: int) -> np.ndarray:
        """A term's weight in every document, which is added sooner than weights at single places."""
        uses = slice(*self.starts[term:term + 2])
        row = np.zeros(self.size, np.float32)
        row[self.docs[uses]] = self.weights[uses]
        return row

    def neighbours(self, document: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with `document`, best first; ties by position."""
        terms = np.unique(document)
        scores = np.zeros(self.size, np.float32)
        for term, a, b in zip(terms.tolist(), self.starts[terms].tolist(), self.starts[terms + 1].tolist(), strict=True):
            if term in self.rows:
                scores += self.rows[term]
            else:
                scores[self.docs[a:b]] += self.weights[a:b]
        scores[used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def reading_order(documents: list[np.ndarray], window: int = WINDOW) -> list[int]:
    """The order in which a shard's documents follow each other through its windows."""
    index, used, order, placed = LexicalIndex(documents), np.zeros(len(documents), bool), [], 0
    opening, nearest = -1, iter(())
    waiting = iter(range(len(documents)))
    while len(order) < len(documents):
        chosen = next((d for d in nearest if not used[d]), None)
        if chosen is None:
            chosen = next(d for d in waiting if not used[d])
            opening = -1
        used[chosen] = True
        order.append(int(chosen))
        before, placed = placed // window, placed + len(documents[chosen])
        if opening < 0 or placed // window > before:
            opening = chosen
            nearest = iter(index.neighbours(documents[chosen], used)) if placed % window else iter(())
    return order


def cut_points(total: int, window: int = WINDOW) -> list[int]:
    """Ends of the sequences over `total` tokens: full windows, then powers of two, which need no padding."""
    ends = list(range(window, total + 1, window))
    at = ends[-1] if ends else 0
    for bit in reversed(range(window.bit_length())):
        if (total - at) >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return ends


def pack(docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id", window: int = WINDOW,
         end_id: int = END_OF_DOCUMENT, shard_tokens: int = SHARD_TOKENS, with_ids: bool = False) -> DataFrame:
    """Packs every document into sequences of at most `window` tokens; one row for each piece.

    Columns: the document's id, `start` and `length` (the piece within the
    document's ids), `ids_crc32` (of the piece's ids as little-endian unsigned
    32-bit numbers), `doc_tokens`, `sequence_id`, `offset` (within the
    sequence) and, if `with_ids`, the piece's `ids`.  `window` is a power of two.  A null
    or empty text is a document with only the end id.  Rows with a null or
    repeated id are packed like any other; other columns are ignored.  An empty
    table gives no rows.  The tokenizer must ignore letter case and white space.
    """
    _check_tokenizer(tokenizer)
    width = _id_type(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        names, shard, tokens = [], [], 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(name)
                shard.append(np.frombuffer(ids.as_py(), width))
                tokens += len(shard[-1])
                if tokens >= shard_tokens:
                    pieces, sequence = pack_shard(names, shard, sequence)
                    yield pieces
                    names, shard, tokens = [], [], 0
        if shard:
            yield pack_shard(names, shard, sequence)[0]

    kind = docs.schema[id_col].dataType

    def pack_shard(names: list, shard: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        ends = iter(cut_points(sum(map(len, shard)), window))
        rows, at, begun, end = [], 0, 0, next(ends)
        for d in reading_order(shard, window):
            start = 0
            while start < len(shard[d]):
                if at == end:
                    begun, end, sequence = end, next(ends), sequence + 1
                length = min(len(shard[d]) - start, end - at)
                ids = shard[d][start:start + length].astype("<u4")
                row = (names[d], start, length, zlib.crc32(ids.tobytes()), len(shard[d]), sequence, at - begun)
                rows.append((*row, ids.view(np.int32)) if with_ids else row)
                start, at = start + length, at + length
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array(columns[0], id_arrow), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                  *(pa.array(c, pa.list_(pa.int32())) for c in columns[7:])]
        return pa.RecordBatch.from_arrays(arrays, names=PIECE[:len(arrays)]), sequence + 1

    id_arrow = to_arrow_type(kind)
    # written first, since finding the ranges reads the rows once more
    tokenized = stage(docs.sparkSession, tokenize(docs, tokenizer, text_col, id_col, end_id), "token-ids")
    return (tokenized.repartitionByRange("signature", "id", "n_ids").sortWithinPartitions("signature", "id", "n_ids", "ids")
            .select("id", "ids")
            .mapInArrow(pack_partition, f"id {kind.simpleString()}, start long, length long, ids_crc32 long, "
                                        "doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids)
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, tokenizer_file("word_bpe_49k.json"))
