"""Near-duplicates, repeated passages, shards and archives against brute force and round trips."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidemark.llm import repeated_text, sharding, simhash, warc
from tidemark.session import run_folder


def test_fingerprints_and_components(spark, odd_documents, no_documents):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        votes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))

    rows = simhash.simhash_components(odd_documents).collect()
    assert Counter(int(r.fingerprint, 16) for r in rows) == Counter(fingerprint(r.text) for r in odd_documents.collect())
    assert {r.component_id for r in rows if r.doc_id == 6} == {1, 6}
    assert simhash.simhash_components(no_documents).count() == 0
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len({r.fingerprint for r in rows})


def test_tries_find_every_close_pair_in_large_groups_too(spark):
    pick = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = pick.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 6))) for _ in range(8)}
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    want = Counter(Counter(map(find, prints)).values())
    signed = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "id long, fingerprint long")
    for group_size in (1, 200_000):
        named = simhash.components(signed, group_size=group_size).collect()
        assert Counter(Counter(r.component for r in named).values()) == want


@pytest.mark.parametrize("common_blocks", [64, 0])
def test_repeated_passages_go_byte_by_byte(spark, odd_documents, no_documents, common_blocks):
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (40, 49, 50, 51, 90, 400)]
    made = [(100 + i, "".join(x for _ in range(3) for x in (text(30), pick.choice(shared)))) for i in range(40)]
    made += [(200, "ab" * 300), (201, "ab" * 90 + "c"), (202, made[3][1])]
    docs = [(r.doc_id, r.text) for r in odd_documents.filter("doc_id <> 6").collect()] + made
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(
        spark.createDataFrame(docs, "doc_id long, text string"), run_folder(spark, "passages"), common_blocks=common_blocks).collect()}
    seen = set()
    for doc_id, value in sorted(docs):
        content = (value or "").encode()
        runs = [content[i:i + 50] for i in range(len(content) - 49)]
        gone = np.zeros(len(content), bool)
        for i, run in enumerate(runs):
            if run in seen:
                gone[i:i + 50] = True
        seen.update(runs)
        kept = bytes(b for b, g in zip(content, gone, strict=True) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256, bytes(row.kept)) == (
            len(content), gone.sum(), spans, hashlib.sha256(kept).hexdigest(), kept)
    assert repeated_text.remove_repeated_text(no_documents, run_folder(spark, "passages")).count() == 0
    assert repeated_text.remove_repeated_text(odd_documents, run_folder(spark, "passages")).count() == odd_documents.count()


def test_column_wise_transform_sorts_the_strings_at_every_column():
    pick = random.Random(6)
    strings = ["".join(pick.choice("ab") for _ in range(pick.randrange(1, 12))) for _ in range(60)]
    begins = np.array([pick.randrange(5) for _ in strings])
    rows = np.zeros((60, 12), np.uint8)
    for i, s in enumerate(strings):
        rows[i, :len(s)] = list(s.encode())
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    columns = set()
    for column, order, common in repeated_text.column_wise_transform(rows, begins, np.array([len(s) for s in strings])):
        columns.add(column)
        rest = [strings[i][column - begins[i]:] for i in order]
        assert rest == sorted(s[column - b:] for s, b in zip(strings, begins, strict=True) if b <= column < b + len(s))
        assert common.tolist() == [0] * bool(rest) + [shared(a, b) for a, b in zip(rest, rest[1:], strict=False)]
    assert columns == set(range(max(b + len(s) for s, b in zip(strings, begins, strict=True))))


def test_shards_are_even_and_follow_the_curve(spark, odd_documents, no_documents):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = sharding.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512)) and set(np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1)) == {1}
    rows = sharding.shard_documents(odd_documents, shards=4).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert len(rows) == odd_documents.count() and all(v == list(range(len(v))) for v in by_shard.values())
    assert {len(v) for v in by_shard.values()} <= {2, 3}
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in rows)
    assert sharding.shard_documents(no_documents).count() == 0


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a", "<p>ä</p>"), (2, "u\nx", "<p>ä</p>"), (3, None, None), (4, None, ""), (None, "n", "only here"), (5, "u", "x" * 700_000)]
    table = spark.createDataFrame([(*p, "e") for p in pages], "page_id long, url string, html string, digest string")
    folder = run_folder(spark, "archives")
    rows = {r.page_id: r for r in warc.archive_round_trip(table, folder if "://" in folder else f"file://{folder}").collect()}
    for page_id, _, html in pages:
        content = (html or "").encode()
        first = {2: 1, 4: 3}.get(page_id)
        assert tuple(rows[page_id]) == (page_id, len(content), warc.payload_digest(content), "revisit" if first else "response", first)
