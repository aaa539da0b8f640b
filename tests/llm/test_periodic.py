"""Periodic runs against a search of every period, on texts built for it and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm import periodic


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > begin and at + period - begin >= max(12, 2 * period):
                found.setdefault((begin, at + period), period)
            at += 1
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def looping_texts(count: int) -> list[str]:
    random.seed(7)
    texts = []
    for _ in range(count):
        letters = random.choice(["a", "ab", "abcde", "abcdefghijklmnopqrstuvwxyzäß漢"])
        words = random.choices(letters, k=random.randint(0, 60))
        for _ in range(random.randint(0, 3)):
            at, loop = random.randint(0, len(words)), random.choices(letters, k=random.randint(1, 12))
            words[at:at] = loop * random.randint(1, 6) + loop[:random.randint(0, len(loop))]
        texts.append("".join(w + random.choice([" ", "\n", "\t ", " \r\n"]) for w in words))
    return texts


def test_runs_equal_those_of_every_period_tried(spark):
    texts = looping_texts(600)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in periodic.periodic_runs(rows).collect():
        words = texts[row["doc_id"]].split()
        runs = runs_by_hand(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_of_single_texts(spark):
    loop = "one two three " * 5
    rows = spark.createDataFrame([(1, "so " + loop + "end"), (2, "one two three"), (3, "x " * 12 + "z " + "y " * 12)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic.run_report(rows).collect()}
    assert tuple(got[1])[1:6] == (1, 1, 15, 3, 5000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"so one two three end").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert tuple(got[3])[1:6] == (2, 0, 12, 1, 12000)


def test_odd_documents(spark, odd_documents, no_documents):
    rows = periodic.periodic_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    texts = [r["text"] or "" for r in odd_documents.collect()]
    assert sorted(r["collapsed"] for r in rows) == sorted(" ".join(re.findall("[^ \t-\r]+", text)) for text in texts)
    assert not any(r["runs"] for r in rows)
    assert periodic.run_report(no_documents).count() == 0
