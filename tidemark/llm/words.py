"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: UTF-8 bytes of text that are worked on at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """The words of several texts, each followed by one space.

    `data` holds the bytes, `starts` and `ends` each word's place in them, and
    words `first[d]` to `first[d + 1]` belong to text `d`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def shingles(self, size: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all runs of `size` words, and the first run of each text.

        A text with fewer words has none, or with `whole_if_short` one run of all it has.
        """
        count = np.diff(self.first)
        runs = np.maximum(count - size + 1, 0)
        if whole_if_short:
            runs = np.where((count > 0) & (runs == 0), 1, runs)
        first = np.concatenate([[0], np.cumsum(runs)])
        word = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        last = np.minimum(word + size, np.repeat(self.first[1:], runs)) - 1
        return self.starts[word], self.ends[last], first


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of runs of texts with about SLICE_BYTES each; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Words of the texts: runs of bytes that `letters`, a table of 256 entries, maps to other than 0.

    The table also gives the byte that stands for each, such as its lower case.
    """
    mapped = letters[data]
    inside = mapped != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    opens[borders] = inside[borders]
    at = np.flatnonzero(inside)
    word = np.cumsum(opens[at]) - 1
    out = np.full(len(at) + (int(word[-1]) + 1 if len(at) else 0), 32, np.uint8)
    place = np.arange(len(at)) + word
    out[place] = mapped[at]
    starts = place[opens[at]]
    ends = np.append(starts[1:], len(out)) - 1 if len(starts) else starts
    return Words(out, starts, ends, np.searchsorted(np.flatnonzero(opens), offsets))
