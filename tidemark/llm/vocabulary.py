"""Tokenizer files on the executors, and caches of what they make of single words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: The characters that the tokenizers' patterns treat as white space.
SPACE = "\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A worker's cache starts anew beyond this many words, which bounds its memory; results do not depend on it.
CACHED_WORDS = 400_000

#: Marks at the end of a word that are tokens apart from it.  No special token ends in one.
CLOSING_MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"

_loaded: dict[int, Tokenizer] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, to be broadcast.

    `folder` defaults to the one that TOKENIZER_DIR names.  Only the driver
    reads the file, so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(content: str) -> Tokenizer:
    """The tokenizer of a broadcast file, parsed once for each Python worker."""
    key = hash(content)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[key] = Tokenizer.from_str(content)
    return _loaded[key]


def is_plain(word: str) -> bool:
    """True for words of small Latin letters, which no tokenizer normalises or cuts before it merges bytes."""
    return word.isalpha() and word.islower() and max(word) < "\u0180"


def plain_word_tokenizer(full: Tokenizer) -> Tokenizer | None:
    """The same model for plain words between spaces, without the steps they don't need; None if they turn out to need them."""
    short = Tokenizer(full.model)
    short.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    probe = "a the thanheering \x01 straße éanque œuvre ñandú żółć unbekannteres"
    same = short.encode(probe, add_special_tokens=False).ids == full.encode(probe, add_special_tokens=False).ids
    return short if same else None


class WordCache(dict):
    """Looks words up and encodes those it has not met; `known` holds entries that always stay.

    Marks at the end of a Latin word are tokens of their own, so both are looked
    up apart and added.  With `lower` a tokenizer ignores case, and Latin words
    are looked up in lower case.
    """

    def __init__(self, encode: Callable[[str], object], known: dict | None = None, lower: bool = False,
                 most: int = CACHED_WORDS):
        super().__init__(known or {})
        self.encode = encode
        self.known = known or {}
        self.lower = lower
        self.most = most

    def __missing__(self, word: str):
        if len(self) >= len(self.known) + self.most:
            self.clear()
            self.update(self.known)
        first, *others = self._parts(word)
        value = self.encode(word) if first == word else self[first]
        for other in others:
            value += self[other]
        self[word] = value
        return value

    def _parts(self, word: str) -> tuple[str, ...]:
        """The words whose tokens are those of `word`."""
        core = word.rstrip(CLOSING_MARKS)
        if core and core != word and core[-1] < "\u0100" and core[-1].isalpha():
            return core, word[len(core):]
        if self.lower and max(word, default="") < "\u0100":
            return (word.lower(),)
        return (word,)

    def look_up(self, words: list[str], encode_all: Callable[[list[str]], Iterable]) -> list:
        """What each of `words` is encoded as.  New ones are encoded together, which costs less than one by one."""
        found = [*map(self.get, words)]
        missing = [at for at, value in enumerate(found) if value is None]
        if missing:
            self._learn({words[at] for at in missing}, encode_all)
            for at in missing:
                found[at] = self[words[at]]
        return found

    def _learn(self, words: set[str], encode_all: Callable[[list[str]], Iterable]) -> None:
        whole = {word for word in words if word.isalpha() and word.islower()}  # these have no other parts
        parts = {part for word in words - whole for part in self._parts(word)}
        # looked up one by one: a set's difference with a cache would pass through the whole cache
        new = [word for word in whole.union(*map(self._parts, parts)) if word not in self]
        if len(self) + len(new) >= len(self.known) + self.most:
            self.clear()
            self.update(self.known)
        self.update(zip(new, encode_all(new), strict=True))
