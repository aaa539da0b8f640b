"""Erasure of users' personal fields in JSON text that may be cut off or otherwise broken."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

PERSONAL_FIELDS = ("name", "email", "country_code")

_STRING = r'"(?:[^"\\]|\\.)*(?:"|\\?\Z)'
#: An object without objects inside, up to its end or the text's.
_OBJECT = re.compile(r"\{(?:" + _STRING + r'|[^{}"])*(?:\}|\Z)', re.S)
_MEMBER = re.compile(rf"({_STRING})(\s*:\s*)({_STRING}|[^\s,}}\]\"]*)", re.S)
_NUMBER = re.compile(r'"?(-?\d+)"?\Z')


def _field(quoted: str) -> str:
    """A member's name, with its escapes resolved."""
    try:
        return json.loads(quoted, strict=False)
    except ValueError:
        return quoted.strip('"')


def redact_users(text: str, users: Collection[int], sender: int | None = None) -> str:
    """`text` with the personal fields of `users` set to null, and all else as it was.

    Fields belong to the `user_id` beside them.  In an object that has none, because
    it is cut off say, they belong to the object before it in the same message,
    or else to `sender`.
    """
    owner, end = sender, 0

    def redact(found: re.Match) -> str:
        nonlocal owner, end
        if "}" in text[end:found.start()]:  # the message before has ended
            owner = sender
        end = found.end()
        members = [(_field(m[1]), m[3]) for m in _MEMBER.finditer(found[0])]
        ids = [int(n[1]) for name, value in members if name == "user_id" and (n := _NUMBER.match(value))]
        owner = ids[-1] if ids else owner
        if owner not in users:
            return found[0]
        return _MEMBER.sub(lambda m: f"{m[1]}{m[2]}null" if _field(m[1]) in PERSONAL_FIELDS else m[0], found[0])

    return _OBJECT.sub(redact, text)
