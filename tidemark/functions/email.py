"""Email-derived columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Text after the first `@` of an email.

    The whole email when it has no `@`, the empty string when `@` is last and
    NULL for NULL.  Nothing is trimmed or case-folded: `a@b@x.com` gives
    `b@x.com`.  `instr` returns 0 when there is no `@`, so the substring then
    starts at position 1.
    """
    e = _col(email)
    return e.substr(F.instr(e, "@") + 1, F.length(e))


def is_listed(value: Column | str, values: Iterable[str]) -> Column:
    """True when `value` equals one of `values` exactly; false otherwise, also for NULL."""
    return F.coalesce(_col(value).isin(list(values)), F.lit(False))
