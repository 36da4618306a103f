"""String expressions on stored keys and file names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(key) -> Column:
    """Text after the last '/', the whole key when it has none, '' when the
    key ends in '/'.  Nothing is trimmed or case-folded."""
    return F.substring_index(_col(key), "/", -1)


def build_key(prefix: str, name, suffix: str = "") -> Column:
    """``prefix + name + suffix``, exactly; nothing is escaped."""
    return F.concat(F.lit(prefix), _col(name), F.lit(suffix))


def starts_with_any(key, prefixes: Sequence[str]) -> Column:
    """True when the key starts with one of the prefixes (byte-wise); an empty
    prefix list matches nothing."""
    k = _col(key)
    if not prefixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [k.startswith(p) for p in prefixes])


def strip_suffix(name, suffix: str) -> Column:
    """The name without a trailing suffix (callers check the suffix first)."""
    n = _col(name)
    return F.substring(n, F.lit(1), F.length(n) - F.lit(len(suffix)))


def strip_space(c) -> Column:
    """Text without white space of any kind at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def fold_case(c) -> Column:
    """Text with its case removed in full: 'ß', 'ẞ' and 'SS' become equal.

    Upper case expands 'ß' but keeps its rare capital.
    """
    return F.upper(F.translate(_col(c), "ẞ", "ß"))
