"""Text rules for keys, names and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, CR and inner spaces stay."""
    return F.trim(_col(c))


def has_outer_spaces(c: ColumnOrName) -> Column:
    """True when the value starts or ends with a space; NULL for NULL."""
    c = _col(c)
    return c != F.trim(c)


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = "Unknown",
           trim: bool = True) -> Column:
    """Map a code to a label.

    The value is upper-cased (and, unless ``trim=False``, stripped of outer spaces)
    before it is looked up in ``mapping``, whose keys are upper-case codes.  A value
    that is not in the mapping, NULL included, gives ``default``.
    """
    key = F.upper(F.trim(_col(c)) if trim else _col(c))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def normalize_country(c: ColumnOrName, mapping: Mapping[str, str],
                      blank: str = "Unknown") -> Column:
    """Normalise a country code.

    Codes in ``mapping`` (compared trimmed and upper-cased) become their names, NULL
    or blank values become ``blank``, and every other value is returned exactly as
    it came, untrimmed and in its own case.
    """
    c = _col(c)
    key = F.upper(F.trim(c))
    expr = F.when(c.isNull() | (key == F.lit("")), F.lit(blank))
    for code, name in mapping.items():
        expr = expr.when(key == F.lit(code), F.lit(name))
    return expr.otherwise(c)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` from the start of the value, case-sensitively."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c: ColumnOrName, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def join_names(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """``first + sep + last`` with NULL parts read as empty text (never NULL)."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(sep),
                    F.coalesce(_col(last), F.lit("")))
