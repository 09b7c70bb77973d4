"""Text cleaning expressions (JVM-side, codegen friendly).

Hand-typed cells carry tabs, no-break spaces and byte-order marks. Spark's
``trim`` removes only ASCII spaces, so trimming uses an explicit Unicode
whitespace class instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII controls, NEL, every separator (Z*) and the byte-order mark.
WS_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]"
_EDGES = rf"^{WS_CLASS}+|{WS_CLASS}+$"
_RUNS = rf"{WS_CLASS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """The text without leading or trailing Unicode whitespace (NULL stays NULL)."""
    return F.regexp_replace(_col(c), _EDGES, "")


def clean_cell(c) -> Column:
    """Trimmed text, blank as NULL; case and inner spacing kept."""
    return F.nullif(strip_ws(c), F.lit(""))


_ONLY_WS = rf"^{WS_CLASS}*\z"


def is_blank(c) -> Column:
    """True when the cell is NULL or only whitespace; never NULL.

    A match test rather than a trim, so no trimmed copy of the text is built.
    """
    return F.coalesce(_col(c).rlike(_ONLY_WS), F.lit(True))


def norm_key(c) -> Column:
    """Grouping key: trimmed, upper-cased, whitespace runs as one space, blank as NULL."""
    return key_of_trimmed(strip_ws(c))


def key_of_trimmed(t) -> Column:
    """``norm_key`` of text that is already trimmed."""
    return F.nullif(F.regexp_replace(F.upper(_col(t)), _RUNS, " "), F.lit(""))


_PY_EDGES = re.compile(r"^[\s\ufeff]+|[\s\ufeff]+$")


def trim_text(value: str) -> str:
    """Python-side trim of a parameter, with the same whitespace set as ``strip_ws``."""
    return _PY_EDGES.sub("", value)


def norm_filter_value(value: str) -> str:
    """A filter list value as the reports compare it: trimmed and upper-cased."""
    return trim_text(value).upper()
