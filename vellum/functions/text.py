"""Text helpers: whitespace trimming of any kind, code normalisation, regex captures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: ASCII blanks and controls (\s), every
# Unicode separator (\p{Z}: no-break space, ideographic space, line separator, ...), the
# information separators U+001C..U+001F and NEXT LINE U+0085.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_SURROUNDING_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip surrounding white space of any kind; plain ``trim`` keeps tabs and newlines."""
    return F.regexp_replace(_col(c), _SURROUNDING_WS, "")


def upper_trim(c: Column | str) -> Column:
    """Normalise a code such as a status or method: trimmed, upper case."""
    return F.upper(trim_ws(c))


def capture(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``, or NULL when there is no match.

    ``regexp_extract`` returns an empty string on a miss, which would be indistinguishable
    from an empty capture, so the match is tested first.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))
