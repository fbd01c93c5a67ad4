"""String normalisation: headers, surrounding whitespace and title case."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it: Java's Unicode \s plus
# the ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

_HEADER_DROP = re.compile(r"[^a-z0-9_]")


def normalise_header(name: str) -> str:
    """Normalise one sheet header: strip, lower-case, space to ``_``, then
    delete every character outside ``[a-z0-9_]``."""
    return _HEADER_DROP.sub("", name.strip().lower().replace(" ", "_"))


def normalise_header_col(c: Column) -> Column:
    """The same normalisation as :func:`normalise_header`, on a column of header text."""
    lowered = F.lower(strip_unicode(c))
    return F.regexp_replace(F.replace(lowered, F.lit(" "), F.lit("_")), "[^a-z0-9_]", "")


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (spaces, tabs, no-break
    spaces, newlines); inner characters and case are kept; NULL stays NULL."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case every other letter (``on-hold`` gives ``On-Hold``).

    Spark's ``initcap`` only starts a word after a space, so a space is put
    after every non-letter, ``initcap`` runs, and the added spaces are taken
    out again.  Every non-letter is directly followed by its own added space,
    so removing one space after each non-letter restores the original text.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
