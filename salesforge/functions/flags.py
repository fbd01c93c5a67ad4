"""Parsing of the exported yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesforge.functions.text import strip_unicode

# Spellings of a true and a false flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "1", "yes", "y")
FALSE_WORDS = ("false", "0", "no", "n")


def parse_flag(c: Column) -> Column:
    """Text flag to boolean: true/1/yes/y give true, false/0/no/n give false
    (case and surrounding whitespace ignored); empty text, NULL and anything
    else give NULL.  A flag that already is a boolean passes through."""
    word = F.lower(strip_unicode(c.cast("string")))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_01_flag(c: Column) -> Column:
    """Numeric 0/1 flag to boolean: 1 gives true, 0 false, NULL stays NULL;
    any other number is not a flag and gives NULL."""
    return (
        F.when(c == 1, F.lit(True))
        .when(c == 0, F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
