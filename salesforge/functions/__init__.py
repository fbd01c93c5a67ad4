"""Column expressions shared by the operators.

Everything here builds JVM-side expressions (no Python UDFs), so the
operators that use them stay inside whole-stage code generation.
"""

from salesforge.functions.dates import month_start, utc_date
from salesforge.functions.flags import parse_flag, parse_01_flag
from salesforge.functions.numeric import (
    r2,
    round_ratio,
    round_ratio_sql,
    to_cents,
    to_money,
)
from salesforge.functions.text import (
    normalise_header,
    normalise_header_col,
    strip_unicode,
    title_case,
)

__all__ = [
    "month_start",
    "utc_date",
    "parse_flag",
    "parse_01_flag",
    "r2",
    "round_ratio",
    "round_ratio_sql",
    "to_cents",
    "to_money",
    "normalise_header",
    "normalise_header_col",
    "strip_unicode",
    "title_case",
]
