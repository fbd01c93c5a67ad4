"""Money arithmetic with the two rounding rules the models rely on.

Cleaning rounds IEEE doubles to cents with ties to even (``r2``).  Staging
and the models hold money as ``decimal(18,2)`` and round ratios half away
from zero; :func:`round_ratio` does that exactly on integers, so no double
or truncated decimal division can shift a result by a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def r2(x: Column) -> Column:
    """``rint(100 * x) / 100`` in doubles: cents, ties to even."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_money(x: Column, type_: str = MONEY) -> Column:
    """Double to decimal: the shortest decimal form of the double, rounded
    half away from zero to the type's scale.  Overflow fails under ANSI."""
    return x.cast(type_)


def to_cents(x: Column) -> Column:
    """A decimal with at most two places as an exact integer number of cents."""
    return (x * F.lit(100)).cast("decimal(38,0)")


def round_ratio_sql(num: str, den: str, places: int = 2) -> str:
    """SQL for ``round(num / den, places)`` rounded half away from zero, exact.

    ``num`` and ``den`` must be integer valued (counts, or money in cents).
    With ``s = 10 ** places`` the result is
    ``sign(num) * sign(den) * floor((2 * s * |num| + |den|) / (2 * |den|)) / s``,
    and the floor is taken as ``(a - a % b) / b`` so every step stays an
    exact decimal.  NULL when ``den`` is 0 or either side is NULL.
    """
    scale = 10**places
    n = f"CAST(({num}) AS DECIMAL(38,0))"
    d = f"CAST(({den}) AS DECIMAL(38,0))"
    a = f"(CAST({2 * scale} AS DECIMAL(38,0)) * abs({n}) + abs({d}))"
    b = f"(CAST(2 AS DECIMAL(38,0)) * abs({d}))"
    quotient = f"CAST((({a}) - ({a}) % ({b})) / ({b}) AS DECIMAL(38,0))"
    signed = f"(sign({n}) * sign({d}))"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) * {quotient} / {scale} AS DECIMAL(38,{places})) END"
    )


def round_ratio(num: str, den: str, places: int = 2) -> Column:
    """Column form of :func:`round_ratio_sql`; ``num`` and ``den`` are column
    names or SQL expressions over the DataFrame's columns."""
    return F.expr(round_ratio_sql(num, den, places))
