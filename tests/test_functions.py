"""Column functions against hand-computed values and Python statements of the rules."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesforge.functions import normalise_header, parse_flag, r2, round_ratio, strip_unicode, title_case
from salesforge.operators.cleaning import clean_status, derived_money


def _title_rule(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def test_normalise_header_examples():
    assert normalise_header(" Unit Price (NGN) ") == "unit_price_ngn"
    assert normalise_header("Discount %") == "discount_"
    assert normalise_header("Is-Active") == "isactive"
    assert normalise_header("Day Of Week") == "day_of_week"


def test_status_cleaning_examples(spark):
    df = spark.createDataFrame([(" rETURNED\t",), ("on-hold",), (None,), (" pending ",), ("part-returned",)], "s string")
    got = [r[0] for r in df.select(clean_status(F.col("s"))).collect()]
    assert got == ["Returned", "On-Hold", None, "Pending", "Part-Returned"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcXYZ -_1é\tÉ.")), max_size=12))
def test_title_case_matches_rule(spark, s):
    got = spark.createDataFrame([(s,)], "s string").select(title_case(F.col("s"))).first()[0]
    assert got == _title_rule(s)


def test_strip_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("\t South  West  ",), ("\n",)], "s string")
    assert [r[0] for r in df.select(strip_unicode(F.col("s"))).collect()] == ["South  West", ""]


def test_money_rederivation_examples(spark):
    df = spark.createDataFrame([(10, 250.0, 5.0, 2000.0), (1, 12.5, 1.0, 10.0)], "q long, p double, d double, c double")
    m = derived_money(F.col("q"), F.col("p"), F.col("d"), F.col("c"))
    rows = df.select(m["discount_amount_ngn"], m["revenue_ngn"], m["gross_profit_ngn"]).collect()
    assert [tuple(r) for r in rows] == [(125.0, 2375.0, 375.0), (0.12, 12.38, 2.38)]


@settings(max_examples=20, deadline=None)
@given(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False))
def test_r2_is_numpy_rounding(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(r2(F.col("x"))).first()[0]
    assert got == round(x * 100) / 100 or math.isclose(got, round(x * 100) / 100, rel_tol=0, abs_tol=0)


@settings(max_examples=25, deadline=None)
@given(st.integers(-10**15, 10**15), st.integers(-10**12, 10**12))
def test_round_ratio_is_exact_half_up(spark, n, d):
    got = spark.createDataFrame([(n, d)], "n long, d long").select(round_ratio("n", "d")).first()[0]
    if d == 0:
        assert got is None
    else:
        want = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if abs(n) < 10**20 else None
        exact = Decimal(n) * 100
        q, r = divmod(abs(exact) * 2 + abs(d), 2 * abs(d))
        sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
        assert got == Decimal(sign * q) / 100
        assert want is None or got == want


def test_ratio_examples(spark):
    df = spark.createDataFrame([(23 * 100, 160), (1234499960 * 100, 10_000_000_000)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d")).collect()] == [Decimal("14.38"), Decimal("12.34")]


def test_flag_parsing(spark):
    values = ["TRUE", " yes", "Y", "1", "False", "no", "N", "0", "", None, "maybe", "True"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_flag(F.col("v"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, None, None, None, True]
