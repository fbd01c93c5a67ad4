r"""Personal data in texts, found and masked with SQL functions only.

Patterns propose spans, checksums and value ranges confirm them (Luhn for card
numbers, mod 97 for bank accounts), and words nearby adjust the score.  A span
is reported from :data:`REPORTED` on.  Confirmed e-mail addresses, IP
addresses, card and phone numbers reach it by themselves; identity numbers and
secrets (keys, tokens, passwords) have no checksum and need a telling word within
:data:`NEAR` characters.

Spans of one kind do not overlap; a match that its validator refuses is dropped
and not tried again in part.  Positions count code points.  A NULL or empty
text has no spans.

The quantifiers are possessive and a match starts where its run of characters
does, so each pattern takes time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.columns import with_texts

NEAR = 40
REPORTED = 0.5


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # cheap test: a text without a match of this has no span
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str  # words nearby that raise the score by 0.3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _bank_account(found: Column) -> Column:
    """Mod 97 of the account with its first four characters moved to the end
    and letters read as 10 to 35 must be 1."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def append(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), append) == 1


def _random_looking(found: Column) -> Column:
    """Letters and digits in turn, and more than short words and numbers with
    marks between them, as in the path of a web page."""
    mixed = F.regexp_count(found, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) * 12 >= F.length(found)
    return mixed & found.rlike("[A-Za-z0-9]{16}")


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
LOCAL = "A-Za-z0-9._%+-"  # characters before the @ of an address

KINDS = (
    Kind(
        "email",
        "@",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.7,
        "e-?mail|contact|write",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server",
    ),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?+[0-9])++", _card, 0.6, "card|visa|credit|payment"),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(10, 15),
        0.6,
        "phone|call|mobile|tel",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![A-Za-z0-9])",
        _bank_account,
        0.6,
        "iban|account|bank",
    ),
    Kind(
        "id_number",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: F.lit(True),
        0.3,
        r"\bssn\b|social security|tax id|identity",
    ),
    Kind(
        "secret",
        "[A-Za-z0-9+/_-]{20}",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+",
        _random_looking,
        0.3,
        r"token|secret|passw|\bpwd\b|credential|bearer|(?:\b|_)key\b|apikey",
    ),
)
BASE = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """The spans of one kind: the text between matches and the matches
    alternate, so their lengths add up to the positions."""
    empty = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int,score:double>>")
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        start = state["at"] + F.length(gap)
        end = start + F.length(match)
        around = F.concat_ws(" ", F.right(gap, F.lit(NEAR)), F.left(pair["after"], F.lit(NEAR)))
        score = F.lit(kind.score) + F.when(F.lower(around).rlike(kind.context), 0.3).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score")
        )
        kept = F.when(kind.valid(match) & (score >= REPORTED), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    pairs = F.zip_with(
        F.arrays_zip(gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("after")),
        found,
        lambda gap, match: F.struct(gap["gap"].alias("gap"), gap["after"].alias("after"), match.alias("match")),
    )
    matched = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(kind.hint), F.aggregate(matched, start, step, lambda state: state["spans"])).otherwise(empty)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``personal_data``: an array of (start,
    kind_order, kind, end, score) by start, then kind as listed.  It replaces
    a column of that name."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [_spans(text, kind, order) for order, kind in enumerate(KINDS)]
    return documents.withColumn("personal_data", F.array_sort(F.concat(*found)))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its kind in
    brackets, as in ``[email]``.  Where spans overlap, the first one's mark
    stands for all.  A text without spans is unchanged."""
    return with_texts(documents, _masked)


def _masked(documents: DataFrame) -> DataFrame:
    found = find_personal_data(documents)
    text, spans = F.col("text"), F.col("personal_data")

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(gap, F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["parts"], F.array(mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        spans, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1))
    )
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).drop("personal_data")
