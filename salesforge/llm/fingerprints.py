"""Bottom-k document fingerprints, made with SQL functions only.

A fingerprint holds the ``size`` smallest distinct hashes of a text's shingles
(runs of five words), in ascending order.  The fingerprints of two parts merge
into that of the whole, and two fingerprints estimate how alike their texts
are, how much of one the other holds, and how many shingles there are.

A text of one to four words is a single shingle.  A text without words, or
NULL, has an empty fingerprint; two empty ones are fully alike, and an empty
one is unlike any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
SIZE = 128


def add_fingerprint(documents: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """``documents`` with column ``name``, the fingerprint of column ``text``."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    listed = F.col("_words")
    shingle = F.transform(listed, lambda word, i: F.xxhash64(word, *[F.get(listed, i + k) for k in range(1, WORDS)]))
    count = F.greatest(F.size(listed) - (WORDS - 1), F.least(F.size(listed), F.lit(1)))
    smallest = F.slice(F.sort_array(F.array_distinct(F.slice(shingle, F.lit(1), count))), 1, size)
    return documents.withColumn("_words", words).withColumn(name, smallest).drop("_words")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of shingles that two texts have in common."""
    union = merged(a, b, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """The estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of ``a``'s shingles that ``b`` holds."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the document that follows in
    order of doc_id (NULL first) and text; the first one follows the last.

    Documents are dealt into ranges of ids, a few for each shuffle partition,
    and the first of a range is also a guest at the end of the range before,
    so each text is shuffled once and no task sees all rows."""
    ranges = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)
    low, missing, cuts = documents.agg(F.min("doc_id"), F.count_if(F.col("doc_id").isNull()), cuts).first()
    starts = sorted({low, *(cuts or [])} - {None})  # no more than there are ranges
    id_ = F.col("doc_id")
    reached = F.array(*[F.lit(s) for s in starts]) if starts else F.array().cast("array<bigint>")
    own = F.coalesce(F.size(F.filter(reached, lambda s: s <= id_)), F.lit(0))
    own = F.when(id_.isNull(), 0).otherwise(own)
    first = id_.isNull() if missing else id_ == F.lit(low)
    is_start = id_.isin(starts) if starts else F.lit(False)
    before = F.when(own > (0 if missing else 1), own - 1)
    places = F.array(
        F.struct(own.alias("range"), F.lit(0).alias("guest")),
        F.when(is_start & before.isNotNull(), F.struct(before.alias("range"), F.lit(1).alias("guest"))),
        F.when(first, F.struct(F.lit(len(starts)).alias("range"), F.lit(1).alias("guest"))),
    )
    placed = documents.withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.asc_nulls_first("doc_id"), F.asc_nulls_first("text"))
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("_place.guest = 0").drop("_place")
