"""A global row number without gathering the rows into one task.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to a
single task.  Here the rows are range-partitioned and sorted by the order
(distributed), each row takes its partition and position in the partition
from ``monotonically_increasing_id``, the result is checkpointed so the
numbering is fixed, and each partition's offset (the rows in all earlier
partitions) is added.  The offsets table has one row per partition, so it
is bounded by configuration, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", number_type: str = "int") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``
    (which must be a total order for the numbering to be deterministic).  Use
    the ``number_type`` bigint where there may be over two billion rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftrightunsigned(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + position + F.lit(1)).cast(number_type).alias(name),
        *[F.col(c) for c in df.columns],
    )


def lag_by_position(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    value: str,
    name: str,
) -> DataFrame:
    """``df`` with ``name`` = ``lag(value) OVER (PARTITION BY partition
    ORDER BY order)``, computed without a window.

    A window sorts each partition in one task, so a partition key holding a
    large share of the rows (or the NULL key) becomes a straggler.  Here all
    rows are numbered in (partition, order) order by the distributed
    :func:`global_row_number`, and each row is joined to the row numbered one
    before it; that row is its predecessor when it belongs to the same
    partition (NULL keys compare equal).  The join key is unique, so no
    group is gathered anywhere.  ``order`` must make the numbering total up
    to rows with equal values."""
    numbered = global_row_number(df, [F.col(c).asc_nulls_first() for c in partition] + order, "_pos", "bigint")
    before = numbered.select(
        (F.col("_pos") + F.lit(1)).alias("_next"),
        *[F.col(c).alias(f"_prev_{c}") for c in partition],
        F.col(value).alias("_prev_value"),
    )
    joined = numbered.join(before, F.col("_pos") == F.col("_next"), "left")
    same = F.lit(True)
    for c in partition:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_next").isNotNull() & same, F.col("_prev_value")).alias(name),
    )
