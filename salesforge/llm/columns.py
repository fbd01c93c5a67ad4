"""Helpers for columns and batches that several operators use."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_texts(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` to ``doc_id`` and ``text``; the other columns travel
    in one struct, so no name can clash with the operator's own."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0).alias("none")])
    done = operator(docs.select("doc_id", "text", carried.alias("others")))
    return done.select(*[F.col(f"others.`{c}`") if c in others else F.col(c) for c in docs.columns])


def in_parts(batches, rows: int = 500):
    """The rows of ``batches`` few at a time.  A task then holds few texts as
    Python objects, and Spark gets small batches back."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def in_larger_batches(function, rows: int = 200_000):
    """``function`` with its many small batches joined into larger ones."""

    def run(batches):
        waiting, count = [], 0
        for batch in function(batches):
            waiting.append(batch)
            count += batch.num_rows
            if count >= rows:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, count = [], 0
        if count:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    return run
