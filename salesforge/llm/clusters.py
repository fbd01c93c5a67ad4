"""Connecting similar sets that meet in blocks.

Sets that may be similar share a block.  A block can hold any number of sets,
so its pairs are never listed.  Instead:

1. Every set is first compared with one hub, the set at the centre of the
   blocks that it shares.  This joins groups of copies in time and space that
   grow with their number.
2. Only blocks whose sets are then still in several components are looked at
   again.  Their largest component is dealt into parts, and the few other sets
   visit each part, so that every pair of different components still meets.

No link is lost: two sets of a block end in one component if a chain of links
connects them, and only then.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.components import connected_components
from salesforge.llm.files import stored

PART_SETS, PART_TOKENS = 1_000, 1_000_000  # the most that a part of a block holds, but for larger single sets


def connect(
    meetings: DataFrame,
    sets: DataFrame,
    alike: Callable[[int, bytes, int, bytes], bool],
    link: Callable[[list[int], list[int], list[bytes]], list[tuple[int, int]]],
) -> DataFrame:
    """The component of each set in ``meetings`` (block, member, size) that has
    a link: node and root, the smallest member of its component.

    ``sets`` has (member, whole, data): the set's size and content.  ``alike``
    compares two of them.  ``link`` takes the components, sizes and contents
    of some sets and returns pairs of components that their links join."""
    blocks = (
        meetings.groupBy("block")
        .agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("all"), F.bit_xor("member").alias("x"), F.bit_xor(F.xxhash64("member")).alias("y"))
        .where("sets > 1")
        .groupBy("sets", "all", "x", "y")  # blocks with the same members count once
        .agg(F.min("block").alias("block"))
        .select("block", "sets")
    )
    crowded = stored(meetings.join(stored(blocks, "blocks"), "block").select("block", "member", "size", "sets"), "crowded")
    edges = stored(_hub_links(crowded, sets, alike), "hub-links")
    roots = connected_components(edges)
    labelled = crowded.join(roots, F.col("member") == F.col("node"), "left")
    labelled = stored(labelled.select("block", "member", "size", F.coalesce("root", "member").alias("root")), "labelled")
    between = connected_components(_cell_links(labelled, sets, link))
    higher = between.select(F.col("node").alias("lower"), F.col("root").alias("higher"))
    known = roots.union(between.join(roots, "node", "left_anti").select("node", "root"))
    return known.join(higher, F.col("root") == F.col("lower"), "left").select("node", F.coalesce("higher", "root").alias("root"))


def _hub_links(crowded: DataFrame, sets: DataFrame, alike) -> DataFrame:
    """Links (a, b) of sets with their hub: among the most central sets of its
    blocks, that which it meets most often."""
    central = crowded.groupBy("member").agg(F.sum("sets").alias("score"))
    hubs = crowded.select("block", "member").join(central, "member").groupBy("block").agg(F.max(F.struct("score", "member")).alias("hub"))
    met = crowded.select("block", "member").join(hubs, "block").groupBy("member", "hub").agg(F.count(F.lit(1)).alias("times"))
    chosen = met.groupBy("member").agg(F.max(F.struct("times", "hub")).alias("best")).select("member", F.col("best.hub.member").alias("hub"))
    chosen = stored(chosen.where("member != hub"), "hubs")
    own = chosen.join(sets, "member")
    other = sets.select(F.col("member").alias("hub"), F.col("whole").alias("hub_whole"), F.col("data").alias("hub_data"))
    pairs = own.join(other, "hub").select("member", "hub", "whole", "data", "hub_whole", "hub_data")

    def compare(batches):
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                found = [alike(*row) for row in zip(*(c.to_pylist() for c in part.columns[2:]))]
                yield pa.RecordBatch.from_arrays(part.columns[:2], ["a", "b"]).filter(pa.array(found, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _cell_links(labelled: DataFrame, sets: DataFrame, link) -> DataFrame:
    """Links (a, b) between the components that still share a block of
    ``labelled`` (block, member, size, root)."""

    def parts(count, size):
        return F.greatest(F.lit(1), F.ceil(count / PART_SETS), F.ceil(size / PART_TOKENS)).cast("int")

    by_root = labelled.groupBy("block", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s"))
    split = by_root.groupBy("block").agg(F.count(F.lit(1)).alias("roots"), F.max(F.struct("n", "s", "root")).alias("top"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    split = split.where("roots > 1").select(
        "block",
        F.col("top.root").alias("top"),
        parts(F.col("top.n"), F.col("top.s")).alias("tops"),
        parts(F.col("n") - F.col("top.n"), F.col("s") - F.col("top.s")).alias("others"),
    )
    # A cell is a part of the others (row) beside a part of the largest component or another part of the others (column).
    others, tops = F.sequence(F.lit(0), F.col("others") - 1), F.sequence(F.lit(0), F.col("tops") - 1)
    row = F.pmod(F.xxhash64("member", F.lit(1)), F.when(F.col("root") == F.col("top"), F.col("tops")).otherwise(F.col("others"))).cast("int")
    place = lambda i, j: i * (F.col("tops") + F.col("others")) + j
    of_top = F.transform(others, lambda i: place(i, F.col("others") + row))
    of_other = F.concat(
        F.transform(tops, lambda j: place(row, F.col("others") + j)),
        F.transform(F.filter(others, lambda i: i != row), lambda i: place(F.greatest(i, row), F.least(i, row))),
    )
    dealt = labelled.join(stored(split, "split-blocks"), "block").select(
        "block", "member", "root", F.explode(F.when(F.col("root") == F.col("top"), of_top).otherwise(of_other)).alias("cell")
    )
    filled = stored(dealt, "cells").join(sets, "member").select("block", "cell", "root", "whole", "data")

    def join_cell(table: pa.Table) -> pa.Table:
        edges = link(*(table[c].to_pylist() for c in ("root", "whole", "data")))
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return filled.groupBy("block", "cell").applyInArrow(join_cell, "a long, b long")
