"""Exact groups of similar documents by the Jaccard similarity of their shingles.

A document's set holds its distinct runs of ``words`` words, without regard to
the case of A to Z; a shorter document is one shingle.  Two documents link when
100 * shared >= percent * (shingles in either).  Documents without words link
with nothing.

Texts with equal sets are one member throughout.  Nothing is sampled and no link
between different sets is lost:

1. A set can only have a partner if enough of its shingles occur in other sets.
   The union of the shared shingles bounds that overlap; most documents fail
   here and are never compared.
2. The others meet in blocks, one for each shingle that is among the rarest of
   several sets.  Linked sets have at least one such shingle in common, while a
   heavily edited copy has enough shingles of its own to meet nobody.
   Each set is compared with the hub of its blocks; blocks that then still hold
   several components are dealt into cells of bounded size.
3. In a cell, similar sets are put into groups, and a token-group matrix holds
   the union of each group's shingles.  It bounds the overlap of a set with any
   member of a group; only groups that reach the bound are opened, and only
   until the set belongs to all of their components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.clusters import connect
from salesforge.llm.columns import in_larger_batches, in_parts
from salesforge.llm.files import stored
from salesforge.llm.words import hash_filter, in_filter, mix, runs_of, word_blocks

SMALL = 128  # sets up to this size are compared with all their shingles, others with a quarter
QUARTER = np.uint64(1 << 62)
GROUP = 32  # sets in a group of the matrix


def shingle_sets(texts: pa.Array, words: int):
    """The row and the sorted distinct shingle hashes of each text with words."""
    for block in word_blocks(texts, lower=True):
        grams, firsts = runs_of(block.hashes, words), block.firsts().tolist()
        for i, (start, end) in enumerate(zip(firsts, firsts[1:])):
            if end - start >= words:
                yield block.rows.start + i, np.unique(grams[start : end - words + 1])
            elif end > start:
                yield block.rows.start + i, mix(runs_of(block.hashes[start:end], end - start) + np.uint64(end - start))


def set_key(tokens: np.ndarray) -> int:
    """One 64-bit number for a set."""
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens)))[0].view("i8"))


def unshared_allowed(size: int, percent: int) -> int:
    """How many shingles of a set can be missing in a linked one."""
    return (100 - percent) * size // 100


def tested(tokens: np.ndarray, percent: int, own: bool) -> np.ndarray:
    """The shingles by which a set is tested.  A set publishes (``own`` false)
    all that a linked set of another size may test."""
    small = len(tokens) <= SMALL if own else len(tokens) * percent <= SMALL * 100
    return tokens if small else tokens[: np.searchsorted(tokens, QUARTER)]


def link_cell(roots: list[int], sets: list[np.ndarray], whole: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of components (``roots``, one for each set) that links between the
    sets of a cell join.  ``sets`` need only hold shingles that several sets
    have; ``whole`` has the full sizes."""
    names, component = np.unique(np.array(roots, "i8"), return_inverse=True)
    if len(names) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets, sizes, component = [sets[i] for i in order], np.array([whole[i] for i in order]), component[order]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum([len(s) for s in sets])
    starts, groups = np.append(0, ends[:-1]), range(0, len(sets), GROUP)
    union = np.zeros((len(groups), int(codes.max()) + 1), bool)
    for g, at in enumerate(groups):
        union[g, codes[starts[at] : ends[min(at + GROUP, len(sets)) - 1]]] = True
    of, edges, mark = component.copy(), [], np.zeros(union.shape[1], bool)
    for i in range(1, len(sets)):
        own = codes[starts[i] : ends[i]]
        bound = union[: i // GROUP + 1, own].sum(1)
        mark[own] = True
        for g in np.flatnonzero(100 * bound >= percent * sizes[i]).tolist():
            at, end = g * GROUP, min((g + 1) * GROUP, i)
            if end <= at or (component[at:end] == component[i]).all():
                continue
            shared = np.add.reduceat(mark[codes[starts[at] : ends[end - 1]]].astype("i8"), starts[at:end] - starts[at])
            linked = np.flatnonzero(100 * shared >= percent * (sizes[at:end] + sizes[i] - shared)) + at
            for j in linked.tolist():
                if component[j] != component[i]:
                    edges.append((int(names[of[i]]), int(names[of[j]])))
                    component[component == component[j]] = component[i]
        mark[own] = False
    return edges


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, its own included."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def measure(batches):
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, "i8"), np.zeros(batch.num_rows, "i8")
            for row, tokens in shingle_sets(batch.column(1), words):
                sizes[row], keys[row] = len(tokens), set_key(tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(keys)], ["doc_id", "n_shingles", "member"])

    def publish(batches):
        for batch in batches:
            seen: set[int] = set()
            for _, tokens in shingle_sets(batch.column(0), words):
                key = set_key(tokens)
                if key not in seen:
                    seen.add(key)
                    shown = tested(tokens, percent, own=False).view("i8")
                    yield pa.RecordBatch.from_arrays([pa.array(shown), pa.array(np.full(len(shown), key))], ["token", "member"])

    members = stored(texts.mapInArrow(measure, "doc_id long, n_shingles long, member long"), "members")
    shared = (
        texts.select("text")
        .mapInArrow(in_larger_batches(publish), "token long, member long")
        .groupBy("token")
        .agg(F.min("member").alias("low"), F.max("member").alias("high"))
        .where("low < high")
    )
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(shared, "token"))

    def open_sets(batches):
        for batch in in_parts(batches):
            found: dict[int, bytes] = {}
            for _, tokens in shingle_sets(batch.column(0), words):
                own = tested(tokens, percent, own=True)
                if in_filter(flags.value, own).sum() >= len(own) - unshared_allowed(len(tokens), percent):
                    found[set_key(tokens)] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["member", "tokens"])

    compared = stored(texts.select("text").mapInArrow(open_sets, "member long, tokens binary").distinct(), "open-sets")

    def spread(batches):
        for batch in in_parts(batches):
            for data in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(data, "i8"))], ["token"])

    counts = compared.select("tokens").mapInArrow(in_larger_batches(spread), "token long").groupBy("token").agg(F.count(F.lit(1)).alias("sets"))
    counts = stored(counts.where("sets > 1"), "token-counts")
    levels = documents.sparkSession.sparkContext.broadcast([hash_filter(counts.where(F.col("sets") > n), "token") for n in (1, 16)])

    def prefixes(batches):
        for batch in in_parts(batches):
            for key, data in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(data, "u8")
                level = sum(in_filter(flags, tokens).astype("i8") for flags in levels.value)
                first = np.argsort(level, kind="stable")[: unshared_allowed(len(tokens), percent) + 1]
                first = tokens[first[level[first] > 0]].view("i8")
                same = [pa.array(np.full(len(first), x)) for x in (key, len(tokens))]
                yield pa.RecordBatch.from_arrays([pa.array(first), *same], ["block", "member", "size"])

    meetings = stored(compared.mapInArrow(in_larger_batches(prefixes), "block long, member long, size long"), "meetings")

    def shared_shingles(batches):
        for batch in in_parts(batches):
            sets = [np.frombuffer(data, "u8") for data in batch.column(1).to_pylist()]
            kept = pa.array([tokens[in_filter(levels.value[0], tokens)].tobytes() for tokens in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in sets], pa.int64()), kept], ["member", "whole", "data"])

    shared_sets = compared.mapInArrow(shared_shingles, "member long, whole long, data binary")

    def alike(size: int, data: bytes, other_size: int, other_data: bytes) -> bool:
        shared = len(np.intersect1d(np.frombuffer(data, "u8"), np.frombuffer(other_data, "u8"), assume_unique=True))
        return 100 * shared >= percent * (size + other_size - shared)

    def link(roots: list[int], wholes: list[int], contents: list[bytes]) -> list[tuple[int, int]]:
        return link_cell(roots, [np.frombuffer(data, "u8") for data in contents], wholes, percent)

    roots = connect(meetings, shared_sets, alike, link)
    first = members.where("n_shingles > 0").groupBy("member").agg(F.min("doc_id").alias("first"))
    rooted = stored(first.join(roots, F.col("member") == F.col("node"), "left").select("member", "first", F.coalesce("root", "member").alias("root")), "rooted")
    components = rooted.join(stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components"), "root")
    components = stored(components.select(F.col("member").alias("_member"), "component_id"), "memberships")
    joined = members.join(components, (F.col("member") == F.col("_member")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
