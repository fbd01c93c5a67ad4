"""Exact groups of near duplicates, found with SetSketch registers.

A document's set holds its distinct runs of ``words`` words, without regard to
the case of A to Z; a shorter document is one shingle.  Two documents link when
100 * shared >= percent * (shingles in either).  Documents without words, or
NULL, link with nothing.

A sketch is a row of registers.  Each holds the smallest of the set's hashes by
a hash function of its own, drawn from an exponential distribution and truncated
to exponentially spaced steps, so the registers of a union are the larger ones
of its parts, and two sets share a register about as often as a shingle.

Runs of four registers are bands.  Sets that share a band meet; linked sets at
80 % similarity miss all 32 bands once in 20 million pairs.  The registers then
give a likelihood estimate of the similarity, and only pairs that may reach the
bound are compared by their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.clusters import connect
from salesforge.llm.columns import in_larger_batches
from salesforge.llm.files import stored
from salesforge.llm.similar import set_key, shingle_sets
from salesforge.llm.words import hash_filter, in_filter, mix

REGISTERS, ROWS = 128, 4  # registers of a sketch and of a band
BASE = 1.0004  # ratio of two neighbouring steps of a register
STEPS = (1 << 16) - 2
DOUBT = 7  # standard deviations that an estimate may lie below the bound
_FACTORS = np.random.default_rng(12).integers(0, 1 << 32, REGISTERS, "u4") | np.uint32(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set of hashes; no set may be empty."""
    if not sets:
        return np.zeros((0, REGISTERS), "u2")
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = (np.concatenate(sets) >> np.uint64(16)).astype("u4")
    lowest = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS], 1)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    # 20 is beyond what the smallest of any set reaches, 2**-33 below it
    return np.clip(np.floor(1 - np.log(exponential / 20) / np.log(BASE)), 0, STEPS + 1).astype("u2")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of two sets together."""
    return np.maximum(a, b)


def bands(sketches: np.ndarray) -> np.ndarray:
    """A hash of each band of each sketch."""
    values = sketches.reshape(len(sketches), -1, ROWS).astype("u8")
    packed = np.zeros(values.shape[:2], "u8")
    for k in range(ROWS):
        packed = packed << np.uint64(16) | values[:, :, k]
    return mix(mix(packed) + np.arange(packed.shape[1], dtype="u8"))


def estimated_similarity(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of a set with each of the others that makes their
    registers likeliest, the sizes being known.

    With u and v for the sizes' shares, a register is larger in the first set
    with probability u - v*J, in the other with v - u*J, and equal with J.  The
    likelihood is greatest at a root of a quadratic equation."""
    equal = (others == own).sum(1)
    larger = (others < own).sum(1)
    smaller = REGISTERS - equal - larger
    u = size / (size + sizes)
    v = 1 - u
    a, b, c = u * v * REGISTERS, (u * u + v * v) * equal + v * v * larger + u * u * smaller, u * v * equal
    return (b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a)


def _bound(percent: int) -> float:
    share = percent / 100
    return share - DOUBT * (share * (1 - share) / REGISTERS) ** 0.5


def _content(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The registers and the hashes of a set."""
    return np.frombuffer(data, "u2", REGISTERS), np.frombuffer(data, "u8", offset=2 * REGISTERS)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, its own included.

    A NULL doc_id can't name a component; rows that share one are told apart
    by their text only."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    likely = _bound(percent)

    def measure(batches):
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, "i8"), np.zeros(batch.num_rows, "i8")
            blocks: list[bytes | None] = [None] * batch.num_rows
            for some in _in_turn(shingle_sets(batch.column(1), words)):
                for (row, tokens), own in zip(some, bands(registers([tokens for _, tokens in some]))):
                    sizes[row], keys[row], blocks[row] = len(tokens), set_key(tokens), own.view("i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(keys), pa.array(blocks, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "member", "blocks"],
            )

    members = stored(texts.mapInArrow(measure, "doc_id long, n_shingles long, member long, blocks array<long>"), "members")
    distinct = members.where("n_shingles > 0").groupBy("member").agg(F.first("n_shingles").alias("size"), F.first("blocks").alias("blocks"))
    met = distinct.select(F.explode("blocks").alias("block"), "member", "size")
    shared = met.groupBy("block").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high").select("block")
    meetings = stored(met.join(stored(shared, "shared-bands"), "block"), "meetings")
    flags = documents.sparkSession.sparkContext.broadcast(hash_filter(meetings, "member"))

    def open_sets(batches):
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for _, tokens in shingle_sets(batch.column(0), words):
                key = set_key(tokens)
                if key not in found and in_filter(flags.value, np.array([key]).view("u8"))[0]:
                    found[key] = tokens
            data = [own.tobytes() + tokens.tobytes() for own, tokens in zip(registers([*found.values()]), found.values())]
            sizes = pa.array([len(tokens) for tokens in found.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), sizes, pa.array(data, pa.binary())], ["member", "whole", "data"])

    opened = texts.select("text").mapInArrow(in_larger_batches(open_sets, 2_000), "member long, whole long, data binary")
    sets = stored(opened.dropDuplicates(["member"]), "open-sets")

    def alike(size: int, data: bytes, other_size: int, other_data: bytes) -> bool:
        (own, tokens), (other, other_tokens) = _content(data), _content(other_data)
        if estimated_similarity(own, size, other[None], np.array([other_size]))[0] < likely:
            return False
        shared = len(np.intersect1d(tokens, other_tokens, assume_unique=True))
        return 100 * shared >= percent * (size + other_size - shared)

    def link(roots: list[int], wholes: list[int], contents: list[bytes]) -> list[tuple[int, int]]:
        return link_sketches(roots, wholes, contents, percent)

    linked = connect(meetings, sets, alike, link)
    first = members.where("n_shingles > 0").groupBy("member").agg(F.min("doc_id").alias("first"))
    rooted = stored(first.join(linked, F.col("member") == F.col("node"), "left").select("member", "first", F.coalesce("root", "member").alias("root")), "rooted")
    least = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = stored(rooted.join(least, "root").select(F.col("member").alias("_member"), "component_id"), "memberships")
    joined = members.join(named, (F.col("member") == F.col("_member")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def link_sketches(roots: list[int], wholes: list[int], contents: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of components that links between some sets join."""
    names, component = np.unique(np.array(roots, "i8"), return_inverse=True)
    if len(names) < 2:
        return []
    sketches, tokens = zip(*map(_content, contents))
    sketches, sizes, likely = np.stack(sketches), np.array(wholes, "i8"), _bound(percent)
    codes = np.split(np.unique(np.concatenate(tokens), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    mark, joined, edges = np.zeros(1 + max(int(c.max()) for c in codes), bool), np.arange(len(names)), []
    for i in range(1, len(sizes)):
        fits = (joined[component[:i]] != joined[component[i]]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        estimate = estimated_similarity(sketches[i], int(sizes[i]), sketches[others], sizes[others])
        others = others[np.argsort(-estimate, kind="stable")][: int((estimate >= likely).sum())]
        mark[codes[i]] = True
        while len(others):
            some, others = others[:32], others[32:]
            starts = np.cumsum([0, *sizes[some[:-1]].tolist()])
            shared = np.add.reduceat(mark[np.concatenate([codes[j] for j in some])].astype("i8"), starts)
            for j in some[100 * shared >= percent * (sizes[some] + sizes[i] - shared)].tolist():
                a, b = joined[component[i]], joined[component[j]]
                if a != b:
                    edges.append((int(names[component[i]]), int(names[component[j]])))
                    joined[joined == b] = a
            others = others[joined[component[others]] != joined[component[i]]]
        mark[codes[i]] = False
    return edges


def _in_turn(sets, tokens: int = 500_000):
    """``sets`` in lists of bounded size."""
    waiting, count = [], 0
    for row, own in sets:
        waiting.append((row, own))
        count += len(own)
        if count >= tokens:
            yield waiting
            waiting, count = [], 0
    if waiting:
        yield waiting
