"""Removing word passages that an earlier document already has.

A window is ``window`` consecutive words.  Each word covered by a window that
also starts in a document with a smaller ``doc_id`` is removed; windows are
judged on the input.  Words are runs without ASCII white space, unchanged.

The corpus is cut into shards that need no other shard.  Every window has a
seed, the run of half its words with the smallest hash, so equal windows have
equal seeds.  Seeds that only one document has are dropped; consecutive windows
with one seed form a segment, and equal segments are one.  A shard holds the
segments of some seeds in an FM-index over a wavelet matrix.  Backward search
gives, for each window, all places where it occurs and so its first document.

Seeds in very many documents (a common line) are used only by windows without
another; otherwise one shard would get every sentence around that line.

Rows that share a ``doc_id`` are not earlier than each other.  A NULL id is
neither earlier nor later than any: such rows stay whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.columns import in_parts, with_texts
from salesforge.llm.files import stored
from salesforge.llm.words import hash_filter, in_filter, runs_of, word_blocks

WINDOW = 13
SHARD_WORDS = 200_000  # an index of so many words takes some 20 MB
COMMON_SHARE = 20_000  # a seed with over 1 / 20,000 of all places is common; no more than 20,000 are
TOGETHER = 1 << 14  # places followed at a time, few enough for a processor's cache
BELOW = (np.uint64(1) << np.arange(64, dtype="u8")) - np.uint64(1)  # the bits below each bit of a word
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


# -- index ----------------------------------------------------------------
class WaveletMatrix:
    """Counts a symbol before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, order = [], symbols
        for level in reversed(range(bits)):
            bit = (order >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(-len(bit) % 64 + 64, bool)), bitorder="little").view("u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype="i8")])
            self.levels.append((level, packed, ones, len(bit) - int(bit.sum())))
            order = np.concatenate([order[~bit], order[bit]])
        self.start = self._follow(np.arange(1 << bits), np.zeros(1 << bits, "i8")) if bits <= 22 else None

    def _follow(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        found = np.empty_like(position)
        for at in range(0, len(position), TOGETHER):
            some, place = symbol[at : at + TOGETHER], position[at : at + TOGETHER]
            for level, packed, ones, zeros in self.levels:
                word = place >> 6
                below = packed[word] & BELOW[place & 63]
                rank = ones[word] + np.bitwise_count(below)
                place = np.where(some >> level & 1, zeros + rank, place - rank)
            found[at : at + TOGETHER] = place
        return found

    def count(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = self.start[symbol] if self.start is not None else self._follow(symbol, np.zeros_like(position))
        return self._follow(symbol, position) - start


class FmIndex:
    """Finds runs of up to ``depth`` words in a sequence of word codes."""

    def __init__(self, codes: np.ndarray, depth: int):
        rank, reach = codes.astype("i8"), 1
        while reach < depth:  # order the suffixes by ever more of their words
            after = np.append(rank[reach:], np.zeros(min(reach, len(rank)), "i8"))[: len(rank)]
            rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.matrix = WaveletMatrix(codes[self.suffixes - 1], max(1, int(codes.max()).bit_length()))

    def search(self, codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``length`` codes, its interval among the suffixes.
        A search stops early once a single occurrence is left."""
        low, high = self.first[codes[starts + length - 1]], self.first[codes[starts + length - 1] + 1]
        live = np.flatnonzero(high - low > 1)
        for back in range(length - 2, -1, -1):
            symbol = codes[starts[live] + back]
            low[live] = self.first[symbol] + self.matrix.count(symbol, low[live])
            high[live] = self.first[symbol] + self.matrix.count(symbol, high[live])
            live = live[high[live] - low[live] > 1]
        return low, high


def first_documents(segments: list[bytes], documents: np.ndarray, window: int) -> list[bytes]:
    """For each segment (word hashes), the first document of each of its
    windows among all segments, as 64-bit integers."""
    lengths = np.array([len(s) // 8 for s in segments])
    words = np.unique(np.frombuffer(b"".join(segments), "u8"), return_inverse=True)[1] + 1
    ends = np.cumsum(lengths + 1)
    codes = np.zeros(ends[-1], "i8")  # code 0 ends each segment
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    codes[inside] = words
    index = FmIndex(codes, window)
    counts = lengths - window + 1
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    low, high = index.search(codes, np.repeat(ends - lengths - 1, counts) + offset, window)
    holder = np.append(np.repeat(documents, lengths + 1)[index.suffixes], np.iinfo("i8").max)
    found = np.repeat(documents, counts)
    many = np.flatnonzero(high - low > 1)
    if len(many):
        places, which = np.unique(low[many], return_index=True)
        bounds = np.stack([places, high[many][which]], 1).ravel()
        found[many] = np.minimum.reduceat(holder, bounds)[::2][np.searchsorted(places, low[many])]
    return [found[end - n : end].tobytes() for end, n in zip(np.cumsum(counts).tolist(), counts.tolist())]


# -- segments of a text ---------------------------------------------------
def segments_of(hashes: np.ndarray, row: np.ndarray, window: int, common: np.ndarray):
    """Runs of windows with one seed: first word, windows, seed and route (the
    seed with common ones last)."""
    size = (window + 1) // 2
    grams = runs_of(hashes, size)

    def least(values: np.ndarray) -> np.ndarray:
        count = max(0, len(hashes) - window + 1)
        result = values[:count]
        for k in range(1, window - size + 1):
            result = np.minimum(result, values[k : k + count])
        return result

    seed = least(grams)
    late = np.isin(grams, common) if len(common) else np.zeros(len(grams), bool)
    route = least(grams >> np.uint64(1) | late.astype("u8") << np.uint64(63)) if late.any() else seed >> np.uint64(1)
    valid = np.flatnonzero(row[: len(seed)] == row[window - 1 :])
    new = np.ones(len(valid), bool)
    new[1:] = (np.diff(valid) > 1) | (np.diff(row[valid]) > 0) | (seed[valid][1:] != seed[valid][:-1]) | (route[valid][1:] != route[valid][:-1])
    first = np.flatnonzero(new)
    return valid[first], np.diff(np.append(first, len(valid))), seed[valid[first]], route[valid[first]]


def search_shards(batches, window: int):
    """The key and the first holders of each segment in ``batches`` (route,
    words, doc_id; in order of route).  Segments of one route share a shard."""
    words, documents, last, size = [], [], None, 0

    def search():
        found = first_documents(words, np.array(documents), window)
        keys = [xxhash.xxh3_128_digest(w) for w in words]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.binary())], ["segment_key", "holders"])

    for batch in in_parts(batches):
        for route, segment, doc_id in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_WORDS and route != last:
                yield search()
                words, documents, size = [], [], 0
            words.append(segment)
            documents.append(doc_id)
            last = route
            size += len(segment) // 8
    if words:
        yield search()


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of ``documents`` (doc_id, text) that an earlier document
    has: doc_id, text_key (a hash of the text), and passages, an array of
    (first, flags), where flags has a byte for each window from word ``first``
    on, 1 if an earlier document has it."""
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")
    )
    none = np.zeros(0, "u8")

    def seeds(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1)):
                first, _, seed, _ = segments_of(block.hashes, block.row, window, none)
                seed, holder = seed.view("i8"), ids[block.rows][block.row[first]]
                order = np.lexsort((holder, seed))
                seed, holder = seed[order], holder[order]
                new = np.ones(len(seed), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (holder[1:] != holder[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(seed[new]), pa.array(holder[new])], ["seed", "doc_id"])

    holders = (
        texts.select("doc_id", "text")
        .mapInArrow(seeds, "seed long, doc_id long")
        .groupBy("seed")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("places"))
        .where("low < high")
    )
    shared = stored(holders.select("seed", "places"), "shared-seeds")
    total = shared.agg(F.sum("places")).first()[0] or 0
    common = shared.where((F.col("places") > total / COMMON_SHARE) & (F.col("places") > 100)).select("seed").collect()
    context = documents.sparkSession.sparkContext
    known = context.broadcast((hash_filter(shared, "seed"), np.sort(np.array([r[0] for r in common], "i8").view("u8"))))

    def segments(batches, with_words: bool):
        flags, common = known.value
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for block in word_blocks(batch.column(1)):
                first, count, seed, route = segments_of(block.hashes, block.row, window, common)
                kept = np.flatnonzero(in_filter(flags, seed))
                first, count, row = first[kept], count[kept], block.row[first[kept]]
                data = block.hashes.tobytes()
                words = [data[8 * a : 8 * b] for a, b in zip(first.tolist(), (first + count + window - 1).tolist())]
                columns = {"doc_id": ids[block.rows][row]}
                if with_words:
                    columns = {"route": route[kept].view("i8"), "words": pa.array(words, pa.binary()), **columns}
                else:
                    columns |= {
                        "text_key": keys[block.rows][row],
                        "first": (first - block.firsts()[row]).astype("i4"),
                        "segment": pa.array([xxhash.xxh3_128_digest(w) for w in words], pa.binary()),
                    }
                yield pa.RecordBatch.from_pydict(columns)

    distinct = (
        texts.mapInArrow(lambda batches: segments(batches, True), "route long, words binary, doc_id long")
        .groupBy("route", "words")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("route")
        .sortWithinPartitions("route")
    )

    holders = distinct.mapInArrow(lambda batches: search_shards(batches, window), "segment_key binary, holders binary")
    holders = stored(holders, "first-holders")
    places = texts.mapInArrow(lambda batches: segments(batches, False), "doc_id long, text_key long, first int, segment binary")
    joined = places.join(holders, F.col("segment") == F.col("segment_key")).select("doc_id", "text_key", "first", "holders")

    def judge(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            flags = [(np.frombuffer(h, "i8") < i).tobytes() for i, h in zip(ids, batch.column(3).to_pylist())]
            passages = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(flags, pa.binary())], ["doc_id", "text_key", "first", "flags"])
            yield passages.filter(pa.array([b"\x01" in f for f in flags]))

    hits = joined.mapInArrow(judge, "doc_id long, text_key long, first int, flags binary").distinct()
    return hits.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "flags")).alias("passages"))


def with_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with the column ``passages`` (NULL where nothing repeats),
    which replaces one of that name."""
    documents = documents.drop("passages")
    found = repeated_passages(documents, window).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "passages")
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(stored(found, "passages"), same, "left").drop("_id", "_key")


def covered_words(count: int, passages: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``count`` words lie in a repeated window."""
    edges = np.zeros(count + 1, "i8")
    for passage in passages or []:
        starts = passage["first"] + np.flatnonzero(np.frombuffer(passage["flags"], "u1"))
        edges[starts] += 1
        edges[starts + window] -= 1
    return np.cumsum(edges)[:count] > 0


def remove_words(text: str, passages: list[dict] | None, window: int) -> str:
    """``text`` without the covered words and the white space after them."""
    if not passages:
        return text
    data = text.encode()
    starts = [m.start() for m in WORD.finditer(data)]
    covered = covered_words(len(starts), passages, window).tolist()
    parts = [data[a:b] for a, b, gone in zip(starts, [*starts[1:], len(data)], covered) if not gone]
    return b"".join([data[: starts[0]], *parts]).decode()


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; texts without
    any are unchanged."""
    return with_texts(documents, lambda texts: _cut(texts, window))


def _cut(documents: DataFrame, window: int) -> DataFrame:
    names = documents.columns
    at = names.index("text")

    def cut(batches):
        for batch in in_parts(batches):
            texts = zip(batch.column(at).to_pylist(), batch.column("passages").to_pylist())
            columns = batch.columns[:-1]
            columns[at] = pa.array([remove_words(t, p, window) for t, p in texts], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return with_passages(documents, window).select(*names, "passages").mapInArrow(cut, documents.schema)
