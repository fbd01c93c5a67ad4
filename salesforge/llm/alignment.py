"""Aligning two tokenizers over a corpus, with inverted pair bitmaps.

Both tokenizers cut the same bytes, a space and the text.  Bytes at which a
token of each ends part a text into groups, and two tokens link where their
bytes overlap.  How well tokens match is a question for the corpus: in how many
documents are two ids linked, and which partner is an id's most frequent one?

Documents are numbered within chunks.  For each pair of ids a chunk has the
bitmap of the documents that link it, compressed to positions where that is
shorter, and further bitmaps (planes) for pairs linked several times in a
document: plane k adds 2**k links.  Chunks don't share documents, so the size of
a pair's merged bitmap is the sum of its bitmaps' sizes.  The pairs' counts then
return along the same bitmaps to the documents, so no text is read twice.

A text that is NULL or empty, or that a tokenizer changes, has no tokens.
Equal ids are separate documents.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.bpe import byte_characters
from salesforge.llm.files import stored
from salesforge.llm.reuse import reused
from salesforge.llm.tokens import PLAIN, PieceEncoder, WordEncoder

CHUNK_LINKS, CHUNK_DOCUMENTS = 3_000_000, 1 << 16  # a chunk is closed when it has so many
MEASURED = pa.schema(
    [("doc_id", pa.int64()), ("place", pa.int32()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string())]
)
POSTING = pa.schema([("pair", pa.int64()), ("plane", pa.int32()), ("size", pa.int32()), ("bits", pa.binary())])


class PlainWordEncoder(WordEncoder):
    """A byte-level tokenizer that takes special tokens' strings as plain text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.no_truncation()
        self.plain.no_padding()
        self.plain.encode_special_tokens = True
        of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes = {i: bytes(of[c] for c in token) for token, i in json.loads(definition)["model"]["vocab"].items()}

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class SentencePieceEncoder(PieceEncoder):
    """A ``sentencepiece`` model; each text gets a space in front.  No entry of
    such a vocabulary goes on after a word's end, so words are encoded singly."""

    cut = re.compile(f"(?<={PLAIN}) (?={PLAIN})")
    uncuttable = re.compile(f" (?!{PLAIN})|(?<!{PLAIN}) ")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__([])
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            self.special = re.compile("")  # encode every text whole
        self.bytes = {
            i: bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        }

    def head(self, piece: str) -> int:
        return 0

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(pieces, num_threads=1)]

    encode_later = encode_pieces

    def encode_whole(self, text: str) -> bytes:
        return self.encode_pieces([text])[0]


class Side:
    """One tokenizer's ids, their bytes and their decimal text."""

    def __init__(self, encoder: PieceEncoder):
        self.encoder, count = encoder, max(encoder.bytes) + 1
        self.tokens = [encoder.bytes.get(i, b"") for i in range(count)]
        self.lengths = np.array(list(map(len, self.tokens)))

    def joined(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def sides(definition: str, model: bytes) -> tuple[Side, Side, list[bytes]]:
    """Both tokenizers of this process, and each id's text before a comma, a
    bar and a semicolon."""

    def make() -> tuple[Side, Side, list[bytes]]:
        a, b = Side(PlainWordEncoder(definition)), Side(SentencePieceEncoder(model))
        count = max(len(a.tokens), len(b.tokens))
        return a, b, [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(count)]

    return reused(("sides", definition, model), make)


def align(texts: list[str], a: Side, b: Side, written: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Counts (n_a, n_b, n_groups, n_links) and groups' digest of each text,
    and the text and pair (A id * 2**32 + B id) of each link."""
    counts, digests = np.zeros((len(texts), 4), "i8"), [""] * len(texts)
    none = np.zeros(0, "i8")
    rows, found = [], ([], [])
    for i, ids in enumerate(zip(a.encoder.encode([" " + t for t in texts]), b.encoder.encode(texts))):
        if texts[i] and a.joined(ids[0]) == (data := b" " + texts[i].encode()) and b.joined(ids[1]) == data:
            rows.append((i, len(data)))
            found[0].append(ids[0])
            found[1].append(ids[1])
    if not rows:
        return counts, digests, none, none
    row, sizes = np.array(rows).T
    limits = np.cumsum(sizes)  # where each text ends
    ids = [np.frombuffer(b"".join(f), "<u4").astype("i8") for f in found]
    ends = [np.cumsum(side.lengths[own]) for side, own in zip((a, b), ids)]
    ending = np.zeros((2, limits[-1] + 1), bool)
    for k in (0, 1):
        ending[k, ends[k]] = True
    before = np.cumsum(ending, 1, dtype="i4")  # tokens that end at or before each byte
    link_ends, group_ends = np.flatnonzero(ending.any(0)), np.flatnonzero(ending.all(0))
    of_links = [own[before[k, link_ends] - ending[k, link_ends]] for k, own in enumerate(ids)]

    # The groups' text: each token's place among all, and the mark behind it.
    group = [np.searchsorted(group_ends, e) for e in ends]
    upto = [np.append(0, before[k, group_ends]) for k in (0, 1)]
    parts = np.zeros(len(ids[0]) + len(ids[1]), "i8")
    base = len(written) // 3
    for k, mark in ((0, 1), (1, 2)):
        other = upto[1 - k][group[k] + k]  # the other side's tokens ahead of this one
        last = np.zeros(len(ids[k]), bool)
        last[upto[k][1:] - 1] = True
        parts[np.arange(len(ids[k])) + other] = ids[k] + base * np.where(last, mark, 0)
    tokens = [before[k, limits] for k in (0, 1)]
    stops, start = (tokens[0] + tokens[1]).tolist(), 0
    for i, stop in zip(row.tolist(), stops):
        digests[i] = hashlib.sha256(b"".join(map(written.__getitem__, parts[start:stop].tolist()))[:-1]).hexdigest()
        start = stop
    reached = [*tokens, np.searchsorted(group_ends, limits, "right"), np.searchsorted(link_ends, limits, "right")]
    counts[row] = np.diff(np.array(reached), prepend=0).T
    return counts, digests, np.repeat(row, counts[row, 3]), of_links[0] << 32 | of_links[1]


def postings(places: np.ndarray, pairs: np.ndarray, documents: int) -> pa.RecordBatch:
    """The bitmaps of a chunk's links: one for each pair, and its planes."""
    order = np.lexsort((places, pairs))
    places, pairs = places[order], pairs[order]
    first = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(places) != 0))) if len(pairs) else np.zeros(0, "i8")
    more = np.diff(np.append(first, len(pairs))) - 1  # links beyond a document's first
    places, pairs, plane, batches = places[first], pairs[first], -1, []
    while plane < 0 or (more >> plane).any():
        held = slice(None) if plane < 0 else (more >> plane & 1).astype(bool)
        own, at = pairs[held], places[held].astype("<u2")
        starts = np.flatnonzero(np.append(True, np.diff(own) != 0)) if len(own) else np.zeros(0, "i8")
        sizes = np.diff(np.append(starts, len(own)))
        batches.append(_compressed(own[starts], plane, sizes, at, documents))
        plane += 1
    return pa.Table.from_batches(batches).combine_chunks()


def _compressed(pairs: np.ndarray, plane: int, sizes: np.ndarray, places: np.ndarray, documents: int) -> pa.RecordBatch:
    """Rows of POSTING.  Positions take two bytes each; a bitmap that is shorter
    as a row of bits is written so."""
    width, ends = (documents + 7) // 8, np.cumsum(sizes)
    dense = np.flatnonzero(2 * sizes > width)
    parts, lengths, at = [], 2 * sizes, 0
    for k in dense.tolist():
        flags = np.zeros(8 * width, bool)
        flags[places[ends[k] - sizes[k] : ends[k]]] = True
        parts += [places[at : ends[k] - sizes[k]].tobytes(), np.packbits(flags).tobytes()]
        lengths[k], at = width, ends[k]
    data = b"".join([*parts, places[at:].tobytes()])
    bits = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype("i4")), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.full(len(pairs), plane, "i4")), pa.array(sizes.astype("i4")), bits], schema=POSTING)


def opened(bits: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents in some bitmaps and the bitmap of each."""
    offsets = np.frombuffer(bits.buffers()[1], "i4")[bits.offset : bits.offset + len(bits) + 1].astype("i8")
    data, lengths = np.frombuffer(bits.buffers()[2] or b"", "u1"), np.diff(offsets)
    dense = lengths != 2 * sizes
    listed = data[offsets[0] : offsets[-1]][np.repeat(~dense, lengths)].view("<u2")
    documents, owners = [listed.astype("i8")], [np.repeat(np.flatnonzero(~dense), sizes[~dense])]
    for k in np.flatnonzero(dense).tolist():
        documents.append(np.flatnonzero(np.unpackbits(data[offsets[k] : offsets[k + 1]])))
        owners.append(np.full(len(documents[-1]), k))
    return np.concatenate(documents), np.concatenate(owners)


def align_documents(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align two tokenizers over ``documents`` (doc_id, text): ``definition`` is
    the JSON text of a byte-level BPE tokenizer (A), ``model`` a sentencepiece
    model file (B).  Per document: doc_id, n_a, n_b (tokens), n_groups, n_links,
    n_best (links whose pair is in more documents than any other of its A id,
    or as many), count_sum (documents with the pair, summed over the links) and
    groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3`` (empty without tokens)."""

    def chunks(batches):
        a, b, written = sides(definition, model)
        part, chunk, size = TaskContext.get().partitionId() << 32, 0, 0
        places, pairs, links = [], [], 0

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [batch[f.name] if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in [*MEASURED, *POSTING]]
            return pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, part + chunk)), *columns], ["chunk", *MEASURED.names, *POSTING.names])

        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                counts, digests, row, pair = align(some.column(1).to_pylist(), a, b, written)
                place = pa.array(np.arange(size, size + len(counts)), pa.int32())
                yield rows(pa.RecordBatch.from_arrays([some.column(0), place, *map(pa.array, counts.T), pa.array(digests, pa.string())], schema=MEASURED))
                places.append(row + size)
                pairs.append(pair)
                size, links = size + len(counts), links + len(pair)
                if links >= CHUNK_LINKS or size + 500 > CHUNK_DOCUMENTS:
                    yield from map(rows, postings(np.concatenate(places), np.concatenate(pairs), size).to_batches(100_000))
                    chunk, size, places, pairs, links = chunk + 1, 0, [], [], 0
        if size:
            yield from map(rows, postings(np.concatenate(places), np.concatenate(pairs), size).to_batches(100_000))

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    columns = "chunk long, doc_id long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    found = stored(texts.mapInArrow(chunks, columns + "pair long, plane int, size int, bits binary"), "aligned")
    held = found.where("pair IS NOT NULL").select("pair", "plane", "chunk", "size", "bits")
    counts = stored(held.where("plane < 0").groupBy("pair").agg(F.sum("size").alias("documents")), "pair-counts")
    best = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("documents").alias("most"))
    ranked = counts.join(best, F.shiftright("pair", 32) == F.col("id"))
    ranked = stored(ranked.select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-scores")

    def scores(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table["size"].to_numpy().astype("i8")
        place, row = opened(table["bits"].chunk(0), size)
        links = 1 << np.maximum(table["plane"].to_numpy(), 0).astype("i8")
        n_best = np.bincount(place, (links * table["best"].to_numpy())[row])  # exact below 2**53
        count_sum = np.bincount(place, (links * table["documents"].to_numpy())[row])
        place = np.flatnonzero(n_best + count_sum)
        chunk = pa.array(np.full(len(place), table["chunk"][0].as_py()))
        return pa.table({"chunk": chunk, "place": pa.array(place, pa.int32()), "n_best": pa.array(n_best[place].astype("i8")), "count_sum": pa.array(count_sum[place].astype("i8"))})

    # The table of pairs grows with the corpus, so it is never broadcast.
    returned = held.join(ranked.hint("merge"), "pair").select("chunk", "plane", "size", "bits", "documents", "best")
    scored = returned.groupBy("chunk").applyInArrow(scores, "chunk long, place int, n_best long, count_sum long")
    measured = found.where("place IS NOT NULL").select("chunk", *MEASURED.names)
    return measured.join(scored, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256",
    )
