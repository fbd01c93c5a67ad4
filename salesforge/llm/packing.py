"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full sequences and a rest.  What
is packed then is a histogram, which has no more entries than a sequence has
tokens: lengths are placed longest first, each into the emptiest sequences that
still have room (shortest pack first).  Sequences that hold the same lengths
are one pattern with a count, so planning does not depend on the number of
documents.  Each place of a pattern covers a run of ranks among the pieces of
that length, and the pieces find their sequence by rank.

A NULL text counts as an empty one; every document has at least its end id.
Rows that share a ``doc_id`` are packed as separate documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.files import stored
from salesforge.llm.tokens import word_encoder

PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("part", pa.int32()),
        ("part_rank", pa.int64()),
        ("ids", pa.binary()),
    ]
)
PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, part_rank long, ids binary"
)


def plan_places(histogram: dict[int, int], size: int) -> np.ndarray:
    """Places for ``histogram`` (pieces of each length) in sequences of
    ``size`` tokens.  A row is (length, first rank, pieces in each sequence,
    first sequence, offset); rows are in order of length and rank."""
    places: list[tuple[int, int, int, int, int]] = []
    open_packs: list[tuple[int, int, int]] = []  # (tokens used, first sequence, sequences), emptiest first
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, first, count = heapq.heappop(open_packs)
                upto = min(open_packs[0][0] if open_packs else size, size)
            else:
                used, first, upto = 0, sequences, size
                count = -(-left // (size // length))
                sequences += count
            each = min(max(1, (upto - used) // length), (size - used) // length)
            if left < each * count:  # the last pieces fill only some of the sequences
                full, rest = divmod(left, each)
                if full and full < count:
                    heapq.heappush(open_packs, (used, first + full, count - full))
                    count = full
                elif not full:
                    if count > 1:
                        heapq.heappush(open_packs, (used, first + 1, count - 1))
                    each, count = rest, 1
            places.append((length, rank, each, first, used))
            rank, left = rank + each * count, left - each * count
            if used + each * length < size:
                heapq.heappush(open_packs, (used + each * length, first, count))
    return np.array(sorted(places), "i8").reshape(-1, 5)


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int, keep_ids: bool) -> DataFrame:
    """Encode ``documents`` (doc_id, text) once and cut them into pieces of at
    most ``size`` tokens, numbered within each task and length."""

    def cut(batches):
        encoder, part, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids += end
                    tokens = len(ids) // 4
                    for start in range(0, tokens, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, zlib.crc32(piece), tokens, part, seen[length], piece if keep_ids else None))
                        seen[length] += 1
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECE_COLUMNS)


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 4096, keep_ids: bool = True) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``size``
    tokens.  ``tokenizer`` is the JSON text of a tokenizer; ``end_id`` ends
    each document.

    One row per piece: doc_id, start (its document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (its place in the sequence)
    and ids, little-endian unsigned 32-bit (NULL without ``keep_ids``)."""
    pieces = stored(cut_documents(documents, tokenizer, end_id, size, keep_ids), "pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = plan_places(histogram, size)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("part").alias("_part"), F.col("length").alias("_length"), F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("_before")
    )
    ranked = pieces.join(stored(before, "piece-ranks"), (F.col("part") == F.col("_part")) & (F.col("length") == F.col("_length")))
    ranked = ranked.withColumn("part_rank", F.col("part_rank") + F.col("_before")).drop("_part", "_length", "_before", "part")

    def place(batches):
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["part_rank"].to_numpy()
            row = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            within = rank - row[:, 1]
            sequence, offset = row[:, 3] + within // row[:, 2], row[:, 4] + within % row[:, 2] * length
            kept = [batch[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset), batch["ids"]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return ranked.mapInArrow(
        place,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
