"""Hashes of the words in many texts at once.

Words are runs of bytes other than ASCII white space.  Texts are handled in
blocks of half a megabyte as flat arrays, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.reuse import release

BLOCK_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, "u8") | np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_POWERS = {"powers": np.ones(1, "u8")}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(count: int) -> np.ndarray:
    if len(_POWERS["powers"]) < count:
        factors = np.full(2 * count, 0x9E3779B97F4A7C15, "u8")
        factors[0] = 1
        _POWERS["powers"] = np.multiply.accumulate(factors)
    return _POWERS["powers"]


@dataclass
class WordBlock:
    """The words of some texts: their hashes and the row of each, in order."""

    rows: slice  # of the batch
    hashes: np.ndarray
    row: np.ndarray  # counted from the first of ``rows``

    def firsts(self) -> np.ndarray:
        """The first word of each row, and the end."""
        return np.searchsorted(self.row, np.arange(self.rows.stop - self.rows.start + 1))


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[WordBlock]:
    """The words of ``texts``, block by block.  ``lower`` ignores the case of
    A to Z.  A NULL text has no words."""
    release()
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        some, begins = data[offsets[at] : offsets[end]], offsets[at:end] - offsets[at]
        letter = np.flatnonzero(~_SPACE[some])
        if len(letter):
            starts_row = np.zeros(len(some) + 1, bool)
            starts_row[begins] = True
            first = np.append(True, np.diff(letter) > 1) | starts_row[letter]
            first = np.flatnonzero(first)
            lengths = np.diff(np.append(first, len(letter)))
            place = np.arange(len(letter)) - np.repeat(first, lengths)
            values = (_LOWER if lower else _BYTES)[some[letter]] * powers(int(lengths.max()) + 1)[place]
            hashes = mix(np.add.reduceat(values, first) + lengths.astype("u8"))
            row = np.searchsorted(begins, letter[first], "right") - 1
        else:
            hashes, row = np.zeros(0, "u8"), np.zeros(0, "i8")
        yield WordBlock(slice(at, end), hashes, row)
        at = end


def runs_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of each ``count`` consecutive words."""
    size = max(0, len(hashes) - count + 1)
    total = np.zeros(size, "u8")
    for k in range(count):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + size]
    return mix(total)


# -- a set of hashes of fixed size, sent to every task --------------------
FILTER_BITS = 27


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit set of the low bits of ``column``, 16 MB whatever the input.  A
    task that tests hashes against it may keep some in vain but loses none."""
    bit = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = hashes.select(F.shiftright(bit, 13).cast("int").alias("chunk"), bit.bitwiseAND(F.lit(8191)).cast("int").alias("bit"))

    def pack(table: pa.Table) -> pa.Table:
        flags = np.zeros(8192, bool)
        flags[table["bit"].to_numpy()] = True
        return pa.table({"chunk": table["chunk"][:1], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    packed = bits.distinct().groupBy("chunk").applyInArrow(pack, "chunk int, flags binary")
    found = np.zeros((1 << FILTER_BITS - 13, 1024), "u1")
    for row in packed.collect():  # at most 16,384 rows of 1 KB
        found[row["chunk"]] = np.frombuffer(row["flags"], "u1")
    return found.reshape(-1)


def in_filter(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (flags[(low >> np.uint64(3)).astype("i8")] >> (low & np.uint64(7)).astype("u1")) & 1 == 1
