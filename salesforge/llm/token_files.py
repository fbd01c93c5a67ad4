"""Token ids in compressed files that are read document by document.

A file is a row of independent zstandard frames with a seek table at its end
(the "seekable" format: any zstandard reader can also read the whole file).
Decompressed, it holds the ids of its documents as little-endian unsigned
32-bit integers, then a table of the documents and their number.  A reader
finds a document in that table and decompresses the frames that hold it; each
frame has a checksum.

Documents lie in ascending ``doc_id`` order over all files, NULL ids first and
equal ids by text.  A NULL text counts as an empty one.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.files import create_file, open_file, scratch_folder, stored
from salesforge.llm.tokens import word_encoder

FRAME_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("start", "<u8"), ("tokens", "<u8")])
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer


class SeekableWriter:
    """Compresses a stream of bytes into frames of one size."""

    def __init__(self, out, level: int = 3):
        self.out, self.frames, self.waiting = out, [], bytearray()
        self.compressor = zstandard.ZstdCompressor(level=level)

    def write(self, data: bytes) -> None:
        self.waiting += data
        while len(self.waiting) >= FRAME_BYTES:
            self._frame(bytes(self.waiting[:FRAME_BYTES]))
            del self.waiting[:FRAME_BYTES]

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self.waiting:
            self._frame(bytes(self.waiting))
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class SeekableReader:
    """Reads any range of a seekable file, decompressing only its frames."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a seekable file with checksums")
        file.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3).astype("i8")
        self.places = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 1])])
        self.size = int(self.starts[-1])
        self.opened, self.last = 0, (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            packed, size, checksum = self.frames[k].tolist()
            self.file.seek(int(self.places[k]))
            data = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {k} does not match its checksum")
            self.opened += 1
            self.last = (k, data)
        return self.last[1]

    def read(self, start: int, size: int) -> bytes:
        if not size:
            return b""
        first = int(np.searchsorted(self.starts, start, "right")) - 1
        last = int(np.searchsorted(self.starts, start + size, "left")) - 1
        begin = start - int(self.starts[first])
        return b"".join(self._frame(k) for k in range(first, last + 1))[begin : begin + size]


class TokenFile:
    """The documents of one file."""

    def __init__(self, file):
        self.reader = SeekableReader(file)
        (count,) = struct.unpack("<Q", self.reader.read(self.reader.size - 8, 8))
        size = count * DOCUMENT.itemsize
        self.documents = np.frombuffer(self.reader.read(self.reader.size - 8 - size, size), DOCUMENT)

    def ids(self, document: np.void) -> bytes:
        return self.reader.read(4 * int(document["start"]), 4 * int(document["tokens"]))


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text) with the tokenizer defined by the
    JSON text ``tokenizer``, append ``end_id`` to each, and write one file
    per task.  Returns the files in order: part, path, documents, tokens and
    tokens_before, the ids in all earlier files.

    The texts are shuffled once, by ranges of ``doc_id``."""
    folder = scratch_folder(documents.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        encoder = word_encoder(tokenizer)
        out, address = create_file(folder, ".tokens.zst")
        documents, tokens = [], 0
        with out:
            writer = SeekableWriter(out)
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    ids = part.column(0).to_pylist()
                    for doc_id, data in zip(ids, encoder.encode(part.column(1).to_pylist())):
                        writer.write(data + end)
                        count = len(data) // 4 + 1
                        documents.append((doc_id or 0, doc_id is not None, tokens, count))
                        tokens += count
            writer.write(np.array(documents, DOCUMENT).tobytes() + struct.pack("<Q", len(documents)))
            writer.finish()
        row = {"part": [TaskContext.get().partitionId()], "path": [address], "documents": [len(documents)], "tokens": [tokens]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    files = stored(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in ``files``, or only those of ``doc_ids``: doc_id,
    start (the ids of all documents before it), n_tokens and ids (binary)."""
    wanted = None if doc_ids is None else np.array(doc_ids, "i8")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    tokens = TokenFile(file)
                    found = tokens.documents
                    if wanted is not None:
                        found = found[np.isin(found["doc_id"], wanted) & (found["has_id"] == 1)]
                    rows, size = [], 0
                    for document in found:
                        doc_id, has_id, start, count = document.item()
                        rows.append((doc_id if has_id else None, before + start, count, tokens.ids(document)))
                        size += 4 * count
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    filled = files.where("documents > 0").select("path", "tokens_before")
    return filled.repartition(max(1, filled.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
