"""What each text filter removes, alone and after others, in every order.

Five filters reject documents: A, under 50 words; B, under 65 % distinct words;
C, over 5 % capitals (A-Z); D, a symbol of ``#$%&*|``; E, the text of a document
with a smaller id.  Words are runs of bytes other than ASCII white space.

What a filter removes depends on those before it.  A document is a row of a mask
matrix (the filters that it fails), an order a row of a position matrix (the
inverse permutation: where each filter comes).  The smallest position among the
failed filters is the step that removes the document.  There are only 32 masks,
so documents are first counted by mask, and the steps of all orders follow from
those counts; nothing else grows with the corpus.

A NULL text counts as an empty one, a NULL source as an empty name.  A NULL
doc_id is larger than any other.  Rows that repeat an id are documents of their
own, of which those with the smallest id of a text all pass E.  Several labels
of a document count once, 1 before 0.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.files import stored
from salesforge.llm.words import word_blocks

FILTERS = "ABCDE"
ORDERS = list(permutations(range(len(FILTERS))))
MASKS = np.arange(1 << len(FILTERS))[:, None] >> np.arange(len(FILTERS)) & 1  # mask, filter
POSITIONS = np.argsort(ORDERS, axis=1)  # order, filter: the inverse permutations
COUNTED = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_CAPITAL, _SYMBOL, _LATER = (np.zeros(256, bool) for _ in range(3))
_CAPITAL[65:91] = True
_SYMBOL[list(b"#$%&*|")] = True
_LATER[0x80:0xC0] = True  # bytes after a character's first


def removal_steps() -> np.ndarray:
    """The step (from 0) at which each order removes each mask's documents; the
    number of filters where none does.  This is the product of the mask matrix
    and the positions, with minimum for sum and plus for times."""
    cost = np.where(MASKS == 1, 0, len(FILTERS))
    return np.minimum((cost[:, None, :] + POSITIONS[None]).min(2), len(FILTERS))


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]

    def counted(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), offsets - offsets[0]))

    words, distinct = np.zeros(len(texts), "i8"), np.zeros(len(texts), "i8")
    for block in word_blocks(texts):
        firsts = block.firsts()
        words[block.rows] = np.diff(firsts)
        distinct[block.rows] = [len(np.unique(block.hashes[a:b])) for a, b in zip(firsts.tolist(), firsts[1:].tolist())]
    characters = np.diff(offsets) - counted(_LATER)
    fails = [words < 50, 100 * distinct < 65 * words, 100 * counted(_CAPITAL) > 5 * characters, counted(_SYMBOL) > 0]
    return sum(f.astype("i4") << k for k, f in enumerate(fails))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source of ``documents`` (doc_id, text, source), order of the
    filters and step: part, filter_order, step (from 1), and the documents kept
    after the step, removed by it, redundant (failing its filter but removed
    earlier), unique_fails (failing its filter only), good_lost and toxic_lost
    (removed, with that label in ``labels``), and shapley (removed by its filter
    in all orders together)."""

    def measure(batches):
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                digests = [hashlib.sha256(text.encode()).digest() for text in some.column(1).to_pylist()]
                columns = [some.column(0), pa.array(failed_filters(some.column(1))), pa.array(digests, pa.binary()), some.column(2)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mask", "digest", "part"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    measured = stored(texts.mapInArrow(measure, "doc_id long, mask int, digest binary, part string"), "failed-filters")
    id_ = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id")
    firsts = measured.groupBy("digest").agg(F.min(id_).alias("first")).select(F.col("digest").alias("text_digest"), F.col("first.doc_id").alias("first_id"))
    # Joined by text and id, so the copies of a frequent text are spread over all tasks.
    compared = measured.join(firsts, (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = compared.join(known, F.col("doc_id") == F.col("labelled"), "left").select(
        "part",
        (F.col("mask") + F.when(F.col("text_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)).alias("mask"),
        *[F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")],
    )
    counts = marked.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return counts.groupBy("part").applyInArrow(
        steps_of_orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTED)
    )


def steps_of_orders(counts: pa.Table) -> pa.Table:
    """The rows of one part from its documents by mask."""
    mask, steps, size = counts["mask"].to_numpy(), removal_steps(), len(FILTERS)
    weights = np.zeros((3, len(MASKS)), "i8")
    weights[:, mask] = [counts[c].to_numpy() for c in ("documents", "good", "toxic")]
    lost = np.zeros((3, len(ORDERS), size + 1), "i8")
    for weight, into in zip(weights, lost):
        np.add.at(into, (np.arange(len(ORDERS))[None], steps), weight[:, None])
    removed, good_lost, toxic_lost = lost[:, :, :size]
    documents, order = weights[0], np.array(ORDERS)
    failing, alone = documents @ MASKS, documents[1 << np.arange(size)]
    by_filter = np.take_along_axis(removed, POSITIONS, 1).sum(0)
    columns = [
        documents.sum() - removed.cumsum(1), removed, failing[order] - removed, alone[order], good_lost, toxic_lost, by_filter[order]
    ]
    rows = len(ORDERS) * size
    return pa.table(
        {
            "part": pa.array([counts["part"][0].as_py()] * rows, pa.string()),
            "filter_order": np.repeat(["".join(FILTERS[f] for f in o) for o in ORDERS], size),
            "step": pa.array(np.tile(np.arange(1, size + 1), len(ORDERS)), pa.int32()),
            **{name: pa.array(values.reshape(-1)) for name, values in zip(COUNTED, columns)},
        }
    )
