"""Exact nearest vectors by inner product, with a pivot table.

The distances of every vector to a few pivots are computed once.  Vectors near
the same pivot form cells, which know their least and greatest distance to each
pivot.  By the triangle inequality this gives a lower bound of the distance
between a query and any vector of a cell, and so an upper bound of their inner
product.  A query skips the cells whose bound doesn't reach its k-th best score,
so the result is exact.  The others are compared with many queries at once.

Vectors are integers: floor(scale * x) of each component.  Rows whose vector is
NULL, empty or holds a NULL or non-finite component take no part, nor do rows
without an id.  Only vectors of equal length are compared.  Rows that share an
id are all candidates (for other ids); as a query, their greatest vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.files import scratch_folder

PIVOTS = 32
CANDIDATE_ROWS = 50_000  # compared at a time
QUERY_ROWS = 1_000  # read at a time
CELL_ROWS = 512
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and the integer vector of each usable row."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return usable.select(F.col("vec_id").cast("long"), numbers.alias("vector"))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart: each is the one farthest
    from those chosen before."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(np.argmax(nearest)))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class PivotTable:
    """A block of candidates in cells, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        far = distances(vectors, pivots)
        nearest = far.argmin(1)
        order = np.lexsort((ids, far.min(1), nearest))
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        place = np.arange(len(ids)) - np.searchsorted(nearest[order], nearest[order])
        starts = np.flatnonzero(place % CELL_ROWS == 0)
        self.cells = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(ids)])]
        self.low, self.high = np.minimum.reduceat(far[order], starts), np.maximum.reduceat(far[order], starts)
        self.squares = np.maximum.reduceat((self.vectors**2).sum(1), starts)
        self.evaluated = 0

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that each query can score in each cell."""
        to_pivots = distances(queries, self.pivots)[:, None]
        apart = np.maximum(np.maximum(self.low - to_pivots, to_pivots - self.high).max(2), 0)
        squares = self.squares + (queries**2).sum(1)[:, None]
        return (squares - apart**2) / 2 + 1e-6 * squares + 1e-3  # rounding must not lose a candidate

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores of each query and their ids, a row for each
        query; ties go to the smaller id.  Places left over score -inf."""
        query_ids, queries = np.atleast_1d(query_ids), np.atleast_2d(queries)
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo("i8").max)

        def visit(cell: int, rows: np.ndarray) -> None:
            some = self.ids[self.cells[cell]]
            found = queries[rows] @ self.vectors[self.cells[cell]].T
            self.evaluated += found.size
            last, last_id = scores[rows, -1:], ids[rows, -1:]
            better = (found > last) | (found == last) & (some < last_id)
            row, column = np.nonzero(better & (some != query_ids[rows, None]))
            changed, row = np.unique(row, return_inverse=True)
            owner = np.append(np.repeat(np.arange(len(changed)), k), row)
            score = np.append(scores[rows[changed]], found[changed[row], column])
            vec_id = np.append(ids[rows[changed]], some[column])
            order = np.lexsort((vec_id, -score, owner))
            first = np.searchsorted(owner[order], np.arange(len(changed)))
            best = order[first[:, None] + np.arange(k)]
            scores[rows[changed]], ids[rows[changed]] = score[best], vec_id[best]

        most = self.bounds(queries)
        likeliest = most.argmax(1)
        for cell in np.unique(likeliest):
            visit(cell, np.flatnonzero(likeliest == cell))
        for cell in range(len(self.cells)):
            rows = np.flatnonzero((most[:, cell] >= scores[:, -1]) & (likeliest != cell))
            if len(rows):
                visit(cell, rows)
        return scores, ids


def top_k(vectors: DataFrame, query_filter: str, k: int, scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``query_filter``
    selects, the ``k`` other rows with the highest inner product: query_id,
    rank (from 1), vec_id, score.

    The queries are written to the shared folder; every task compares its
    candidates with them block by block.  The pivots come from a sample of
    2000 rows, which affects the speed only."""
    numbers = integer_vectors(vectors, scale)
    folder = scratch_folder(vectors.sparkSession, "query-vectors")
    queries = numbers.where(query_filter).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    queries.write.parquet(folder)
    sample: dict[int, list] = {}
    for row in numbers.orderBy(F.xxhash64("vec_id")).limit(2000).collect():
        sample.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = {size: choose_pivots(np.array(rows, float)) for size, rows in sample.items()}

    def blocks(column: pa.Array, ids: pa.Array):
        """Vectors of each length as a matrix, with their ids."""
        lengths, ids = column.value_lengths().to_numpy(), ids.to_numpy()
        values, ends = column.flatten().to_numpy().astype(float), np.cumsum(lengths)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            yield int(size), ids[rows], values[(ends[rows] - size)[:, None] + np.arange(size)]

    def search(batches):
        system, path = fs.FileSystem.from_uri(folder)
        waiting, count = [], 0
        for batch in _with_end(batches):
            if batch is not None:
                waiting.append(batch)
                count += batch.num_rows
            if waiting and (batch is None or count >= CANDIDATE_ROWS):
                table = pa.Table.from_batches(waiting).combine_chunks()
                waiting, count = [], 0
                tables = {
                    size: PivotTable(ids, rows, pivots.get(size, rows[:1]))
                    for size, ids, rows in blocks(table["vector"].combine_chunks(), table["vec_id"].combine_chunks())
                }
                for some in ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=QUERY_ROWS):
                    for size, ids, rows in blocks(some["vector"], some["vec_id"]):
                        if size in tables:
                            scores, found = tables[size].search(ids, rows, k)
                            real = scores > -np.inf
                            columns = [np.repeat(ids, real.sum(1)), found[real], scores[real].astype("i8")]
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = numbers.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_end(batches):
    yield from batches
    yield None
