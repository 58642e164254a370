"""Exact search for the largest inner products with a bit-sliced index.

The index keeps each attribute as a few slices: bitmaps over the rows, one per binary digit of the
quantised value. A query adds the slices of all attributes, weighted by its own components, with
bitmap arithmetic, which scores 64 rows at a time. The top rows are then selected from the most
significant slice of the sums downward. Quantising moves a score by no more than a known amount, so
the rows within that amount of the last place are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.llm.cells import answered, in_cells
from odflow.session import ship_package

SLICES = 7
#: Rows of an index block, and queries that are added up at once: their bitmaps fit into a processor's cache.
BLOCK_ROWS, QUERIES_AT_ONCE = 16_384, 16
#: Most vectors that a task holds.
CELL_ROWS = 262_144
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of numbers kept as slices along the first axis, least significant first."""
    out = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = out[-1]
    carry[...] = 0
    either, both = np.empty_like(carry), np.empty_like(carry)
    for x, y, total in zip(a, b, out, strict=False):
        np.bitwise_xor(x, y, out=either)
        np.bitwise_and(x, y, out=both)
        np.bitwise_xor(either, carry, out=total)
        carry &= either
        carry |= both
    return out


def add_all(numbers: np.ndarray) -> np.ndarray:
    """The sums over the last but one axis, in pairs, then pairs of pairs."""
    while (n := numbers.shape[-2]) > 1:
        if n % 2:
            numbers = np.concatenate([numbers, np.zeros_like(numbers[..., :1, :])], axis=-2)
        numbers = add(numbers[..., ::2, :], numbers[..., 1::2, :])
    return numbers[..., 0, :]


def signed_digits(values: np.ndarray) -> np.ndarray:
    """Binary digits -1, 0 and 1 of integers with as few others than 0 as possible, lowest first."""
    size = np.abs(values)
    plus, minus = (3 * size) & ~size, size & ~(3 * size)
    places = np.arange(1, int(size.max(initial=0)).bit_length() + 2).reshape(-1, *[1] * values.ndim)
    return (((plus >> places) & 1) - ((minus >> places) & 1)) * np.sign(values)


class Block:
    """The bit-sliced index of some vectors, with the vectors themselves for exact scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low = vectors.min(axis=0)
        above = vectors - low
        self.shift = max(0, int(above.max()).bit_length() - SLICES)
        coarse = (above >> self.shift).astype(np.uint8)
        missing = above - (coarse.astype(np.int64) << self.shift) - ((1 << self.shift) - 1) / 2
        self.reach = float(np.sqrt((missing**2).sum(axis=1).max()))
        words = -(-len(ids) // 64)
        # One more attribute that is 0 everywhere stands in where a query has fewer terms than others.
        columns = np.zeros((vectors.shape[1] + 1, words * 64), np.uint8)
        columns[:-1, : len(ids)] = coarse.T
        bits = [np.packbits((columns >> i) & 1, axis=1, bitorder="little").view(np.uint64) for i in range(SLICES)]
        self.slices = np.stack(bits)
        self.present = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)

    def sums(self, queries: np.ndarray) -> np.ndarray:
        """Slices of every row's quantised score for each query, moved up by a constant of the query."""
        total = None
        for digits in signed_digits(queries)[::-1]:
            used = digits != 0
            order = np.argsort(~used, axis=1, kind="stable")[:, : max(1, used.sum(axis=1).max())]
            sign = np.take_along_axis(digits, order, axis=1)
            attribute = np.where(sign == 0, queries.shape[1], order)
            # The complement of a slice takes the attribute's value away from a constant.
            terms = self.slices[:, attribute] ^ np.where(sign < 0, ONES, np.uint64(0))[None, :, :, None]
            here = add_all(terms)
            if total is not None:
                twice = np.concatenate([np.zeros_like(total[:1]), total])
                width = max(len(twice), len(here))
                here = add(*(np.concatenate([x, np.zeros((width - len(x), *x.shape[1:]), np.uint64)]) for x in (twice, here)))
            top = len(here)
            while top > 1 and not here[top - 1].any():
                top -= 1
            total = here[:top]
        return total

    def candidates(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Bitmaps of the rows that can be among the best ``k``; ``own`` marks rows that don't count."""
        sums = self.sums(queries)
        open_rows = self.present & ~own
        above = np.zeros(len(queries), np.int64)
        last = np.zeros(len(queries), np.int64)
        for place in range(len(sums) - 1, -1, -1):
            upper = open_rows & sums[place]
            there = above + np.bitwise_count(upper).sum(axis=1, dtype=np.int64)
            enough = there >= k
            open_rows = np.where(enough[:, None], upper, open_rows & ~sums[place])
            above = np.where(enough, above, there)
            last |= np.where(enough, 1 << place, 0)
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        least = np.maximum(0, np.floor(last - 2 * length * self.reach / 2.0**self.shift).astype(np.int64) - 1)
        equal, greater = self.present & ~own, np.zeros_like(own)
        for place in range(len(sums) - 1, -1, -1):
            one = np.where((least >> place) & 1, ONES, np.uint64(0))[:, None]
            greater |= equal & sums[place] & ~one
            equal &= ~(sums[place] ^ one)
        return greater | equal

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and exact scores of each query's best rows."""
        own = np.zeros((len(ids), len(self.present) * 64), np.uint8)
        own[:, : len(self.ids)] = self.ids[None, :] == ids[:, None]
        rows = self.candidates(queries, np.packbits(own, axis=1, bitorder="little").view(np.uint64), k)
        found = []
        for query, bits in zip(queries, rows, strict=True):
            at = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
            scores = self.vectors[at] @ query
            top = np.lexsort((self.ids[at], -scores))[:k]
            found.append((self.ids[at][top], scores[top]))
        return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def hold(rows: pa.Table) -> list[Block]:
    ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
    return [Block(ids[i : i + BLOCK_ROWS], vectors[i : i + BLOCK_ROWS]) for i in range(0, len(ids), BLOCK_ROWS)]


def best_of(k: int):
    """Answer queries from a cell's blocks: ``k`` rows per query at most."""

    def answer(blocks: list[Block], rows: pa.Table) -> pa.RecordBatch:
        ids, queries = rows["id"].to_numpy(), matrix(rows["vector"])
        owners, found_ids, found_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(ids), QUERIES_AT_ONCE):
            some = slice(at, at + QUERIES_AT_ONCE)
            in_blocks = [block.best(ids[some], queries[some], k) for block in blocks]
            for number, parts in enumerate(zip(*in_blocks, strict=True), at):
                near, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
                top = np.lexsort((near, -scores))[:k]
                owners.append(np.full(len(top), number))
                found_ids.append(near[top])
                found_scores.append(scores[top])
        owner = pa.array(np.concatenate(owners))
        return pa.RecordBatch.from_arrays(
            [
                rows["id"].combine_chunks().take(owner),
                rows["version"].combine_chunks().take(owner),
                pa.array(np.concatenate(found_ids)),
                pa.array(np.concatenate(found_scores)),
            ],
            ["query_id", "version", "id", "score"],
        )

    return answer


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that scores can be worked out for."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        .where("id IS NOT NULL AND size(vector) > 0")
        .where(~F.exists("vector", lambda x: x.isNull()) & (squares < 2.0**62))
        .withColumn("dims", F.size("vector"))
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query, exactly.

    Both tables hold integer ids and vectors of integers. Every query meets every vector of its length,
    in cells: a task holds some vectors and takes the queries batch by batch. Returns ``query_id``,
    ``rank`` from 1, the vector's id and ``score``; equal scores go to the smaller id. Vectors with the
    query's own id don't count. Null ids, and vectors that are null, empty, hold a null or are so long
    that a score could pass 64 bits, take no part. A repeated row of ``vectors`` is one more
    candidate, a repeated query counts once, and different queries with one id get a ranking each.
    """
    ship_package(vectors.sparkSession)
    held, asking = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    size, asked = vectors.count(), queries.count()
    # As many cells along either side as keep the rows sent to tasks low.
    across = max(1, math.ceil(math.sqrt(size / 1_000)), math.ceil(size / CELL_ROWS))
    down = max(1, math.ceil(math.sqrt(asked / 20_000)))
    by = ["dims", "across", "down"]

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = held.select(
        "*", F.pmod(F.monotonically_increasing_id(), F.lit(across)).cast("int").alias("across"), F.lit(0).cast("long").alias("version")
    ).select("*", every(down).alias("down"))
    sent = (
        asking.withColumn("version", F.xxhash64("vector"))
        .dropDuplicates(["id", "version"])
        .withColumn("down", F.pmod("version", F.lit(down)).cast("int"))
        .select("*", every(across).alias("across"))
    )
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "version", "id", "score")])
    found = in_cells(placed, sent, by).mapInArrow(answered(by, hold, best_of(k)), schema)
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
