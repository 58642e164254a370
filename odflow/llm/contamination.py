"""Benchmark items inside training documents: MinHash containment search, then exact containment.

A short item is a tiny part of a long document, so their whole sets are hardly similar and MinHash
would miss them. Items are therefore partitioned by size, and for each size class a document is cut
into overlapping blocks of twice that size: an item that a document holds lies inside one block and
makes up a good part of it, whatever the document's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.llm.shingles import MULTIPLIER, mixed, word_runs
from odflow.llm.storage import written
from odflow.session import ship_package

HASHES = 48
#: So many items are looked for in one pass over the documents; more items take more passes. Their keys
#: and the filter in front of them, which every task holds, stay bounded by that.
ITEMS_AT_ONCE = 100_000
#: The filter has at least two to the power of this many places, and at least eight for each key.
SMALLEST_FILTER = 22
PLACES_PER_KEY = 8
#: Items of one or two shingles have blocks of four, so that MinHash finds them as surely as longer ones.
SMALLEST_CLASS = 1
ODD = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def compared_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(TO_SPACE).split()


def size_class(n: int) -> int:
    """The class of an item with ``n`` shingles: it holds items of up to 2 to the power of the class."""
    return max(SMALLEST_CLASS, (n - 1).bit_length())


def keys(least: np.ndarray, function: int, of_class: int) -> np.ndarray:
    """Join keys of least hash values, different for each hash function and size class."""
    return mixed(least ^ np.uint64(function * 64 + of_class + 1))


class KnownKeys:
    """A set of keys that tells quickly which of many keys it holds: a bit filter, then a search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.places = 2 ** max(SMALLEST_FILTER, (PLACES_PER_KEY * len(self.keys)).bit_length())
        bits = np.zeros(self.places, bool)
        bits[self.place(self.keys)] = True
        self.packed = np.packbits(bits)

    def place(self, key: np.ndarray) -> np.ndarray:
        return (key & np.uint64(self.places - 1)).astype(np.int64)

    def finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from keys to the positions of those in the set."""
        if not len(self.keys):
            return lambda key: np.empty(0, np.int64)
        bits = np.unpackbits(self.packed).view(bool)

        def found(key: np.ndarray) -> np.ndarray:
            maybe = np.flatnonzero(bits[self.place(key)])
            at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
            return maybe[self.keys[at] == key[maybe]]

        return found


def item_keys(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: items to their shingles, size class and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
                members = np.unique(word_runs(compared_words(text), size))
                if len(members):
                    own = size_class(len(members))
                    key = np.concatenate([keys((members * a).min(keepdims=True), i, own) for i, a in enumerate(ODD)])
                    rows.append((item, members.view(np.int64), own, key.view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            longs = pa.list_(pa.int64())
            kinds = [batch["item"].type, longs, pa.int32(), longs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["item", "members", "class", "keys"],
            )

    return run


def block_minima(values: np.ndarray, sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the blocks of many documents start: segment starts, their documents, and last segments."""
    segments = -(-sizes // step)
    owner = np.repeat(np.arange(len(sizes)), segments)
    first_segment = np.cumsum(segments) - segments
    first_value = np.cumsum(sizes) - sizes
    starts = first_value[owner] + (np.arange(len(owner)) - first_segment[owner]) * step
    last = np.append(owner[1:] != owner[:-1], True)
    return starts, owner, last


def document_keys(size: int, classes: list[int], wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: the documents with a block whose key is wanted, these keys and all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = wanted.value.finder()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                runs = [word_runs(compared_words(x.as_py()), size) for x in batch["text"]]
                sizes = np.array([len(r) for r in runs])
                values = np.concatenate(runs)
                found: dict[int, list[int]] = {}
                if len(values):
                    full = np.flatnonzero(sizes)
                    blocks = [(c, *block_minima(values, sizes[full], 2**c)) for c in classes]
                    for i, a in enumerate(ODD):
                        hashed = values * a
                        for c, starts, owner, last in blocks:
                            least = np.minimum.reduceat(hashed, starts)
                            least = np.where(last, least, np.minimum(least, np.append(least[1:], least[:1])))
                            key = keys(least, i, c)
                            for hit in find(key):
                                found.setdefault(int(full[owner[hit]]), []).append(int(key[hit].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].take(pa.array(list(found), pa.int64())),
                        batch["id"].take(pa.array(list(found), pa.int64())),
                        pa.array([sorted(set(k)) for k in found.values()], pa.list_(pa.int64())),
                        pa.array([np.unique(runs[d]).view(np.int64) for d in found], pa.list_(pa.int64())),
                    ],
                    ["row", "id", "keys", "members"],
                )

    return run


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Find the documents that hold ``percent`` or more of an item's distinct word shingles.

    Words are compared in lower case and without ASCII punctuation. Only documents with a block that
    has a key of some item are kept and joined with the items in Spark. The documents are read once for
    every ``ITEMS_AT_ONCE`` items, so that the keys held by a task stay bounded. Returns one row per document and item: both ids,
    ``shared`` and ``item_shingles``. Items with fewer than ``shingle_words`` words, null texts and
    empty tables match nothing. Repeated rows make one result row; null ids stay null. Other columns
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    longs = T.ArrayType(T.LongType())
    source = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    item_schema = T.StructType(
        [
            T.StructField("item", source.schema["item"].dataType),
            T.StructField("members", longs),
            T.StructField("class", T.IntegerType()),
            T.StructField("keys", longs),
        ]
    )
    distinct_items = source.mapInArrow(item_keys(shingle_words), item_schema).dropDuplicates(["item", "members"])
    known = written(distinct_items.withColumn("number", F.monotonically_increasing_id()), "items")
    classes = sorted(r[0] for r in known.select("class").distinct().collect())
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    hit_schema = T.StructType(
        [
            T.StructField("row", T.LongType()),
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("keys", longs),
            T.StructField("members", longs),
        ]
    )
    passes = max(1, -(-known.count() // ITEMS_AT_ONCE))
    found = []
    for part in range(passes):
        of_part = known.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == part)
        keys_of_part = of_part.select(F.explode("keys").alias("key")).toPandas()["key"].to_numpy(np.int64)
        wanted = spark.sparkContext.broadcast(KnownKeys(keys_of_part.view(np.uint64)))
        found.append(written(texts.mapInArrow(document_keys(shingle_words, classes, wanted), hit_schema), "hits"))
    hits = reduce(DataFrame.union, found)
    candidates = (
        hits.select("row", F.explode("keys").alias("key"))
        .join(known.select("number", F.explode("keys").alias("key")), "key")
        .select("row", "number")
        .distinct()
    )
    return (
        candidates.join(hits.select("row", "id", "members"), "row")
        .join(known.select("number", "item", F.col("members").alias("of_item")), "number")
        .select("id", "item", F.size(F.array_intersect("of_item", "members")).alias("shared"), F.size("of_item").alias("item_shingles"))
        .where(100 * F.col("shared") >= percent * F.col("item_shingles"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "shared", "item_shingles")
        .distinct()
    )
