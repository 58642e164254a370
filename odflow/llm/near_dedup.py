"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

Each document's shingles are thrown into the sketch's coordinates in rounds. A round hashes every
shingle to one coordinate and a value; a coordinate keeps the least value of the first round that
reached it. If random rounds leave one empty, later rounds aim at it directly, so all coordinates
fill, and two sketches agree in each with a probability equal to the similarity of the sets, about as
concentrated as with independent hash functions but with one hash a shingle in long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from odflow.llm.components import connected_components
from odflow.llm.shingles import mixed, plain_words, shingle_set
from odflow.llm.storage import written
from odflow.session import ship_package

COORDINATES = 128
BANDS = 32
COORDINATE_BITS, ROUND_BITS = 7, 8
#: Shingles in a block of documents that are compared in one task.
BLOCK_SHINGLES = 1_000_000
SEEDS = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) << np.uint64(32))


def fast_sketch(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of at least one shingle: per coordinate, the round and least value there."""
    values_from = np.uint64(COORDINATE_BITS + ROUND_BITS)
    round_from = np.uint64(64 - COORDINATE_BITS - ROUND_BITS)
    coordinate_from = np.uint64(64 - COORDINATE_BITS)
    slots = np.arange(COORDINATES, dtype=np.uint64) << coordinate_from
    sketch = np.full(COORDINATES, np.iinfo(np.uint64).max)
    filled = np.zeros(COORDINATES, bool)
    at_once = max(1, 2 * COORDINATES // len(shingles))  # small sets take several rounds in one step
    for start in range(0, 2 * COORDINATES, at_once):
        rounds = np.arange(start, min(start + at_once, 2 * COORDINATES), dtype=np.uint64)[:, None]
        h = mixed(shingles[None, :] ^ SEEDS[rounds.astype(np.int64)])
        random_slot = (h >> coordinate_from) << coordinate_from
        aimed_slot = (rounds % np.uint64(COORDINATES)) << coordinate_from
        slot = np.where(rounds < COORDINATES, random_slot, aimed_slot)
        value = ((h << np.uint64(COORDINATE_BITS)) >> values_from) | (rounds << round_from) | slot
        value = np.sort(value, axis=None)
        first = np.minimum(np.searchsorted(value, slots), len(value) - 1)
        found = (value[first] >> coordinate_from) << coordinate_from == slots
        sketch = np.where(found & ~filled, value[first], sketch)
        filled |= found
        if filled.all():
            break
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band of coordinates; equal keys make two documents candidates."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketch.reshape(BANDS, -1).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents to the number of shingles, a digest of the set and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(plain_words(x.as_py()), size) for x in batch["text"]]
            keys = [band_keys(fast_sketch(s)) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "shingles", "digest", "bands"],
            )

    return run


def shingle_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents to their full sets of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(plain_words(x.as_py()), size).view(np.int64) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "members"])

    return run


def sets_of(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents with the given ids."""
    schema = T.StructType([texts.schema["id"], T.StructField("members", T.ArrayType(T.LongType()))])
    wanted = texts.join(ids.distinct(), "id", "left_semi")
    return written(wanted.mapInArrow(shingle_sets(size), schema), "shingle-sets")


def verified_links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), size)
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("members").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(of_b, "b")
        .join(of_a, "a")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def links_between_groups(texts: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """The links still missing between groups that meet in a bucket.

    ``placed`` has each document's buckets and its group so far, ``component``. The buckets where
    groups meet are gathered by their smallest group, so that copies which meet in many buckets are
    compared once. What is gathered is cut into blocks of bounded size, and every two blocks meet in
    one task.
    """
    meeting = placed.groupBy("bucket").agg(F.min("component").alias("around"), F.max("component").alias("last"))
    gathered = written(
        placed.join(meeting.where("around != last"), "bucket").select("around", "id", "component", "shingles").distinct(),
        "meeting-groups",
    )
    blocks = gathered.groupBy("around").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    dealt = (
        gathered.join(blocks, "around")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("around", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "component")
    )
    schema = T.StructType([T.StructField(x, texts.schema["id"].dataType) for x in "ab"])
    return (
        dealt.join(sets_of(texts, gathered.select("id"), size), "id")
        .groupBy("around", "one", "two")
        .applyInArrow(links_in_block(percent), schema)
    )


def links_in_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Task function: documents with their groups and full sets to links between different groups.

    One link is returned from a document to each group that it belongs with. Members of the largest
    group are only compared with others, not among themselves.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].combine_chunks()
        group = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        sets = table["members"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        _, shingle, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        by_shingle = np.repeat(np.arange(len(ids)), sizes)[np.argsort(shingle, kind="stable")]
        ends = np.cumsum(holders)
        own = np.split(shingle, np.cumsum(sizes)[:-1])
        links: list[tuple[int, int]] = []
        for a in np.flatnonzero(group != np.bincount(group).argmax()):
            shared = [by_shingle[ends[s] - holders[s] : ends[s]] for s in own[a]]
            common = np.bincount(np.concatenate(shared), minlength=len(ids))
            linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[a] - common)) & (group != group[a]))
            links += [(int(a), int(linked[k])) for k in np.unique(group[linked], return_index=True)[1]]
        return pa.table({name: ids.take(pa.array([x[k] for x in links], pa.int64())) for k, name in enumerate("ab")})

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Documents with equal sets form a class, and only the class's smallest id goes on. Each class is
    compared with the smallest id that it shares most buckets with, which connects most copies; then,
    where a bucket still holds unconnected groups, the members of different groups are compared with
    each other. So large groups of copies make no pairs among themselves, and no link between groups
    is lost. Links are confirmed on the full sets.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that can
    be reached by links) and ``kept`` (whether that is the row itself). Texts without words and null
    texts have no shingles and no links. Each row is grouped by its own text, also if rows share an id.
    A row with a null id can't be named by others: it is kept, with a null component. Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("shingles", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    rows = written(texts.mapInArrow(sketches(shingle_words), schema), "sketches")
    usable = rows.where("shingles > 0 and id is not null")
    classes = written(
        usable.groupBy("digest").agg(F.min("id").alias("id"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    placed = classes.select("id", "shingles", F.explode("bands").alias("bucket"))

    pivots = (
        placed.groupBy("bucket")
        .agg(F.min(F.struct("id", "shingles")).alias("pivot"), F.max("id").alias("last"))
        .where("pivot.id != last")
    )
    stars = written(
        placed.join(pivots, "bucket")
        .where(F.col("id") != F.col("pivot.id"))
        .where(similar_sizes("shingles", "pivot.shingles", percent))
        .groupBy(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
        .count()
        .groupBy("b")
        .agg(F.max_by("a", "count").alias("a")),
        "candidates",
    )
    groups = connected_components(verified_links(texts, stars, shingle_words, percent))

    grouped = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = links_between_groups(texts, grouped, shingle_words, percent)
    # The groups found so far join the new links as links from each member to its group's first id.
    components = connected_components(more.union(groups.select("component", "id")))

    found = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    out = rows.join(found, "digest", "left").withColumn(
        "component_id", F.when(F.col("shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    )
    return out.select(
        F.col("id").alias(id_col),
        F.col("shingles").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def similar_sizes(a: str, b: str, percent: int):
    """Sets can only be similar enough if the smaller has that share of the larger one's size."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)
