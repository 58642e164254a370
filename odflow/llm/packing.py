"""Packing of token sequences by minimum bin slack.

Each task packs the documents of its partition, a window of tokens at a time. Stretches of full
length fill sequences alone. For the remaining lengths a subset-sum over bit sets finds the choice
that fills the next sequence best; where even that leaves a gap, one more piece is cut to fit.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from odflow.llm.encoding import encoder, share_tokenizer
from odflow.session import ship_package

ID_BYTES = 4
#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 2_000_000
#: Sequence numbers that each partition has to itself, as a power of two.
PARTITION_BITS = 33


def best_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length together come closest to ``room`` without exceeding it.

    ``lengths`` are the distinct lengths, ascending. Bit ``s`` of ``reached`` says that some choice
    adds up to ``s``. Copies of a length are offered in groups of 1, 2, 4 and so on.
    """
    reached, within, steps = 1, (2 << room) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        left, group = min(counts[length], room // length), 1
        while left and not reached >> room:
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= (reached << group * length) & within
            left, group = left - group, group * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + group
            total -= group * length
    return chosen


class Packer:
    """Gathers documents and hands out full sequences of their pieces."""

    def __init__(self, capacity: int, sequence: int):
        self.capacity = capacity
        self.sequence = sequence
        self.tokens = 0
        self.new: list[tuple[object, bytes]] = []
        self.lengths: list[int] = []
        self.waiting: dict[int, list[tuple[tuple[object, bytes], int]]] = {}

    def gather(self, document: object, ids: bytes) -> None:
        self.new.append((document, ids))
        self.tokens += len(ids) // ID_BYTES

    def add(self, document: tuple[object, bytes], start: int, length: int) -> None:
        """Let a piece shorter than a sequence wait."""
        if length not in self.waiting:
            insort(self.lengths, length)
            self.waiting[length] = []
        self.waiting[length].append((document, start))

    def take(self, length: int) -> tuple[tuple[object, bytes], int, int]:
        document, start = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            self.lengths.remove(length)
        return document, start, length

    def choose(self, size: int) -> list[tuple[tuple[object, bytes], int, int]]:
        """Take pieces of exactly ``size`` tokens together; at least as many must wait."""
        chosen = [self.take(self.lengths[-1])] if self.lengths[-1] <= size else []
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        for length, count in best_fill(self.lengths, counts, size - sum(p[2] for p in chosen)).items():
            chosen += [self.take(length) for _ in range(count)]
        if gap := size - sum(p[2] for p in chosen):
            # Nothing left fits, so every waiting piece is longer than the gap.
            document, start, length = self.take(self.lengths[-1])
            chosen.append((document, start, gap))
            self.add(document, start + gap, length - gap)
        return chosen

    def sequences(self, last: bool) -> Iterator[tuple]:
        """The packed pieces. Under one sequence of tokens waits for more, unless this is the last call."""
        for document in self.new:
            n = len(document[1]) // ID_BYTES
            whole = n - n % self.capacity
            for start in range(0, whole, self.capacity):
                yield from self.laid_out([(document, start, self.capacity)])
            if whole < n:
                self.add(document, whole, n - whole)
        self.new = []
        while self.tokens >= self.capacity:
            yield from self.laid_out(self.choose(self.capacity))
        while last and self.tokens:
            yield from self.laid_out(self.choose(1 << self.tokens.bit_length() - 1))

    def laid_out(self, chosen: list[tuple[tuple[object, bytes], int, int]]) -> Iterator[tuple]:
        """One sequence's rows."""
        offset = 0
        for (document, ids), start, length in chosen:
            own = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield document, start, length, len(ids) // ID_BYTES, self.sequence, offset, own
            offset += length
        self.sequence += 1
        self.tokens -= offset


def pack(
    capacity: int, end_id: int, definition: Broadcast[str], schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents to packed pieces."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(definition.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << PARTITION_BITS)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                for document, ids in zip(part["id"].to_pylist(), tokens_of.encode(part["text"].to_pylist()), strict=True):
                    packer.gather(document, ids + end)
                if packer.tokens >= WINDOW_TOKENS:
                    yield batch_of(list(packer.sequences(last=False)))
        yield batch_of(list(packer.sequences(last=True)))

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Pack all documents' tokens into sequences of ``capacity`` tokens, without padding.

    Every document is its ids from the tokenizer and ``end_id``. Only the last tokens of a partition
    do not fill a whole sequence: they go to sequences whose lengths are powers of two. Returns one
    row per piece of a document: the id, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned
    32-bit). Null and empty texts are one end id. Each row is a document of its own, repeated rows
    and null ids too; an empty table gives no pieces. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            *(T.StructField(x, T.LongType()) for x in longs),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)
    packed = texts.mapInArrow(pack(capacity, end_id, tokenizer, to_arrow_schema(schema)), schema)
    return packed.withColumnRenamed("id", id_col)
