"""Binary files of token ids, packed at a fixed width.

A file holds blocks of ids, each id in the least number of bits that fits the vocabulary, and after
them an Arrow table with one row per document (its id and the position after its last token). The
last 32 bytes say where things are: the magic word, bits per id, ids per block, the number of ids and
the table's place. A block takes ``block_ids * bits / 8`` bytes, so any token is found by arithmetic
and a stretch of tokens is unpacked at once.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.llm.encoding import encoder, share_tokenizer
from odflow.llm.storage import written
from odflow.session import ship_package
from odflow.sources.geo import arrow_filesystem

MAGIC = b"FIXIDS1\n"
FOOTER = struct.Struct("<8sIIQQ")
#: Ids per block; a multiple of 8, so that blocks end at whole bytes.
BLOCK_IDS = 1 << 16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, the highest bit first, filled up to a whole byte."""
    planes = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(planes[:, 32 - bits :]).tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    planes = np.zeros((count, 32), np.uint8)
    planes[:, 32 - bits :] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(planes, axis=1).view(">u4").ravel().astype("<u4")


class TokenFile:
    """Reads one file of packed ids, whole or in part."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        magic, self.bits, self.block_ids, self.n_ids, table_at = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.documents = pa.ipc.open_stream(file.read_at(size - FOOTER.size - table_at, table_at)).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only the blocks that hold them are read."""
        first = start // self.block_ids * self.block_ids
        end = min(self.n_ids, -(-stop // self.block_ids) * self.block_ids)
        packed = self.file.read_at(-(-(end - first) * self.bits // 8), first * self.bits // 8)
        return unpack_ids(packed, self.bits, end - first)[start - first : stop - first]


def write_file(out: pa.NativeFile, batches: Iterator[tuple[pa.Array, list[bytes]]], bits: int) -> tuple[int, int]:
    """Write documents, given as ids of documents and of tokens; return both numbers."""
    names, ends, n_ids, rest = [], [], 0, np.empty(0, np.uint32)
    for documents, texts in batches:
        lengths = np.array([len(t) // 4 for t in texts])
        names.append(documents)
        ends.append(n_ids + np.cumsum(lengths))
        n_ids += int(lengths.sum())
        rest = np.concatenate([rest, np.frombuffer(b"".join(texts), "<u4")])
        full = len(rest) - len(rest) % BLOCK_IDS
        out.write(pack_ids(rest[:full], bits))
        rest = rest[full:]
    out.write(pack_ids(rest, bits))
    table_at = out.tell()
    if names:
        table = pa.table({"id": pa.chunked_array(names), "end": pa.array(np.concatenate(ends), pa.int64())})
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
    out.write(FOOTER.pack(MAGIC, bits, BLOCK_IDS, n_ids, table_at))
    return sum(map(len, names)), n_ids


def write_partition(
    folder: str, end_id: int, definition: Broadcast[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: one partition's documents to one file, reported as a row.

    Each attempt at a task writes a file of its own name, and only those of successful attempts are
    reported, so a lost executor leaves no part-written file among them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(definition.value)
        bits = (max(tokens_of.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length()
        end = end_id.to_bytes(4, "little")
        parts = (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500))
        encoded = ((p["id"], [ids + end for ids in tokens_of.encode(p["text"].to_pylist())]) for p in parts)
        number = TaskContext.get().partitionId()
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex[:8]}.ids"
        fs, inner = arrow_filesystem(path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        with fs.open_output_stream(inner) as out:
            documents, tokens = write_file(out, encoded, bits)
        row = {"file": [number], "path": [path], "documents": [documents], "tokens": [tokens]}
        yield pa.RecordBatch.from_pydict(row)

    return run


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Write the token ids of all documents, in ascending order of their ids, to files in ``folder``.

    Each text is encoded whole and followed by ``end_id``; null and empty texts are one end id. Null
    document ids come first, and repeated rows are written each. Returns the files in order: ``file``,
    ``path``, ``documents``, ``tokens`` and ``start``, the number of tokens in the files before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    task = write_partition(folder, end_id, share_tokenizer(spark, tokenizer_file))
    files = written(
        texts.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(task, "file long, path string, documents long, tokens long"),
        "token-files",
    ).where("documents > 0")
    # One row per file: their running total is small, whatever the number of documents.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: files to their documents."""
    for path, first in ((p, s) for b in batches for p, s in zip(*(b[c].to_pylist() for c in ("path", "start")), strict=True)):
        fs, inner = arrow_filesystem(path)
        with fs.open_input_file(inner) as file:
            tokens = TokenFile(file)
            ends = tokens.documents["end"].to_numpy()
            starts = np.append(0, ends[:-1])
            for at in range(0, len(ends), 500):
                own, to = starts[at : at + 500], ends[at : at + 500]
                ids = tokens.read(int(own[0]), int(to[-1]))
                texts = [ids[a - own[0] : b - own[0]].tobytes() for a, b in zip(own, to, strict=True)]
                documents = tokens.documents["id"].slice(at, 500).combine_chunks()
                yield pa.RecordBatch.from_arrays([documents, pa.array(own + first), pa.array(texts, pa.binary())], ["id", "start", "ids"])


def read_token_files(spark: SparkSession, files: DataFrame, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """Read files back, one task each: document id, ``start`` among all tokens, and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. ``files`` is what
    ``write_token_files`` returned.
    """
    ship_package(spark)
    schema = T.StructType(
        [T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())]
    )
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read_partition, schema).withColumnRenamed("id", id_col)
