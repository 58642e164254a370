"""Phrases whose words stand together more often than their parts suggest.

Counting every run of words would keep the mostly unique ones too. Instead, runs are hashed and dealt
out by their hashes, and each hash partition is reduced to a Misra-Gries summary: a table of counters
that, when full, takes the same amount off all of them. With more counters than the partition's runs
divided by the wanted number of occurrences, every run that frequent keeps a counter. Longer runs are
only looked at where their shorter parts have survived. A second pass over the texts then counts the
surviving phrases exactly, by their words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from odflow.functions.bitmaps import bitmap_words
from odflow.llm.shingles import MULTIPLIER, mixed
from odflow.llm.storage import written
from odflow.session import ship_package

#: Bytes of text looked at in one go, and runs of words counted before they are passed on.
CHUNK_BYTES, COUNTED_RUNS = 1_000_000, 1_000_000
#: Bytes of text behind one hash partition, whose counts a task holds at once.
PARTITION_BYTES = 16_000_000
#: The filter of surviving runs has at most this many places: 16 MB. If it fills up at a very large
#: scale, more runs are counted than needed, and the result stays the same.
FILTER_BITS = 27
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
BORDER = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
PLACE_VALUES = mixed(np.arange(1001, 1001 + 4096, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)


@dataclass
class Words:
    """The words of a chunk of text: where they start and end, their pieces, languages and hashes."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    hashes: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within a piece and language."""
        n = max(0, len(self.hashes) - size + 1)
        first = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :][:n])
        total = self.hashes[first] + np.uint64(size)
        for k in range(1, size):
            total = mixed(total) * MULTIPLIER + self.hashes[first + k]
        return first, mixed(total)


def some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts, in lower case, of about as many documents as fill a chunk."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            langs.append(lang.as_py())
            texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").lower())
            size += len(texts[-1]) + 1
            if size >= CHUNK_BYTES:
                yield langs, texts
                langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """The words of all texts in chunks that end where a piece does, with the names of the languages."""
    for langs, texts in some_texts(batches):
        names = list(dict.fromkeys(langs))
        salts = np.array([xxh3_64_intdigest(x) for x in names], np.uint64)
        lang = np.array([names.index(x) for x in langs], np.int64)
        sizes = np.array([len(t) + 1 for t in texts])
        first_byte = np.cumsum(sizes) - sizes
        whole = b"\n".join(texts)
        at = 0
        while at < len(whole):
            border = BORDER.search(whole, at + CHUNK_BYTES)
            end = border.end() if border else len(whole)
            yield names, split_words(whole[at:end], lang, salts, first_byte - at)
            at = end


def split_words(data: bytes, lang: np.ndarray, salts: np.ndarray, first_byte: np.ndarray) -> Words:
    """Find and hash the words of a chunk; ``first_byte`` says where each document's text starts."""
    codes = np.frombuffer(data, np.uint8)
    kinds = KINDS[codes]
    in_word = kinds == 0
    edges = np.flatnonzero(np.diff(in_word.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    values = PLACE_VALUES[place % len(PLACE_VALUES)]
    values *= BYTE_VALUES[codes[in_word]]
    spoken = lang[np.searchsorted(first_byte, starts, "right") - 1]
    hashes = mixed(np.add.reduceat(values, first)) ^ salts[spoken] if len(first) else np.empty(0, np.uint64)
    return Words(data, starts, ends, np.cumsum(kinds == 2, dtype=np.int32)[starts], spoken, hashes)


def filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a run in the filter."""
    mask = np.uint64(2**FILTER_BITS - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def in_filter(survivors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether runs are among the survivors; a few others pass too."""
    one, two = filter_places(hashes)
    return ((survivors[one >> 3] >> (one & 7)) & (survivors[two >> 3] >> (two & 7)) & 1).astype(bool)


def worth_counting(words: Words, size: int, survivors: np.ndarray) -> np.ndarray:
    """Hashes of the runs whose parts, one word shorter or of two words, have all survived."""
    first, hashes = words.runs(size)
    part = min(size - 1, 2)
    if part:
        at, parts = words.runs(part)
        known = np.zeros(len(words.hashes), bool)
        known[at] = in_filter(survivors, parts)
        for k in range(size - part + 1):
            keep = known[first + k]
            first, hashes = first[keep], hashes[keep]
    return hashes


def to_planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes or counts as bytes, all first bytes together, then all second ones: the high ones compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """The hashes that ``to_planes`` wrote."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def counted_runs(sizes: tuple[int, ...], partitions: int, survivors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: texts to counts of hashed runs, a row for each hash partition."""

    def dealt(hashes: list[np.ndarray]) -> pa.RecordBatch:
        runs, counts = np.unique(np.concatenate(hashes), return_counts=True)
        ends = np.searchsorted(runs, np.array([2**64 * k // partitions for k in range(1, partitions)], np.uint64))
        runs, counts = np.split(runs, ends), np.split(counts.astype(np.uint32), ends)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(partitions), pa.int32()),
                pa.array([int(c.sum()) for c in counts], pa.int64()),
                pa.array([to_planes(r) for r in runs], pa.binary()),
                pa.array([c.tobytes() for c in counts], pa.binary()),
            ],
            ["part", "mass", "runs", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for _, words in chunks(batches):
            waiting += [worth_counting(words, size, survivors.value) for size in sizes]
            if sum(map(len, waiting)) >= COUNTED_RUNS:
                yield dealt(waiting)
                waiting = []
        if waiting:
            yield dealt(waiting)

    return run


class Summary:
    """A Misra-Gries summary of hashed runs; ``error`` is the most that any counter may have lost."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.runs, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, runs: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((runs, counts))
        if sum(len(r) for r, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        runs = np.concatenate([self.runs, *(r for r, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting = []
        order = np.argsort(runs)
        runs, counts = runs[order], counts[order]
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.empty(0, np.int64)
        self.runs, self.counts = runs[first], np.add.reduceat(counts, first) if len(runs) else counts
        if len(self.runs) > self.capacity:
            over = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            left = self.counts > over
            self.runs, self.counts = self.runs[left], self.counts[left] - over
            self.error += over

    def frequent(self, least: int) -> np.ndarray:
        """All runs that can occur ``least`` times."""
        self.merge()
        return self.runs[self.counts + self.error >= least]


def frequent_places(least: int) -> Callable[[pa.Table], pa.Table]:
    """Task function: the counts of a hash partition to filter places of its frequent runs."""

    def run(part: pa.Table) -> pa.Table:
        summary = Summary(sum(part["mass"].to_pylist()) // least + 1)
        for runs, counts in zip(part["runs"], part["counts"], strict=True):
            summary.add(from_planes(runs.as_py()), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64))
        return pa.table({"place": np.concatenate(filter_places(summary.frequent(least)))})

    return run


def add_survivors(texts: DataFrame, sizes: tuple[int, ...], partitions: int, least: int, survivors: np.ndarray) -> np.ndarray:
    """The filter with the frequent runs of the given sizes added to it."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(survivors)
    schema = "part int, mass long, runs binary, counts binary"
    counted = texts.mapInArrow(counted_runs(sizes, partitions, shared), schema)
    places = counted.groupBy("part").applyInArrow(frequent_places(least), "place long")
    # At most one row per 64 places of the filter, as two plain columns of numbers.
    found = bitmap_words(places, "place").toArrow()
    shared.destroy()
    more = survivors.copy()
    more.view("<i8")[found["word"].to_numpy()] |= found["bits"].to_numpy()
    return more


class Found:
    """Surviving phrases of a task, each once: sorted hashes with their counts, languages and words."""

    def __init__(self):
        self.runs, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.langs, self.phrases = np.empty(0, object), np.empty(0, object)

    def add(self, names: list[str], words: Words, size: int, survivors: np.ndarray) -> None:
        """Count the surviving runs of ``size`` words of a chunk."""
        first, hashes = words.runs(size)
        known = in_filter(survivors, hashes)
        runs, example, counts = np.unique(hashes[known], return_index=True, return_counts=True)
        first = first[known][example]
        at = np.searchsorted(self.runs, runs)
        seen = at < len(self.runs)
        seen[seen] = self.runs[at[seen]] == runs[seen]
        self.counts[at[seen]] += counts[seen]
        at, first = at[~seen], first[~seen]
        spans = zip(words.starts[first].tolist(), words.ends[first + size - 1].tolist(), strict=True)
        phrases = np.empty(len(first), object)
        phrases[:] = [b" ".join(words.data[start:end].split()) for start, end in spans]
        self.runs = np.insert(self.runs, at, runs[~seen])
        self.counts = np.insert(self.counts, at, counts[~seen])
        self.langs = np.insert(self.langs, at, np.array(names, object)[words.lang[first]])
        self.phrases = np.insert(self.phrases, at, phrases)

    def dealt(self, partitions: int) -> Iterator[tuple[int, str, bytes, bytes]]:
        """A row for each hash partition and language, with its phrases in order, which compress well."""
        ends = np.searchsorted(self.runs, np.array([2**64 * k // partitions for k in range(1, partitions)], np.uint64))
        for part, inside in enumerate(np.split(np.arange(len(self.runs)), ends)):
            for lang in set(self.langs[inside]):
                own = inside[self.langs[inside] == lang]
                own = own[np.argsort(self.phrases[own])]
                yield part, lang, b"\n".join(self.phrases[own]), to_planes(self.counts[own])


def exact_counts(most_words: int, partitions: int, survivors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: texts to surviving phrases with their counts, and all words under an empty phrase."""

    def rows(found: Iterable[tuple[int, str, bytes, bytes]]) -> pa.RecordBatch:
        part, lang, phrases, counts = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(lang, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.binary())],
            ["part", "lang", "phrases", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Found(), Counter()
        for names, words in chunks(batches):
            for spoken, n in enumerate(np.bincount(words.lang)):
                total[names[spoken]] += int(n)
            for size in range(1, most_words + 1):
                found.add(names, words, size, survivors.value)
            if len(found.runs) > COUNTED_RUNS:
                yield rows(found.dealt(partitions))
                found = Found()
        if len(found.runs):
            yield rows(found.dealt(partitions))
        if total:
            yield rows((0, lang, b"", to_planes(np.array([n]))) for lang, n in total.items())

    return run


def summed_counts(least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Task function: the counts of a hash partition and language to its phrases that occur ``least`` times."""

    def run(key: tuple, part: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(part["phrases"], pattern="\n"))
        counts = np.concatenate([from_planes(x.as_py()).view(np.int64) for x in part["counts"]])
        sums = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter((pc.field("n_sum") >= least) | (pc.field("phrase") == ""))
        lang = pa.array([key[1].as_py()] * len(sums), pa.string())
        return pa.table({"lang": lang, "phrase": sums["phrase"], "n": sums["n_sum"]})

    return run


def frequent_phrases(texts: DataFrame, most_words: int, least: int) -> DataFrame:
    """Every word and phrase with at least ``least`` occurrences in its language, counted exactly.

    The count of all words of a language stands under an empty phrase.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    partitions = 1 + size // PARTITION_BYTES
    survivors = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    for sizes in ((1,), (2,), tuple(range(3, most_words + 1))):
        survivors = add_survivors(texts, sizes, partitions, least, survivors)
    shared = texts.sparkSession.sparkContext.broadcast(survivors)
    counts = texts.mapInArrow(exact_counts(most_words, partitions, shared), "part int, lang string, phrases string, counts binary")
    return written(counts.groupBy("part", "lang").applyInArrow(summed_counts(least), "lang string, phrase string, n long"), "phrases")


def part_of(first, length):
    """Some words of the phrase, joined again."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = 4,
    least: int = 30,
    top: int = 2000,
    covered_percent: int = 80,
) -> DataFrame:
    """The strongest phrases of each language.

    Words lie between spaces and tabs, with A-Z in lower case; punctuation and line breaks end a phrase.
    A phrase of 2 to ``most_words`` words occurs ``a`` times, at least ``least``. Cut in two, its parts
    occur ``l`` and ``r`` times, and it scores 2,000,000 * a / (l + r), rounded down, at the cut where
    that is least, the first among equals. A phrase inside a longer one that has ``covered_percent`` of
    its occurrences or more is left out. Returns the ``top`` phrases of each language by score, then
    ``a``, then code points: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. A null language is 'und', a null text is empty, repeated rows count
    each time, and other columns are not read.
    """
    if most_words < 3:
        raise ValueError("phrases need room for three words")
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    counts = frequent_phrases(docs.select(lang, F.col(text_col).cast("string").alias("text")), most_words, least)
    known = counts.where("phrase != ''")
    candidates = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda first: part_of(first, length)),
        )
    )
    longest = (
        candidates.where("size > 2")
        .select("lang", F.explode(inside).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    whole = "decimal(38,0)"
    covered = 100 * F.col("longer").cast("decimal(20,0)") >= covered_percent * F.col("a").cast("decimal(20,0)")
    kept = candidates.withColumnRenamed("n", "a").join(longest, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = kept.select("lang", "phrase", "a", "words", "size", cut).select(
        "lang", "phrase", "a", "cut", part_of(F.lit(1), F.col("cut")).alias("left"), part_of(F.col("cut") + 1, F.col("size")).alias("right")
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"CAST(2000000 * CAST(a AS decimal(20,0)) AS {whole}) DIV (CAST(l AS decimal(20,0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(counts.where("phrase = ''").select("lang", "n"), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
