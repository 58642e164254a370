"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first. A document's own list
is compared with each profile by how far out of place its n-grams stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.session import ship_package

PROFILE_SIZE = 400
UNDETERMINED = "und"
SPACE = np.uint64(32)
CODE_BITS = np.uint64(21)
#: Characters whose n-grams are counted in one go, and n-grams that wait to be counted together.
SLICE_CHARACTERS, WAITING_NGRAMS = 300_000, 1_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all runs of one to three characters of the words, which have spaces around them."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    spaced = np.concatenate([[SPACE], np.where(is_letter, codes, SPACE), [SPACE]]).astype(np.uint64)
    c = spaced[np.append(True, (spaced[1:] != SPACE) | (spaced[:-1] != SPACE))]
    pairs = (c[:-1] << CODE_BITS) | c[1:]
    return np.concatenate([c[c != SPACE], pairs, (pairs[:-1] << CODE_BITS) | c[2:]])


def slices(text: str | None) -> Iterator[str]:
    """The text in parts of bounded length, cut at spaces if it has any there."""
    text, at = text or "", 0
    while at < len(text):
        end = text.find(" ", at + SLICE_CHARACTERS, at + 2 * SLICE_CHARACTERS)
        end = end if end >= 0 else at + 2 * SLICE_CHARACTERS
        yield text[at:end]
        at = end


def counted(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts, by code, and how often they occur."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate(waiting), return_counts=True)
        if not len(grams):
            return new, times
        both, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
        total = np.zeros(len(both), np.int64)
        np.add.at(total, place, np.concatenate([counts, times]))
        return both, total

    for text in texts:
        for part in slices(text):
            waiting.append(ngrams(part))
            if sum(map(len, waiting)) > WAITING_NGRAMS:
                grams, counts = merged()
                waiting.clear()
    return merged() if waiting else (grams, counts)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: labelled texts to n-gram counts per language."""
    for batch in batches:
        rows: dict[str, list[int]] = {}
        for row, lang in enumerate(batch["lang"].to_pylist()):
            rows.setdefault(lang, []).append(row)
        for lang, of_lang in rows.items():
            grams, counts = counted(batch["text"][row].as_py() for row in of_lang)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"],
            )


def train_profiles(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 5000,
    most_languages: int = 1000,
) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled``; rows without a text or language teach nothing.

    Learns from about ``per_language`` texts of each language, picked by a hash of the text, or from
    all where there are fewer; copies of a text count once. The profiles fit in any task: at most ``most_languages`` of them,
    beyond which an error is raised, with ``PROFILE_SIZE`` n-grams each.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).dropna()
    texts = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = texts.groupBy("lang").count().limit(most_languages + 1).collect()
    if len(sizes) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))))
    position = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    counts = (
        usable.where(position < share[F.col("lang")])
        .dropDuplicates(["lang", "text"])
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def out_of_place(grams: np.ndarray, profile: np.ndarray, by_code: np.ndarray) -> float:
    """How far the document's n-grams stand from their places in the profile, as a share of the worst.

    ``by_code`` sorts the profile by code. An n-gram that the profile lacks counts as the worst case.
    """
    at = by_code[np.minimum(np.searchsorted(profile, grams, sorter=by_code), len(profile) - 1)]
    moved = np.where(profile[at] == grams, np.abs(at - np.arange(len(grams))), PROFILE_SIZE)
    return float(moved.sum()) / (PROFILE_SIZE * len(grams))


def predict(profiles: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents to their closest language and score."""

    def closest(text: str | None) -> tuple[str, float]:
        grams = ranked(*counted([text]))
        if not len(grams) or not profiles:
            return UNDETERMINED, 0.0
        distance, lang = min((out_of_place(grams, p, order), lang) for lang, (p, order) in sorted_profiles.items())
        return lang, 1.0 - distance

    sorted_profiles = {lang: (p, np.argsort(p)) for lang, p in profiles.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(x.as_py()) for x in batch["text"]]
            langs, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["id"], langs, scores], ["id", "lang_pred", "score"])

    return run


def identify_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The closest language of every document: the id, ``lang_pred`` and ``score``, from 0 to 1.

    The whole text counts. A null text, a text without a letter, or any text when no profile was
    learnt is ``und`` with score 0. Equal distances go to the first language by name. One row per
    input row, repeated rows and null ids included; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return texts.mapInArrow(predict(profiles), schema).withColumnRenamed("id", id_col)
