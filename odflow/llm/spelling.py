"""Spelling variants: words that differ by one letter, grouped around the most frequent form.

Words are arranged in a trie by how many letters of each group they have, one group after the other.
One edit changes these counts by at most one letter too many and one too few, so a search walks down
the trie with a budget of one surplus and one missing letter, and only the words in the leaves that it
reaches are compared letter by letter. The counts of three large groups deal the trie out to tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.cells import answered, in_cells
from odflow.llm.storage import written
from odflow.operators.chains import follow_to_end
from odflow.session import ship_package

#: Letters fall into this many groups by their code points.
GROUPS = 18
#: Each of so many large groups joins every third of the others.
LARGE_GROUPS = 3
#: Most words of a trie in one task, and most different words counted before they are passed on.
TRIE_WORDS, COUNTED_WORDS = 100_000, 500_000
#: So few words below a node are compared without going further down, and so many words ask together.
LEAF_WORDS, ASKED_AT_ONCE = 16, 5_000
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(least_letters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: texts to words with how often they occur."""

    def counted(runs: Counter[str]) -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for run, n in runs.items():
            words[run.translate(LOWER)] += n
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                runs.update(r for r in LETTERS.findall(text.as_py() or "") if len(r) >= least_letters)
                if len(runs) > COUNTED_WORDS:
                    yield counted(runs)
                    runs.clear()
        yield counted(runs)

    return run


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group the words have: a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(word * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: add each word's own part of the trie, then all parts where near words can be."""
    unit = [1 << (20 * i) for i in range(LARGE_GROUPS)]
    moves = {*unit, *(-u for u in unit), *(u - v for u in unit for v in unit if u != v)}
    steps = np.array([0, *sorted(moves)])
    for batch in batches:
        counts = letter_counts(batch["word"].to_pylist())
        own = sum(u * counts[:, i::LARGE_GROUPS].sum(axis=1) for i, u in enumerate(unit))
        parts = pa.array(list(own[:, None] + steps), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], parts], ["word", "n", "parts"])


def word_ends(words: Iterable[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last letters of each word."""
    kind = f"U{max(1, length)}"
    return np.array([w[:length] for w in words], kind), np.array([w[len(w) - length :] for w in words], kind)


class Trie:
    """Words in the order of their letter counts: those that start alike are the rows below one node.

    No word has fewer than twice ``half`` letters, so that one edit leaves as many letters at the start or
    at the end as they were.
    """

    def __init__(self, rows: pa.Table, half: int):
        words = np.array(rows["word"].to_pylist(), object)
        counts = letter_counts(words.tolist())
        order = np.lexsort(counts.T[::-1])
        self.words, self.n, self.counts = words[order], rows["n"].to_numpy()[order], counts[order]
        self.half, self.ends = half, word_ends(self.words, half)

    def alike(self, asking: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of asking words and words with one letter more and one less at most, and an equal end.

        The search goes down the trie depth first and takes all rows along that can still afford it:
        ``surplus`` and ``missing`` say how many letters more or less they may still meet.
        """
        asked, (heads, tails) = letter_counts(asking), word_ends(asking, self.half)
        full = np.ones(len(asked), np.int64)
        nodes = [(0, len(self.words), 0, np.arange(len(asked)), full, full)]
        while nodes:
            start, end, depth, rows, surplus, missing = nodes.pop()
            if depth == GROUPS or end - start <= LEAF_WORDS:
                pair_rows = np.repeat(rows, end - start)
                pair_words = np.tile(np.arange(start, end), len(rows))
                same_end = (heads[pair_rows] == self.ends[0][pair_words]) | (tails[pair_rows] == self.ends[1][pair_words])
                pair_rows, pair_words = pair_rows[same_end], pair_words[same_end]
                more = self.counts[pair_words] - asked[pair_rows]
                close = (np.maximum(more, 0).sum(axis=1) <= 1) & (np.minimum(more, 0).sum(axis=1) >= -1)
                yield pair_rows[close], pair_words[close]
                continue
            here = self.counts[start:end, depth]
            borders = [0, *(np.flatnonzero(here[1:] != here[:-1]) + 1).tolist(), end - start]
            wanted = asked[rows, depth]
            for first, last in zip(borders, borders[1:], strict=False):
                more = here[first] - wanted
                left, lacking = surplus - np.maximum(more, 0), missing + np.minimum(more, 0)
                on = np.flatnonzero((left >= 0) & (lacking >= 0))
                if len(on):
                    nodes.append((start + first, start + last, depth + 1, rows[on], left[on], lacking[on]))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


def near_words(trie: Trie, rows: pa.Table) -> pa.RecordBatch:
    """Words to how many near words the trie has, and the most frequent of them."""
    asking = rows["word"].to_pylist()
    found: dict[str, list[tuple[int, str]]] = {}
    for at in range(0, len(asking), ASKED_AT_ONCE):
        some = asking[at : at + ASKED_AT_ONCE]
        for pair_rows, pair_words in trie.alike(some):
            others = zip(pair_rows.tolist(), trie.words[pair_words], trie.n[pair_words].tolist(), strict=True)
            for row, other, n in others:
                if one_edit_apart(some[row], other):
                    found.setdefault(some[row], []).append((-n, other))
    best = [min(near) for near in found.values()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found, pa.string()),
            pa.array(map(len, found.values()), pa.int64()),
            pa.array([-n for n, _ in best], pa.int64()),
            pa.array([word for _, word in best], pa.string()),
        ],
        ["word", "n_near", "near_n", "near"],
    )


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Group the words of all texts around their usual spelling.

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_letters`` letters and
    ``least_count`` occurrences. Two are near if one inserted, deleted or replaced letter tells them
    apart. A word's ``form`` is its most frequent near word, the first in code-point order among
    equals, if that is at least ``times`` as frequent as the word itself. Returns a row per word:
    ``word``, ``form``, ``root`` (the form's form and so on to the last; the word itself without a
    form), ``n``, ``n_near`` and ``form_n``. Null and empty texts have no words, repeated rows count
    each time, and other columns are not read.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than the word")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(count_words(least_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(
        counts.where(F.col("n") >= least_count).mapInArrow(places, "word string, n long, parts array<long>"), "words"
    )
    held = words.select("word", "n", F.col("parts")[0].alias("part"))
    sizes = held.groupBy("part").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("pieces"))
    by = ["part", "piece"]
    placed = held.join(sizes, "part").select("word", "n", "part", F.pmod(F.xxhash64("word"), "pieces").cast("int").alias("piece"))
    asking = (
        words.select("word", "n", F.explode("parts").alias("part"))
        .join(sizes, "part")
        .select("word", "n", "part", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    near = (
        in_cells(placed, asking, by)
        .mapInArrow(answered(by, partial(Trie, half=least_letters // 2), near_words), "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
    )
    has_form = -F.col("best.order") >= times * F.col("n")
    formed = written(
        words.select("word", "n")
        .join(near, "word", "left")
        .select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    ends = follow_to_end(formed.where("form IS NOT NULL").select(F.col("word").alias("id"), F.col("form").alias("next")))
    return formed.join(ends.select(F.col("id").alias("word"), "end"), "word", "left").select(
        "word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
