"""Token counts of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass over the word keeps,
per position, only the best score and the number of pieces behind it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from odflow.session import ship_package

SPACE = "▁"
WORDS = re.compile(" *[^ \n]+| +|\n")
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
MOST_WORDS = 500_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their scores; ``▁`` stands for a space."""
    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class TokenCounter:
    """Counts the tokens of the best segmentation under a vocabulary of scored pieces.

    Among equal scores the segmentation whose last piece starts first wins, at every position. A
    character outside the vocabulary is one token per UTF-8 byte.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if SPACE in piece.lstrip(SPACE) or ("\n" in piece and piece != "\n"):
                raise ValueError(f"the piece {piece!r} goes on into the next word")
            self.pieces.add_word(piece, (len(piece), score, 1))
        self.pieces.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The tokens of one word with the spaces before it."""
        word = word.replace(" ", SPACE)
        matches = self.pieces.iter(word)
        if not self.characters.issuperset(word):
            matches = self.with_unknown(word)
        scores, tokens = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for last, (length, score, added) in matches:  # by end, the earliest start first
            start = last + 1 - length
            total = scores[start] + score
            if total > scores[last + 1]:
                scores[last + 1], tokens[last + 1] = total, tokens[start] + added
        return tokens[-1]

    def with_unknown(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """The matches in a word and its characters outside the vocabulary."""
        matches = list(self.pieces.iter(word))
        for last, character in enumerate(word):
            if character not in self.characters:
                matches.append((last, (1, self.unknown, len(character.encode("utf-8", "surrogatepass")))))
        return sorted(matches, key=lambda m: (m[0], -m[1][0]))

    def count(self, text: str | None) -> int:
        """The tokens of a whole text, which gets a space before it; an empty text has none."""
        if not text:
            return 0
        words, known = WORDS.findall(" " + text), self.words
        if len(known) > MOST_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.count_word(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    """The worker's counter for a vocabulary, kept between tasks."""
    return TokenCounter(list(vocabulary))


def token_counts(
    vocabulary: Broadcast[tuple[tuple[str, float], ...]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents to their numbers of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary.value).count
        for batch in batches:
            counts = pa.array([count(x.as_py()) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], counts], ["id", "n_tokens"])

    return run


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the unigram tokens of every whole text: the id and ``n_tokens``.

    ``vocabulary`` has pieces and scores, ``▁`` standing for a space; its size is fixed by the
    tokenizer. Null and empty texts have no tokens. One row per input row, repeated rows and null ids
    included; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [T.StructField("id", texts.schema["id"].dataType), T.StructField("n_tokens", T.LongType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return texts.mapInArrow(token_counts(shared), schema).withColumnRenamed("id", id_col)
