"""Token ids of whole texts from a tokenizers file, encoding each distinct word once per worker."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Unicode white space. No token of the supported tokenizers goes on from another character into it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: An apostrophe can start a token of letters, so it is not among the punctuation.
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
#: A plain word, after a line break and a space or neither, with punctuation behind it. Tokens end
#: at these borders.
PLAIN_WORD = re.compile(f"(\n?)( ?[{LETTERS}]+)([{PUNCTUATION}]*)")
#: Words with the white space before them. Punctuation behind a plain word is a piece of its own, so
#: that a word is the same one whatever follows it.
BARE_WORD = f"[{LETTERS}]++(?![{PUNCTUATION}]*+[^{WHITE}])"
WORDS = re.compile(f" ?{BARE_WORD}|[{WHITE}]*+[^{WHITE}]++|[{WHITE}]++")
#: The same without white space, for tokenizers that drop it.
WORDS_ALONE = re.compile(f"{BARE_WORD}|[^{WHITE}]++")
#: So many words are gathered before those not met since the last time are forgotten.
MOST_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters stand for themselves,
    the other bytes take the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """The ids of words, each with the white space before it, as they are asked for.

    Ids are little-endian unsigned 32-bit integers. The tokenizer must have a byte-level vocabulary.
    Plain words go straight to its model; everything else takes the tokenizer's full path.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # special tokens written in a text are plain text
        self.model = self.tokenizer.model
        self.written_as = byte_characters()
        normalizer = self.tokenizer.normalizer
        self.lower_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        spaced, bare = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("\n\t a\xa0\r\u3000a \n", "a a"))
        self.keeps_space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0] != "a"
        self.words = WORDS if self.keeps_space or spaced != bare else WORDS_ALONE

    def __missing__(self, word: str) -> bytes:
        if ids := self.earlier.get(word):
            self[word] = ids
            return ids
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2] != word:
            ids = b"".join(self[part] for part in plain.groups() if part)
        else:
            text = word if self.keeps_space else word.lstrip(" ")
            text = text.lower() if self.lower_case else text
            ids = self[text] if text != word else self.model_ids(word)
        self[word] = ids
        return ids

    def model_ids(self, word: str) -> bytes:
        as_is = word.isascii() and word.isalpha()
        written = word if as_is else word.encode().decode("latin-1").translate(self.written_as)
        return self.packed([token.id for token in self.model.tokenize(written)])

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text."""
        if len(self) > MOST_WORDS:
            self.earlier = dict(self)
            self.clear()
        return [b"".join(map(self.__getitem__, self.words.findall(t or ""))) for t in texts]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return Encoder(definition)


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """The tokenizer's definition for all tasks; a vocabulary file has a fixed size of a few MB."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
