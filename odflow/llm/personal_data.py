"""Personal data in texts, also where it is disguised.

Detectors run on the text as it stands. Where a text shows signs of disguise, transducers rewrite it
to plain characters, one after the other, and keep for every character where it came from; what the
detectors find then is mapped back to the source text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats take each run of characters once, so long runs without a match cost no more.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХавеорсухіјѕԁ" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορυ",
    "ABEKMHOPCTYXaBeopcyxijsd" + "ABEZHIKMNOPTYXavopu",
)
FULL_WIDTH = {0xFF01 + i: 0x21 + i for i in range(94)}
PLAIN = LOOKALIKES | FULL_WIDTH
#: Zero-width characters and the soft hyphen.
INVISIBLE = r"\u200b-\u200d\u2060\ufeff\xad"
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
#: After these words a host name is more likely prose, as in "look at the dot on it", unless it ends in one of DOMAINS.
DETERMINERS = "the|a|an|this|that|these|those|each|every|any|no|its|my|your|his|her|our|their"
DOMAINS = "com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|ch|at|pl|in"
ANY_DIGIT = "|".join(DIGIT_WORDS)


@dataclass
class Rewritten:
    """A text with the source position where each of its characters starts and ends."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def replace(self, pattern: re.Pattern, replacement: Callable[[re.Match], str]) -> Rewritten:
        """Rewrite all matches; each new character stands for the whole match."""
        texts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replacement(m)
            texts += [self.text[at : m.start()], new]
            starts += [self.starts[at : m.start()], np.full(len(new), self.starts[m.start()])]
            ends += [self.ends[at : m.start()], np.full(len(new), self.ends[m.end() - 1])]
            at = m.end()
        if not texts:
            return self
        rest = (self.text[at:], self.starts[at:], self.ends[at:])
        return Rewritten("".join([*texts, rest[0]]), np.concatenate([*starts, rest[1]]), np.concatenate([*ends, rest[2]]))


#: Each turns one kind of disguise into plain characters. Runs of spaces are tried from their start only.
TRANSDUCERS = (
    (re.compile(f"[{INVISIBLE}]"), lambda m: ""),
    (re.compile(f"[{''.join(map(re.escape, map(chr, PLAIN)))}]+"), lambda m: m[0].translate(PLAIN)),
    (
        re.compile(rf"\b(?:{ANY_DIGIT})(?:[\s-]+(?:{ANY_DIGIT})){{2,}}\b", re.I),
        lambda m: "".join(DIGIT_WORDS[w.lower()] for w in re.findall(ANY_DIGIT, m[0], re.I)),
    ),
    (re.compile(r"\bplus\s+(?=[0-9])", re.I), lambda m: "+"),
    (re.compile(r"(?:(?<!\s)\s++)?[\[({<]\s*(?:at|@)\s*[\])}>]\s*", re.I), lambda m: "@"),
    (re.compile(r"(?:(?<!\s)\s++)?[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*", re.I), lambda m: "."),
    # Bare words only as "name at host dot domain", since "at" is a common word.
    (
        re.compile(
            rf"(?<=[A-Za-z0-9])\s+at\s+(?=(?:(?!(?:{DETERMINERS})\s)[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)*\s+dot\s+[A-Za-z]{{2,}}"
            rf"|[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)*\s+dot\s+(?:{DOMAINS}))\b)",
            re.I,
        ),
        lambda m: "@",
    ),
    (re.compile(r"(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.I), lambda m: "."),
)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_octet(digits: str) -> bool:
    """Whether a part of an IP address is at most 255, however many zeros it starts with."""
    bare = digits.lstrip("0")
    return len(bare) <= 3 and int(bare or 0) <= 255


def detect(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers, by kind and then position; matches that fail a check are not retried."""
    found = []
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text) if "." in text else ():
        if m[2] and all(map(is_octet, m.groups())):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def detect_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that appear once disguises are undone, at their places in ``text``.

    Those that a plain finding of the same kind covers are that finding again and are left out.
    """
    if not any(pattern.search(text) for pattern, _ in TRANSDUCERS):
        return []
    places = np.arange(len(text))
    rewritten = Rewritten(text, places, places + 1)
    for pattern, replacement in TRANSDUCERS:
        rewritten = rewritten.replace(pattern, replacement)
    # Plain findings of one kind don't overlap, so a span is covered if one holds both its ends.
    holders = {kind: np.zeros(len(text), np.int64) for kind in {kind for kind, _, _ in plain}}
    for number, (kind, start, end) in enumerate(plain, 1):
        holders[kind][start:end] = number
    spans = [
        (kind, int(rewritten.starts[start]), int(rewritten.ends[end - 1])) for kind, start, end in detect(rewritten.text)
    ]

    def covered(kind: str, start: int, end: int) -> bool:
        return kind in holders and holders[kind][start] == holders[kind][end - 1] != 0

    return [s for s in spans if not covered(*s)]


def personal_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: documents to their findings."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    for batch in batches:
        rows = []
        for value in batch["text"]:
            text = value.as_py() or ""
            plain = detect(text)
            all_spans = [(*s, False) for s in plain] + [(*s, True) for s in detect_disguised(text, plain)]
            all_spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            rows.append([dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in all_spans])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, pa.list_(span))], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole text.

    Returns the id and ``spans``, sorted by kind and position: ``kind``, ``start`` and ``end`` in
    characters of the source text (end exclusive), and ``disguised``. A null text has none. One row
    per input row, repeated rows and null ids included; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = T.ArrayType(T.StructType.fromDDL("kind string, start long, end long, disguised boolean"))
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("spans", spans)])
    return texts.mapInArrow(personal_spans, schema).withColumnRenamed("id", id_col)
