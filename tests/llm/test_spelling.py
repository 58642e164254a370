"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from odflow.llm import spelling
from odflow.llm.spelling import spelling_variants
from tests.llm.rows import documents


def near(a: str, b: str) -> bool:
    """Try every edit of one letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(texts: list[str | None]) -> set[tuple]:
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    around = {w: sorted((-words[u], u) for u in words if near(w, u)) for w in words}
    form = {w: c[0][1] if c and -c[0][0] >= 5 * words[w] else None for w, c in around.items()}
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(around[w]), words[form[w]] if form[w] else None))
    return out


def test_matches_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TRIE_WORDS", 7)
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "1 2 3", "short Ünder ÀÉßÿ×÷à " * 5]
    for _ in range(12):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 9)))
        for n in (700, 130, 25, 5, 5):
            texts.append(f"{word},{word.upper()}. " * (n // 2 + rng.randint(0, 1)))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bc", "é"]) + word[at + 1 :]
    texts.append("x" * 30_000 + " " + "x" * 29_999)
    texts += [texts[-1]] * 5
    expected = variants(texts)
    assert any(root != form and form for _, form, root, *_ in expected)
    assert set(map(tuple, spelling_variants(documents(spark, texts)).collect())) == expected


def test_no_words(spark):
    assert spelling_variants(documents(spark, [None, "", "one two"])).count() == 0
    assert spelling_variants(documents(spark, [])).count() == 0
