"""Phrases against full counts of all runs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from odflow.llm import phrases
from odflow.llm.phrases import Summary, collocations


def strongest(rows: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    f: Counter = Counter()
    total: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {g: a for g, a in f.items() if len(g) > 2 and a >= least}
    found: dict = {}
    for (lang, *words), a in frequent.items():
        inside = (
            100 * b >= 80 * a
            for (other, *longer), b in frequent.items()
            if other == lang
            and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        )
        if not any(inside):
            cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words), left, right))
    return {
        (lang, rank, phrase, -a, left, right, total[lang], -score)
        for lang, all_found in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(all_found)[:top], 1)
    }


def test_matches_full_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 300)
    monkeypatch.setattr(phrases, "COUNTED_RUNS", 500)
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 5_000)
    rng = random.Random(2)
    vocabulary = ["New", "york", "É", "é", "of", "the", "a b", "x-1", *(f"w{i}" for i in range(40))]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " \t\n..,"), ("de", "new york new york " * 50)]
    for _ in range(300):
        words = [rng.choice(vocabulary[: rng.choice([4, 48])]) for _ in range(rng.randint(1, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\x0b"]) for w in words)
        rows.append((rng.choice([None, "und", "en", "de"]), text + rng.choice(["", "New York City hall", "new  york\tcity hall"])))
    df = spark.createDataFrame([(t, lang, 1, "w") for lang, t in rows], "text string, lang string, n int, words string")
    found = collocations(df.repartition(3), least=12, top=15)
    result = set(map(tuple, found.collect()))
    assert result == strongest(rows, 12, 15)
    assert max(rank for _, rank, *_ in result) == 15


def test_a_task_passes_each_phrase_on_once(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 40)
    everything = SimpleNamespace(value=np.full(2 ** (phrases.FILTER_BITS - 3), 255, np.uint8))
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 50, "text": ["green tea, green  tea"] * 100})
    rows = [row for batch in phrases.exact_counts(2, 1, everything)(iter([texts])) for row in batch.to_pylist()]
    found = {(r["lang"], r["phrases"]): phrases.from_planes(r["counts"]).tolist() for r in rows}
    assert len(rows) == len(found) == 4
    for lang in ("en", "de"):
        assert found[lang, "green\ngreen tea\ntea"] == [100, 100, 100] and found[lang, ""] == [200]


def test_no_phrases(spark):
    schema = "text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("a b c", "en")], schema)).count() == 0


def test_summary_keeps_every_frequent_run():
    rng = np.random.default_rng(1)
    runs = np.concatenate([np.repeat(np.arange(20), 30), rng.integers(100, 10**9, 20_000)]).astype(np.uint64)
    rng.shuffle(runs)
    summary = Summary(len(runs) // 30 + 1)
    for some in np.array_split(runs, 50):
        summary.add(*np.unique(some, return_counts=True))
    kept = summary.frequent(30)
    assert set(range(20)) <= set(kept.tolist()) and len(kept) <= summary.capacity and summary.error < 30
