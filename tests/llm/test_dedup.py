"""Exact, line and near duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from odflow.llm.components import connected_components
from odflow.llm.exact_dedup import exact_duplicates
from odflow.llm.line_dedup import over_slices, remove_repeated_lines
from odflow.llm.near_dedup import near_duplicates
from tests.llm.rows import by_id, documents


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "é a", "éa ", "x" * 50_000] + [
        "".join(rng.choice(" ab\t") for _ in range(rng.randint(0, 6))) for _ in range(200)
    ]
    found = by_id(exact_duplicates(documents(spark, texts), fan_in=2))
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    assert len(found) == len(texts)
    for bare, members in groups.items():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            sha = hashlib.sha256(bare.encode()).hexdigest()
            assert tuple(found[i]) == (i, best, len(members), i == best, sha)


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "a", "b"], [None, 5, 5, None])).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in rows if r.group_size == 3) == [
        (5, 3, False),
        (5, 3, False),
        (5, 3, True),
    ]
    assert exact_duplicates(documents(spark, [])).count() == 0


def brute_force_lines(texts: list[str | None], min_words: int) -> dict[int, list[str]]:
    """Try every run of lines with words at every place."""
    seen, out = {}, {}
    docs = [[(n, x.strip(" ")) for n, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    for d, lines in enumerate(docs):
        deleted = set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                run = tuple(x for _, x in lines[i : j + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    first = seen.setdefault(run, (d, lines[j][0]))
                    if first < (d, lines[i][0]):
                        deleted |= set(range(lines[i][0], lines[j][0] + 1))
        out[d] = [x for n, x in lines if n not in deleted]
    return out


def test_lines_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["", " ", "a b", "c d e", "f", "g h i j k l m", "n o p q r s t u v w x"]
    texts = [None, ""] + ["\n".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(60)]
    found = by_id(remove_repeated_lines(documents(spark, texts), min_words=10))
    left = {i: [x.strip(" ") for x in r.text.split("\n") if x.split()] for i, r in found.items()}
    assert left == brute_force_lines(texts, 10)


def test_lines_of_repeated_rows_and_common_lines(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"one\n{passage}", f"{passage}\ntwo", f"{passage}\ntwo", "common line", "common line"]
    rows = remove_repeated_lines(documents(spark, texts, [1, 2, 2, 3, None])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [
        (0, "common line"),
        (1, f"one\n{passage}"),
        (2, "two"),
        (2, "two"),
        (3, "common line"),
    ]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_passages_within_lines_match_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("abc") + rng.choice([" ", " ", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["a " * 70, "b c\n" * 30, " a b c " * 12]
    first, expected = {}, {}
    for d, words in enumerate(t.split() for t in texts):
        deleted = set()
        for i in range(len(words) - 7):
            at = first.setdefault(tuple(words[i : i + 8]), (d, i))
            if at[0] != d or at[1] + 8 <= i:
                deleted |= set(range(i, i + 8))
        expected[d] = [w for n, w in enumerate(words) if n not in deleted]
    found = by_id(remove_repeated_lines(documents(spark, texts), min_words=8))
    assert {d: r.text.split() for d, r in found.items()} == expected
    assert all(r.deleted_words == len(texts[d].split()) - len(expected[d]) for d, r in found.items())


def test_three_passes_cover_slices_of_26(spark):
    numbers, passes = random.Random(9).sample(range(1000), 90), []

    def least(*values):
        passes.append(values)
        return F.least(*values)

    df = over_slices(spark.createDataFrame([(numbers,)], "numbers array<int>"), "numbers", 26, least)
    assert df.first().numbers == [min(numbers[i : i + 26]) for i in range(90)]
    assert len(passes) == 3


def test_line_breaks_around_a_passage_within_lines(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"x {passage} y", f"a {passage} b", f"c {passage}\nd", f"e\n{passage} f", f" g\n\n{passage}\n", f"{passage}\nh\n"]
    found = by_id(remove_repeated_lines(documents(spark, texts)))
    assert [found[i].text for i in range(6)] == [texts[0], "a b", "c\nd", "e\nf", " g", "h\n"]


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(150, i) for i in range(100, 140)]
    links = spark.createDataFrame(chain + star + [(200, 200)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 140), 150]}


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "Ab", "aB", "é b", "É b", "a b c", "A b\tc"]
    for _ in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            texts.append(" ".join(copy))
    sets = [shingles(t, 4) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    found = by_id(near_duplicates(documents(spark, texts), shingle_words=4))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))
    }
    assert len(set(component)) < len(texts) - 30


def test_near_duplicates_without_links_or_rows(spark):
    rows = near_duplicates(documents(spark, ["a b c d e f", "q", "q"], [None, 2, 2])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (2, 2, True), (2, 2, True)]
    assert near_duplicates(documents(spark, [])).count() == 0
