"""Secrets, personal data, benchmark items and languages. All secrets, people and numbers are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from odflow.llm import contamination, language
from odflow.llm.contamination import find_contamination
from odflow.llm.language import counted, identify_language, train_profiles
from odflow.llm.personal_data import KINDS, detect, detect_disguised, find_personal_data, passes_luhn
from odflow.llm.queries import document_languages
from odflow.llm.secrets import find_secrets
from odflow.llm.storage import written
from tests.llm.rows import by_id, documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def plain_secrets(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_strong_secrets_match_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", "=", ": ", "'", " ", "AKIA", "ABCDEF12345678", "0123456789abcdef", "x", "😀", "\n", "é"]
    texts = [None, "", "a" * 100_000, "password: secret : abcdefghijklmnop"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    found = by_id(find_secrets(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in found[i].spans if s.strong] == plain_secrets(text)


def test_weak_parts_need_their_complement(spark):
    random_part, user, url = "Zx8Kq2Lm9Pv4Tn7Rb1Wc5Yd3Q", "login: jane_doe", "postgres://db.example.com/main"
    texts = [random_part, user, url, f"{user} {random_part} {url}", f"{user}{' ' * 500}{random_part}", f"{user} {url}"]
    found = by_id(find_secrets(documents(spark, texts)))
    assert [[s.kind for s in found[i].spans] for i in range(6)] == [[], [], [], ["user", "random", "endpoint"], [], []]
    assert find_secrets(documents(spark, ["a", "a"], [None, None])).count() == 2
    assert find_secrets(documents(spark, [])).count() == 0


def test_short_passwords_need_an_identifier(spark):
    """All names and passwords are made up."""
    texts = ["login: jane_doe, password: hunter22, postgres://db/main", "password: hunter22", "login: jane_doe, password: hunter22hunter22"]
    found = by_id(find_secrets(documents(spark, texts)))
    assert [[(s.kind, s.strong) for s in found[i].spans] for i in range(3)] == [
        [("user", False), ("short", False), ("endpoint", False)],
        [],
        [("user", False), ("assign", True)],
    ]


def test_secrets_with_the_address_of_their_service(spark):
    """All names, passwords and addresses are made up."""
    texts = [
        "password: hunter22 at postgres://db.example.com/main",
        "postgres://admin:hunter2secret@db.example.com/main",
        "password: hunter22 at https://example.com/main",
        "see https://example.com/a:b and redis://cache.example.com",
    ]
    found = by_id(find_secrets(documents(spark, texts)))
    assert [[(s.kind, texts[i][s.start : s.end]) for s in found[i].spans] for i in range(4)] == [
        [("short", "password: hunter22"), ("endpoint", "postgres://db.example.com/main")],
        [("login", "postgres://admin:hunter2secret@")],
        [],
        [],
    ]


def plain_personal(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(re.findall("[0-9]", m)) <= 19 and passes_luhn(re.sub("[ -]", "", m)),
        "phone": lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if checks[k](m[0])]


def test_plain_personal_data_matches_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "_", "%", "@", ".", "b.co", "-", " ", "+", "1", "255", "300", "4111 1111 1111 1111", "(", ")", "é", "55512"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert detect(text) == plain_personal(text), text
    assert detect("1" * 200_000) == detect("a" * 200_000 + "@") == []
    assert detect("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert detect("9" * 5000 + ".1.1.1") == detect("1.1.1." + "9" * 5000) == []


def test_disguised_personal_data_is_found_in_place(spark):
    hidden = {
        "jane.doe at example dot com": "email",
        "jane [at] example [dot] org": "email",
        "jаne@ехample.com": "email",
        "１０.０.０.１": "ip",
        "plus four four two zero seven nine four six zero one two three": "phone",
    }
    texts = [f"Write to {h} today" for h in hidden] + ["look at the dot on it", "a look at example.com", None, ""]
    found = by_id(find_personal_data(documents(spark, texts)))
    for i, (h, kind) in enumerate(hidden.items()):
        spans = [(s.kind, texts[i][s.start : s.end]) for s in found[i].spans if s.disguised]
        assert (kind, h) in spans, (h, spans)
    assert [found[i].spans for i in range(len(hidden), len(texts))] == [[]] * 4
    assert set(KINDS) == {"email", "ip", "card", "phone"}
    assert find_personal_data(documents(spark, [])).count() == 0


def disguised(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in detect_disguised(text, detect(text))]


def test_one_disguise_alone_is_enough():
    """All numbers and addresses are made up."""
    assert disguised("call plus 49 170 1234567") == [("phone", "plus 49 170 1234567")]
    assert disguised("ask jane@\u041cail.com") == [("email", "jane@\u041cail.com")]
    assert disguised("ask jane@\u039cail.com") == [("email", "jane@\u039cail.com")]
    assert disguised("ask jane AT example DOT com") == [("email", "jane AT example DOT com")]
    assert disguised(" " * 200_000) == []


def test_spelled_out_addresses_with_any_ending():
    """All addresses are made up."""
    for ending in ("ca", "au", "jp", "se", "dk", "be", "pt", "dev", "museum"):
        address = f"anna at kite dot {ending}"
        assert disguised(f"{address}, please") == [("email", address)]
    assert disguised("stare at the dot and wait") == []


def test_disguised_address_around_a_plain_one():
    """All addresses are made up."""
    assert disguised("john [dot] smith@example.com") == [("email", "john [dot] smith@example.com")]
    assert disguised("smith@example.com [at] noon") == []


def test_many_benchmark_items_pick_out_only_documents_that_hold_one(spark, monkeypatch):
    """Ten thousand made-up items in several passes: clean documents are neither joined nor reported."""
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 4000)
    kept = []
    monkeypatch.setattr(contamination, "written", lambda df, name: kept.append((name, written(df, name))) or kept[-1][1])
    items = spark.range(10_000).selectExpr(
        "id as item_id", "array_join(transform(sequence(1, 20), k -> concat('item', id, 'x', k)), ' ') as text"
    )
    clean = [" ".join(f"own{d}x{k % 700}" for k in range(2000)) for d in range(60)]
    held = items.where("item_id % 4999 = 1").orderBy("item_id").collect()
    texts = clean + [f"{clean[0]} {r.text} {clean[1]}" for r in held]
    found = {(r.doc_id, r.item_id) for r in find_contamination(documents(spark, texts), items).collect()}
    assert found == {(60 + n, r.item_id) for n, r in enumerate(held)}
    hits = [df for name, df in kept if name == "hits"]
    assert len(hits) == 3 and {r.id for df in hits for r in df.select("id").collect()} == {60, 61, 62}


def test_benchmark_items_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=rng.randint(12, 90))) for _ in range(40)] + ["too short", None, ""]
    texts: list[str | None] = [None, ""]
    for n in range(150):
        body = rng.choices(words, k=rng.choice([0, 50, 400, 9000]))
        if n % 2:
            item = items[rng.randrange(40)].split()
            for _ in range(rng.randint(0, 2)):
                item[rng.randrange(len(item))] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = [*item[:5], "\n", *[w.upper() + "," for w in item[5:]]]
        texts.append(" ".join(body))

    def shingles(text: str | None) -> set[tuple[str, ...]]:
        own = re.sub("[^a-z0-9]", " ", (text or "").lower()).split()
        return set(zip(*(own[k:] for k in range(5))))

    known, sets = [shingles(x) for x in items], [shingles(t) for t in texts]
    expected = {
        (d, i, len(x & s), len(x)) for d, s in enumerate(sets) for i, x in enumerate(known) if x and 100 * len(x & s) >= 80 * len(x)
    }
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in find_contamination(documents(spark, texts), table).collect()}
    assert found == expected
    assert len(expected) > 50
    assert find_contamination(documents(spark, []), table).count() == 0
    assert find_contamination(documents(spark, texts), table.limit(0)).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_of_odd_texts(spark):
    texts = ["the cat and the dog", "le chat et le chien", None, "", "12 !?", "THE DOG" * 20_000]
    labelled = spark.createDataFrame([(texts[0], "en"), (texts[1], "fr"), (None, "de"), ("x", None)], "text string, lang string")
    found = by_id(identify_language(documents(spark, texts), train_profiles(labelled)))
    assert [found[i].lang_pred for i in range(6)] == ["en", "fr", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert train_profiles(labelled.limit(0)) == {}
    assert {r.lang_pred for r in identify_language(documents(spark, texts), {}).collect()} == {"und"}


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = " ".join(["the", "cat", "and", "dogs"][k % 7 % 4] for k in range(3000))
    whole = counted([text])
    monkeypatch.setattr(language, "SLICE_CHARACTERS", 100)
    monkeypatch.setattr(language, "WAITING_NGRAMS", 1000)
    sliced = counted([text, None, "x" * 1000])
    # Only the n-grams across a cut are missed.
    left = dict(zip(*whole, strict=True))
    for gram, n in zip(*sliced, strict=True):
        left[gram] = left.get(gram, 0) - n
    assert sum(n for n in left.values() if n > 0) <= 2 * len(text) / 100
    assert sliced[1][sliced[0] == ord("x")] == [1000]


def test_languages_of_much_copied_texts_are_learnt(spark):
    rows = [(text, text[:1]) for text in ("abc", "def", "ghi", "jkl", "mno") for _ in range(50)]
    profiles = train_profiles(spark.createDataFrame(rows, "text string, lang string"), per_language=5)
    assert set(profiles) == set("adgjm")
