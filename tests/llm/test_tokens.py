"""Token ids, counts, files and packing against the tokenizers library. Texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from odflow.llm import encoding
from odflow.llm.encoding import Encoder
from odflow.llm.packing import best_fill, pack_documents
from odflow.llm.queries import tokenizer_file
from odflow.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from odflow.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from tests.llm.rows import by_id, documents

TEXTS = [None, "", " ", "a  b\n\nc ", "It's 2024, <|endoftext|> isn't it?\t\x1c x", "word " * 9000, "é" * 5000]
ODD_TEXT = st.text(st.sampled_from(list("aB's1.é́ \n\t\r\x1c\x85\xa0 　​😀<|>")), max_size=30)


def ids_of(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_whole_texts(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        own = Encoder(file.read())

    @settings(max_examples=1500, deadline=None)
    @given(st.one_of(ODD_TEXT, st.text(st.sampled_from(list("theARéÜßÿ's\n  .!?,-)(1")), max_size=40)))
    def check(text):
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == expected

    check()


def test_words_are_encoded_once(monkeypatch):
    """Whatever punctuation follows them, and also when many other words were forgotten meanwhile."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        own = Encoder(file.read())
    encoded, model_ids = [], own.model_ids
    monkeypatch.setattr(own, "model_ids", lambda word: encoded.append(word) or model_ids(word))
    monkeypatch.setattr(encoding, "MOST_WORDS", 1)
    for _ in range(4):
        own.encode(["one two, two. one!? one"])
    assert sorted(encoded) == ["one", "two"]
    assert sorted(own) == ["!?", ",", ".", "one", "two"]


def test_counts_equal_the_library_unigram_model():
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    counter = TokenCounter(vocabulary)

    @settings(max_examples=1500, deadline=None)
    @given(st.one_of(ODD_TEXT, st.text(max_size=40), st.text(st.sampled_from("theinr s"), max_size=40)))
    def check(text):
        expected = len(library.encode((" " + text).replace(" ", "▁")).ids) if text else 0
        assert counter.count(text) == expected

    check()


def test_counts_of_a_table(spark):
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    found = by_id(count_tokens(documents(spark, TEXTS), vocabulary))
    assert [found[i].n_tokens for i in (0, 1)] == [0, 0]
    per_word = TokenCounter(vocabulary).count("word")
    assert found[5].n_tokens == 9000 * per_word + 1  # the space at the end is one more
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_best_fill_equals_trying_all_choices():
    rng = random.Random(7)
    for _ in range(300):
        counts = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(5)}
        room = rng.randint(0, 90)
        sums = {0}
        for length, count in counts.items():
            sums |= {s + k * length for s in sums for k in range(count + 1)}
        chosen = best_fill(sorted(counts), counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packing_keeps_every_id_once(spark):
    rng = random.Random(8)
    texts = TEXTS + [" ".join(rng.choices(["one", "two", "Three"], k=rng.randint(1, 300))) for _ in range(100)]
    rows = pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        joined = b"".join(p[1] for p in sorted(pieces[i]))
        assert np.frombuffer(joined, "<u4").tolist() == [*ids_of("word_bpe_49k.json", text), 2]
        assert {p[2] for p in pieces[i]} == {len(joined) // 4}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    assert pack_documents(documents(spark, []), tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_fixed_width_round_trip(bits):
    ids = np.random.default_rng(9).integers(0, 2**bits, 1001, dtype=np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_ids(packed, bits, 1001) == ids).all()


def test_token_files_return_what_was_written(spark, scratch):
    texts = [*TEXTS, "same", "same"]
    keys = [9, 3, 4, 1, 7, 2, 8, 5, 5]
    docs = documents(spark, texts, keys)
    files = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"file://{scratch}/ids")
    rows = read_token_files(spark, files, docs.schema["doc_id"].dataType).collect()
    start = 0
    for r, (key, text) in zip(sorted(rows, key=lambda r: r.start), sorted(zip(keys, texts), key=lambda x: x[0]), strict=True):
        assert (r.doc_id, r.start) == (key, start)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids_of("byte_bpe_50k.json", text), 0]
        start += len(r.ids) // 4
    assert os.listdir(f"{scratch}/ids")
    empty = write_token_files(documents(spark, []), tokenizer_file("byte_bpe_50k.json"), f"file://{scratch}/none")
    assert read_token_files(spark, empty, docs.schema["doc_id"].dataType).count() == 0
