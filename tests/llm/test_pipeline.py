"""The corpus pipeline on a made-up table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from odflow.llm.storage import written


def test_stages_keep_clean_documents(spark, scratch):
    passage = " ".join(f"shared{i}" for i in range(60))
    item = " ".join(f"item{i}" for i in range(30))
    clean = {i: " ".join(f"own{i}x{k} the" for k in range(40)) for i in range(10, 20)}
    texts = clean | {
        1: None,
        2: "123",
        3: f"{passage}\nfirst {clean[10][::-1]}",
        4: f"{passage}\nsecond {clean[11][::-1]}",
        5: clean[12] + " end",
        6: f"{clean[13][::-1]} {item}",
        7: passage,
        20: " ".join(f"copied{k}" for k in range(300)),
    }
    copied = texts[20].split()
    texts |= {21: " ".join([*copied[:120], "changed", *copied[121:]]), 22: " ".join([*copied, "tail"])}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    everything = set(texts)
    assert set(kept[0]) == everything - {1, 2}
    # Nothing but scraps would be left of the near copies, 12, 21 and 22.
    assert set(kept[1]) == everything - {1, 2, 7, 12, 21, 22}
    assert kept[1][3] == texts[3] and kept[1][4] == texts[4].removeprefix(passage + "\n")
    assert kept[2] == kept[1]
    assert set(kept[3]) == set(kept[2]) - {6}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(kept[3])


def test_stages_with_odd_rows(spark, scratch):
    """Null and shared ids, repeated rows and columns with clashing names, all made up."""
    texts = [" ".join(f"own{i}x{k} the" for k in range(40)) for i in range(6)]
    item = " ".join(f"item{i}" for i in range(5))
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (2, texts[1]),
        (2, texts[2]),
        (None, texts[3]),
        (None, f"{texts[4]} {item}"),
        (None, None),
        (3, ""),
        (4, f"{texts[5]} {item}"),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, document string"
    full = [(i, t, "en", None, None, "k", "d") for i, t in rows]
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.createDataFrame(full, schema).repartition(3), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, scratch), "stage")
        found = docs.collect()
        assert {(r.key, r.document) for r in found} == {("k", "d")}
        kept.append(sorted(((r.doc_id, r.text) for r in found), key=str))
    with_text = sorted((r for r in rows if r[1]), key=str)
    assert kept[0] == kept[1] == with_text
    assert kept[2] == sorted(set(with_text), key=str)
    assert kept[3] == sorted({r for r in with_text if item not in r[1]}, key=str)


def test_stages_with_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for table in ("documents", "benchmark"):
        columns = schema if table == "documents" else "item_id long, text string"
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
