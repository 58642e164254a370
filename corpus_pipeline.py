"""Prepare the stored documents for training: five stages, each on all that the one before kept.

The languages of the texts are recognised, repeated passages and near copies go, documents that hold
benchmark items go, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.contamination import find_contamination
from odflow.llm.language import UNDETERMINED, identify_language, train_profiles
from odflow.llm.line_dedup import remove_repeated_lines
from odflow.llm.near_dedup import near_duplicates
from odflow.llm.packing import pack_documents
from odflow.llm.queries import tokenizer_file
from odflow.llm.storage import read_documents, written


#: A run of this many words that an earlier document has too is a repeated passage.
PASSAGE_WORDS = 50


def longest_kept_run() -> Column:
    """The most words in a row that a document keeps, from its ``deleted`` runs and remaining ``text``."""
    words = F.col("deleted_words") + F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)))
    starts = F.concat(F.array(F.lit(0)), F.transform("deleted", lambda run: run["last"] + 1))
    ends = F.concat(F.transform("deleted", lambda run: run["first"]), F.array(words))
    return F.array_max(F.zip_with(starts, ends, lambda start, end: end - start))


def with_keys(docs: DataFrame) -> DataFrame:
    """Whole rows as ``document``, beside their text and a ``key`` of id and text.

    The key tells apart rows that share an id, and rows without one, when a decision is joined back;
    extra columns stay inside ``document``, whatever their names.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    return docs.select(F.struct("*").alias("document"), key.alias("key"), "text")


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; texts without letters or null texts go.

    If no row has a language to learn from, none is recognised and none stays.
    """
    rows = with_keys(docs)
    found = identify_language(rows, train_profiles(docs), id_col="key")
    recognised = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0))
    return rows.join(recognised, "key", "left_semi").select("document.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that earlier documents have; documents of which only scraps are left go.

    Of a near copy only scraps around the changed words would be left. So a document that loses a passage
    stays only if it keeps as many words in a row as make up a passage. Documents that lose nothing stay
    as they are, however short, but a null text becomes an empty one. Repeated rows count as one document
    and keep the same text.
    """
    rows = with_keys(docs)
    found = remove_repeated_lines(rows, id_col="key", min_words=PASSAGE_WORDS)
    left = found.where((F.col("deleted_words") == 0) | (longest_kept_run() >= PASSAGE_WORDS))
    texts = left.select("key", F.col("text").alias("left_text")).dropDuplicates(["key"])
    length = F.char_length("left_text").cast(docs.schema["n_chars"].dataType)
    changed = F.col("document").withField("text", F.col("left_text")).withField("n_chars", length)
    return rows.join(texts, "key").select(changed.alias("document")).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat id and text.

    A document without an id stays. Different texts that share an id stay or go together: they stay
    if one of them does.
    """
    stays = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("stays"))
    rows = with_keys(docs).select("document", "key.*")
    kept = rows.join(stays, "doc_id", "left").where(F.coalesce("stays", F.lit(True)))
    return kept.dropDuplicates(["doc_id", "version"]).select("document.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; null and empty texts hold none."""
    rows = with_keys(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return rows.join(find_contamination(rows, items, id_col="key"), "key", "left_anti").select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of at most 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", recognised_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing and rereading what each one returns."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
